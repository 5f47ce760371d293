"""Short fingerprints of texts that stay alike when a text is edited.

The bytes of a text are read in triplets, each hashed to one of 256 buckets.  The fingerprint
holds, per bucket, which quarter of the bucket counts its own count belongs to (two bits), and
the length of the text on a logarithmic scale.  Edits move few counts across a quartile, so two
fingerprints are compared bucket by bucket; the score is bounded whatever the texts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

BUCKETS = 256
_CHUNK = 1 << 20
_MOST = 2.0 * BUCKETS  # a mean difference of two quarters counts as nothing in common
_LENGTH_STEPS = 8  # per doubling of the length


def bucket_counts(data: bytes) -> np.ndarray:
    counts = np.zeros(BUCKETS, np.int64)
    values = np.frombuffer(data, np.uint8)
    for at in range(0, max(len(values) - 2, 0), _CHUNK):
        part = values[at : at + _CHUNK + 2].astype(np.uint32)
        triplet = part[:-2] | part[1:-1] << np.uint32(8) | part[2:] << np.uint32(16)
        triplet *= np.uint32(0x9E3779B1)
        triplet ^= triplet >> np.uint32(15)
        triplet *= np.uint32(0x85EBCA77)
        counts += np.bincount(triplet >> np.uint32(24), minlength=BUCKETS)
    return counts


def fingerprint(data: bytes) -> str:
    """130 hexadecimal digits: the length byte, then two bits a bucket."""
    counts = bucket_counts(data)
    quartiles = np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    quarter = (counts[:, None] > quartiles).sum(1).astype(np.uint8).reshape(-1, 4)
    packed = quarter[:, 0] | quarter[:, 1] << 2 | quarter[:, 2] << 4 | quarter[:, 3] << 6
    length = min(255, round(_LENGTH_STEPS * np.log2(len(data) + 1)))
    return bytes([length]).hex() + packed.astype(np.uint8).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, down to 0; opposite quarters count double, lengths a little."""
    x, y = (np.frombuffer(bytes.fromhex(v), np.uint8).astype(np.int64) for v in (a, b))
    quarters = lambda v: (v[1:, None] >> np.array([0, 2, 4, 6])) & 3
    apart = np.abs(quarters(x) - quarters(y))
    difference = apart.sum() + 3 * (apart == 3).sum() + abs(x[0] - y[0])
    return float(max(0.0, 1.0 - difference / _MOST))


def splice(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many characters from the start of ``following``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def with_next(docs: DataFrame, handle, arrow: pa.Schema) -> DataFrame:
    """Apply ``handle(doc_id, text, next_text)`` to every row, in ascending doc_id (after the last: the first).

    Rows are dealt out by ranges of ids, each range sorted in its own task.  The first document of a
    range also goes to the range before it, so every task sees the one that follows its last.
    Rows that share a doc_id follow one another by text; null ids come first; null texts are empty.
    """
    docs = docs.selectExpr("CAST(doc_id AS BIGINT) doc_id", "COALESCE(CAST(text AS STRING), '') text")
    spark = docs.sparkSession
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    cuts = [k / ranges for k in range(1, ranges)] or [0.5]
    row = docs.agg(F.percentile_approx("doc_id", cuts, 100 * ranges).alias("cuts"), F.min("doc_id").alias("low"), F.count_if(F.isnull("doc_id")).alias("nulls")).first()
    starts = np.array(sorted(set(row["cuts"] or []) - {row["low"]}), np.int64)  # each is the first id of its range
    first_id = None if row["nulls"] else row["low"]

    def deal(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            of = np.searchsorted(starts, ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False), "right")
            yield pa.record_batch([pa.array(of, pa.int32()), pa.array(np.zeros(len(of), bool)), ids, batch.column("text")], names=["part", "peek", "doc_id", "text"])
            values = ids.to_pylist()
            begins = [k for k, i in enumerate(values) if i == first_id or (of[k] and i == starts[of[k] - 1])]
            if begins:
                to = [(int(of[k]) - 1) % (len(starts) + 1) if values[k] != first_id else len(starts) for k in begins]
                some = batch.take(pa.array(begins))
                yield pa.record_batch([pa.array(to, pa.int32()), pa.array([True] * len(to)), some.column("doc_id"), some.column("text")], names=["part", "peek", "doc_id", "text"])

    def walk(batches):
        held, done = None, False
        for batch in batches:
            out = []
            for peek, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("peek", "doc_id", "text"))):
                if held is not None and not done:
                    out.append(handle(*held, text))
                done |= peek
                held = (doc_id, text)
            if out:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out], schema=arrow)

    names = arrow.names
    dealt = docs.mapInArrow(deal, "part int, peek boolean, doc_id long, text string")
    return dealt.repartitionById(len(starts) + 1, F.col("part")).sortWithinPartitions("peek", F.col("doc_id").asc_nulls_first(), "text").mapInArrow(walk, from_arrow_schema(arrow))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, and how alike they are.

    The edited text has its last quarter replaced by the start of the next document.  Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness to the edited text and to the next document).
    """

    def handle(doc_id, text, following):
        edited = splice(text, following).encode()
        own, other = fingerprint(text.encode()), fingerprint(edited)
        return doc_id, len(text), hashlib.sha256(edited).hexdigest(), own, other, likeness(own, other), likeness(own, fingerprint(following.encode()))

    return with_next(
        docs,
        handle,
        pa.schema(
            [("doc_id", pa.int64()), ("n_chars", pa.int64())]
            + [(name, pa.string()) for name in ("edited_sha256", "fingerprint", "edited_fingerprint")]
            + [(name, pa.float64()) for name in ("near_edited", "near_next")]
        ),
    )
