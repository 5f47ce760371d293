"""Find passages that repeat across documents, whole or lightly edited, and cut the later copies.

1. Texts are read as paragraphs in two ways: as whole lines, and as lines cut where the hash of two
   words is the smallest among its neighbours.  Such cuts depend on nearby words only, so a passage pasted
   into another line still falls into the same paragraphs; whole lines show copies with edited words.
2. Each paragraph gets a key and a few MinHash bands, unless it is so short that only equal ones are alike.  Keys
   that several documents have, and band values that different paragraphs have, pass a fixed-size bitmap; runs of other
   paragraphs, and runs too short to matter, go no further.
3. Equal paragraphs match by their key alone.  Different ones that collide in a band are gathered, one of each kind, and compared
   exactly (Jaccard similarity of their word n-grams), and linked ones form a component.
4. The document with the smallest id keeps a component's text.  In every other document, runs of
   repeated paragraphs of both kinds that are long enough are passages to remove.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dimforge.llm.hash_filter import bits_for, maybe_in, shared_hashes
from dimforge.llm.scratch import dropped, stored
from dimforge.llm.similarity_join import spanning_links_by_group
from dimforge.llm.words import Words, mix, slices, words_of
from dimforge.operators.components import connected_components

_REACH = 4
_FLUSH = 1 << 20
_ROWS = 2  # one value would do for recall, but then unlike paragraphs chain into groups that grow with the corpus
_LINE = np.uint64(0x2545F4914F6CDD1D)  # keeps lines and their parts from meeting

_ORDERS = np.random.default_rng(20240301).integers(1, 1 << 63, 1 << 10, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bands_for(percent: int, recall: float = 0.99) -> int:
    """Bands of ``_ROWS`` MinHash values that let a pair at the threshold collide with at least this probability."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(max(1 - (percent / 100) ** _ROWS, 1e-6))))


class Places:
    """What lines and their parts have in common: the words of a slice of texts, the line of each, and the n-grams that start there.

    ``grams`` has an array for each length up to ``size``.
    """

    def __init__(self, words: Words, size: int):
        self.hashes = words.hashes()
        lines = np.searchsorted(np.flatnonzero(words.data == 10), words.start)
        self.line = lines.astype(np.int64) + words.doc  # texts follow one another, so this changes with either
        value, n = np.zeros(len(self.hashes), np.uint64), len(self.hashes)
        self.grams = []
        for k in range(size):
            value, whole = value.copy(), max(n - k, 0)  # the last words start no n-gram of this length
            value[:whole] = mix(value[:whole] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[k:])
            self.grams.append(value)

    def starts(self, whole: bool) -> np.ndarray:
        """First words of ``whole`` lines or of the parts of lines."""
        n = len(self.line)
        begin = np.ones(n, bool)
        begin[1:] = self.line[1:] != self.line[:-1]
        if whole:
            return np.flatnonzero(begin)
        pair = self.hashes.copy()
        pair[:-1] ^= mix(self.hashes[1:])
        cut = np.arange(n) >= _REACH
        for d in range(1, min(_REACH, n - 1) + 1):
            same = self.line[d:] == self.line[:-d]
            less = pair[d:] < pair[:-d]
            cut[d:] &= same & less  # no cut right after the start of a line
            cut[:-d] &= ~(same & less)
        return np.flatnonzero(begin | cut)


def _first_of_each(of: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Flags that keep each pair of ``of`` and ``value`` once.

    A sort of hashes of the pairs shows which may repeat; only these few are compared.
    """
    hashed = value + of.astype(np.uint64) * _LINE
    ordered = np.sort(hashed)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    keep = np.ones(len(of), bool)
    if len(repeated):
        listed = np.zeros(1 << 20, bool)
        listed[repeated >> np.uint64(44)] = True
        at = np.flatnonzero(listed[hashed >> np.uint64(44)])
        at = at[np.lexsort((value[at], of[at]))]
        keep[at[1:]] = (of[at[1:]] != of[at[:-1]]) | (value[at[1:]] != value[at[:-1]])
    return keep


class Paragraphs:
    """Paragraphs of a slice of texts: document, first word, span, words, key of the n-gram set, and bands.

    They are ``whole`` lines or the parts of lines.  ``places`` spares the work that both have in common.
    """

    def __init__(self, words: Words, size: int, bands: int, whole: bool, places: Places | None = None):
        places = places or Places(words, size)
        n = len(places.line)
        at = places.starts(whole)
        self.doc, self.words = words.doc[at], np.diff(np.append(at, n))
        self.number = at - words.first[self.doc]
        self.start = words.start[at] - words.offsets[self.doc]
        self.end = words.end[at + self.words - 1] - words.offsets[self.doc] if n else at
        # n-grams that lie within the paragraph; a shorter paragraph is one n-gram
        count = np.maximum(self.words - size + 1, 1)
        first = np.cumsum(count) - count
        of = np.repeat(np.arange(len(at)), count)
        value = places.grams[-1][np.arange(len(of)) + np.repeat(at - first, count)]
        for length in range(1, size):
            short = np.flatnonzero(self.words == length)
            value[first[short]] = places.grams[length - 1][at[short]]
        keep = _first_of_each(of, value)
        self.value = value[keep]
        self.first = np.append(0, np.cumsum(np.bincount(of[keep], minlength=len(at))))
        heads = self.first[:-1]
        none = np.zeros(0, np.uint64)
        reduce = lambda f, v: f.reduceat(v, heads) if len(heads) else none
        kind = _LINE if whole else np.uint64(0)
        self.key = mix(reduce(np.add, mix(self.value ^ np.uint64(0x5DEECE66D))) ^ kind).view(np.int64)
        self.bands = []
        for b in range(bands):
            band = np.uint64(b) ^ kind
            for order in _ORDERS[b * _ROWS : (b + 1) * _ROWS]:  # n-grams are hashes, so an odd factor puts them in another order
                band = mix(reduce(np.minimum, self.value * order) + band)
            self.bands.append(band)


def _both(part: pa.RecordBatch, size: int, bands: int) -> Iterator[Paragraphs]:
    words = words_of(part)
    places = Places(words, size)
    for whole in (False, True):
        yield Paragraphs(words, size, bands, whole, places)


def _runs(doc: np.ndarray, flag: np.ndarray, words: np.ndarray, least: int) -> np.ndarray:
    """Flags of neighbouring paragraphs that together have ``least`` words or more."""
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (flag[1:] != flag[:-1])
    run = np.cumsum(new) - 1
    return flag & (np.bincount(run, weights=words, minlength=1)[run] >= least) if len(doc) else flag


def repeated_passages(docs: DataFrame, min_words: int = 20, size: int = 5, percent: int = 80) -> DataFrame:
    """Passages of every document that an earlier document (by id) has as well.

    Returns a row per passage: ``doc_id``, ``start`` and ``end`` (bytes of the UTF-8 text), ``n_words``,
    ``first_doc_id`` (the document that keeps the text) and ``n_docs`` (documents that share its most
    common paragraph).  Lines count as repeated if ``percent`` / 100 of their n-grams are the same.
    ``min_words`` counts whole paragraphs, so about a dozen words at either edge of a passage inside other
    lines may not count: with 20, practically every such passage of over 50 words is found.  Repeats within
    one document stay.  Null and empty texts, and rows without an id, have no passages; rows that
    share an id count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    bands = bands_for(percent)
    least = -(-percent // (100 - percent)) if percent < 100 else 1 << 62  # smaller sets are alike only if they are equal

    def owned(batch):
        """Keys belong to documents, bands to paragraphs."""
        for part in slices(batch):
            doc = mix(part.column("doc_id").to_numpy().astype(np.uint64))
            for p in _both(part, size, bands):
                key = p.key.view(np.uint64)
                rich = np.diff(p.first) >= least
                yield np.concatenate([mix(key), *[b[rich] for b in p.bands]]), np.concatenate([doc[p.doc], *[key[rich]] * len(p.bands)])

    repeated = shared_hashes(texts, owned, bits_for(texts))
    shipped = texts.sparkSession.sparkContext.broadcast(repeated)

    def select(batches):
        sent: set[int] = set()
        for batch in batches:
            for part, p in ((part, p) for part in slices(batch) for p in _both(part, size, bands)):
                near = np.zeros(len(p.doc), bool)
                for band in p.bands:
                    near |= maybe_in(shipped.value, band)
                near &= np.diff(p.first) >= least
                equal = maybe_in(shipped.value, mix(p.key.view(np.uint64)))
                at = np.flatnonzero(_runs(p.doc, near | equal, p.words, min_words))
                if not len(at):
                    continue
                sets, signed = [None] * len(at), [b.view(np.int64) for b in p.bands]
                for k, (i, key) in enumerate(zip(at.tolist(), p.key[at].tolist())):
                    if near[i] and key not in sent:
                        sent.add(key)
                        sets[k] = p.value[p.first[i] : p.first[i + 1]].astype(np.uint32).tobytes()
                if len(sent) > _FLUSH:
                    sent.clear()
                band_lists = [None if s is None else [int(b[i]) for b in signed] for i, s in zip(at.tolist(), sets)]
                columns = [part.column("doc_id").take(pa.array(p.doc[at])), pa.array(p.number[at], pa.int64()), pa.array(p.start[at], pa.int64()), pa.array(p.end[at], pa.int64()), pa.array(p.words[at], pa.int64()), pa.array(p.key[at])]
                yield pa.record_batch([*columns, pa.array(sets, pa.binary()), pa.array(band_lists, pa.list_(pa.int64()))], names=["doc_id", "number", "start", "end", "words", "key", "value", "bands"])

    schema = "doc_id long, number long, start long, end long, words long, key long, value binary, bands array<long>"
    found = stored(texts.mapInArrow(select, schema), "paragraphs")
    kinds = found.where("value IS NOT NULL").groupBy("key").agg(F.first("value").alias("value"), F.first("bands").alias("bands"))
    kinds = stored(kinds, "kinds")
    banded = kinds.select("key", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("key").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").select("band", "hub")
    meetings = banded.join(hubs, "band").where("key <> hub").select(F.col("hub").alias("a"), F.col("key").alias("b"))
    groups = connected_components(meetings)
    sets = kinds.join(groups, F.col("key") == F.col("node")).select("component", "key", "value")
    alike = connected_components(spanning_links_by_group(sets, percent, np.uint32)).withColumnRenamed("component", "lowest")

    named = found.select("doc_id", "number", "start", "end", "words", "key").join(alike, F.col("key") == F.col("node"), "left")
    named = stored(named.select("doc_id", "number", "start", "end", "words", F.coalesce("lowest", "key").alias("kind")), "named")
    dropped(found, kinds)
    # Counting documents after removing repeats within them is exact, and no task gathers a common paragraph's rows.
    owners = named.select("kind", "doc_id").distinct().groupBy("kind").agg(F.min("doc_id").alias("first_doc_id"), F.count(F.lit(1)).alias("n_docs")).where("n_docs > 1")
    later = named.join(owners, "kind").where("doc_id > first_doc_id")
    # Lines and their parts overlap: a passage goes on as long as the next one starts within it or right after it.
    in_order = W.partitionBy("doc_id").orderBy("number", "words")
    reached = F.max(F.col("number") + F.col("words")).over(in_order.rowsBetween(W.unboundedPreceding, -1))
    later = later.withColumn("new", F.coalesce(F.col("number") > reached, F.lit(True)).cast("int"))
    passages = later.withColumn("island", F.sum("new").over(in_order.rowsBetween(W.unboundedPreceding, 0))).groupBy("doc_id", "island").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max(F.col("number") + F.col("words")) - F.min("number")).alias("n_words"), F.min("first_doc_id").alias("first_doc_id"), F.max("n_docs").alias("n_docs")
    )
    return passages.where(F.col("n_words") >= min_words).drop("island").select("doc_id", "start", "end", "n_words", "first_doc_id", "n_docs")


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the ``passages`` (``doc_id``, ``start``, ``end``) taken out of their texts.

    All rows and columns stay; ``n_chars``, where there is one, follows the new text.
    """
    spans = passages.groupBy(F.col("doc_id").alias("cut_doc")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cut_spans"))

    @F.pandas_udf("string")
    def cut(text, spans):
        def one(t, s):
            if t is None or s is None:
                return t
            data, out, at = t.encode(), [], 0
            for span in s:
                out.append(data[at : max(at, span["start"])])
                at = max(at, span["end"])
            return b"".join([*out, data[at:]]).decode()

        return text.combine(spans, one)

    joined = docs.join(spans, F.col("doc_id") == F.col("cut_doc"), "left")
    joined = joined.withColumn("text", F.when(F.col("cut_spans").isNull(), F.col("text")).otherwise(cut("text", "cut_spans")))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("cut_spans").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return joined.select(*docs.columns)
