"""Pack documents into fixed-length training sequences with little padding.

Documents are encoded once; each is cut into full windows and a rest, and only the lengths
of these pieces go on.  The lengths form a histogram of at most ``window / GRAIN`` bins.
Shallow combinations of bins that fill a window exactly are enumerated, non-negative least
squares finds how often to repeat each so that together they use up the histogram, the
repeat counts are rounded down, and what is left over is packed greedily.  The outcome is a
short list of recipes whose size depends on the window alone.  Every piece finds its place
in them from its rank within its bin, so pieces are never gathered anywhere.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimforge.llm.scratch import stored
from dimforge.llm.words import slices

GRAIN = 16
_CACHED = 1 << 19
_ODD_SPACE = re.compile("[\x1c-\x1f]")  # white space to Python, but not to the tokenizer
_JOINED = 256
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordEncoder:
    """Ids of texts under a tokenizer that drops white space, remembered word by word."""

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for entry, i in vocabulary.items() if entry.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word.  Words of letters only are encoded many at a time and told apart by their last ids."""
        plain = [w for w in words if w.isalpha()]
        groups = [plain[k : k + _JOINED] for k in range(0, len(plain), _JOINED)]
        found = {}
        for group, ids in zip(groups, self._encode([" ".join(g) for g in groups])):
            ends = (np.flatnonzero(self.ends_word[np.frombuffer(ids, np.uint32)]) + 1) * 4
            if len(ends) == len(group):
                found.update(zip(group, (ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))))
        rest = [w for w in words if w not in found]
        return found | dict(zip(rest, self._encode(rest)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """32-bit ids of each text.

        No word of the vocabulary holds white space, so a text's ids are those of its words in turn.
        A full stop or comma after a letter is a word of its own as well, as are equal ASCII words
        that differ in case; splitting these off keeps the number of words to encode small.
        """
        words = [None if _ODD_SPACE.search(t) else t.split() for t in texts]
        new = set().union(*(w for w in words if w)).difference(self.known)
        if len(self.known) + len(new) > _CACHED:
            self.known.clear()
            new = set().union(*(w for w in words if w))
        bare = {w: self._bare(w) for w in new}
        ask = list({b for b, _ in bare.values()}.difference(self.known) | {".", ","})
        found = self._encode_words(ask)
        known = self.known
        for word, (b, mark) in bare.items():
            known[word] = (found[b] if b in found else known[b]) + (found[mark] if mark else b"")
        return [b"".join([known[w] for w in ws]) if ws is not None else self._encode([t])[0] for t, ws in zip(texts, words)]

    @staticmethod
    def _bare(word: str) -> tuple[str, str]:
        if not word.isascii():
            low = word
        else:
            low = word.lower()
        if len(low) > 1 and low[-1] in ".," and low[-2].lower().isalpha():
            return low[:-1], low[-1]
        return low, ""


@lru_cache(maxsize=2)
def word_encoder(model: str) -> WordEncoder:
    return WordEncoder(model)


def cut_pieces(docs: DataFrame, model: str, window: int, end_id: int) -> DataFrame:
    """Encode texts, add ``end_id`` to each, and cut the ids into windows and a rest.

    One row per piece, with ``bin`` (its length in grains, rounded up) and its ``rank`` among the
    pieces of that bin in the same ``part`` (task).  Short pieces are bundled up to a quarter of a window, so
    that rounding costs them little: a bundle has one bin and one rank.  A null text counts as empty, so it has one id.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        encoder = word_encoder(shipped.value)
        seen = np.zeros(-(-window // GRAIN) + 1, np.int64)
        part_id, last = TaskContext.get().partitionId(), np.array([end_id], np.uint32).tobytes()
        for batch in batches:
            for part in slices(batch):
                columns = [[] for _ in range(6)]
                bundles, bundled, total, lengths = [], [], 0, []
                for doc, ids in zip(part.column("doc_id").to_pylist(), encoder.encode([t or "" for t in part.column("text").to_pylist()])):
                    ids += last
                    for at in range(0, len(ids), 4 * window):
                        piece = ids[at : at + 4 * window]
                        length = len(piece) // 4
                        for column, value in zip(columns, (doc, at // 4, length, zlib.crc32(piece), len(ids) // 4, part_id)):
                            column.append(value)
                        if length > window // 16:
                            bundles.append([len(lengths)])
                        elif bundled and total + length <= window // 4:
                            bundled.append(len(lengths))
                            total += length
                        else:
                            bundled, total = [len(lengths)], length
                            bundles.append(bundled)
                        lengths.append(length)
                bins, ranks = np.zeros((2, len(lengths)), np.int64)
                for bundle in bundles:
                    grains = -(-sum(lengths[k] for k in bundle) // GRAIN)
                    bins[bundle], ranks[bundle] = grains, seen[grains]
                    seen[grains] += 1
                yield pa.record_batch([pa.array(c, pa.int64()) for c in (*columns, bins, ranks)], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "bin", "rank"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) doc_id", "CAST(text AS STRING) text").mapInArrow(run, _PIECES + ", part long, bin long, rank long")


def combinations(present: np.ndarray, size: int) -> np.ndarray:
    """Ways to fill ``size`` grains exactly from at most two distinct lengths, repeated, or three single ones.

    One column per way; row ``b`` says how many pieces of ``b`` grains it takes.
    """
    lengths = np.flatnonzero(present[: size + 1])
    lengths = lengths[lengths > 0]
    here = np.zeros(size + 1, bool)
    here[lengths] = True
    found = set()
    for a in lengths.tolist():
        for times in range(1, size // a + 1):
            rest = size - times * a
            if not rest:
                found.add(((a, times),))
            for other in range(1, rest + 1):
                if rest % other == 0 and here[other] and other != a:
                    found.add(tuple(sorted(((a, times), (other, rest // other)))))
        for b in lengths[(lengths > a) & (lengths < size - a - lengths)].tolist():
            if here[size - a - b]:
                found.add(((a, 1), (b, 1), (size - a - b, 1)))
    ways = np.zeros((size + 1, len(found)))
    for k, way in enumerate(sorted(found)):
        for length, times in way:
            ways[length, k] = times
    return ways


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, limit: int | None = None) -> np.ndarray:
    """Minimise ``|a x - b|`` over ``x >= 0`` by the active-set method."""
    x = np.zeros(a.shape[1])
    if not a.size:
        return x
    active = np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(b).max()) * np.abs(a).max()
    for _ in range(limit or 3 * a.shape[0]):
        slope = a.T @ (b - a @ x)
        slope[active] = -np.inf
        best = int(np.argmax(slope))
        if slope[best] <= tolerance:
            break
        active[best] = True
        while True:
            columns = np.flatnonzero(active)
            solved = np.linalg.lstsq(a[:, columns], b, rcond=None)[0]
            if (solved > 0).all():
                x[:] = 0
                x[columns] = solved
                break
            low = solved <= 0
            old = x[columns]
            step = np.min(old[low] / np.maximum(old[low] - solved[low], 1e-300))
            x[columns] = old + step * (solved - old)
            active[columns[(x[columns] <= tolerance * 1e-3) & low]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def recipes(histogram: np.ndarray, size: int) -> list[tuple[int, dict[int, int]]]:
    """``(repeats, {grains: pieces})`` for a histogram of piece lengths; together they use it up exactly."""
    left = histogram.astype(np.int64).copy()
    out = []
    ways = combinations(left > 0, size)
    repeats = non_negative_least_squares(ways[1:], left[1:].astype(float))
    for k in np.argsort(-repeats, kind="stable"):
        way = {int(b): int(ways[b, k]) for b in np.flatnonzero(ways[:, k])}
        times = min(int(repeats[k]), *(left[b] // n for b, n in way.items()))
        if times > 0:
            out.append((int(times), way))
            for b, n in way.items():
                left[b] -= times * n
    while left.any():  # each round uses up at least one length
        way, room = {}, size
        for b in range(size, 0, -1):
            if b <= room and left[b]:
                way[b] = int(min(left[b], room // b))
                room -= b * way[b]
        times = int(min(left[b] // n for b, n in way.items()))
        out.append((times, way))
        for b, n in way.items():
            left[b] -= times * n
    return out


def pack(docs: DataFrame, model: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """Place the ids of all documents into sequences of at most ``window`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there, without gaps).
    Only documents longer than the window are cut.  Rows that share a doc_id are packed one by one.
    """
    pieces = stored(cut_pieces(docs, model, window, end_id), "pieces")
    size = -(-window // GRAIN)
    counts = pieces.groupBy("bin", "part").agg((F.max("rank") + 1).alias("n"))  # ranks have no gaps
    before = W.partitionBy("bin").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    bases = counts.select("bin", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    histogram = np.zeros(size + 1, np.int64)
    for row in counts.groupBy("bin").agg(F.sum("n").alias("n")).collect():  # a row per bin
        histogram[row["bin"]] = row["n"]
    slots, sequence, used = [], 0, np.zeros(size + 1, np.int64)
    for times, way in recipes(histogram, size):
        for b, n in way.items():
            slots.append((b, int(used[b]), int(used[b] + times * n), n, sequence))
            used[b] += times * n
        sequence += times
    table = docs.sparkSession.createDataFrame(slots, "slot_bin long, lowest long, highest long, each long, first long")
    place = F.col("base") + F.col("rank")
    placed = pieces.join(bases, ["bin", "part"]).join(
        F.broadcast(table),  # its size depends on the window alone
        (F.col("slot_bin") == F.col("bin")) & (place >= F.col("lowest")) & (place < F.col("highest")),
    )
    placed = placed.withColumn("sequence_id", F.col("first") + F.floor((place - F.col("lowest")) / F.col("each")))
    ahead = W.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "part", "rank").rowsBetween(W.unboundedPreceding, -1)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset")
    )
