"""Align the tokens of two tokenizers over the same texts, and count which ids stand for the same bytes.

Tokens of both sides are laid out by the byte where they end.  Every end of the shorter list is searched
in the longer one, first at doubling distances from where an earlier one was found, then by halving.  An end found in both lists closes
a group of tokens that cover the same bytes, and the places of two neighbouring ends say which
tokens of the other side a token overlaps, so pairs are never tried out.

How often two ids meet is counted over all texts.  Texts are worked on in blocks: each sends every
pair of ids once, with its count, and gets back the totals of its own pairs.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.bpe import WORD_PATTERN, Spelling, byte_letters
from dimforge.llm.compact import spread, squeeze
from dimforge.llm.scratch import stored
from dimforge.llm.words import slices

_BLOCK_LINKS = 1 << 21
_SPACE = "▁"
_CACHED_WORDS = 1 << 18
_LONG_WORD = 64
_STRIDE = 32


class BytesVocabulary:
    """Encoder and byte strings of a byte-level BPE from its ``tokenizers`` JSON text; added tokens are plain text."""

    def __init__(self, model: str):
        spec, letters = json.loads(model), byte_letters()
        added = {t["content"] for t in spec["added_tokens"]}
        entries = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in added}
        self.encoding = tiktoken.Encoding("texts", pat_str=WORD_PATTERN, mergeable_ranks=entries, special_tokens={})
        self.entries = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.entries[i] = entry

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self.encoding.encode_ordinary(" " + t), np.int64) for t in texts]


class PieceVocabulary:
    """Encoder and byte strings of a ``sentencepiece`` model, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [p.id_to_piece(i) for i in range(p.get_piece_size())]
        self.entries = [bytes([int(x[3:5], 16)]) if p.is_byte(i) else x.replace(_SPACE, " ").encode() for i, x in enumerate(pieces)]

        # If no piece goes on after a space into the next word, merges never cross words, and each word can be remembered.
        self.by_word = not any(_SPACE in x.lstrip(_SPACE) for x in pieces)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words = [None if not self.by_word or _SPACE in t else t.split(" ") for t in texts]
        words = [None if w is None or "" in w else w for w in words]  # runs of spaces are tokens of their own
        new = set().union(*(w for w in words if w)).difference(self.known)
        if len(self.known) + len(new) > _CACHED_WORDS:
            self.known.clear()
            new = set().union(*(w for w in words if w))
        asked = list(new)
        found = dict(zip(asked, (array("I", ids).tobytes() for ids in self.processor.encode(asked, num_threads=1))))
        self.known.update((w, ids) for w, ids in found.items() if len(w) <= _LONG_WORD)
        known = self.known
        plain = lambda t: array("I", self.processor.encode(t)).tobytes()
        return [np.frombuffer(plain(t) if w is None else b"".join([known[x] if x in known else found[x] for x in w]), np.uint32) for t, w in zip(texts, words)]


class Side:
    """One vocabulary, and its ids written out: with a comma, or with the mark that ends a run of ids."""

    def __init__(self, vocabulary: BytesVocabulary | PieceVocabulary, mark: bytes):
        self.encode, self.size = vocabulary.encode, len(vocabulary.entries)
        self.bytes = Spelling(vocabulary.entries)
        self.length = np.diff(self.bytes.offsets)
        self.written = [b"%d," % i for i in range(self.size)] + [b"%d" % i + mark for i in range(self.size)]

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text's ids end."""
        ids = self.encode(texts)
        return np.concatenate([np.zeros(0, np.int64), *ids]).astype(np.int64), np.cumsum([len(i) for i in ids], dtype=np.int64)


class Aligner:
    def __init__(self, bytes_model: str, piece_model: bytes):
        self.a, self.b = Side(BytesVocabulary(bytes_model), b"|"), Side(PieceVocabulary(piece_model), b";")
        self.written = Spelling(self.a.written + self.b.written)


@lru_cache(maxsize=1)
def aligner(bytes_model: str, piece_model: bytes) -> Aligner:
    return Aligner(bytes_model, piece_model)


def _search(wanted: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    low, high, step = start - 1, start.copy(), 1  # the end at ``low`` is always too small
    going = np.flatnonzero(ends[start] < wanted)
    while len(going):
        low[going] = high[going]
        step *= 2
        high[going] = np.minimum(low[going] + step, len(ends) - 1)
        going = going[ends[high[going]] < wanted[going]]
    going = np.flatnonzero(high - low > 1)
    while len(going):
        middle = (low[going] + high[going]) // 2
        small = ends[middle] < wanted[going]
        low[going[small]], high[going[~small]] = middle[small], middle[~small]
        going = going[high[going] - low[going] > 1]
    return high


def gallop(wanted: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Index of the first of the sorted ``ends`` that is at least each ``wanted`` value, searched from ``start`` on.

    Many searches move together: their distance from the start doubles until the end found is large
    enough, then the last step is halved.  Every 32nd goes first, and the ones after it start where it
    ended, so they are short.  Both lists are sorted, and every ``wanted`` value has such an end.
    """
    first = _search(wanted[::_STRIDE], ends, start[::_STRIDE])
    return _search(wanted, ends, np.maximum(start, np.repeat(first, _STRIDE)[: len(wanted)]))


def overlaps(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of two lists (given by their ends) that share bytes.

    Returns the indices of all overlapping pairs, and the indices of the tokens that end at the same
    byte.  ``start`` holds, for each token of ``short``, where its text begins in ``long``.
    """
    at = gallop(short, long, start)
    same = long[at] == short
    first = np.concatenate([[0], (at + same)[:-1]])  # the token that begins or goes on where this one begins
    count = at - first + 1
    pairs = np.repeat(np.arange(len(short)), count)
    others = np.arange(len(pairs)) - np.repeat(np.cumsum(count) - count, count) + first[pairs]
    return pairs, others, np.flatnonzero(same), at[same]


def _group_starts(closing: np.ndarray, n: int) -> np.ndarray:
    """Number of the group of each of ``n`` tokens, given those that close a group."""
    closes = np.zeros(n, np.int64)
    closes[closing] = 1
    return np.cumsum(closes) - closes


def _kept(texts: list[str], side: Side, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Texts whose tokens spell a space and the text."""
    wanted = [(" " + t).encode() if t else b"" for t in texts]
    if side.bytes.join(ids) == b"".join(wanted):
        return np.ones(len(texts), bool)
    starts = np.concatenate([[0], ends[:-1]])
    return np.array([side.bytes.join(ids[i:j]) == w for i, j, w in zip(starts.tolist(), ends.tolist(), wanted)], bool)


def align(texts: list[str], tools: Aligner) -> dict[str, np.ndarray | list[str]]:
    """Per text its tokens, groups, links and digest of groups; and the pair of ids of every link."""
    sides, kept = [], np.array([bool(t) for t in texts])
    for side in (tools.a, tools.b):
        ids, ends = side.tokens([t or "" for t in texts])
        sides.append((side, ids, ends))
    # An empty text may still get a lone space from one side; it has no tokens here.
    for side, ids, ends in sides:
        filled = np.flatnonzero(kept)
        size = np.diff(ends, prepend=0)
        some = ids[np.repeat(kept, size)]
        kept[filled] &= _kept([texts[k] for k in filled], side, some, np.cumsum(size[filled]))
    counts, tokens, byte_ends = [], [], []
    for side, ids, ends in sides:
        size = np.diff(ends, prepend=0)
        tokens.append(ids[np.repeat(kept, size)])
        counts.append(np.where(kept, size, 0))
        byte_ends.append(np.cumsum(side.length[tokens[-1]]))
    (a, b), (end_a, end_b), (n_a, n_b) = tokens, byte_ends, counts
    swap = len(a) > len(b)
    x, y = (1, 0) if swap else (0, 1)
    text = np.repeat(np.arange(len(texts)), counts[x])
    start = (np.cumsum(counts[y]) - counts[y])[text]
    one, other, same, same_other = overlaps(byte_ends[x], byte_ends[y], start) if len(a) else (np.zeros(0, np.int64),) * 4
    link_a, link_b, close_a, close_b = (other, one, same_other, same) if swap else (one, other, same, same_other)

    # Groups written as a1,a2|b1;a3|b2,b3: ids of a group's first side, then of its second.
    group_a, group_b = _group_starts(close_a, len(a)), _group_starts(close_b, len(b))
    place_a = np.arange(len(a)) + np.concatenate([[0], close_b + 1])[group_a]
    place_b = np.arange(len(b)) + (close_a + 1)[group_b]
    code = np.empty(len(a) + len(b), np.int64)
    code_a, code_b = a.copy(), b + 2 * tools.a.size
    code_a[close_a] += tools.a.size
    code_b[close_b] += tools.b.size
    code[place_a], code[place_b] = code_a, code_b
    written = tools.written.join(code)
    sizes = np.concatenate([[0], np.cumsum(np.diff(tools.written.offsets)[code])])
    cuts = sizes[np.concatenate([[0], np.cumsum(n_a + n_b)])].tolist()
    count = lambda of, n: np.bincount(of, minlength=len(texts)).astype(np.int64) if n else np.zeros(len(texts), np.int64)
    owner = np.repeat(np.arange(len(texts)), n_a)
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": count(owner[close_a], len(a)), "n_links": count(owner[link_a], len(a)),
        "groups_sha256": [sha256(written[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(cuts, cuts[1:])],
        "pair": a[link_a] * tools.b.size + b[link_b],
    }


_PER_TEXT = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")


def _blocks(texts: DataFrame, bytes_model: str, piece_model: bytes) -> DataFrame:
    """Blocks of aligned texts, each with its distinct pairs of ids, their counts, and the pair of every link."""
    shipped = texts.sparkSession.sparkContext.broadcast((bytes_model, piece_model))

    def run(batches):
        tools = aligner(*shipped.value)
        part_id, number = TaskContext.get().partitionId(), 0
        held, size = [], 0

        def flush():
            pair, code, times = np.unique(np.concatenate([h["pair"] for _, h in held]), return_inverse=True, return_counts=True)
            order = np.argsort(-times, kind="stable")  # frequent pairs get small numbers, which compress well
            rank = np.empty(len(order), "<u4")
            rank[order] = np.arange(len(order))
            row = {"block": (part_id << 32) + number, "doc_id": sum((ids for ids, _ in held), []), "pair": pair[order], "times": times[order], "code": squeeze(rank[code])}
            for name in _PER_TEXT:
                row[name] = np.concatenate([h[name] for _, h in held]).tolist()
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for part in slices(batch):
                found = align(part.column("text").to_pylist(), tools)
                held.append((part.column("doc_id").to_pylist(), found))
                size += len(found["pair"])
                if size >= _BLOCK_LINKS:
                    yield flush()
                    held, size, number = [], 0, number + 1
        if held:
            yield flush()

    longs = pa.list_(pa.int64())
    schema = pa.schema([("block", pa.int64()), ("doc_id", longs), ("pair", longs), ("times", longs), ("code", pa.binary()), *((name, longs) for name in _PER_TEXT[:-1]), ("groups_sha256", pa.list_(pa.string()))])
    return texts.mapInArrow(run, "block long, doc_id array<long>, pair array<long>, times array<long>, code binary, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>")


def pair_counts(blocks: DataFrame, second_size: int) -> DataFrame:
    """``pair``, ``total`` (links over all texts) and ``best``: whether no other pair of its second id has more."""
    pairs = blocks.select(F.explode(F.arrays_zip("pair", "times")).alias("p")).select("p.pair", "p.times")
    totals = pairs.groupBy("pair").agg(F.sum("times").alias("total")).withColumn("second", F.col("pair") % second_size)
    highest = totals.groupBy("second").agg(F.max("total").alias("highest"))
    return totals.join(highest, "second").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))


def align_tokenizers(docs: DataFrame, bytes_model: str, piece_model: bytes) -> DataFrame:
    """Align both tokenizers over every whole text of ``docs``, a space put before it.

    Returns a row per row: ``doc_id``; ``n_a`` and ``n_b``, tokens of the byte-level and of the piece model; ``n_groups``, the runs
    between bytes where both end a token; ``n_links``, pairs of tokens that share bytes; ``n_best``, links whose
    pair of ids is the most frequent of its second id over all texts; ``count_sum``, the links of all texts that
    hold the same pair, summed over this text's links; and ``groups_sha256``, a digest of the groups' ids.
    Null and empty texts, and texts that either side doesn't spell as they are, have no tokens:
    zeros, and an empty digest.  Repeated rows count as often as they occur.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = stored(_blocks(texts, bytes_model, piece_model), "aligned")
    totals = stored(pair_counts(blocks, sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()), "pairs")
    answers = blocks.select(F.col("block").alias("to"), F.explode("pair").alias("pair")).join(totals, "pair")

    def finish(block: pa.Table, found: pa.Table) -> pa.Table:
        row = {name: block[name][0] for name in block.column_names}
        total, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        pair = row["pair"].values.to_numpy()
        if len(pair):
            order = np.argsort(found["pair"].to_numpy())[np.argsort(np.argsort(pair))]
            total, best = found["total"].to_numpy()[order], found["best"].to_numpy()[order].astype(np.int64)
        code, n = spread(row["code"].as_py()), row["n_links"].values.to_numpy()
        edges = np.concatenate([[0], np.cumsum(n)])
        summed = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[code])])[edges])
        names = ["doc_id", *_PER_TEXT]
        return pa.table({**{name: row[name].values for name in names}, "n_best": summed(best).astype(np.int64), "count_sum": summed(total).astype(np.int64)})

    out = blocks.drop("times").groupBy("block").cogroup(answers.groupBy("to")).applyInArrow(
        finish, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    )
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
