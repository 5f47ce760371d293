"""Exact byte-pair encoding in linear time, and decoding by an offset table.

Instead of merging pairs until none is left, the encoder covers a word with the
longest vocabulary entry at each position (found by an Aho-Corasick automaton)
and steps back to a shorter entry whenever two neighbours could not stand side by
side in a merged text.  Whether they can is a property of the pair alone, kept in
a table that fills as pairs are met.  The only covering without an incompatible
pair is the one that the merges give, so the result is exact.

Decoding joins the bytes of the ids: one array holds the bytes of all vocabulary
entries, one where each starts.

The model is a ``tokenizers`` JSON file of a byte-level BPE with the usual split
into words (optional leading space, then letters, digits or other characters).
Its text is an argument; files are read by the caller, once, not by each task.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from dimforge.llm.words import slices

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPLIT = regex.compile(WORD_PATTERN)
_NEVER = 1 << 40
_CACHED_CHUNKS = 1 << 20
_CACHED_PAIRS = 1 << 21
_GATHER = 1 << 18


def byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the others as letters from 256 up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Spelling:
    """Joins byte strings by id: all strings in one array, and the offset of each."""

    def __init__(self, entries: list[bytes]):
        self.data = np.frombuffer(b"".join(entries), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(e) for e in entries])]).astype(np.int64)

    def join(self, ids: np.ndarray) -> bytes:
        parts = []
        for at in range(0, len(ids), _GATHER):  # bounds the index arrays for very long texts
            some = ids[at : at + _GATHER]
            start = self.offsets[some]
            length = self.offsets[some + 1] - start
            end = np.cumsum(length)
            if len(end):
                parts.append(self.data[np.arange(end[-1]) + np.repeat(start - end + length, length)].tobytes())
        return b"".join(parts)


class BytePairEncoder:
    def __init__(self, model: str):
        spec = json.loads(model)
        letters = byte_letters()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in self.added}
        size = max([*vocabulary.values(), *self.added.values()]) + 1
        self.entries = [b""] * size
        for entry, i in vocabulary.items():
            self.entries[i] = entry
        for entry, i in self.added.items():
            self.entries[i] = entry.encode()
        self.decimals = Spelling([b"%d," % i for i in range(size)])
        self.bytes = Spelling(self.entries)
        self._read_merges(spec["model"]["merges"], {w: i for w, i in spec["model"]["vocab"].items()})
        self._automaton = ahocorasick.Automaton()
        for entry, i in vocabulary.items():
            # A vocabulary may hold entries that no merge makes; they never occur in a merged text.
            if len(entry) == 1 or i in self.parts:
                self._automaton.add_word(entry.decode("latin-1"), i)
        self._automaton.make_automaton()
        self._sizes = [len(e) for e in self.entries]
        self._shorter = [self._longest_proper_prefix(e) for e in self.entries]
        self._compatible: dict[tuple[int, int], bool] = {}
        self._chunks: dict[str, bytes] = {}
        self._words: dict[str, list[int]] = {}
        self._splitter = regex.compile("(" + "|".join(regex.escape(t) for t in self.added) + ")") if self.added else None

    def _read_merges(self, merges: list, ids: dict[str, int]) -> None:
        """``rank`` of each mergeable pair, and the ``parts`` of each merged entry with its rank."""
        self.rank, self.parts = {}, {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, both = ids[left], ids[right], ids[left + right]
            self.rank[a, b] = rank
            self.parts.setdefault(both, (a, b, rank))

    def _longest_proper_prefix(self, entry: bytes) -> int:
        text = entry.decode("latin-1")
        for n in range(len(text) - 1, 0, -1):
            if (found := self._automaton.get(text[:n], -1)) >= 0:
                return found
        return -1

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The entries at one end of ``token`` while it is put together, each with the rank of the merge that ends it."""
        out = [(token, _NEVER)]
        while token in self.parts:
            rank, token = self.parts[token][2], self.parts[token][side]
            out.append((token, rank))
        return out

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging would leave ``left`` and ``right`` side by side.

        It would not if some entry at the end of ``left`` merges with one at the start of
        ``right`` before either goes into its own neighbour (of equal merges the leftmost is first).
        """
        known = self._compatible.get((left, right))
        if known is None:
            starts = self._edge(right, 0)
            known = not any(
                (rank := self.rank.get((a, b), _NEVER)) < a_ends and rank <= b_ends and rank < _NEVER
                for a, a_ends in self._edge(left, 1)
                for b, b_ends in starts
            )
            if len(self._compatible) >= _CACHED_PAIRS:
                self._compatible.clear()
            self._compatible[left, right] = known
        return known

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word of the text (or any byte string that merges may cross)."""
        n = len(word)
        longest = [-1] * n
        sizes = self._sizes
        for end, token in self._automaton.iter(word.decode("latin-1")):
            longest[end + 1 - sizes[token]] = token  # later matches from one start are longer
        out: list[int] = []
        dead = bytearray(n + 1)  # positions from which no compatible covering goes on
        at, token = 0, longest[0] if n else -1
        fits = self._compatible
        while at < n:
            end = at + sizes[token]
            if not dead[end] and (not out or (known := fits.get((out[-1], token))) or (known is None and self.compatible(out[-1], token))):
                out.append(token)
                at = end
                token = longest[at] if at < n else -1
            elif self._shorter[token] >= 0:
                token = self._shorter[token]
            else:
                dead[at] = 1
                token = out.pop()
                at -= sizes[token]
                # The popped entry leads to a dead position, so the next pass takes a shorter one.
        return out

    def _encode_plain(self, text: str) -> bytes:
        """Ids of a text without added tokens, as 32-bit integers.

        Between two characters that are not white space, a single space always starts a new
        word.  Texts are therefore cut at spaces and the ids of each chunk are remembered; a
        chunk with white space at an edge needs its surroundings, so such a text is split whole.
        """
        chunks = text.split(" ")
        known = self._chunks
        head = chunks[0]
        if head and not head[0].isspace() and not head[-1].isspace():
            try:
                return self._ids(head) + b"".join([known[c] if c in known else self._learn(c) for c in chunks[1:]])
            except _NeedsContext:
                pass
        elif not text:
            return b""
        return self._ids(text)

    def _learn(self, chunk: str) -> bytes:
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            raise _NeedsContext
        ids = self._ids(" " + chunk)
        if len(chunk) <= 64:
            if len(self._chunks) >= _CACHED_CHUNKS:
                self._chunks.clear()
            self._chunks[chunk] = ids
        return ids

    def _ids(self, text: str) -> bytes:
        ids: list[int] = []
        known = self._words
        for word in _SPLIT.findall(text):
            found = known.get(word)
            if found is None:
                found = self.encode_word(word.encode())
                if len(word) <= 64:
                    if len(known) >= _CACHED_CHUNKS:
                        known.clear()
                    known[word] = found
            ids += found
        return array("I", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; strings of added tokens in it become those tokens."""
        if self._splitter and any(t in text for t in self.added):
            parts = self._splitter.split(text)
            data = b"".join(np.array([self.added[p]], np.uint32).tobytes() if k % 2 else self._encode_plain(p) for k, p in enumerate(parts))
        else:
            data = self._encode_plain(text)
        return np.frombuffer(data, np.uint32).astype(np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for, added tokens included."""
        return self.bytes.join(ids)


class _NeedsContext(Exception):
    """A chunk whose words depend on the white space around it."""


@lru_cache(maxsize=2)
def encoder(model: str) -> BytePairEncoder:
    """One encoder, with what it has learnt, for all tasks of a Python worker."""
    return BytePairEncoder(model)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` (array of int) for every text of ``docs``; a null text has no ids."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        bpe = encoder(shipped.value)
        for batch in batches:
            for part in slices(batch):
                ids = [bpe.encode(t.as_py() or "").astype(np.int32) for t in part.column("text")]
                yield pa.record_batch([part.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) doc_id", "CAST(text AS STRING) text").mapInArrow(run, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, model: str) -> DataFrame:
    """Digests of each text's ids and of the text decoded from them.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal
    ids joined by commas) and ``decoded_sha256`` (of the decoded bytes).  Ids never leave the task,
    so nothing is shuffled.  A null text counts as empty; repeated rows give repeated results.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        bpe = encoder(shipped.value)
        for batch in batches:
            for part in slices(batch):
                rows = []
                for text in part.column("text"):
                    ids = bpe.encode(text.as_py() or "")
                    rows.append((len(ids), hashlib.sha256(bpe.decimals.join(ids)[:-1]).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
                n, written, decoded = zip(*rows)
                yield pa.record_batch([part.column("doc_id"), pa.array(n, pa.int64()), pa.array(written), pa.array(decoded)], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) doc_id", "CAST(text AS STRING) text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
