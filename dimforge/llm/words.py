"""Vectorised word splitting and hashing over the text column of Arrow batches.

The text operators of this package work on words ``[^\\x20\\x09-\\x0D]+`` with
A-Z lower-cased.  Splitting and hashing run over the raw UTF-8 buffer of a whole
slice of rows at once, so their cost is a few nanoseconds a byte and no Python
object is made per word.  Rows are taken in slices of a few megabytes of text,
which bounds the memory of a task whatever the size of an Arrow batch; one text
is never split, so a very long text makes one slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_MIX_1, _MIX_2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * _MIX_1
    x = (x ^ (x >> np.uint64(33))) * _MIX_2
    return x ^ (x >> np.uint64(33))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        n = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


class Words:
    """The words of a slice of texts: their document, span and 64-bit hash.

    ``data`` holds the lower-cased bytes, ``offsets`` where each text starts,
    ``doc``, ``start`` and ``end`` one value per word, and ``first`` where the
    words of each text start (one more entry than texts).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = _LOWER[data], offsets
        n = len(data)
        inside = self.inside = ~_IS_SPACE[data]
        before, after = np.zeros(n, bool), np.zeros(n, bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = offsets[offsets < n]
        before[edges] = False
        edges = offsets[offsets > 0]
        after[edges - 1] = False
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.doc = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, equal for equal words in any slice or task."""
        up, down = _powers_up_to(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * up[: len(self.data)], out=total[1:])
        return mix((total[self.end] - total[self.start]) * down[self.start])

    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a text column; a null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` bytes of text each."""
    if not batch.num_rows:
        return
    _, offsets = text_buffer(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def words_of(batch: pa.RecordBatch, column: str = "text") -> Words:
    return Words(*text_buffer(batch.column(column)))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word n-grams per text, as (text index, hash), sorted by both.

    A text with fewer than ``size`` words has its whole sequence as its only
    shingle; a text without words has none.
    """
    hashes, counts, first = words.hashes(), words.counts(), words.first
    n = len(hashes)
    docs, values = [], []
    if n >= size:
        whole = words.doc[: n - size + 1] == words.doc[size - 1 :]
        value = np.zeros(n - size + 1, np.uint64)
        for k in range(size):
            value = mix(value * np.uint64(_BASE) + hashes[k : n - size + 1 + k])
        docs.append(words.doc[: n - size + 1][whole])
        values.append(value[whole])
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            value = np.full(len(short), length, np.uint64)
            for k in range(length):
                value = mix(value * np.uint64(_BASE) + hashes[first[short] + k])
            docs.append(short)
            values.append(value)
    doc = np.concatenate(docs) if docs else np.zeros(0, np.int64)
    value = np.concatenate(values) if values else np.zeros(0, np.uint64)
    order = np.lexsort((value, doc))
    doc, value = doc[order], value[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    return doc[new], value[new]
