"""Rearrange texts for fill-in-the-middle training: a model sees what stands before and after a gap, then fills it.

A text is cut twice, after whole lines or after any character, and its three parts are put in another
order with a marker before each.  The cuts follow from a digest of the document's id, so a
run can be repeated, split over any number of tasks and resumed.

Texts stay UTF-8 bytes.  Characters and bytes differ only where a character takes more than one
byte, so the index of a text holds just these exceptions: where they are and how many bytes they
take in excess.  A binary search there turns a position in bytes into one in characters and back;
what lies between exceptions is plain arithmetic.
"""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.words import slices, text_buffer

MARKERS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
_LINE_END = 10


class ExceptionIndex:
    """Positions in UTF-8 ``data``, in bytes and in characters, from its multi-byte characters alone."""

    def __init__(self, data: np.ndarray):
        self.start = np.flatnonzero(data >= 0xC0)
        lead = data[self.start]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.character = self.start - self.excess[:-1]

    def characters(self, at: np.ndarray) -> np.ndarray:
        """Characters before each byte position ``at`` (between two characters)."""
        return at - self.excess[np.searchsorted(self.start, at)]

    def bytes(self, at: np.ndarray) -> np.ndarray:
        """Bytes before each character position ``at``."""
        return at + self.excess[np.searchsorted(self.character, at)]


class _Lines:
    """Lines of each text, its last one with or without a line end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, index: ExceptionIndex):
        self.offsets, self.breaks = offsets, np.flatnonzero(data == _LINE_END) + 1
        self.first = np.searchsorted(self.breaks, offsets[:-1], "right")
        whole = np.searchsorted(self.breaks, offsets[1:], "right") - self.first
        last = np.concatenate([[0], self.breaks])[self.first + whole]
        self.count = whole + (np.maximum(last, offsets[:-1]) < offsets[1:])

    def after(self, units: np.ndarray) -> np.ndarray:
        """Byte position after so many lines of each text."""
        ends = np.concatenate([[0], self.breaks, self.offsets[-1:]])[np.minimum(self.first + units, len(self.breaks) + 1)]
        return np.where(units > 0, np.minimum(ends, self.offsets[1:]), self.offsets[:-1])


class _Characters:
    def __init__(self, data: np.ndarray, offsets: np.ndarray, index: ExceptionIndex):
        self.index, self.first = index, index.characters(offsets[:-1])
        self.count = index.characters(offsets[1:]) - self.first

    def after(self, units: np.ndarray) -> np.ndarray:
        return self.index.bytes(self.first + units)


_UNITS = {"line": _Lines, "character": _Characters}


def _check(markers: tuple[str, str, str]) -> None:
    """Markers must be found again wherever they are put, so none may begin as another (or itself) ends."""
    for a in markers:
        for b in markers:
            if not a or any(a.endswith(b[:k]) for k in range(1, len(b) + (a is not b))):
                raise ValueError(f"markers {a!r} and {b!r} can overlap")


def fill_in_middle(docs: DataFrame, unit: str = "line", seed: int = 7, percent: int = 100, suffix_first_percent: int = 50, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Cut and rearrange every whole text of ``docs``.

    Returns a row per row: ``doc_id``, ``n`` (units of the text, a ``unit`` being a "line" or a "character"),
    ``form``, ``prefix_chars``, ``middle_chars`` (characters; null if plain) and ``output``.  Forms are
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) and ``plain`` (as it was): empty and null texts,
    those that hold a marker already, and all but ``percent`` of the others.  A null text counts as
    empty and a null id as an empty one; rows that share an id share what its digest decides.
    """
    _check(markers)
    p, s, m = (x.encode() for x in markers)
    units_of = _UNITS[unit]

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_buffer(part.column("text"))
                index = ExceptionIndex(data)
                units = units_of(data, offsets, index)
                digests = b"".join(sha256(b"%d:%s" % (seed, b"" if i is None else b"%d" % i)).digest()[:16] for i in part.column("doc_id").to_pylist())
                h = np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)
                a, b = (h[:, k] % (units.count + 1) for k in range(2))
                cuts = np.stack([offsets[:-1], units.after(np.minimum(a, b)), units.after(np.maximum(a, b)), offsets[1:]])
                prefix, middle, _ = np.diff(index.characters(cuts), axis=0)
                texts, forms = [], []
                for (o, x, y, end), other, order in zip(cuts.T.tolist(), (h[:, 2] % 100 >= percent).tolist(), (h[:, 3] % 100 < suffix_first_percent).tolist()):
                    text = data[o:end].tobytes()
                    if not text or other or p in text or s in text or m in text:
                        forms.append("plain")
                        texts.append(text)
                        continue
                    before, gap, after = text[: x - o], text[x - o : y - o], text[y - o :]
                    forms.append("spm" if order else "psm")
                    texts.append(b"".join([s, after, p, before, m, gap] if order else [p, before, s, after, m, gap]))
                plain = np.array([f == "plain" for f in forms])
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(units.count, pa.int64()), pa.array(forms), pa.array(prefix, pa.int64(), mask=plain), pa.array(middle, pa.int64(), mask=plain), pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, "|".join(re.escape(x) for x in markers), -1)
    joined = lambda *order: F.concat(*[F.get(parts, F.lit(k)) for k in order])
    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(output)
