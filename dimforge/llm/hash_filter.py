"""Bitmaps of bounded size over the values of a 64-bit hash.

A bitmap answers "may this hash belong to the set?" without false negatives.  Its size is
bounded, so it can go to every task whatever the amount of data; when a set outgrows it, more
hashes pass that don't belong, which costs time and never a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.compact import spread, squeeze
from dimforge.llm.scratch import stored

BITS = 26
_FLUSH = 1 << 21
_FETCHES = 8


def sections(spark) -> int:
    """Number of ranges in which hashes are counted (as bits): several for every shuffle partition."""
    return min(19, max(8, (8 * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()))


def maybe_in(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - (len(bitmap) * 8).bit_length() + 1)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 != 0


def bits_for(texts: DataFrame) -> int:
    """Size of a bitmap (as bits) that most repeated hashes of ``texts`` leave mostly empty, up to 128 MB."""
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    return min(30, max(22, (size // 4).bit_length()))


def frequent_hashes(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], np.ndarray], least: int, bits: int = BITS) -> np.ndarray:
    """Bitmap of the hashes that ``hashes_of`` yields at least ``least`` times over all rows."""
    return _counted(rows, hashes_of, least, bits, False)


def shared_hashes(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], bits: int = BITS) -> np.ndarray:
    """Bitmap of the hashes that ``hashes_of`` yields with two or more different owners (a second hash for each)."""
    return _counted(rows, hashes_of, 2, bits, True)


def _counted(rows: DataFrame, hashes_of: Callable, least: int, bits: int, owned: bool) -> np.ndarray:
    """Count hashes by range, exactly up to collisions of the bits that name the range and the 32 bits after them.

    Owners are told apart by 16 bits, so one value in 65,536 with just two owners is missed.  There are more ranges the more tasks there are, so collisions stay rare as the data grow.  Every task sends each
    range as one sorted, compressed list, and no value more often than it takes to be counted.
    """
    parts = sections(rows.sparkSession)
    shift, low, owner = np.uint64(parts), np.uint64(0xFFFFFFFF), np.uint64(0xFFFF)

    def needed(entries: np.ndarray) -> np.ndarray:
        """Sorted entries, each once if it has an owner, else at most ``least`` times."""
        keep = np.ones(len(entries), bool)
        step = 1 if owned else least
        keep[step:] = entries[step:] != entries[:-step]
        return entries[keep]

    def send(batches) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush():
            entries = np.concatenate([h for h, _ in held])
            section = (entries >> np.uint64(64 - parts)).astype(np.int32)
            entries <<= shift
            entries &= ~low
            if owned:
                entries |= np.concatenate([o for _, o in held]) & owner
            held.clear()
            order = np.argsort(section.astype(np.uint16) if parts <= 16 else section, kind="stable")  # short numbers sort in linear time
            ends = np.cumsum(np.bincount(section, minlength=1 << parts))
            full = np.flatnonzero(np.diff(ends, prepend=0))
            lists = [needed(np.sort(entries[order[(ends[k - 1] if k else 0) : ends[k]]])) for k in full.tolist()]
            steps = [squeeze(np.diff(x >> np.uint64(32), prepend=np.uint64(0)).astype("<u4")) for x in lists]
            owners = [squeeze((x & low).astype("<u4")) for x in lists] if owned else [None] * len(lists)
            return pa.record_batch([pa.array(full, pa.int32()), pa.array(steps, pa.binary()), pa.array(owners, pa.binary())], names=["section", "steps", "owners"])

        for batch in batches:
            for found in hashes_of(batch):
                held.append(found if owned else (found, None))
                size += len(held[-1][0])
                if size >= _FLUSH:
                    yield flush()
                    held, size = [], 0
        if size:
            yield flush()

    def count(table: pa.Table) -> pa.Table:
        entries = np.concatenate([np.cumsum(spread(d), dtype=np.uint64) for d in table["steps"].to_pylist()]) << np.uint64(32)
        if owned:
            entries |= np.concatenate([spread(d) for d in table["owners"].to_pylist()]).astype(np.uint64)
        values = needed(np.sort(entries)) >> np.uint64(32)
        # A value that occurs often enough equals the one ``least - 1`` places on.
        often = values[: len(values) - least + 1][values[: len(values) - least + 1] == values[least - 1 :]] if len(values) >= least else values[:0]
        flags = np.zeros(1 << (bits - parts), np.uint8)
        flags[often >> np.uint64(32 - bits + parts)] = 1
        return pa.table({"section": table["section"][:1].cast(pa.int32()), "bits": pa.array([np.packbits(flags, bitorder="little").tobytes()], pa.binary())})

    counted = rows.mapInArrow(send, "section int, steps binary, owners binary").groupBy("section").applyInArrow(count, "section int, bits binary")
    bitmap = np.zeros(1 << (bits - 3), np.uint8)
    width = len(bitmap) >> parts
    # The rows are together as large as the bitmap.  Stored first, they arrive in a few jobs, not one for each partition.
    for row in stored(counted, "bitmap").coalesce(_FETCHES).toLocalIterator():
        bitmap[row["section"] * width : (row["section"] + 1) * width] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def members(hashes: DataFrame) -> np.ndarray:
    """Bitmap of the values of the only column of ``hashes`` (64-bit integers)."""
    return frequent_hashes(hashes, lambda batch: [batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)], 1)
