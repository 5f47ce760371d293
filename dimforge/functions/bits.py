"""Activity bitmaps: a window of days packed into one integer.

A date of age ``a`` days before ``as_of`` sets bit ``width - 1 - a`` when
``0 <= a < width``, so ``as_of`` itself is the top bit.  Widths up to 63 fit a
non-negative ``bigint``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def activity_bitmap(dates: Column | str, as_of: dt.date | Column, width: int = 32) -> Column:
    """Fold an ``array<date>`` into a bigint bitmap, newest day in the top bit.

    The fold is a single ``aggregate`` over the array: no explode, join or shuffle.
    """
    if not 1 <= width <= 63:
        raise ValueError("width must be between 1 and 63")
    arr = F.col(dates) if isinstance(dates, str) else dates
    ref = F.lit(as_of) if isinstance(as_of, dt.date) else as_of

    def step(acc, d):
        age = F.datediff(ref, d)
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.lit(width - 1) - age).cast("int"))
        return F.when((age >= 0) & (age < width), acc.bitwiseOR(bit)).otherwise(acc)

    return F.aggregate(F.coalesce(arr, F.array().cast("array<date>")), F.lit(0).cast("bigint"), step)


def bitmap_mask(days: int, width: int = 32) -> int:
    """Mask of the newest ``days`` bits of a ``width``-bit bitmap."""
    if not 0 <= days <= width:
        raise ValueError("days must be between 0 and width")
    return ((1 << days) - 1) << (width - days)


def any_bits(bitmap: Column | str, mask: int) -> Column:
    """True when any bit of ``mask`` is set in ``bitmap``."""
    b = F.col(bitmap) if isinstance(bitmap, str) else bitmap
    return F.bit_count(b.bitwiseAND(F.lit(mask).cast("bigint"))) > 0
