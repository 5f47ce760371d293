"""Reduced facts: one row per (key, month) with one array slot per day.

Slot ``i`` (1-based) of a monthly array holds the value of day ``i``.  Arrays
always span the whole month, so a day can be loaded in any order, and loading
it again rewrites the same slot with the same value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.timeparse import days_in_month


def upsert_slots(
    stored: DataFrame,
    daily: DataFrame,
    keys: list[str],
    days: list[dt.date],
    arrays: dict[str, str],
    element_type: str,
) -> DataFrame:
    """Replace the slots of ``days`` (of one month) in the ``stored`` monthly arrays, an upsert on ``keys``.

    ``daily`` holds ``keys``, ``day`` and one value column per array; ``arrays`` maps array
    columns to value columns.  Every other slot keeps its value.  Keys without a value for a day get 0
    there, also if they had one before; new keys start with zeros, and no key ever disappears.
    """
    loaded = sorted({d.day for d in days})
    zero = F.lit(0).cast(element_type)
    value = lambda column, day: F.max(F.when(F.dayofmonth("day") == day, F.col(column).cast(element_type)))
    new = daily.groupBy(*keys).agg(*[F.array(*[value(v, day) for day in loaded]).alias(f"new_{a}") for a, v in arrays.items()])
    merged = stored.select(*keys, *arrays).join(new, keys, "full")
    slots = lambda a: [
        F.coalesce(F.get(f"new_{a}", F.lit(loaded.index(day))) if day in loaded else F.get(a, F.lit(day - 1)), zero)
        for day in range(1, days_in_month(days[0]) + 1)
    ]
    return merged.select(*keys, *[F.array(*slots(a)).alias(a) for a in arrays])


def array_length_histogram(df: DataFrame, array_col: str) -> DataFrame:
    """Number of rows per array length, to confirm arrays are aligned."""
    return df.groupBy(F.size(array_col).cast("int").alias("array_length")).agg(
        F.count(F.lit(1)).alias("num_rows")
    )


def slotwise_totals(
    df: DataFrame,
    keys: list[str],
    month_col: str,
    array_col: str,
    total_col: str = "total",
    date_col: str = "metric_date",
    max_slots: int = 31,
) -> DataFrame:
    """Sum monthly arrays slot by slot per ``keys + [month_col]``, then one dated row per slot.

    The per-slot sums are ``max_slots`` generated aggregates over the arrays, so
    the per-key arrays are never exploded: the aggregate is combined on the map
    side and the shuffle carries one partial array per group and task.
    """
    sums = [F.sum(F.try_element_at(array_col, F.lit(i))).alias(f"_s{i}") for i in range(1, max_slots + 1)]
    agg = df.groupBy(*keys, month_col).agg(*sums)
    packed = agg.select(*keys, month_col, F.array(*[F.col(f"_s{i}") for i in range(1, max_slots + 1)]).alias("_slots"))
    exploded = packed.select(*keys, month_col, F.posexplode("_slots").alias("_pos", total_col))
    return exploded.where(F.col(total_col).isNotNull()).select(
        *keys,
        F.date_add(F.col(month_col), F.col("_pos")).alias(date_col),
        F.col(total_col).cast("double").alias(total_col),
    )
