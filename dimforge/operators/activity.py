"""Date lists and activity bitmaps.

A *date list* table holds, per key and snapshot date, the distinct dates the
key was active up to that snapshot, newest first.  It is built one day at a
time: day ``D`` reads only the snapshot of ``D - 1`` and the keys active on
``D``, so the daily job touches two partitions regardless of history length.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.bits import activity_bitmap, any_bits, bitmap_mask


def datelist_step(
    prev: DataFrame,
    active: DataFrame,
    keys: list[str],
    day: dt.date,
    list_col: str = "dates_active",
    snapshot_col: str = "snapshot_date",
) -> DataFrame:
    """Advance a date-list snapshot by one day.

    ``prev`` holds ``keys + [list_col]`` for the previous day; ``active`` holds
    the keys active on ``day`` (duplicates allowed).  Active keys get ``day``
    prepended, the rest are carried unchanged; keys never drop out.  Re-running
    a day is harmless: a day already at the head of a list is not added again.
    """
    carried = prev.select(*keys, F.col(list_col).alias("_l"), F.lit(False).alias("_a"))
    today = active.select(*keys, F.lit(None).cast("array<date>").alias("_l"), F.lit(True).alias("_a"))
    # A union and one hash aggregate on the keys: a single exchange and no sort,
    # where a full outer join would shuffle and sort both sides.
    merged = carried.unionByName(today).groupBy(*keys).agg(F.max("_l").alias("_l"), F.bool_or("_a").alias("_a"))
    old = F.coalesce(F.col("_l"), F.array().cast("array<date>"))
    new_list = F.when(
        F.col("_a") & ~F.array_contains(old, F.lit(day)),
        F.concat(F.array(F.lit(day)), old),
    ).otherwise(old)
    return merged.select(*keys, new_list.alias(list_col), F.lit(day).alias(snapshot_col))


def datelists_direct(
    activity: DataFrame,
    keys: list[str],
    date_col: str,
    start: dt.date,
    end: dt.date,
    list_col: str = "dates_active",
    snapshot_col: str = "snapshot_date",
) -> DataFrame:
    """All daily snapshots from the definition, without stepping (used to cross-check).

    Per key: sorted active dates, one row per snapshot from the first active
    date to ``end``, holding the dates up to that snapshot, newest first.
    """
    days = activity.select(*keys, F.col(date_col).alias("_d")).where(
        (F.col("_d") >= F.lit(start)) & (F.col("_d") <= F.lit(end))
    ).distinct()
    per_key = days.groupBy(*keys).agg(F.sort_array(F.collect_list("_d"), asc=False).alias("_all"))
    spine = per_key.select(
        *keys, "_all", F.explode(F.sequence(F.element_at("_all", -1), F.lit(end))).alias(snapshot_col)
    )
    return spine.select(
        *keys,
        F.filter("_all", lambda d: d <= F.col(snapshot_col)).alias(list_col),
        snapshot_col,
    )


def datelist_map(df: DataFrame, key: str, map_key: str, value_col: str, out_col: str) -> DataFrame:
    """One row per ``key`` mapping each ``map_key`` value to its ``value_col``.

    The entries are sorted before building the map so the result is stable.
    """
    return df.groupBy(key).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col(map_key), F.col(value_col))))).alias(out_col)
    )


def with_bitmap(
    df: DataFrame,
    list_col: str,
    as_of: dt.date | Column,
    width: int = 32,
    bitmap_col: str = "datelist_int",
    count_col: str = "days_active",
) -> DataFrame:
    """Pack a date list into a ``width``-bit bitmap plus its number of set bits."""
    bm = activity_bitmap(list_col, as_of, width)
    return df.withColumn(bitmap_col, bm).withColumn(count_col, F.bit_count(F.col(bitmap_col)).cast("int"))


def activity_flags(df: DataFrame, bitmap_col: str = "datelist_int", width: int = 32) -> DataFrame:
    """Monthly (any bit), weekly (newest 7 bits) and daily (newest bit) activity flags."""
    return df.select(
        *[c for c in df.columns if c != bitmap_col],
        any_bits(bitmap_col, bitmap_mask(width, width)).alias("is_monthly_active"),
        any_bits(bitmap_col, bitmap_mask(7, width)).alias("is_weekly_active"),
        any_bits(bitmap_col, bitmap_mask(1, width)).alias("is_daily_active"),
    )
