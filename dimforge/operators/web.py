"""Web analytics: multi-level traffic aggregates and automated-traffic detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLLED_UP = "Overall"


def micros_since_epoch(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` (independent of the session zone)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def grouping_levels(
    df: DataFrame,
    dims: list[str],
    levels: list[tuple[str, list[str]]],
    aggs: list[Column],
    keys: list[str] | None = None,
    label_col: str = "aggregation_level",
) -> DataFrame:
    """Aggregate at several grouping levels in one scan (``GROUPING SETS``).

    ``levels`` is a list of ``(label, grouped dims)``; ``keys`` are grouped at
    every level (such as a date).  Rolled-up dims read ``Overall`` and each row
    is labelled from ``grouping_id``, so a real value can never be mistaken for
    a total.  Spark expands each row once per level and aggregates with
    map-side partial aggregation, so one shuffle serves all levels.
    """
    keys = keys or []
    n = len(dims)
    sets = [[*keys, *lvl] for _, lvl in levels]
    grouped = df.groupingSets(sets, *keys, *dims).agg(*aggs, F.grouping_id().alias("_gid"))
    label = None
    for name, lvl in levels:
        gid = sum(1 << (n - 1 - i) for i, d in enumerate(dims) if d not in lvl)
        cond = F.col("_gid") == F.lit(gid)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    dim_cols = [
        F.when(F.col("_gid").bitwiseAND(F.lit(1 << (n - 1 - i))) != 0, F.lit(ROLLED_UP))
        .otherwise(F.col(d))
        .alias(d)
        for i, d in enumerate(dims)
    ]
    agg_names = [c for c in grouped.columns if c not in (*keys, *dims, "_gid")]
    return grouped.select(*keys, label.alias(label_col), *dim_cols, *agg_names)


def distinct_at_levels(
    df: DataFrame,
    dims: list[str],
    levels: list[tuple[str, list[str]]],
    column: str,
    name: str,
    keys: list[str] | None = None,
    tasks: int = 1,
    label_col: str = "aggregation_level",
) -> DataFrame:
    """Distinct values of ``column`` per group of the same ``levels`` as in ``grouping_levels``; groups without any are left out.

    ``count_distinct`` would send each row through the shuffle once per level and gather these copies in memory before.
    Here rows are dealt once, by ``keys`` and value; a value's repeats then meet in one task at every level, and only counts go on.
    With more than one of ``tasks`` the rows are dealt to exactly that many; else the session decides by their size
    in the shuffle, which says little about the memory that many small rows take.
    """
    keys = keys or []
    group = [
        F.struct(F.lit(label).alias(label_col), *[(F.col(d) if d in kept else F.lit(ROLLED_UP)).alias(d) for d in dims])
        for label, kept in levels
    ]
    dealt = df.where(F.col(column).isNotNull()).select(*keys, *dims, column).repartition(*[tasks] * (tasks > 1), *keys, column)
    once = dealt.select(*keys, column, F.inline(F.array(*group))).distinct()
    return once.groupBy(*keys, label_col, *dims).agg(F.count(F.lit(1)).alias(name))


def rollup_levels(dims: list[str], names: list[str], total: str = "overall") -> list[tuple[str, list[str]]]:
    """Levels for every prefix of a hierarchy, finest first, then the total."""
    return [(names[k - 1], dims[:k]) for k in range(len(dims), 0, -1)] + [(total, [])]


def cube_levels(dims: list[str], short: list[str], total: str = "overall") -> list[tuple[str, list[str]]]:
    """Levels for every subset of ``dims``; labels join the short names in dim order."""
    out = []
    n = len(dims)
    for mask in range((1 << n) - 1, -1, -1):
        chosen = [i for i in range(n) if mask & (1 << (n - 1 - i))]
        label = "_".join(short[i] for i in chosen) if chosen else total
        out.append((label, [dims[i] for i in chosen]))
    return out


def min_consecutive_gap(df: DataFrame, keys: list[str], ts: str, bucket_seconds: int = 60) -> DataFrame:
    """Smallest gap (microseconds) between consecutive distinct times per key.

    A hot key (a crawler's day) is split into time buckets: gaps inside a
    bucket come from a window over that bucket only, and gaps across buckets
    from each bucket's first and last time.  No task ever sorts a whole key,
    and the result is exact.  Keys with a single distinct time get no row.
    ``event_count`` counts all rows of the key that have a time, repeats included.
    """
    us = micros_since_epoch(ts)
    times = df.select(*keys, us.alias("_us")).where(F.col("_us").isNotNull()).groupBy(*keys, "_us").agg(F.count(F.lit(1)).alias("_n"))
    times = times.withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_seconds * 1_000_000)))
    w_in = Window.partitionBy(*keys, "_b").orderBy("_us")
    inner = times.withColumn("_gap", F.col("_us") - F.lag("_us").over(w_in))
    buckets = inner.groupBy(*keys, "_b").agg(
        F.min("_gap").alias("_inner"), F.min("_us").alias("_lo"), F.max("_us").alias("_hi"), F.sum("_n").alias("_n")
    )
    w_across = Window.partitionBy(*keys).orderBy("_b")
    across = buckets.withColumn("_edge", F.col("_lo") - F.lag("_hi").over(w_across))
    return (
        across.groupBy(*keys)
        .agg(F.least(F.min("_inner"), F.min("_edge")).alias("min_gap_us"), F.sum("_n").alias("event_count"))
        .where(F.col("min_gap_us").isNotNull())
    )
