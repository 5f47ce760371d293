"""Relational building blocks: key-wise deduplication, duplicate listing, latest row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_duplicates(df: DataFrame, keys: list[str], count_col: str = "row_count") -> DataFrame:
    """Grain keys occurring more than once, with their row count.

    A plain grouped count: partial aggregation collapses a hot key on the map
    side before the shuffle, so skewed keys cost no more than others.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def keep_max_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """Keep one row per key: the row with the largest ``order`` tuple.

    Nulls in ``order`` rank lowest.  The remaining columns break any tie, so
    the result does not depend on partitioning.  Implemented as an aggregate of
    ``max(struct(...))`` rather than a ``row_number`` window: the aggregate is
    combined on the map side, so a key holding a third of the rows is reduced
    to one row per task before the shuffle instead of being sorted in one task.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in keys]
    ranked = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
        *[F.col(c).alias(c) for c in rest],
    )
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*df.columns)


def distinct_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key where rows sharing a key are copies (deterministic pick otherwise)."""
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    return keep_max_per_key(df, keys, [])


def comparable(df: DataFrame) -> DataFrame:
    """Replace map columns by sorted entry arrays so rows can be compared and de-duplicated."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "map":
            cols.append(F.array_sort(F.map_entries(F.col(f.name))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """Remove exact repeated rows, including rows whose map columns are equal."""
    map_cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "map"]
    if not map_cols:
        return df.distinct()
    keyed = df.withColumns({f"_cmp_{c}": F.array_sort(F.map_entries(F.col(c))) for c in map_cols})
    plain = [c for c in df.columns if c not in map_cols]
    key_cols = plain + [f"_cmp_{c}" for c in map_cols]
    first = keyed.groupBy(*key_cols).agg(*[F.first(c).alias(c) for c in map_cols])
    return first.select(*df.columns)


def repeats_dropped_in_order(df: DataFrame, order: list[str], least_tasks: int = 1) -> DataFrame:
    """``df`` (without map columns) range-partitioned and sorted by ``order``, each distinct row once, in a single exchange.

    A hash of the row ends the range key, so rows that agree in ``order`` spread over several tasks, and equal rows
    still meet in one.  There, one sort brings them together: a task holds its rows once, not in the
    hash tables of a ``distinct`` and then again in a sort.  Rows that agree in ``order`` are sorted by their other columns.

    The rows go to ``least_tasks`` tasks if the session would use fewer, so that a task's share fits its memory
    however many rows there are.
    """
    hashed = df.withColumn("_row", F.xxhash64(*df.columns))
    few = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) < least_tasks
    hashed = hashed.repartitionByRange(*[least_tasks] * few, *order, "_row")
    equal = Window.partitionBy(*order, *[c for c in df.columns if c not in order], "_row").orderBy("_row")
    return hashed.withColumn("_nth", F.row_number().over(equal)).where("_nth = 1").drop("_row", "_nth")


def latest_per_key(df: DataFrame, keys: list[str], period: str) -> DataFrame:
    """Each key's row for its largest period (a semi-join on the key's maximum)."""
    newest = df.groupBy(*keys).agg(F.max(period).alias("_max_period"))
    return df.join(newest, keys).where(F.col(period) == F.col("_max_period")).drop("_max_period")
