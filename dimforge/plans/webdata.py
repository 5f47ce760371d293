"""Shared preparation of the raw hit log (``web_events``).

``event_time`` is text; rows whose time is unreadable are dropped by every
job that needs a time.  Monthly jobs further keep only rows inside the month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.timeparse import month_bounds, parse_event_time, within
from dimforge.sources.tables import read_table

# The month the activity jobs cover by default.
DEFAULT_MONTH = dt.date(2023, 1, 1)


def hits(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Web events with a readable time: ``columns`` plus ``event_ts`` and ``event_date``."""
    return readable_hits(read_table(spark, root, "web_events"), columns)


def readable_hits(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``raw`` with a readable time: ``columns`` plus ``event_ts`` and ``event_date``."""
    return (
        raw.select(*columns, "event_time")
        .withColumn("event_ts", parse_event_time("event_time"))
        .where(F.col("event_ts").isNotNull())
        .withColumn("event_date", F.to_date("event_ts"))
        .select(*columns, "event_ts", "event_date")
    )


def month_hits(spark: SparkSession, root: str, columns: list[str], month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """Readable hits inside ``month``."""
    start, end = month_bounds(month)
    return hits(spark, root, columns).where(within("event_ts", start, end))


def logged_in_month_hits(spark: SparkSession, root: str, columns: list[str], month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """Readable hits inside ``month`` with a user id."""
    cols = sorted(set(columns) | {"user_id"})
    return month_hits(spark, root, cols, month).where(F.col("user_id").isNotNull())


def calendar(spark: SparkSession, start: dt.date, end: dt.date, col: str = "date") -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(col))
