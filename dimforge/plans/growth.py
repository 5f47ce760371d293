"""Growth accounting over logged-in activity, and the retention analyses on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.timeparse import month_bounds
from dimforge.operators import growth as gr
from dimforge.plans.activity import daily_log
from dimforge.plans.webdata import DEFAULT_MONTH, logged_in_month_hits
from dimforge.sources.arrivals import DailyLog, DailyTable


def _month_end(month: dt.date) -> dt.date:
    return month_bounds(month)[1] - dt.timedelta(days=1)


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]


def timeline_frame(spark: SparkSession, root: str, month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """The timeline of one month's activity alone, straight from the hit log."""
    ev = logged_in_month_hits(spark, root, ["user_id"], month)
    return gr.growth_timeline(ev.select("user_id", F.col("event_date").alias("active_date")).distinct(), "user_id", "active_date", _month_end(month))


def _active(log: DailyLog) -> DataFrame:
    return log.rows().where("user_id IS NOT NULL").select("user_id", F.col("day").alias("active_date"))


def _table(log: DailyLog) -> DailyTable:
    return DailyTable(log, "user_growth", "date", gr.growth_timeline(_active(log), "user_id", "active_date", log.since).schema)


def _backfill(log: DailyLog, first: dt.date, last: dt.date) -> DailyTable:
    """Build the days from ``first`` to ``last`` in one pass over all activity up to then."""
    table = _table(log)
    active = _active(log).where(F.col("active_date") <= F.lit(last)).distinct()
    timeline = gr.growth_timeline(active, "user_id", "active_date", last).where(F.col("date") >= F.lit(first))
    log.ws.replace_partitions(timeline, "user_growth", ["date"])
    table.mark(_days(first, last))
    return table


def growth_accounting_timeline(spark: SparkSession, root: str, month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """Every user's daily and weekly state for every day of ``month``, written by date."""
    first, last = month.replace(day=1), _month_end(month)
    return _backfill(daily_log(spark, root), first, last).read(first, last)


def stored_timeline(spark: SparkSession, root: str, month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """The stored timeline of ``month``, built first as far as days are missing."""
    log = daily_log(spark, root)
    first, last = month.replace(day=1), _month_end(month)
    missing = _table(log).missing(_days(first, last))
    return (_backfill(log, missing[0], last) if missing else _table(log)).read(first, last)


def growth_accounting_step(spark: SparkSession, root: str, day: dt.date = dt.date(2023, 1, 31)) -> DataFrame:
    """Advance the stored growth table from ``day - 1`` by the users active on ``day``.

    If the day before is missing, it is built first, with all days before it that are.
    """
    log = daily_log(spark, root)
    table, before = _table(log), day - dt.timedelta(days=1)
    missing = table.missing(_days(log.since, before))
    if missing:
        _backfill(log, missing[0], before)
    table.write_day(gr.growth_step(table.day(before), _active(log).where(F.col("active_date") == F.lit(day)), "user_id", day), day)
    return table.day(day)


def growth_state_totals(spark: SparkSession, root: str) -> DataFrame:
    """Users in every daily and weekly growth state on each date, and those active on it."""
    states = ["New", "Retained", "Resurrected", "Churned", "Stale"]
    counts = [F.count_if(F.col(f"{grain}_active_state") == state).alias(f"{grain}_{state.lower()}") for grain in ("daily", "weekly") for state in states]
    totals = stored_timeline(spark, root).groupBy("date").agg(*counts)
    active = F.col("daily_new") + F.col("daily_retained") + F.col("daily_resurrected")
    return totals.select("date", active.alias("active_users"), *totals.columns[1:])


def cohort_size(spark: SparkSession, root: str, cohort: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Users of the ``cohort`` first-activity cohort on each date."""
    return gr.cohort_size(stored_timeline(spark, root), cohort)


def cohort_retention(spark: SparkSession, root: str, cohort: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Active users and share of the ``cohort`` cohort on each date."""
    return gr.cohort_retention(stored_timeline(spark, root), cohort)


def retention_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Active share by days since first activity, across cohorts."""
    return gr.retention_by_age(stored_timeline(spark, root)).select(
        F.col("days_since_first_active").cast("int").alias("days_since_first_active"), "number_active", "num_users", "pct_active"
    )


def retention_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Retention by age, split by the weekday of first activity (Sunday = 0)."""
    out = gr.retention_by_age(stored_timeline(spark, root), [gr.weekday_sunday_zero("first_active_date").alias("first_weekday")])
    return out.select(
        "first_weekday", F.col("days_since_first_active").cast("int").alias("days_since_first_active"),
        "number_active", "num_users", "pct_active",
    )
