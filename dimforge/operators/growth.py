"""Growth accounting: the daily and weekly state of every user on every day.

For day ``D`` let ``g`` be the number of days since the user's last activity
strictly before ``D`` (null when there is none).

======== ======== ============ =============
active   g        daily        weekly
======== ======== ============ =============
yes      null     New          New
yes      1        Retained     Retained
yes      2..7     Resurrected  Retained
yes      >= 8     Resurrected  Resurrected
no       1        Churned      Retained
no       2..7     Stale        Retained
no       8        Stale        Churned
no       >= 9     Stale        Stale
======== ======== ============ =============
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACTIVE_STATES = ("New", "Retained", "Resurrected")


def daily_state(active: Column, gap: Column) -> Column:
    return (
        F.when(active & gap.isNull(), F.lit("New"))
        .when(active & (gap == 1), F.lit("Retained"))
        .when(active, F.lit("Resurrected"))
        .when(gap == 1, F.lit("Churned"))
        .otherwise(F.lit("Stale"))
    )


def weekly_state(active: Column, gap: Column) -> Column:
    return (
        F.when(active & gap.isNull(), F.lit("New"))
        .when(active & (gap >= 8), F.lit("Resurrected"))
        .when(active, F.lit("Retained"))
        .when(gap <= 7, F.lit("Retained"))
        .when(gap == 8, F.lit("Churned"))
        .otherwise(F.lit("Stale"))
    )


def growth_timeline(activity: DataFrame, user: str, date_col: str, end: dt.date) -> DataFrame:
    """Every user's state for every day from their first activity to ``end``, in one pass.

    ``activity`` holds (user, active date) rows, duplicates allowed.  After
    reducing to distinct user-days (at most one row per user and day, whatever
    the traffic), a window per user gives the previous and next active day;
    each active day then expands to itself and the idle days up to the next
    active day.  No join and one shuffle on the user key.
    """
    days = activity.select(F.col(user).alias("user_id"), F.col(date_col).alias("d")).where(
        F.col("d") <= F.lit(end)
    ).distinct()
    w = Window.partitionBy("user_id").orderBy("d")
    wall = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wrun = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = days.select(
        "user_id",
        "d",
        F.lag("d").over(w).alias("prev_d"),
        F.lead("d").over(w).alias("next_d"),
        F.min("d").over(wall).alias("first_active_date"),
        F.collect_list("d").over(wrun).alias("dates_active"),
    )
    until = F.coalesce(F.date_sub("next_d", 1), F.lit(end))
    expanded = marked.select(
        "user_id", "first_active_date", "prev_d", "dates_active",
        F.col("d").alias("last_active_date"),
        F.explode(F.sequence(F.col("d"), until)).alias("date"),
    )
    active = F.col("date") == F.col("last_active_date")
    gap = F.when(active, F.datediff("date", "prev_d")).otherwise(F.datediff("date", "last_active_date"))
    return expanded.select(
        "user_id",
        "first_active_date",
        "last_active_date",
        daily_state(active, gap).alias("daily_active_state"),
        weekly_state(active, gap).alias("weekly_active_state"),
        F.array_sort("dates_active").alias("dates_active"),
        "date",
    )


def growth_step(prev: DataFrame, active: DataFrame, user: str, day: dt.date) -> DataFrame:
    """Advance the growth table from yesterday's rows by the users active on ``day``."""
    today = active.select(F.col(user).alias("user_id")).distinct().withColumn("_active", F.lit(True))
    p = prev.select(
        "user_id",
        F.col("first_active_date").alias("_first"),
        F.col("last_active_date").alias("_last"),
        F.col("dates_active").alias("_dates"),
    )
    m = p.join(today, "user_id", "full")
    is_active = F.coalesce(F.col("_active"), F.lit(False))
    gap = F.datediff(F.lit(day), F.col("_last"))
    dates = F.coalesce(F.col("_dates"), F.array().cast("array<date>"))
    return m.select(
        "user_id",
        F.coalesce(F.col("_first"), F.lit(day)).alias("first_active_date"),
        F.when(is_active, F.lit(day)).otherwise(F.col("_last")).alias("last_active_date"),
        daily_state(is_active, gap).alias("daily_active_state"),
        weekly_state(is_active, gap).alias("weekly_active_state"),
        F.when(is_active & ~F.array_contains(dates, F.lit(day)), F.concat(dates, F.array(F.lit(day))))
        .otherwise(dates)
        .alias("dates_active"),
        F.lit(day).alias("date"),
    )


def _is_active_state() -> Column:
    return F.col("daily_active_state").isin(*ACTIVE_STATES)


def cohort_size(growth: DataFrame, cohort: dt.date) -> DataFrame:
    """Users of one first-activity cohort per date (constant by construction)."""
    return (
        growth.where(F.col("first_active_date") == F.lit(cohort))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("cohort_users"))
    )


def cohort_retention(growth: DataFrame, cohort: dt.date) -> DataFrame:
    """Active users, cohort size and active share per date for one cohort."""
    return (
        growth.where(F.col("first_active_date") == F.lit(cohort))
        .groupBy("date")
        .agg(F.count_if(_is_active_state()).alias("number_active"), F.count(F.lit(1)).alias("cohort_users"))
        .withColumn("pct_active", F.col("number_active") / F.col("cohort_users"))
    )


def retention_by_age(growth: DataFrame, by: list[Column] | None = None) -> DataFrame:
    """Active share by days since first activity, optionally split further."""
    age = F.datediff("date", "first_active_date").alias("days_since_first_active")
    keys = [*(by or []), age]
    return (
        growth.groupBy(*keys)
        .agg(F.count_if(_is_active_state()).alias("number_active"), F.count(F.lit(1)).alias("num_users"))
        .withColumn("pct_active", F.col("number_active") / F.col("num_users"))
    )


def weekday_sunday_zero(d: Column | str) -> Column:
    """Weekday with Sunday = 0 through Saturday = 6."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.dayofweek(c) - 1).cast("int")
