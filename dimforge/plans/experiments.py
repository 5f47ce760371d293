"""Experiment assignment and analysis over ``experiment_events`` and ``experiment_groups``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.functions.timeparse import month_bounds
from dimforge.operators import experiments as ex
from dimforge.operators.relational import distinct_by_key, drop_exact_repeats
from dimforge.plans.webdata import DEFAULT_MONTH
from dimforge.sources.tables import read_table

BUTTON_EXPERIMENT = "cta_button"
# Two-sided 95% normal quantile used for the intervals.
Z95 = 1.959964
GUARDRAILS = {"errors": ("error", "higher"), "purchases": ("purchase", "lower")}


def users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null user ids of the experiment log."""
    ev = read_table(spark, root, "experiment_events", ["user_id"])
    return ev.where(F.col("user_id").isNotNull()).distinct()


def groups(spark: SparkSession, root: str) -> DataFrame:
    cfg = read_table(spark, root, "experiment_groups")
    return distinct_by_key(cfg, ["experiment_name", "group_name"])


def events(spark: SparkSession, root: str) -> DataFrame:
    """The experiment log with exact repeats (client retries) removed."""
    return drop_exact_repeats(read_table(spark, root, "experiment_events"))


def experiment_assign(spark: SparkSession, root: str) -> DataFrame:
    """Each user's group in each configured experiment (null when not entered)."""
    return ex.assign(users(spark, root), groups(spark, root))


def experiment_params(spark: SparkSession, root: str) -> DataFrame:
    """Each user's parameter values, falling back to the control group's."""
    return ex.resolve_params(experiment_assign(spark, root), groups(spark, root), ["button_color", "paragraph_text"])


def feature_gate(spark: SparkSession, root: str) -> DataFrame:
    """The ``new_checkout`` gate: 10% held out, 30% of the rest pass."""
    return ex.feature_gate(users(spark, root), "new_checkout", pass_limit=3000, holdout_limit=1000)


def _entered(spark: SparkSession, root: str, experiment: str) -> DataFrame:
    a = experiment_assign(spark, root)
    return a.where((F.col("experiment_name") == experiment) & F.col("group_name").isNotNull())


def _user_metrics(spark: SparkSession, root: str, experiment: str, metrics: dict[str, str]) -> DataFrame:
    counts = ex.per_user_counts(events(spark, root), metrics)
    entered = _entered(spark, root, experiment)
    return ex.attach_metrics(entered, counts, list(metrics)).withColumn("experiment_name", F.lit(experiment))


def experiment_event_counts(spark: SparkSession, root: str, experiment: str = BUTTON_EXPERIMENT) -> DataFrame:
    """Per group: entered users, users with signup visits, visits and mean visits."""
    um = _user_metrics(spark, root, experiment, {"visits": "visited_signup"})
    return um.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("num_users"),
        F.count_if(F.col("visits") > 0).alias("users_with_visits"),
        F.sum("visits").cast("bigint").alias("total_visits"),
        (F.sum("visits") / F.count(F.lit(1))).alias("mean_visits"),
    )


def experiment_lift(spark: SparkSession, root: str, experiment: str = BUTTON_EXPERIMENT) -> DataFrame:
    """Each treatment group's mean signup visits against control, with a 95% interval."""
    um = _user_metrics(spark, root, experiment, {"visits": "visited_signup"})
    out = ex.lift(um, groups(spark, root), "visits", z=Z95)
    return out.select(
        "group_name", "n_users", F.col("mean_value").alias("mean_visits"),
        F.col("control_mean_value").alias("control_mean_visits"), "diff", "ci_low", "ci_high", "is_significant",
    )


def experiment_guardrails(spark: SparkSession, root: str, experiment: str = BUTTON_EXPERIMENT) -> DataFrame:
    """Block a treatment group when a guardrail metric is significantly worse than control."""
    metrics = {m: ev for m, (ev, _) in GUARDRAILS.items()}
    um = _user_metrics(spark, root, experiment, metrics)
    cfg = groups(spark, root)
    per_metric = None
    for m, (_, worse) in GUARDRAILS.items():
        lf = ex.lift(um, cfg, m, z=Z95)
        failed = (F.col("ci_low") > 0) if worse == "higher" else (F.col("ci_high") < 0)
        part = lf.select("group_name", F.when(failed, F.lit(m)).alias("failed_metric"))
        per_metric = part if per_metric is None else per_metric.unionByName(part)
    return per_metric.groupBy("group_name").agg(
        F.sort_array(F.collect_list("failed_metric")).alias("failing_metrics")
    ).withColumn("blocked", F.size("failing_metrics") > 0)


def experiment_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Observed share of entered users per group against the configured weight."""
    return ex.diagnostics(experiment_assign(spark, root), groups(spark, root))


def conversion_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily funnel: visitors, signup visits, signups, purchases and the two rates."""
    ev = events(spark, root)
    name = ex.normalized_event("event_name")
    daily = ev.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count_distinct("user_id").alias("visitors"),
        F.count_if(name == "visited_signup").alias("signup_visits"),
        F.count_if(name == "signed_up").alias("signups"),
        F.count_if(name == "purchase").alias("purchases"),
    )
    return daily.select(
        "*",
        F.when(F.col("signup_visits") > 0, F.col("signups") / F.col("signup_visits")).alias("signup_rate"),
        F.when(F.col("signups") > 0, F.col("purchases") / F.col("signups")).alias("purchases_per_signup"),
    )


def engagement_metrics(spark: SparkSession, root: str, month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """Daily, new, 7-day and 28-day active users, stickiness and mean active days of seven.

    Each distinct active user-day is expanded forward until the day before the
    user's next active day (at most 27 days), so every (user, date) appears at
    most once carrying the user's latest active day; window membership is then
    a plain comparison and every measure a plain count per date.  Distinct
    counts over sliding windows are never needed.
    """
    first, nxt = month_bounds(month)
    last = nxt - dt.timedelta(days=1)
    ev = read_table(spark, root, "experiment_events", ["user_id", "event_time"]).where(F.col("user_id").isNotNull())
    days = ev.select("user_id", F.to_date("event_time").alias("d")).where(F.col("d") <= F.lit(last)).distinct()
    w = Window.partitionBy("user_id").orderBy("d")
    marked = days.select(
        "user_id", "d", F.lead("d").over(w).alias("next_d"),
        F.min("d").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("first_d"),
    )
    until = F.least(F.date_add("d", 27), F.coalesce(F.date_sub("next_d", 1), F.lit(last)), F.lit(last))
    expanded = marked.select("user_id", "d", "first_d", F.explode(F.sequence(F.col("d"), until)).alias("date"))
    age = F.datediff("date", "d")
    week_before = first - dt.timedelta(days=6)  # the first days' seven-day windows reach into the month before
    per_date = expanded.where(F.col("date") >= F.lit(week_before)).groupBy("date").agg(
        F.count_if(age == 0).alias("dau"),
        F.count_if((age == 0) & (F.col("d") == F.col("first_d"))).alias("new_dau"),
        F.count_if(age <= 6).alias("wau"),
        F.count(F.lit(1)).alias("mau_28d"),
    )
    cal = spark.range(1).select(F.explode(F.sequence(F.lit(week_before), F.lit(last))).alias("date"))
    full = cal.join(per_date, "date", "left").na.fill(0, ["dau", "new_dau", "wau", "mau_28d"])
    w7 = Window.orderBy("date").rowsBetween(-6, 0)
    active_days_7 = F.sum("dau").over(w7)
    return full.select(
        "date",
        F.col("dau").cast("bigint").alias("dau"),
        F.col("new_dau").cast("bigint").alias("new_dau"),
        F.col("wau").cast("bigint").alias("wau"),
        F.col("mau_28d").cast("bigint").alias("mau_28d"),
        F.when(F.col("wau") > 0, F.col("dau") / F.col("wau")).alias("weekly_stickiness"),
        F.when(F.col("mau_28d") > 0, F.col("dau") / F.col("mau_28d")).alias("monthly_stickiness"),
        F.when(F.col("wau") > 0, active_days_7 / F.col("wau")).alias("avg_i7"),
    ).where(F.col("date") >= F.lit(first))
