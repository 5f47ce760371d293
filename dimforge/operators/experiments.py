"""Experiment analysis as Spark jobs over user and event tables.

Assignment is a pure function of the user id and the experiment
configuration (salted MD5 buckets), so it needs no assignment log and gives
the same answer on every engine.  Metrics are per-user aggregates joined to
the assignment; lifts use the normal approximation with unpooled variances.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.hashing import hash_bucket

BUCKETS = 10000


def group_thresholds(groups: DataFrame) -> DataFrame:
    """Per experiment: entry threshold and the ordered cumulative group thresholds.

    ``groups`` has experiment_name, group_name, group_order, group_weight and
    allocation_pct.  The result is one small row per experiment.
    """
    w = Window.partitionBy("experiment_name").orderBy("group_order").rowsBetween(Window.unboundedPreceding, 0)
    cum = groups.withColumn("_cum", F.sum("group_weight").over(w))
    entry = F.struct(
        F.col("group_order"),
        F.round(F.col("_cum") * BUCKETS).cast("bigint").alias("upper"),
        F.col("group_name"),
    )
    return cum.groupBy("experiment_name").agg(
        (F.max("allocation_pct") * (BUCKETS // 100)).cast("bigint").alias("entry_limit"),
        F.sort_array(F.collect_list(entry)).alias("ladder"),
    )


def assign(users: DataFrame, groups: DataFrame, user: str = "user_id") -> DataFrame:
    """One row per (user, experiment) with the user's group, null when not entered.

    The experiment list reaches every user row through an uncorrelated scalar
    subquery (its size is that of the configuration, not of the data), so the
    plan is an explode plus a broadcast equi-join on the experiment name.
    """
    ladders = group_thresholds(groups)
    names = ladders.agg(F.sort_array(F.collect_list("experiment_name"))).scalar()
    per_exp = users.select(F.col(user).alias("user_id"), F.explode(names).alias("experiment_name"))
    joined = per_exp.join(F.broadcast(ladders), "experiment_name")
    entry_b = hash_bucket(F.concat(F.col("experiment_name"), F.lit(".entry")), F.col("user_id"), BUCKETS)
    group_b = hash_bucket(F.concat(F.col("experiment_name"), F.lit(".group")), F.col("user_id"), BUCKETS)
    chosen = F.try_element_at(F.filter("ladder", lambda g: group_b < g["upper"]), F.lit(1))["group_name"]
    return joined.select(
        "user_id",
        "experiment_name",
        F.when(entry_b < F.col("entry_limit"), chosen).alias("group_name"),
    )


def resolve_params(assignments: DataFrame, groups: DataFrame, params: list[str]) -> DataFrame:
    """Each user's parameter values: the group's value, else the control group's."""
    control = groups.where(F.col("is_control")).select(
        "experiment_name", *[F.col(p).alias(f"_ctl_{p}") for p in params]
    )
    own = groups.select("experiment_name", "group_name", *[F.col(p).alias(f"_own_{p}") for p in params])
    j = assignments.join(F.broadcast(own), ["experiment_name", "group_name"], "left").join(
        F.broadcast(control), "experiment_name", "left"
    )
    return j.select(
        "user_id",
        "experiment_name",
        "group_name",
        *[F.coalesce(F.col(f"_own_{p}"), F.col(f"_ctl_{p}")).alias(p) for p in params],
    )


def feature_gate(users: DataFrame, gate: str, pass_limit: int, holdout_limit: int, user: str = "user_id") -> DataFrame:
    """Stable yes/no per user: held-out users never pass; others pass below ``pass_limit``."""
    hold = hash_bucket(f"{gate}.holdout", F.col(user), BUCKETS) < holdout_limit
    passes = hash_bucket(f"{gate}.pass", F.col(user), BUCKETS) < pass_limit
    return users.select(F.col(user).alias("user_id"), hold.alias("in_holdout"), (~hold & passes).alias("passes"))


def normalized_event(name: Column | str) -> Column:
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.trim(c))


def per_user_counts(events: DataFrame, metrics: dict[str, str], user: str = "user_id") -> DataFrame:
    """Per user, the number of events of each named kind (``metric -> event name``)."""
    ev = normalized_event("event_name")
    return events.where(F.col(user).isNotNull()).groupBy(F.col(user).alias("user_id")).agg(
        *[F.count_if(ev == F.lit(name)).alias(metric) for metric, name in metrics.items()]
    )


def attach_metrics(entered: DataFrame, counts: DataFrame, metrics: list[str]) -> DataFrame:
    """Entered users with their metric values; users without events get 0."""
    j = entered.join(counts, "user_id", "left")
    return j.select(
        "user_id", "group_name", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics]
    )


def lift(
    user_metrics: DataFrame,
    groups: DataFrame,
    metric: str,
    confidence: float = 0.95,
    z: float | None = None,
) -> DataFrame:
    """Difference in mean ``metric`` of each treatment group from control, with a normal interval.

    ``user_metrics`` has experiment_name, group_name and the metric per user.
    ``se = sqrt(var_t / n_t + var_c / n_c)`` with sample variances; the interval
    is ``diff +/- z * se`` with ``z`` the two-sided normal quantile.  Control
    statistics join the treatment rows on the experiment name.
    """
    if z is None:
        z = NormalDist().inv_cdf(0.5 + confidence / 2)
    stats = user_metrics.groupBy("experiment_name", "group_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg(metric).alias("mean"), F.var_samp(metric).alias("var")
    )
    roles = groups.select("experiment_name", "group_name", "is_control")
    s = stats.join(F.broadcast(roles), ["experiment_name", "group_name"])
    ctl = s.where(F.col("is_control")).select(
        "experiment_name", F.col("n").alias("_cn"), F.col("mean").alias("_cm"), F.col("var").alias("_cv")
    )
    t = s.where(~F.col("is_control")).join(ctl, "experiment_name")
    diff = F.col("mean") - F.col("_cm")
    se = F.sqrt(F.col("var") / F.col("n") + F.col("_cv") / F.col("_cn"))
    lo = diff - F.lit(z) * se
    hi = diff + F.lit(z) * se
    return t.select(
        "experiment_name",
        "group_name",
        F.col("n").cast("bigint").alias("n_users"),
        F.col("mean").alias("mean_value"),
        F.col("_cm").alias("control_mean_value"),
        diff.alias("diff"),
        lo.alias("ci_low"),
        hi.alias("ci_high"),
        ((lo > 0) | (hi < 0)).alias("is_significant"),
    )


def diagnostics(assignments: DataFrame, groups: DataFrame) -> DataFrame:
    """Observed users and share per configured group against the configured weight."""
    entered = assignments.where(F.col("group_name").isNotNull())
    per_group = entered.groupBy("experiment_name", "group_name").agg(F.count(F.lit(1)).alias("_users"))
    cfg = groups.select("experiment_name", "group_name", "group_weight")
    j = F.broadcast(cfg).join(per_group, ["experiment_name", "group_name"], "left")
    users = F.coalesce(F.col("_users"), F.lit(0)).cast("bigint")
    total = F.sum(users).over(Window.partitionBy("experiment_name"))
    return j.select(
        "experiment_name",
        "group_name",
        users.alias("users"),
        F.when(total > 0, users / total).alias("observed_share"),
        F.col("group_weight").alias("expected_share"),
    )
