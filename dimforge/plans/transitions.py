"""How fast users get from page to page on the site, from the hit log.

A transition leads from a hit to any later hit of the same user on the same UTC day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators import transitions
from dimforge.operators.ranges import broadcast_if_small
from dimforge.plans import experiments
from dimforge.plans.webdata import logged_in_month_hits
from dimforge.sources.storage import Workspace

FAMILY = "page_transitions"
MANY_USERS = 100
_SECOND = 1e6  # microseconds


def page_hits(spark: SparkSession, root: str) -> DataFrame:
    """``user_id``, ``url`` and ``event_ts`` of the month's logged-in hits, stored because transitions read them several times."""
    ws = Workspace.for_inputs(spark, FAMILY, root, ["web_events"])
    hits = logged_in_month_hits(spark, root, ["user_id", "url"]).select("user_id", "url", "event_ts")
    if not ws.completed("page_hits"):
        ws.overwrite(hits, "page_hits")
        ws.mark_done("page_hits", "all")
    return ws.read("page_hits", hits.schema)


def page_transition_fastest(spark: SparkSession, root: str) -> DataFrame:
    """Every user's fastest time for each page pair, rare pages and crawlers included."""
    fastest = transitions.fastest_transitions(page_hits(spark, root), "user_id", "url", "event_ts")
    return fastest.select(F.col("from_page").alias("from_url"), F.col("to_page").alias("to_url"), F.col("user").alias("user_id"), "fastest_us")


def common_fastest(spark: SparkSession, root: str, more_than: int = MANY_USERS) -> DataFrame:
    """Fastest times between pages that more than ``more_than`` users have seen; other pages go before any comparison."""
    hits = page_hits(spark, root)
    return transitions.fastest_transitions(transitions.pages_of_many(hits, "user_id", "url", more_than), "user_id", "url", "event_ts")


def page_transition_stats(spark: SparkSession, root: str, more_than: int = MANY_USERS) -> DataFrame:
    """Users and the minimum, maximum and mean of their fastest times, for page pairs of over ``more_than`` users."""
    us = F.col("fastest_us")
    stats = transitions.shared_transitions(
        common_fastest(spark, root, more_than), more_than,
        (F.min(us) / _SECOND).alias("min_seconds"), (F.max(us) / _SECOND).alias("max_seconds"), (F.avg(us) / _SECOND).alias("avg_seconds"),
    )
    return stats.withColumnsRenamed({"from_page": "from_url", "to_page": "to_url"})


def transition_time_percentiles(spark: SparkSession, root: str, more_than: int = MANY_USERS, sketch_size: int = 2000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of users' fastest times, for page pairs of over ``more_than`` users.

    Times are kept in KLL sketches, which tasks fill on their own and merge.  With a size of 2000, ranks are
    off by about 0.2 percent at most in 99 of 100 cases, far inside one percent.
    """
    sketched = transitions.shared_transitions(common_fastest(spark, root, more_than), more_than, F.kll_sketch_agg_bigint("fastest_us", F.lit(sketch_size)).alias("times"))
    at = lambda q: F.kll_sketch_get_quantile_bigint("times", F.lit(q)) / _SECOND
    return sketched.select(F.col("from_page").alias("from_url"), F.col("to_page").alias("to_url"), "num_users", at(0.1).alias("p10"), at(0.5).alias("p50"), at(0.9).alias("p90"))


def lift_by_pair(values: DataFrame, keys: list[str], value: str, z: float = experiments.Z95) -> DataFrame:
    """Difference in mean ``value`` of each treatment group from control, for every combination of ``keys`` at once.

    ``values`` has ``group_name`` and ``is_control``.  Groups and keys with fewer than two values on either side are left out.
    """
    return _lift(_group_stats(values, keys, value), keys, z)


def _group_stats(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    return values.groupBy(*keys, "group_name", "is_control").agg(F.count(value).alias("n"), F.avg(value).alias("mean"), F.var_samp(value).alias("var"))


def _lift(stats: DataFrame, keys: list[str], z: float = experiments.Z95) -> DataFrame:
    control = F.struct(F.col("n").alias("control_n_users"), F.col("mean").alias("control_mean_seconds"), F.col("var").alias("control_var"))
    # Gathered in the same pass, as a join would find all transitions again.
    controls = F.collect_list(F.when(F.col("is_control"), control)).over(Window.partitionBy(*keys))
    both = stats.where("n > 1").withColumn("controls", controls).where("NOT is_control").select("*", F.inline("controls"))
    diff = F.col("mean") - F.col("control_mean_seconds")
    margin = z * F.sqrt(F.col("var") / F.col("n") + F.col("control_var") / F.col("control_n_users"))
    return both.select(
        *keys, "group_name", F.col("n").alias("n_users"), F.col("mean").alias("mean_seconds"), "control_n_users", "control_mean_seconds",
        diff.alias("diff_seconds"), (diff - margin).alias("ci_low"), (diff + margin).alias("ci_high"), (F.abs(diff) > margin).alias("is_significant"),
    )


def experiment_transition_lift(spark: SparkSession, root: str, experiment: str = "cta_button", more_than: int = MANY_USERS) -> DataFrame:
    """Whether a design under test changes how fast users get from page to page, against the control group."""
    entered = experiments.experiment_assign(spark, root).where((F.col("experiment_name") == experiment) & F.col("group_name").isNotNull()).select("user_id", "group_name")
    roles = experiments.groups(spark, root).where(F.col("experiment_name") == experiment).select("group_name", "is_control")
    members = broadcast_if_small(entered.join(roles, "group_name"))
    fastest = common_fastest(spark, root, more_than).withColumnsRenamed({"from_page": "from_url", "to_page": "to_url", "user": "user_id"})
    values = fastest.join(members, "user_id", "left").withColumn("seconds", F.col("fastest_us") / _SECOND)
    pair = ["from_url", "to_url"]
    stats = _group_stats(values, pair, "seconds")
    common = stats.withColumn("users", F.sum("n").over(Window.partitionBy(*pair))).where((F.col("users") > more_than) & F.col("is_control").isNotNull())
    return _lift(common, pair)
