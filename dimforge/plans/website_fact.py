"""The website events fact, its daily mart and the checks guarding both.

The fact resolves each hit to a stable logged-out visitor id (hash of address
and device), a country (binned range lookup of the IPv4 address), the device
type, an action, the UTC time and a property map, partitioned by day.  Rows
with a null host or an unreadable time are quarantined.  The fact is staged,
checked, and only partitions passing the checks are published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.hashing import stable_id64
from dimforge.functions.timeparse import month_bounds, parse_event_time
from dimforge.operators import quality, web
from dimforge.operators.ranges import broadcast_if_small, ipv4_number, range_lookup
from dimforge.operators.relational import repeats_dropped_in_order
from dimforge.plans.webdata import DEFAULT_MONTH, calendar, month_hits
from dimforge.sources.layout import clustered
from dimforge.sources.storage import Workspace, open_writers
from dimforge.sources.tables import read_table

FAMILY = "website_fact"
ACTIONS = ["sign_up", "landing_page", "watch_video", "other"]
EXPERIMENT_EVENTS = ["page_view", "visited_signup", "signed_up", "add_to_cart", "purchase", "error", "login"]
ROWS_PER_TASK = 500_000  # about 200 MB of memory while repeats are removed
VISITORS_PER_TASK = 200_000  # rows of ``daily_visitors``: about 200 MB of memory while they are counted at all levels
REQUIRED = ["logged_out_user_id", "dim_hostname", "dim_action_type", "event_timestamp", "ds"]


def workspace(spark: SparkSession, root: str) -> Workspace:
    return Workspace.for_inputs(spark, FAMILY, root, ["web_events", "devices", "ip_ranges"])


def action_type(url: Column) -> Column:
    """Action from the path: lower-cased, trailing slashes removed."""
    path = F.regexp_replace(F.lower(url), "/+$", "")
    return (
        F.when(path == "/signup", F.lit("sign_up"))
        .when((path == "") & url.startswith("/"), F.lit("landing_page"))
        .when(path.startswith("/courses/"), F.lit("watch_video"))
        .otherwise(F.lit("other"))
    )


def fact_frame(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(fact rows in ranges of day and host, quarantined raw rows)."""
    raw = read_table(spark, root, "web_events")
    ts = parse_event_time("event_time")
    flagged = raw.withColumn("_ts", ts)
    bad = F.col("host").isNull() | F.col("_ts").isNull()
    quarantine = flagged.where(bad).drop("_ts")
    dated = flagged.where(~bad).select(*raw.columns, F.date_format("_ts", "yyyy-MM-dd").alias("ds"), F.lower("host").alias("dim_hostname"))
    good = repeats_dropped_in_order(dated, ["ds", "dim_hostname"], -(-raw.count() // ROWS_PER_TASK)).withColumn("event_timestamp", ts)
    ranges = read_table(spark, root, "ip_ranges")
    located = range_lookup(good, ipv4_number(F.col("ip_address")), ranges, "range_start", "range_end", ["country_code"])
    devices = read_table(spark, root, "devices", ["device_id", "device_type"])
    j = located.join(broadcast_if_small(devices), "device_id", "left")
    props = F.map_filter(
        F.create_map(F.lit("url"), F.col("url"), F.lit("referrer"), F.col("referrer")), lambda k, v: v.isNotNull()
    )
    fact = j.select(
        "user_id",
        stable_id64("ip_address", "device_id").alias("logged_out_user_id"),
        "dim_hostname",
        F.col("country_code").alias("dim_country"),
        F.col("device_type").alias("dim_device"),
        action_type(F.col("url")).alias("dim_action_type"),
        "event_timestamp",
        props.alias("other_properties"),
        "ds",
    )
    return fact, quarantine


def partition_checks(fact: DataFrame) -> DataFrame:
    """Per ``ds``: whether required columns are filled and the action is allowed."""
    ok = F.lit(True)
    for c in REQUIRED:
        ok = ok & F.col(c).isNotNull()
    ok = ok & F.col("dim_action_type").isin(*ACTIONS)
    return fact.groupBy("ds").agg(F.bool_and(ok).alias("passed"))


def website_events_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """Stage the fact by day, check each day, publish the passing days; return the staged fact."""
    ws = workspace(spark, root)
    fact, quarantine = fact_frame(spark, root)
    ws.overwrite(quarantine, "web_events_quarantine")
    with open_writers(spark):
        ws.overwrite(fact.sortWithinPartitions("ds", "dim_hostname"), "fct_website_events_staging", ["ds"])
    staged = ws.read("fct_website_events_staging", fact.schema)
    passing = partition_checks(staged).where("passed").select("ds")
    with open_writers(spark):
        ws.replace_partitions(staged.join(F.broadcast(passing), "ds", "left_semi"), "fct_website_events", ["ds"])
    ws.mark_done("fct_website_events_staging", "all")
    return staged


def stored_fact(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    if not ws.completed("fct_website_events_staging"):
        return website_events_fact_load(spark, root)
    return ws.read("fct_website_events_staging", fact_frame(spark, root)[0].schema)


def mart_frame(counted: DataFrame, keys: list[str], rows: int = 0) -> DataFrame:
    """Aggregates at (country, device, action), country, action and total per ``keys``.

    ``counted`` holds a row per combination of dimensions, visitor and user with its ``num_events``.  Events,
    visitors and users are counted each on their own, and the three counts of a group then meet in one row.
    ``rows`` is the number of rows in ``counted``, which decides how many tasks count visitors and users.
    """
    dims = ["dim_country", "dim_device", "dim_action_type"]
    levels = [
        ("country_device_action", dims), ("country", ["dim_country"]),
        ("action", ["dim_action_type"]), ("overall", []),
    ]
    tasks = -(-rows // VISITORS_PER_TASK)
    events = web.grouping_levels(counted, dims, levels, [F.sum("num_events").alias("num_events")], keys=keys)
    visitors = web.distinct_at_levels(counted, dims, levels, "logged_out_user_id", "num_visitors", keys=keys, tasks=tasks)
    users = web.distinct_at_levels(counted, dims, levels, "user_id", "num_users", keys=keys, tasks=tasks)
    counts = events.unionByName(visitors, allowMissingColumns=True).unionByName(users, allowMissingColumns=True)
    measures = ["num_events", "num_visitors", "num_users"]
    return counts.groupBy(*keys, "aggregation_level", *dims).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])


def daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Events per day, dimensions, visitor and user, stored by day.

    Distinct counts of a longer period can't be added up from its days, but follow exactly from these rows.
    """
    ws, name = workspace(spark, root), "website_daily_visitors"
    counted = stored_fact(spark, root).groupBy(
        "ds", F.coalesce("dim_country", F.lit("unknown")).alias("dim_country"), F.coalesce("dim_device", F.lit("unknown")).alias("dim_device"),
        "dim_action_type", "logged_out_user_id", "user_id",
    ).agg(F.count(F.lit(1)).alias("num_events"))
    if not ws.completed(name):
        ws.overwrite(clustered(counted, ["ds"], ["ds"]), name, ["ds"])
        ws.mark_done(name, "all")
    return ws.read(name, counted.schema)


def website_events_mart(spark: SparkSession, root: str) -> DataFrame:
    """Daily mart of the fact, written partitioned by day."""
    daily = daily_visitors(spark, root)
    mart = mart_frame(daily, ["ds"], daily.count())
    ws = workspace(spark, root)
    ws.replace_partitions(mart, "website_events_mart", ["ds"])
    ws.mark_done("website_events_mart", "all")
    return ws.read("website_events_mart", mart.schema)


def stored_mart(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    if not ws.completed("website_events_mart"):
        return website_events_mart(spark, root)
    return ws.read("website_events_mart", mart_frame(daily_visitors(spark, root), ["ds"]).schema)


def by_period(daily: DataFrame) -> DataFrame:
    """The rows of ``daily_visitors`` added up by week (from Monday) and by month.

    They are dealt by visitor first, so that no task gathers the periods of a whole input split.
    """
    start = lambda grain: F.struct(F.lit(grain).alias("time_grain"), F.date_format(F.date_trunc(grain, F.to_date("ds")), "yyyy-MM-dd").alias("start"))
    both = daily.repartition("logged_out_user_id").withColumn("period", F.explode(F.array(start("week"), start("month"))))
    measures = ["dim_country", "dim_device", "dim_action_type", "logged_out_user_id", "user_id"]
    return both.groupBy("period.time_grain", F.col("period.start").alias("ds"), *measures).agg(F.sum("num_events").alias("num_events"))


def website_events_mart_weekly(spark: SparkSession, root: str) -> DataFrame:
    """The mart by week (from Monday) and by month; visitors and users count once in each period."""
    daily = daily_visitors(spark, root)
    mart = mart_frame(by_period(daily), ["time_grain", "ds"], 2 * daily.count())  # a day counts for its week and its month
    ws = workspace(spark, root)
    ws.replace_partitions(mart, "website_events_mart_weekly", ["time_grain", "ds"])
    return ws.read("website_events_mart_weekly", mart.schema)


# -- checks ------------------------------------------------------------------------------


def fact_null_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.not_null(stored_fact(spark, root), REQUIRED)


def fact_key_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.unique_key(stored_fact(spark, root), ["logged_out_user_id", "event_timestamp"])


def fact_format_checks(spark: SparkSession, root: str) -> DataFrame:
    """Address and time texts of the raw hits follow their formats."""
    raw = read_table(spark, root, "web_events", ["ip_address", "event_time"])
    ip = F.col("ip_address")
    return quality.row_checks(
        raw, "format",
        {
            "ip_address": ip.isNotNull() & ~(quality.is_ipv4(ip) | quality.is_ipv6(ip)),
            "event_time": parse_event_time("event_time").isNull(),
        },
    )


def fact_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Enumerated columns hold only their allowed values."""
    fact = stored_fact(spark, root)
    ev = read_table(spark, root, "experiment_events", ["event_name"])
    return quality.accepted_values(fact, "dim_action_type", ACTIONS).unionByName(
        quality.accepted_values(ev, "event_name", EXPERIMENT_EVENTS)
    )


def mart_rollup_dominance(spark: SparkSession, root: str) -> DataFrame:
    mart = stored_mart(spark, root)
    return quality.rollup_dominance(mart, "ds", "aggregation_level", "overall", "num_events")


def daily_hits(spark: SparkSession, root: str, month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """Readable hits per calendar day of ``month``, 0 for days without rows."""
    first, nxt = month_bounds(month)
    per_day = month_hits(spark, root, [], month).groupBy(F.col("event_date").alias("date")).agg(F.count(F.lit(1)).alias("hits"))
    cal = calendar(spark, first, nxt - dt.timedelta(days=1))
    return cal.join(per_day, "date", "left").select("date", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"))


def daily_seasonality_check(spark: SparkSession, root: str, lag_days: int = 7, low: float = 0.5, high: float = 1.5) -> DataFrame:
    """Each day's hits against the same weekday a week earlier."""
    d = daily_hits(spark, root)
    before = d.select(F.date_add("date", lag_days).alias("date"), F.col("hits").alias("hits_week_before"))
    j = d.join(before, "date")
    ratio = F.when(F.col("hits_week_before") != 0, F.col("hits") / F.col("hits_week_before"))
    return j.select(
        "date", "hits", "hits_week_before", ratio.alias("ratio"),
        F.coalesce((ratio >= low) & (ratio <= high), F.lit(False)).alias("passed"),
    )


def daily_min_volume_check(spark: SparkSession, root: str, minimum: int = 10) -> DataFrame:
    """Every calendar day has at least ``minimum`` hits."""
    return daily_hits(spark, root).select("date", "hits", (F.col("hits") >= minimum).alias("passed"))


MAIN_HOSTS = ["www.quillhaven.io", "learn.quillhaven.io"]


def expected_share_check(spark: SparkSession, root: str, hosts: list[str] = MAIN_HOSTS, min_share: float = 0.8) -> DataFrame:
    """The main hosts keep at least ``min_share`` of each day's hits."""
    ev = month_hits(spark, root, ["host"])
    per_day = ev.groupBy(F.col("event_date").alias("date")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.lower("host").isin(*hosts)).alias("expected_hits"),
    )
    share = F.col("expected_hits") / F.col("hits")
    return per_day.select("date", "hits", "expected_hits", share.alias("share"), (share >= min_share).alias("passed"))
