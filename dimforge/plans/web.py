"""Web traffic jobs over the hit log and the device table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dimforge.functions.channels import referrer_channel

from dimforge.operators import web
from dimforge.plans.webdata import DEFAULT_MONTH, hits, logged_in_month_hits
from dimforge.sources import layout, typed
from dimforge.sources.storage import Workspace
from dimforge.sources.tables import read_table, table_path

FAMILY = "web"


def workspace(spark: SparkSession, root: str) -> Workspace:
    return Workspace.for_inputs(spark, FAMILY, root, ["web_events", "devices"])


def referrer_channels(spark: SparkSession, root: str) -> DataFrame:
    """Hits per distinct referrer (null included) with its marketing channel."""
    ev = read_table(spark, root, "web_events", ["referrer"])
    per_ref = ev.groupBy("referrer").agg(F.count(F.lit(1)).alias("hits"))
    return per_ref.select("referrer", referrer_channel("referrer").alias("channel"), "hits")


def traffic_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Hits and share of all hits per referrer channel.

    Each task sends one row per channel, whatever the number of referrers; the
    total is a window over the handful of channel rows.
    """
    channels = read_table(spark, root, "web_events", ["referrer"]).select(referrer_channel("referrer").alias("channel"))
    per_channel = channels.groupBy("channel").agg(F.count(F.lit(1)).alias("hits"))
    total = F.sum("hits").over(Window.partitionBy(F.lit(1)))
    return per_channel.select("channel", "hits", (F.col("hits") / total).alias("share"))


def _dashboard_rows(spark: SparkSession, root: str) -> DataFrame:
    ev = read_table(spark, root, "web_events", ["device_id", "referrer", "url"])
    devices = read_table(spark, root, "devices", ["device_id", "browser_type", "os_type"])
    j = ev.join(devices, "device_id")
    return j.select(
        referrer_channel("referrer").alias("referrer_channel"),
        F.coalesce("browser_type", F.lit("N/A")).alias("browser_type"),
        F.coalesce("os_type", F.lit("N/A")).alias("os_type"),
        "url",
    )


DIMS = ["referrer_channel", "browser_type", "os_type"]


def _url_count(path: str):
    return F.count_if(F.col("url") == F.lit(path))


def web_events_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Hits, signup/contact/login visits and signup rate at four grouping levels; replaces the table."""
    rows = _dashboard_rows(spark, root)
    levels = [("all", DIMS), ("os", ["os_type"]), ("browser", ["browser_type"]), ("overall", [])]
    agg = web.grouping_levels(
        rows, DIMS, levels,
        [
            F.count(F.lit(1)).alias("number_of_site_hits"),
            _url_count("/signup").alias("number_of_signup_visits"),
            _url_count("/contact").alias("number_of_contact_visits"),
            _url_count("/login").alias("number_of_login_visits"),
        ],
    )
    out = agg.select(
        *DIMS, "number_of_site_hits", "number_of_signup_visits", "number_of_contact_visits", "number_of_login_visits",
        (F.col("number_of_signup_visits") / F.col("number_of_site_hits")).alias("conversion_rate"),
    )
    ws = workspace(spark, root)
    ws.overwrite(out, "web_events_dashboard")
    return ws.read("web_events_dashboard", out.schema)


def _traffic_levels(spark: SparkSession, root: str, levels) -> DataFrame:
    rows = _dashboard_rows(spark, root)
    agg = web.grouping_levels(
        rows, DIMS, levels,
        [F.count(F.lit(1)).alias("number_of_site_hits"), _url_count("/signup").alias("number_of_signup_visits")],
    )
    return agg.select("aggregation_level", *DIMS, "number_of_site_hits", "number_of_signup_visits")


def web_traffic_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hits and signup visits at every prefix of channel > browser > OS, total included."""
    levels = web.rollup_levels(DIMS, ["channel", "channel_browser", "channel_browser_os"])
    return _traffic_levels(spark, root, levels)


def web_traffic_cube(spark: SparkSession, root: str) -> DataFrame:
    """Hits and signup visits for every subset of channel, browser and OS."""
    return _traffic_levels(spark, root, web.cube_levels(DIMS, ["channel", "browser", "os"]))


def bot_gap_flags(spark: SparkSession, root: str, month: dt.date = DEFAULT_MONTH, max_gap_ms: int = 500, day: dt.date | None = None) -> DataFrame:
    """User-days of ``month``, or of one ``day``, whose consecutive distinct hit times come less than ``max_gap_ms`` apart."""
    ev = logged_in_month_hits(spark, root, ["user_id"], month)
    if day is not None:
        ev = ev.where(F.col("event_date") == F.lit(day))
    gaps = web.min_consecutive_gap(ev, ["user_id", "event_date"], "event_ts")
    min_ms = F.floor(F.col("min_gap_us") / 1000).cast("bigint")
    return gaps.select("user_id", "event_date", "event_count", min_ms.alias("min_gap_ms"), (min_ms < max_gap_ms).alias("is_bot"))


def host_daily_visitors_approx(spark: SparkSession, root: str, month: dt.date = DEFAULT_MONTH, lg_k: int = 14) -> DataFrame:
    """Exact hits and approximate distinct logged-in visitors per host and day.

    The visitor count is a mergeable HLL sketch of ``2^lg_k`` slots per group:
    its size is fixed however hot the host-day is, it is combined on the map
    side, and at ``lg_k = 14`` the relative standard error is below 1%.
    """
    ev = logged_in_month_hits(spark, root, ["host", "user_id"], month).where(F.col("host").isNotNull())
    return ev.groupBy("host", "event_date").agg(
        F.count(F.lit(1)).alias("hits"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("approx_visitors"),
    )


# -- devices ---------------------------------------------------------------------------


def events_enrich_device(spark: SparkSession, root: str) -> DataFrame:
    """Logged-in hits on known devices with browser (upper case), OS and device type."""
    ev = read_table(spark, root, "web_events", ["user_id", "device_id", "referrer", "host", "url", "event_time"]).where(
        F.col("user_id").isNotNull() & F.col("device_id").isNotNull()
    )
    devices = read_table(spark, root, "devices", ["device_id", "browser_type", "os_type", "device_type"])
    j = ev.join(devices, "device_id")
    return j.select(
        "user_id", "device_id", F.upper("browser_type").alias("browser_type"), "os_type", "device_type",
        F.coalesce("referrer", F.lit("unknown")).alias("referrer"), "host", "url", "event_time",
    )


ENRICH_SQL = """
SELECT e.user_id, e.device_id, upper(d.browser_type) AS browser_type, d.os_type, d.device_type,
       coalesce(e.referrer, 'unknown') AS referrer, e.host, e.url, e.event_time
FROM web_events e
JOIN devices d ON e.device_id = d.device_id
WHERE e.user_id IS NOT NULL AND e.device_id IS NOT NULL
"""


def events_enrich_device_sql(spark: SparkSession, root: str) -> DataFrame:
    """The same enrichment written in SQL over temporary views."""
    read_table(spark, root, "web_events").createOrReplaceTempView("web_events")
    read_table(spark, root, "devices").createOrReplaceTempView("devices")
    return spark.sql(ENRICH_SQL)


def user_device_activity_frame(spark: SparkSession, root: str) -> DataFrame:
    ev = hits(spark, root, ["user_id", "device_id", "host"]).where(
        F.col("user_id").isNotNull() & F.col("device_id").isNotNull()
    )
    return ev.groupBy("user_id", "device_id", F.col("event_date").alias("ds")).agg(
        F.count(F.lit(1)).alias("event_counts"),
        F.sort_array(F.collect_set("host")).alias("host_array"),
    )


def user_device_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per (user, device, day): hits and hosts, staged once as a table for the device lists."""
    ws = workspace(spark, root)
    frame = user_device_activity_frame(spark, root)
    if not ws.completed("user_device_activity"):
        ws.overwrite(frame, "user_device_activity")
        ws.mark_done("user_device_activity", "all")
    return ws.read("user_device_activity", frame.schema)


def user_device_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per user: devices used and the largest event count on one device."""
    act = user_device_activity(spark, root)
    per_device = act.groupBy("user_id", "device_id").agg(F.sum("event_counts").alias("_n"))
    return per_device.groupBy("user_id").agg(
        F.sort_array(F.collect_list("device_id")).alias("devices"), F.max("_n").cast("bigint").alias("max_hits")
    )


def device_user_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per known device and type: the distinct users seen on it."""
    act = user_device_activity(spark, root).select("device_id", "user_id")
    devices = read_table(spark, root, "devices", ["device_id", "device_type"])
    j = act.join(devices, "device_id")
    return j.groupBy("device_id", "device_type").agg(F.sort_array(F.collect_set("user_id")).alias("users"))


# -- typed reads and layouts -----------------------------------------------------------------

WEB_EVENTS_SCHEMA = StructType(
    [
        StructField("user_id", StringType(), True),
        StructField("device_id", LongType(), True),
        StructField("referrer", StringType(), True),
        StructField("host", StringType(), False),
        StructField("url", StringType(), False),
        StructField("event_time", StringType(), False),
    ]
)


def web_events_typed_read(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Raw hits under the declared schema; rows lacking a required field go to quarantine.

    In ``strict`` mode the read fails on the first rejected row instead.
    """
    df = typed.typed_read(spark, table_path(root, "web_events"), WEB_EVENTS_SCHEMA)
    if strict:
        return typed.strict(df, WEB_EVENTS_SCHEMA)
    valid, rejected = typed.split_valid(df, WEB_EVENTS_SCHEMA)
    workspace(spark, root).overwrite(rejected, "web_events_quarantine")
    return valid


def partitioned_events_frame(spark: SparkSession, root: str) -> DataFrame:
    ev = hits(spark, root, ["device_id", "url", "referrer", "host"])
    devices = read_table(spark, root, "devices", ["device_id", "browser_type", "os_type", "device_type"])
    j = ev.join(devices, "device_id", "left")
    return j.select(
        "url", "referrer",
        F.col("browser_type").alias("browser_family"), F.col("os_type").alias("os_family"),
        F.col("device_type").alias("device_family"), "host",
        F.col("event_ts").alias("event_time"), "event_date",
    )


def events_partitioned_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed hits with device families, written by event date, sorted inside each date."""
    ws = workspace(spark, root)
    frame = partitioned_events_frame(spark, root)
    laid = layout.clustered(frame, ["event_date"], ["event_date", "browser_family", "host"])
    layout.write_partitioned(laid, ws.path("events_by_date"), ["event_date"])
    return ws.read("events_by_date", frame.schema)


def events_layout_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and files per date for the sorted layout against an unsorted one."""
    ws = workspace(spark, root)
    frame = partitioned_events_frame(spark, root)
    sorted_path, plain_path = ws.path("layout_sorted"), ws.path("layout_unsorted")
    layout.write_partitioned(layout.clustered(frame, ["event_date"], ["event_date", "browser_family", "host"]), sorted_path, ["event_date"])
    layout.write_partitioned(frame, plain_path, ["event_date"])
    stats = layout.file_stats(spark, {"sorted": sorted_path, "unsorted": plain_path}, "event_date")
    return stats.select(F.col("table_name").alias("layout"), F.col("partition").alias("event_date"), "num_files", "total_bytes")


