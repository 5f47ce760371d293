"""Activity date lists, bitmaps and monthly metric arrays over the hit log.

Hits are reduced to counts per user, host, device and day as their files arrive, and kept by day.
A daily job reads the previous day's partition and that day's counts, and replaces its own
partition; a monthly array job replaces the slots of the days that it loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DateType, DoubleType, LongType, StringType, StructField, StructType

from dimforge.functions.timeparse import days_in_month, month_bounds
from dimforge.operators import activity as act
from dimforge.operators import quality, reduced
from dimforge.plans import web
from dimforge.plans.webdata import DEFAULT_MONTH, calendar, logged_in_month_hits, month_hits, readable_hits
from dimforge.sources.arrivals import DailyLog, DailyTable
from dimforge.sources.storage import Workspace, input_state
from dimforge.sources.tables import read_table, table_path

FAMILY = "activity"
FIRST_DAY = dt.date(2023, 1, 1)  # the site's first day; hits before it have a wrong time


def month_days(month: dt.date) -> list[dt.date]:
    first, nxt = month_bounds(month)
    return [first + dt.timedelta(days=i) for i in range((nxt - first).days)]


def _daily_counts(raw: DataFrame) -> DataFrame:
    hits = readable_hits(raw, ["user_id", "host", "device_id"])
    return hits.groupBy("user_id", "host", "device_id", F.col("event_date").alias("day")).agg(F.count(F.lit(1)).alias("hits"))


def daily_log(spark: SparkSession, root: str) -> DailyLog:
    """Hits per user, host, device and day, of all files of ``web_events`` that have arrived."""
    return DailyLog(Workspace.lasting(spark, FAMILY, root), "daily_hits", table_path(root, "web_events"), _daily_counts, FIRST_DAY)


def build_datelists(log: DailyLog, name: str, active: DataFrame, keys: list[str], until: dt.date, list_col: str = "dates_active") -> DailyTable:
    """Daily date-list snapshots up to ``until``, one stored partition per day; only missing ones are built.

    ``active`` holds ``keys`` and ``day`` and is read one day at a time.
    """
    schema = StructType([*[active.schema[k] for k in keys], StructField(list_col, ArrayType(DateType())), StructField("snapshot_date", DateType())])
    table = DailyTable(log, name, "snapshot_date", schema)
    table.fold(until, lambda before, day: act.datelist_step(before, active.where(F.col("day") == F.lit(day)), keys, day, list_col))
    return table


def user_activity(spark: SparkSession, root: str, month: dt.date = DEFAULT_MONTH) -> DataFrame:
    return logged_in_month_hits(spark, root, ["user_id"], month).select(
        "user_id", F.col("event_date").alias("active_date")
    )


def user_datelists(spark: SparkSession, root: str, until: dt.date) -> DailyTable:
    log = daily_log(spark, root)
    return build_datelists(log, "user_datelists", log.rows().where("user_id IS NOT NULL"), ["user_id"], until)


def user_datelist_month(spark: SparkSession, root: str, month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """Cumulative user date lists for every day of ``month``, built one day at a time."""
    days = month_days(month)
    return user_datelists(spark, root, days[-1]).read(days[0], days[-1])


def user_datelist_step(spark: SparkSession, root: str, day: dt.date = dt.date(2023, 1, 31)) -> DataFrame:
    """Advance the user date lists to ``day`` from the stored snapshot of the day before.

    Earlier days are built first if they are missing, and ``day`` itself is always built anew.
    """
    log = daily_log(spark, root)
    active = log.rows().where("user_id IS NOT NULL")
    before = day - dt.timedelta(days=1)
    table = build_datelists(log, "user_datelists", active, ["user_id"], before)
    table.write_day(act.datelist_step(table.day(before), active.where(F.col("day") == F.lit(day)), ["user_id"], day), day)
    return table.day(day)


def with_browser(hits: DataFrame, devices: DataFrame) -> DataFrame:
    """``hits`` with their device's ``browser_type``; unknown devices and null browsers read ``Not Provided``.

    The devices are shuffled: a broadcast would pass through Spark's driver again for every day that is built.
    """
    return hits.join(devices.hint("merge"), "device_id", "left").withColumn("browser_type", F.coalesce("browser_type", F.lit("Not Provided")))


def user_browser_datelist_step(spark: SparkSession, root: str, day: dt.date = dt.date(2023, 1, 31)) -> DataFrame:
    """Date lists per (user, browser) as of ``day``, built by daily steps.

    Unknown devices and null browsers read ``Not Provided``.  A changed device table starts the lists anew.
    """
    log = daily_log(spark, root)
    devices = read_table(spark, root, "devices", ["device_id", "browser_type"])
    browsers = with_browser(log.rows().where("user_id IS NOT NULL"), devices)
    name = f"user_browser_datelists-{input_state(spark, [table_path(root, 'devices')])}"
    return build_datelists(log, name, browsers, ["user_id", "browser_type"], day).day(day)


def host_datelist_step(spark: SparkSession, root: str, day: dt.date = dt.date(2023, 1, 31)) -> DataFrame:
    """Date lists per host as of ``day``, counting logged-in hits only."""
    log = daily_log(spark, root)
    active = log.rows().where("user_id IS NOT NULL AND host IS NOT NULL")
    return build_datelists(log, "host_datelists", active, ["host"], day, "host_activity_datelist").day(day)


def user_browser_datelist_map(spark: SparkSession, root: str, day: dt.date = dt.date(2023, 1, 31)) -> DataFrame:
    """One row per user mapping each browser to its date list as of ``day``."""
    lists = user_browser_datelist_step(spark, root, day)
    return act.datelist_map(lists, "user_id", "browser_type", "dates_active", "browser_dates").withColumn(
        "snapshot_date", F.lit(day)
    )


def user_activity_bitmap(spark: SparkSession, root: str, as_of: dt.date = dt.date(2023, 1, 31)) -> DataFrame:
    """Each user's activity in the 32 days up to ``as_of`` packed into a bigint."""
    lists = user_datelist_month(spark, root, as_of.replace(day=1)).where(F.col("snapshot_date") == F.lit(as_of))
    return act.with_bitmap(lists, "dates_active", as_of, 32).select("user_id", "datelist_int", "days_active")


def user_activity_flags(spark: SparkSession, root: str, as_of: dt.date = dt.date(2023, 1, 31)) -> DataFrame:
    """Monthly, weekly and daily active flags from the activity bitmap."""
    bm = user_activity_bitmap(spark, root, as_of)
    return act.activity_flags(bm.select("user_id", "datelist_int"), "datelist_int", 32)


# -- monthly metric arrays ------------------------------------------------------------


class MonthlyArrays:
    """A stored table of one row per key and month, with an array slot for each day.

    Loading days reads the stored arrays and those days' values, writes the month as a new version,
    and then records it.  A stop before the record leaves the old version in place.
    """

    def __init__(self, log: DailyLog, name: str, key: StructField, arrays: dict[str, str], element: DataType):
        self.log, self.ws, self.name, self.key, self.arrays = log, log.ws, name, key, arrays
        self.element = element.simpleString()
        self.schema = StructType([key, *[StructField(a, ArrayType(element)) for a in arrays]])

    def _versions(self, month: dt.date) -> tuple[int, int]:
        """The latest version of ``month`` and the last batch of files in it; -1 if there is none."""
        table = f"{self.name}__versions"
        if not self.ws.exists(table):
            return -1, -1
        rows = self.ws.spark.read.schema("month string, version int, batch int").parquet(self.ws.path(table)).where(F.col("month") == str(month))
        latest = rows.agg(F.max(F.struct("version", "batch"))).first()[0]
        return tuple(latest) if latest else (-1, -1)

    def read(self, month: dt.date) -> DataFrame:
        version, _ = self._versions(month)
        if version < 0:
            return self.ws.spark.createDataFrame([], self.schema)
        return self.ws.read(f"{self.name}/{month}-{version}", self.schema)

    def load(self, daily: DataFrame, days: list[dt.date], stored: DataFrame | None = None) -> None:
        """Replace the slots of ``days``, all of one month, by the values in ``daily``; all others stay as ``stored``."""
        month = days[0].replace(day=1)
        version, batch = self._versions(month)
        values = daily.where(F.col("day").isin(*[F.lit(d) for d in days]))
        merged = reduced.upsert_slots(self.read(month) if stored is None else stored, values, [self.key.name], days, self.arrays, self.element)
        self.ws.overwrite(merged, f"{self.name}/{month}-{version + 1}")
        record = self.ws.spark.createDataFrame([(str(month), version + 1, batch)], "month string, version int, batch int")
        self.ws.append(record.coalesce(1), f"{self.name}__versions")

    def bring_up_to_date(self, daily: DataFrame, month: dt.date) -> DataFrame:
        """Load the days of ``month`` whose files have arrived since the last load, and return its rows."""
        _, batch = self._versions(month)
        changed = self.log.changed_days(batch)
        days = [d for d in month_days(month) if changed is None or d in changed]
        if days:
            self.load(daily, days)
            version, _ = self._versions(month)
            record = self.ws.spark.createDataFrame([(str(month), version, self.log.latest)], "month string, version int, batch int")
            self.ws.append(record.coalesce(1), f"{self.name}__versions")
        return self.read(month)


def _user_hits(log: DailyLog) -> tuple[MonthlyArrays, DataFrame]:
    daily = log.rows().where("user_id IS NOT NULL").groupBy("user_id", "day").agg(F.sum("hits").alias("hits"))
    return MonthlyArrays(log, "user_hits_metric", StructField("user_id", StringType()), {"metric_array": "hits"}, DoubleType()), daily


def _host_counts(log: DailyLog) -> tuple[MonthlyArrays, DataFrame]:
    daily = log.rows().where("host IS NOT NULL").groupBy("host", "day").agg(F.sum("hits").alias("hits"), F.count_distinct("user_id").alias("visitors"))
    return MonthlyArrays(log, "host_reduced", StructField("host", StringType()), {"hit_array": "hits", "unique_visitors": "visitors"}, LongType()), daily


def _as_user_metric(arrays: DataFrame, month: dt.date) -> DataFrame:
    return arrays.select("user_id", F.lit(month).alias("month_start"), F.lit("site_hits").alias("metric_name"), "metric_array")


def load_user_hits_day(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """Load one day into the users' monthly hit arrays, and return the month."""
    table, daily = _user_hits(daily_log(spark, root))
    table.load(daily, [day])
    return _as_user_metric(table.read(day.replace(day=1)), day.replace(day=1))


def load_host_day(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """Load one day into the hosts' monthly arrays, and return the month."""
    table, daily = _host_counts(daily_log(spark, root))
    table.load(daily, [day])
    return table.read(day.replace(day=1)).select(F.lit(day.replace(day=1)).alias("month_start"), "host", "hit_array", "unique_visitors")


def user_hits_metric_array_step(spark: SparkSession, root: str, month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """Per-user monthly array of daily hit counts (``site_hits``), with every day that has arrived loaded."""
    table, daily = _user_hits(daily_log(spark, root))
    return _as_user_metric(table.bring_up_to_date(daily, month), month)


def host_reduced_step(spark: SparkSession, root: str, month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """Per-host monthly arrays of daily hits and distinct logged-in visitors, with every day that has arrived loaded."""
    table, daily = _host_counts(daily_log(spark, root))
    return table.bring_up_to_date(daily, month).select(F.lit(month).alias("month_start"), "host", "hit_array", "unique_visitors")


def monthly_hits_day_reload(spark: SparkSession, root: str, day: dt.date = dt.date(2023, 1, 15)) -> DataFrame:
    """The users' monthly hit arrays with ``day`` loaded again, without that day's automated traffic.

    The corrected month is a table of its own; the published one, where the other days come from, stays as it is.
    """
    month, log = day.replace(day=1), daily_log(spark, root)
    published, daily = _user_hits(log)
    stored = published.bring_up_to_date(daily, month)
    bots = web.bot_gap_flags(spark, root, month, day=day).where("is_bot").select("user_id")
    corrected = MonthlyArrays(log, "user_hits_corrected", published.key, published.arrays, DoubleType())
    corrected.load(daily.where(F.col("day") == F.lit(day)).join(bots, "user_id", "left_anti"), [day], stored)
    return _as_user_metric(corrected.read(month), month)


def metric_array_lengths(spark: SparkSession, root: str, month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """Histogram of the user metric array lengths."""
    return reduced.array_length_histogram(user_hits_metric_array_step(spark, root, month), "metric_array")


def metric_array_daily_totals(spark: SparkSession, root: str, month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """Slot-wise totals of the user metric arrays, one dated row per day."""
    arrays = user_hits_metric_array_step(spark, root, month)
    return reduced.slotwise_totals(arrays, ["metric_name"], "month_start", "metric_array", max_slots=days_in_month(month)).select(
        "metric_name", "metric_date", "total"
    )


def dq_reconcile_hits(spark: SparkSession, root: str, month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """Daily hit totals from the host arrays agree with the raw hit log, day by day."""
    first, nxt = month_bounds(month)
    arrays = host_reduced_step(spark, root, month)
    left = reduced.slotwise_totals(arrays, [], "month_start", "hit_array", "hits", "date", days_in_month(month))
    ev = month_hits(spark, root, ["host"], month).where(F.col("host").isNotNull())
    per_day = ev.groupBy(F.col("event_date").alias("date")).agg(F.count(F.lit(1)).alias("hits"))
    right = calendar(spark, first, nxt - dt.timedelta(days=1)).join(per_day, "date", "left").select(
        "date", F.coalesce("hits", F.lit(0)).cast("double").alias("hits")
    )
    return quality.reconcile(left, right, ["date"], "hits", "daily_hits")
