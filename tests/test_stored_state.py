"""Stored job state: daily loads, changed files, months that go on, and resuming in another process."""

import datetime as dt
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from dimforge.plans import activity, experiments, growth
from dimforge.sources.storage import checkpoint_root

JAN, FEB = dt.date(2023, 1, 1), dt.date(2023, 2, 1)


def write_hits(spark, root, rows, mode="append"):
    rows = [(user, f"{time}.000000", "host", 1) for user, time in rows]
    spark.createDataFrame(rows, "user_id string, event_time string, host string, device_id long").coalesce(1).write.mode(mode).parquet(f"{root}/web_events.parquet")


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="dimforge-state-")


def lists(df, day):
    return {r.user_id: len(r.dates_active) for r in df.where(F.col("snapshot_date") == F.lit(day)).collect()}


def files_of(spark, root, table):
    ws = activity.daily_log(spark, root).ws
    return set(spark.read.parquet(ws.path(table)).inputFiles())


def test_a_new_months_file_keeps_earlier_users_and_runs_only_new_days(spark, folder):
    write_hits(spark, folder, [("a", "2023-01-30 10:00:00"), ("old", "1970-01-01 00:00:00")])
    activity.user_datelist_month(spark, folder, JAN).count()
    growth.growth_accounting_timeline(spark, folder, JAN).count()
    before = files_of(spark, folder, "user_datelists")
    write_hits(spark, folder, [("b", "2023-02-01 10:00:00")])
    assert lists(activity.user_datelist_step(spark, folder, FEB), FEB) == {"a": 1, "b": 1}
    stepped = {r.user_id: r.daily_active_state for r in growth.growth_accounting_step(spark, folder, FEB).collect()}
    assert set(stepped) == {"a", "b"}
    after = files_of(spark, folder, "user_datelists")
    assert before < after and all("snapshot_date=2023-02-01" in f for f in after - before)
    # A day whose predecessor was never stored gets it built first.
    assert {r.user_id for r in growth.growth_accounting_step(spark, folder, dt.date(2023, 2, 3)).collect()} == {"a", "b"}


def test_a_late_file_repeats_the_steps_from_its_day_on(spark, folder):
    last = dt.date(2023, 1, 5)
    built = lambda: lists(activity.user_datelists(spark, folder, last).day(last), last)
    write_hits(spark, folder, [("a", "2023-01-02 10:00:00"), ("a", "2023-01-05 10:00:00")])
    assert built() == {"a": 2}
    before = files_of(spark, folder, "user_datelists")
    write_hits(spark, folder, [("c", "2023-01-04 10:00:00")])
    assert built() == {"a": 2, "c": 1}
    kept = {f.rsplit("/", 2)[-2] for f in before & files_of(spark, folder, "user_datelists")}
    assert kept == {"snapshot_date=2023-01-02", "snapshot_date=2023-01-03"} | (kept & {"snapshot_date=2023-01-01"})
    write_hits(spark, folder, [("d", "2023-01-05 10:00:00")], "overwrite")
    assert built() == {"d": 1}


def slots(df):
    return {r.user_id: {k + 1: v for k, v in enumerate(r.metric_array) if v} for r in df.collect()}


def test_monthly_arrays_load_single_days_in_any_order(spark, folder):
    write_hits(spark, folder, [("a", "2023-01-03 10:00:00"), ("a", "2023-01-03 11:00:00"), ("b", "2023-01-01 10:00:00")])
    load = lambda day: slots(activity.load_user_hits_day(spark, folder, dt.date(2023, 1, day)))
    assert load(3) == {"a": {3: 2.0}}
    assert load(1) == load(3) == {"a": {3: 2.0}, "b": {1: 1.0}}
    write_hits(spark, folder, [("b", "2023-01-01 12:00:00"), ("c", "2023-01-31 12:00:00")])
    hosts = activity.load_host_day(spark, folder, dt.date(2023, 1, 1)).first()
    assert hosts.hit_array[0] == 2 and hosts.unique_visitors[0] == 1 and sum(hosts.hit_array) == 2
    assert slots(activity.user_hits_metric_array_step(spark, folder)) == {"a": {3: 2.0}, "b": {1: 2.0}, "c": {31: 1.0}}
    # Rewritten without the hits of the first: the day is empty now, and its users keep their rows.
    write_hits(spark, folder, [("a", "2023-01-03 10:00:00")], "overwrite")
    assert load(1) == {"a": {3: 2.0}, "b": {}, "c": {31: 1.0}}


def test_a_day_is_reloaded_without_its_automated_traffic(spark, folder):
    """Invented hits: one user hits five times a second on the 15th, another comes once."""
    burst = [("bot", f"2023-01-15 10:00:00.{k}") for k in range(5)]
    rows = [(u, t if "." in t else f"{t}.0", "host", 1) for u, t in [*burst, ("bot", "2023-01-16 10:00:00"), ("a", "2023-01-15 10:00:00"), ("only", "2023-01-15 11:00:00.1"), ("only", "2023-01-15 11:00:00.2")]]
    spark.createDataFrame(rows, "user_id string, event_time string, host string, device_id long").write.parquet(f"{folder}/web_events.parquet")
    for _ in range(2):
        assert slots(activity.monthly_hits_day_reload(spark, folder)) == {"bot": {16: 1.0}, "a": {15: 1.0}, "only": {}}
    assert slots(activity.user_hits_metric_array_step(spark, folder))["bot"] == {15: 5.0, 16: 1.0}


def test_a_stopped_fold_resumes_in_another_process(spark, folder):
    write_hits(spark, folder, [("a", "2023-01-01 10:00:00"), ("a", "2023-01-03 10:00:00")])
    program = f"""
import datetime as dt
from pyspark.sql import SparkSession
from dimforge.plans import activity
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", {checkpoint_root(spark)!r}).getOrCreate())
activity.user_datelists(spark, {folder!r}, dt.date(2023, 1, 3))
"""
    subprocess.run([sys.executable, "-c", program], check=True, timeout=180)
    files = files_of(spark, folder, "user_datelists")
    assert any("=2023-01-03" in f for f in files) and not any("=2023-01-04" in f for f in files)
    last = dt.date(2023, 1, 5)
    assert lists(activity.user_datelists(spark, folder, last).day(last), last) == {"a": 2}
    assert files <= files_of(spark, folder, "user_datelists")


def test_mean_active_days_count_the_week_before_the_month(spark, folder):
    days = [dt.datetime(2022, 12, 30, 9), dt.datetime(2022, 12, 31, 9), dt.datetime(2023, 1, 1, 9)]
    spark.createDataFrame([("a", d) for d in days], "user_id string, event_time timestamp_ntz").write.parquet(f"{folder}/experiment_events.parquet")
    rows = {r.date: r for r in experiments.engagement_metrics(spark, folder).collect()}
    assert len(rows) == 31 and rows[dt.date(2023, 1, 1)].avg_i7 == 3.0
