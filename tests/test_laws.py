"""Laws the jobs keep on the sf0.01 tables: folds equal backfills, streams equal batches."""

import tempfile

import pytest
from pyspark.sql import functions as F

from dimforge.operators.activity import datelists_direct
from dimforge.plans import activity, growth, matches, players, web
from dimforge.streaming import jobs
from tests.compare import rows_of
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def same(a, b):
    assert rows_of(a.collect()) == rows_of(b.collect())


def test_player_fold_equals_backfill(spark, root):
    same(players.player_snapshot_fold(spark, root), players.player_snapshot_backfill(spark, root))


def test_player_step_equals_backfill_and_reruns_change_nothing(spark, root):
    full = players.player_snapshot_backfill(spark, root)
    latest = full.agg(F.max("current_season")).first()[0]
    expected = rows_of(full.where(F.col("current_season") == latest).collect())
    assert rows_of(players.player_snapshot_step(spark, root).collect()) == expected
    assert rows_of(players.player_snapshot_step(spark, root).collect()) == expected


def test_player_scd_step_equals_backfill(spark, root):
    # Job results are read-backs of stored state, so collect each before the next job rewrites it.
    stepped = rows_of(players.player_scd_step(spark, root).collect())
    assert stepped == rows_of(players.player_scd_backfill(spark, root).collect())


def test_history_unnest_round_trips(spark, root):
    same(players.player_history_unnest(spark, root), players.player_rows(spark, root).select("player_name", "season", "gp", "pts", "reb", "ast"))


def test_daily_datelists_equal_direct_definition(spark, root):
    stepped = activity.user_datelist_month(spark, root)
    direct = datelists_direct(activity.user_activity(spark, root), ["user_id"], "active_date", activity.DEFAULT_MONTH, activity.month_days(activity.DEFAULT_MONTH)[-1])
    same(stepped, direct)


def test_growth_step_equals_timeline(spark, root):
    tl = growth.growth_accounting_timeline(spark, root)
    last_day = rows_of(tl.where(F.col("date") == F.lit(activity.month_days(activity.DEFAULT_MONTH)[-1])).collect())
    assert rows_of(growth.growth_accounting_step(spark, root).collect()) == last_day


def test_metric_arrays_total_daily_hits(spark, root):
    totals = {r["metric_date"]: r["total"] for r in activity.metric_array_daily_totals(spark, root).collect()}
    ev = activity.user_activity(spark, root)
    assert len(totals) == 31 and sum(totals.values()) > 0
    assert activity.metric_array_lengths(spark, root).collect()[0]["array_length"] == 31
    assert activity.dq_reconcile_hits(spark, root).first()["passed"]
    assert ev.count() > 0


def _split_copy(spark, root, table, parts):
    """A copy of ``table`` split into ``parts`` files, in file order, for streaming."""
    out = tempfile.mkdtemp(prefix="dimforge-split-")
    df = spark.read.parquet(f"{root}/{table}.parquet")
    df.withColumn("_part", F.floor(F.monotonically_increasing_id() % parts)).repartition(parts, "_part").drop("_part").write.mode("overwrite").parquet(f"{out}/{table}")
    return out


def test_growth_stream_with_late_rows_equals_batch(spark, root):
    split = _split_copy(spark, root, "web_events", 4)
    src = spark.readStream.schema(spark.read.parquet(f"{split}/web_events").schema).option("maxFilesPerTrigger", 1).parquet(f"{split}/web_events")
    streamed = jobs.growth_accounting_stream(spark, split, source=src)
    same(streamed, growth.timeline_frame(spark, root))


def test_dedup_stream_restarts_without_repeats(spark, root):
    split = _split_copy(spark, root, "game_details", 3)
    schema = spark.read.parquet(f"{split}/game_details").schema
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{split}/game_details")
    first = jobs.game_details_stream_dedup(spark, split, source=src)
    again = jobs.game_details_stream_dedup(spark, split, source=src)
    keys = ["game_id", "team_id", "player_id"]
    expected = spark.read.parquet(f"{root}/game_details.parquet").select(*keys).distinct().count()
    assert first.count() == expected == again.count()
    assert again.select(*keys).distinct().count() == expected


def test_host_hits_stream_equals_batch_counts(spark, root):
    split = _split_copy(spark, root, "web_events", 3)
    src = spark.readStream.schema(spark.read.parquet(f"{split}/web_events").schema).option("maxFilesPerTrigger", 1).parquet(f"{split}/web_events")
    streamed = jobs.host_hits_stream(spark, split, source=src)
    batch = web.hits(spark, root, ["host"]).where(F.col("host").isNotNull()).groupBy("host", "event_date").agg(F.count(F.lit(1)).alias("hits"))
    same(streamed, batch)


def test_bucketed_join_plans_no_exchange(spark, root):
    m_name, d_name = matches.write_bucketed(spark, root)
    joined = matches.bucketed_detail_join(spark, m_name, d_name)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert joined.count() == spark.read.parquet(f"{root}/match_details.parquet").count()


def test_typed_read_rejects_and_strict_fails(spark, root):
    valid = web.web_events_typed_read(spark, root)
    total = spark.read.parquet(f"{root}/web_events.parquet").count()
    assert 0 < valid.count() < total
    with pytest.raises(Exception):
        web.web_events_typed_read(spark, root, strict=True).collect()


def test_enrichment_sql_and_dataframe_agree(spark, root):
    same(web.events_enrich_device(spark, root), web.events_enrich_device_sql(spark, root))


def test_visitor_estimate_within_five_percent(spark, root):
    approx = web.host_daily_visitors_approx(spark, root)
    exact = activity.logged_in_month_hits(spark, root, ["host", "user_id"]).where(F.col("host").isNotNull()).groupBy("host", "event_date").agg(F.count_distinct("user_id").alias("n"))
    for r in approx.join(exact, ["host", "event_date"]).collect():
        if r["n"] < 100:
            assert r["approx_visitors"] == r["n"]
        else:
            assert abs(r["approx_visitors"] - r["n"]) <= 0.05 * r["n"]
