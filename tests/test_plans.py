"""Physical plans: scans read only the needed columns and push filters; no Python UDFs."""

from collections import Counter

from pyspark.sql import functions as F

from dimforge.operators.relational import repeats_dropped_in_order
from dimforge.plans import activity, matches, web, website_fact
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_scan_prunes_columns_and_pushes_filters(spark):
    df = activity.user_activity(spark, data_dir("sf0.01"))
    plan = plan_of(df)
    assert "ReadSchema: struct<user_id:string,event_time:string>" in plan
    assert "PushedFilters: [IsNotNull(user_id)" in plan


def test_match_window_filter_reaches_the_scan(spark):
    plan = plan_of(matches.match_player_kills(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(completion_date" in plan


def test_no_python_udfs_in_jobs(spark):
    root = data_dir("sf0.01")
    for df in [web.web_events_dashboard(spark, root), web.bot_gap_flags(spark, root), activity.user_activity_bitmap(spark, root)]:
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_the_website_fact_is_shuffled_once(spark):
    plan = plan_of(website_fact.fact_frame(spark, data_dir("sf0.01"))[0])
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan


def test_the_website_fact_holds_its_rows_in_one_sort_only(spark):
    plan = plan_of(website_fact.fact_frame(spark, data_dir("sf0.01"))[0].sortWithinPartitions("ds", "dim_hostname"))
    assert plan.count("Sort [") == 1 and "Aggregate(" not in plan


def test_repeats_are_dropped_whatever_is_null(spark):
    rows = [("a", 1, None), ("a", 1, None), ("a", None, "x"), ("a", None, "x"), (None, None, None), (None, None, None), ("a", 1, "x")]
    df = spark.createDataFrame(rows * 3, "k string, n int, t string")
    assert Counter(map(tuple, repeats_dropped_in_order(df, ["k"]).collect())) == Counter(set(rows))


def test_a_task_of_the_website_fact_has_a_bounded_number_of_rows(spark, monkeypatch):
    """A task holds its rows while repeats are removed, so many rows need more tasks than the session sets."""
    rows = spark.read.parquet(f"{data_dir('sf0.01')}/web_events.parquet").count()
    monkeypatch.setattr(website_fact, "ROWS_PER_TASK", rows // 40)
    fact = website_fact.fact_frame(spark, data_dir("sf0.01"))[0]
    assert fact.select(F.spark_partition_id()).distinct().count() >= 40


def test_visitors_of_the_mart_are_sent_once_for_all_levels(spark, tmp_path):
    rows = spark.range(3000).selectExpr(
        "concat('2023-01-0', 1 + id % 3) ds", "string(id % 4) dim_country", "string(id % 2) dim_device", "string(id % 5) dim_action_type",
        "if(id % 7 = 0, null, id % 101) logged_out_user_id", "if(id % 4 = 0, null, string(id % 53)) user_id", "id % 9 num_events",
    )
    rows.write.parquet(f"{tmp_path}/counted")
    counted = spark.read.parquet(f"{tmp_path}/counted")
    mart = website_fact.mart_frame(counted, ["ds"], 17 * website_fact.VISITORS_PER_TASK)
    assert plan_of(mart).count(", 17), REPARTITION") == 2  # the number of tasks follows the rows
    copied = [line for line in plan_of(mart).splitlines() if "Expand [" in line]
    assert copied and not any("user_id" in line for line in copied)
    counts = [F.sum("num_events").alias("e"), F.count_distinct("logged_out_user_id").alias("v"), F.count_distinct("user_id").alias("u")]
    dims = ["dim_country", "dim_device", "dim_action_type"]
    expected = Counter()
    for level, kept in {"country_device_action": dims, "country": dims[:1], "action": dims[2:], "overall": []}.items():
        named = [F.col(d) if d in kept else F.lit("Overall").alias(d) for d in dims]
        expected += Counter(map(tuple, counted.groupBy("ds", *kept).agg(*counts).select("ds", F.lit(level), *named, "e", "v", "u").collect()))
    assert Counter(map(tuple, mart.collect())) == expected


def test_periods_are_dealt_by_visitor_before_they_are_added_up(spark):
    schema = "ds string, dim_country string, dim_device string, dim_action_type string, logged_out_user_id long, user_id string, num_events long"
    plan = plan_of(website_fact.by_period(spark.createDataFrame([], schema).unionAll(spark.range(5).selectExpr("'2023-01-01'", "'a'", "'b'", "'c'", "id", "'u'", "1L"))))
    assert plan.count("Exchange") == 1 and "hashpartitioning(logged_out_user_id" in plan


def test_devices_are_not_broadcast_for_every_day(spark):
    hits = spark.createDataFrame([("u", "1"), ("v", None)], "user_id string, device_id string")
    devices = spark.createDataFrame([("1", "Firefox")], "device_id string, browser_type string")
    found = activity.with_browser(hits, devices)
    assert "Broadcast" not in plan_of(found)
    assert {(r.user_id, r.browser_type) for r in found.collect()} == {("u", "Firefox"), ("v", "Not Provided")}
