"""Page transitions against a comparison of all pairs of hits."""

import datetime as dt
import random
from bisect import bisect_left, bisect_right

import pytest

from dimforge.operators import transitions
from dimforge.plans import transitions as jobs
from tests.conftest import data_dir

SCHEMA = "user_id string, url string, ts timestamp_ntz"


def all_pairs(rows):
    best = {}
    for user, a, s in rows:
        for other, b, t in rows:
            if user is not None and user == other and s is not None and t is not None and s < t and s.date() == t.date():
                key = (a, b, user)
                best[key] = min(best.get(key, 1 << 62), (t - s) // dt.timedelta(microseconds=1))
    return best


@pytest.fixture(scope="module")
def hits():
    """Invented hits: a crawler's bursts, ties, repeats, midnight, and rows without a user or time."""
    rng, day = random.Random(3), dt.datetime(2023, 1, 5)
    rows = [("A1", u, day + dt.timedelta(seconds=s)) for u, s in (("A", 0), ("B", 10), ("A", 15), ("B", 18))]
    rows += [("crawler", f"/{rng.randint(0, 12)}", day + dt.timedelta(seconds=rng.choice([5, 6, 7, 8, 9000]), microseconds=rng.randint(0, 300))) for _ in range(400)]
    rows += [(f"u{rng.randint(0, 25)}", f"/{rng.randint(0, 5)}", day + dt.timedelta(hours=rng.randint(0, 60), seconds=rng.randint(0, 2))) for _ in range(400)]
    rows += [(None, "/1", day), ("A1", "/9", None), ("late", "/1", dt.datetime(2023, 1, 5, 23, 59, 59)), ("late", "/2", dt.datetime(2023, 1, 6))]
    return rows + rows[:50]


@pytest.mark.parametrize("block_hits", [3, 50, 1024])
def test_fastest_transitions_equal_all_pairs(spark, hits, block_hits):
    found = transitions.fastest_transitions(spark.createDataFrame(hits, SCHEMA), "user_id", "url", "ts", block_hits)
    got = {(r.from_page, r.to_page, r.user): r.fastest_us for r in found.collect()}
    assert got == all_pairs(hits)
    assert got["A", "B", "A1"] == 3_000_000 and got["A", "A", "A1"] == 15_000_000 and got["B", "B", "A1"] == 8_000_000


def test_a_crawlers_day_is_cut_into_blocks_of_bounded_size(spark, hits):
    rows = spark.createDataFrame([("c", f"/{k % 7}", dt.datetime(2023, 1, 5) + dt.timedelta(seconds=k // 2)) for k in range(1000)], SCHEMA)
    rows = rows.selectExpr("user_id user", "unix_date(to_date(ts)) day", "hour(ts) * 3600 + minute(ts) * 60 + second(ts) second")
    blocks = transitions._cut_busy_days(rows, 100).groupBy("block").count().collect()
    assert len(blocks) == 10 and max(r["count"] for r in blocks) == 50


def test_days_of_a_busy_user_give_one_time_for_each_page_pair(spark):
    rows = [("c", f"/{k % 3}", dt.datetime(2023, 1, 5 + day) + dt.timedelta(seconds=k)) for day in range(8) for k in range(1000)]
    found = transitions.fastest_transitions(spark.createDataFrame(rows, SCHEMA), "user_id", "url", "ts")
    times = spark.createDataFrame(rows, SCHEMA).selectExpr("user_id user", "unix_date(to_date(ts)) day", "0L block", "unix_micros(cast(ts as timestamp)) us", "url page", "false carried")
    sent = times.coalesce(1).sortWithinPartitions("user", "day", "us").mapInArrow(transitions._scan_busy, found.schema)
    assert sent.count() == found.count() == 9
    assert {tuple(r) for r in sent.collect()} == {tuple(r) for r in found.collect()}


def test_ordinary_users_times_are_not_shuffled(spark, hits):
    found = transitions.fastest_transitions(spark.createDataFrame(hits, SCHEMA), "user_id", "url", "ts")
    plan = found._jdf.queryExecution().executedPlan().toString()
    branches = plan.split("MapInArrow")
    assert len(branches) == 3 and "Exchange" not in branches[0]


def test_the_lift_finds_transitions_once(spark):
    plan = jobs.experiment_transition_lift(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 2  # one scan of ordinary users, one of busy users


def test_times_of_hits_are_parsed_once_for_all_scans(spark):
    found = jobs.common_fastest(spark, data_dir("sf0.001"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "event_ts" in plan and "event_time" not in plan


def test_hits_are_not_shuffled_to_find_those_of_common_pages(spark, hits):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)  # as for tables that are large or not yet measured
    try:
        found = transitions.pages_of_many(spark.createDataFrame(hits, SCHEMA), "user_id", "url", 2)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        users = {url: {u for u, other, _ in hits if other == url and u is not None} for _, url, _ in hits}
        assert sorted(r.url for r in found.collect()) == sorted(url for _, url, _ in hits if len(users[url]) > 2)
    finally:
        spark.conf.set(threshold, before)


def test_percentiles_stay_within_one_percent_of_the_exact_ranks(spark):
    root = data_dir("sf0.1")
    found = jobs.common_fastest(spark, root, 20).cache()
    exact = {}
    for r in found.collect():
        exact.setdefault((r.from_page, r.to_page), []).append(r.fastest_us / 1e6)
    rows = jobs.transition_time_percentiles(spark, root, 20).collect()
    assert {(r.from_url, r.to_url) for r in rows} == {k for k, v in exact.items() if len(v) > 20}
    for r in rows:
        times = sorted(exact[r.from_url, r.to_url])
        n = len(times)
        assert r.num_users == n
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert bisect_left(times, value) / n <= q + 0.01 and bisect_right(times, value) / n >= q - 0.01
