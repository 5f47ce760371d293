"""Golden cases on small rows built here, including odd rows (nulls, repeats, gaps)."""

import datetime as dt

from pyspark.sql import functions as F

from dimforge.functions.bits import activity_bitmap
from dimforge.functions.channels import referrer_channel
from dimforge.functions.hashing import hash_bucket
from dimforge.functions.timeparse import parse_event_time
from dimforge.operators import activity, graph, growth
from dimforge.operators.facts import comment_flag, minutes_played
from dimforge.operators.relational import keep_max_per_key

D = dt.date


def jan(d):
    return D(2023, 1, d)


def test_growth_states_for_a_lapsed_user(spark):
    act = spark.createDataFrame([("u", jan(1)), ("u", jan(9)), ("u", jan(9))], "user_id string, d date")
    rows = {r["date"].day: r for r in growth.growth_timeline(act, "user_id", "d", jan(10)).collect()}
    daily = [rows[i]["daily_active_state"] for i in range(1, 11)]
    weekly = [rows[i]["weekly_active_state"] for i in range(1, 11)]
    assert daily == ["New", "Churned"] + ["Stale"] * 6 + ["Resurrected", "Churned"]
    assert weekly == ["New"] + ["Retained"] * 7 + ["Resurrected", "Retained"]
    assert rows[10]["dates_active"] == [jan(1), jan(9)]


def test_weekly_churn_falls_on_the_eighth_idle_day(spark):
    act = spark.createDataFrame([("u", jan(1))], "user_id string, d date")
    rows = {r["date"].day: r["weekly_active_state"] for r in growth.growth_timeline(act, "user_id", "d", jan(12)).collect()}
    assert [rows[i] for i in range(2, 9)] == ["Retained"] * 7
    assert rows[9] == "Churned" and rows[10] == "Stale"


def test_growth_step_equals_timeline(spark):
    act = spark.createDataFrame(
        [("a", jan(1)), ("a", jan(3)), ("b", jan(2)), ("a", jan(12)), ("c", jan(12))], "user_id string, d date"
    )
    tl = growth.growth_timeline(act, "user_id", "d", jan(12))
    prev = tl.where(F.col("date") == jan(11))
    step = growth.growth_step(prev, act.where(F.col("d") == jan(12)), "user_id", jan(12))
    assert sorted(step.collect()) == sorted(tl.where(F.col("date") == jan(12)).collect())


def _runs(df):
    return sorted(((r["v"], r["s"], r["e"]) for r in df.collect()), key=lambda t: t[1])


def test_bitmap_packs_newest_day_in_top_bit(spark):
    df = spark.createDataFrame([([jan(31), jan(29), jan(1)],), ([jan(24)],), (None,)], "d array<date>")
    bm = [r[0] for r in df.select(activity_bitmap("d", jan(31), 32)).collect()]
    assert bm == [0xA0000002, 0x01000000, 0]
    flags = activity.activity_flags(spark.createDataFrame([(b,) for b in bm], "datelist_int bigint"))
    assert [tuple(r) for r in flags.collect()] == [(True, True, True), (True, False, False), (False, False, False)]


def test_datelist_step_is_idempotent(spark):
    prev = spark.createDataFrame([("a", [jan(2)]), ("b", [jan(1)])], "user_id string, dates_active array<date>")
    active = spark.createDataFrame([("a",), ("a",), ("c",)], "user_id string")
    once = activity.datelist_step(prev, active, ["user_id"], jan(3))
    twice = activity.datelist_step(once.drop("snapshot_date"), active, ["user_id"], jan(3))
    expected = {"a": [jan(3), jan(2)], "b": [jan(1)], "c": [jan(3)]}
    assert {r["user_id"]: r["dates_active"] for r in once.collect()} == expected
    assert sorted(once.collect()) == sorted(twice.collect())


def test_minutes_and_comment_flags(spark):
    df = spark.createDataFrame([("12:30", "DNP - rest"), ("7", None), (None, "NWT"), ("x:1", "dnp")], "m string, c string")
    out = df.select(minutes_played("m"), comment_flag("c", "DNP")).collect()
    assert [tuple(r) for r in out] == [(12.5, True), (7.0, False), (None, False), (None, False)]


def test_event_time_spellings(spark):
    # Made-up time texts covering both readable spellings and junk.
    df = spark.createDataFrame(
        [("2023-01-02 03:04:05.123456",), ("2023-01-02T03:04:05.120Z",), ("2023-13-45 99:00:00",), ("N/A",), ("",), (None,), ("2023-01-02",)],
        "t string",
    )
    out = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert out[0] == dt.datetime(2023, 1, 2, 3, 4, 5, 123456)
    assert out[1] == dt.datetime(2023, 1, 2, 3, 4, 5, 120000)
    assert out[2:] == [None] * 5


def test_referrer_channels_in_rule_order(spark):
    df = spark.createDataFrame(
        [("https://t.co/x",), ("https://reddit.com",), (None,), ("",), ("https://www.quillhaven.io/twitter",), ("HTTPS://LinkedIn.example",)],
        "r string",
    )
    assert [r[0] for r in df.select(referrer_channel("r")).collect()] == ["Twitter", "Other", "Direct", "Other", "Onsite", "LinkedIn"]


def test_md5_bucket_matches_known_value(spark):
    df = spark.createDataFrame([("1",)], "id string")
    assert df.select(hash_bucket("e", "id", 1 << 62)).first()[0] == 4276647449


def test_keep_max_per_key_under_a_hot_key(spark):
    rows = [(1, i % 7 if i % 5 else None, f"n{i % 3}") for i in range(3000)] + [(2, None, "b"), (2, None, "a")]
    df = spark.createDataFrame(rows, "k int, pts int, name string").repartition(8)
    kept = {r["k"]: (r["pts"], r["name"]) for r in keep_max_per_key(df, ["k"], ["pts", "name"]).collect()}
    assert kept == {1: (6, "n2"), 2: (None, "b")}


def test_cooccurrence_pairs_dedup_first(spark):
    rows = [(1, "X", 1, 10), (1, "X", 1, 10), (1, "X", 2, 5), (1, "Y", 3, 7)]
    df = spark.createDataFrame(rows, "g int, team string, p int, pts int")
    kept = keep_max_per_key(df, ["g", "team", "p"], ["pts"])
    edges = {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in graph.cooccurrence_edges(kept, "g", "p", "team", "pts", "shares_team", "plays_against").collect()}
    assert edges == {
        (2, 1, "shares_team"): (1, 5, 10),
        (3, 1, "plays_against"): (1, 7, 10),
        (3, 2, "plays_against"): (1, 7, 5),
    }
