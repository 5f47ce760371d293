"""Churn forecasts, channel values, growth totals and period marts."""

import datetime as dt
import tempfile
from collections import Counter, defaultdict

import pytest

from dimforge.plans import activity, attribution, forecasts, growth, website_fact
from tests.conftest import data_dir

CUTOFF = dt.date(2023, 1, 24)


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="dimforge-jobs-")


def share_in_order(score, gone):
    """Share of pairs of a user who left and one who stayed that ``score`` puts in that order; ties count half."""
    left, stayed = ([score[u] for u in score if (u in gone) == g] for g in (True, False))
    return sum((a > b) + (a == b) / 2 for a in left for b in stayed) / len(left) / len(stayed)


def test_churn_forecast_beats_counting_active_days(spark):
    days = defaultdict(set)
    for r in activity.user_activity(spark, data_dir("sf0.1")).distinct().collect():
        days[r.user_id].add(r.active_date)
    known = {u: -len([d for d in ds if d <= CUTOFF]) for u, ds in days.items() if min(ds) <= CUTOFF}
    gone = {u for u in known if max(days[u]) <= CUTOFF}
    chance = {r.user_id: r.churn_probability for r in forecasts.weekly_churn_forecast(spark, data_dir("sf0.1")).collect()}
    assert chance.keys() == known.keys() and all(0 <= p <= 1 for p in chance.values())
    assert share_in_order(chance, gone) >= share_in_order(known, gone)
    assert abs(sum(chance.values()) / len(chance) - len(gone) / len(known)) < 0.05


def test_churn_forecast_ignores_what_comes_after_the_cutoff(spark):
    first = dt.date(2023, 1, 1)
    rows = [(f"u{k % 40}", first + dt.timedelta(days=(k * k) % 31)) for k in range(300)] + [(None, first), ("new", CUTOFF), ("later", dt.date(2023, 1, 30))]
    all_days = spark.createDataFrame(rows, "user string, day date")
    until = all_days.where(f"day <= '{CUTOFF}'")
    forecast = lambda df, cutoff=CUTOFF: {r.key: round(r.probability, 9) for r in forecasts.absence_forecast(df, "user", "day", cutoff, first).collect()}
    assert forecast(all_days) == forecast(until) and "new" in forecast(until) and "later" not in forecast(all_days)
    assert forecast(all_days.where("false")) == {}
    assert all(0.4 < p < 0.6 for p in forecast(until, dt.date(2023, 1, 5)).values())  # no outcome is known yet


def test_channels_are_valued_by_what_their_users_do(spark, folder):
    hits = [
        ("a", "https://www.quillhaven.com", "2023-01-01 00:00:00"), ("a", "https://twitter.com", "2023-01-02 00:00:00"), ("a", "https://linkedin.com", "2023-01-02 00:00:00"),
        ("a", None, "2023-01-08 10:00:00"), ("b", "https://quillhaven.com", "2023-01-03 00:00:00"), ("b", "https://quillhaven.com", "2023-01-17 00:00:00"),
        ("c", "https://linkedin.com", "2023-01-19 00:00:00"), ("c", None, "2023-01-27 00:00:00"), (None, None, "2023-01-01 00:00:00"), ("d", None, "unreadable"), ("e", None, "2023-02-01 00:00:00"),
    ]
    spark.createDataFrame(hits + hits[:2], "user_id string, referrer string, event_time string").write.parquet(f"{folder}/web_events.parquet")
    at = dt.datetime(2023, 1, 5)
    events = [("a", " Purchase", at, {"price": "29.99"}), ("a", "purchase", at, {"price": "3"}), ("a", "purchase", at, {"price": "1e3"}), ("a", "purchase", at, None), ("a", "login", at, {"price": "5.00"})]
    events += [("c", "signed_up", at, None), ("c", "purchase", at, {"price": "-4.00"}), ("nobody", "purchase", at, {"price": "7.5"})]
    spark.createDataFrame(events + events[:1], "user_id string, event_name string, event_time timestamp, metadata map<string,string>").write.parquet(f"{folder}/experiment_events.parquet")
    got = {r.channel: tuple(r)[1:] for r in attribution.channel_value(spark, folder).collect()}
    assert got == {"LinkedIn": (2, 1, 1, 1, 2, 3299), "Onsite": (1, 1, 0, 0, 0, 0)}


def test_growth_totals_count_the_timeline(spark):
    root = data_dir("sf0.001")
    seen = Counter()
    for r in growth.growth_accounting_timeline(spark, root).collect():
        seen[r.date, f"daily_{r.daily_active_state.lower()}"] += 1
        seen[r.date, f"weekly_{r.weekly_active_state.lower()}"] += 1
    rows = [r.asDict() for r in growth.growth_state_totals(spark, root).collect()]
    assert {r["date"] for r in rows} == {d for d, _ in seen}
    for r in rows:
        day, active = r.pop("date"), r.pop("active_users")
        assert r == {c: seen[day, c] for c in r} and active == r["daily_new"] + r["daily_retained"] + r["daily_resurrected"]


def test_marts_equal_counts_over_the_fact(spark):
    root = data_dir("sf0.001")
    starts = {"day": lambda d: d, "week": lambda d: d - dt.timedelta(days=d.weekday()), "month": lambda d: d.replace(day=1)}
    events, visitors, users = Counter(), defaultdict(set), defaultdict(set)
    for r in website_fact.stored_fact(spark, root).collect():
        country, device, action = r.dim_country or "unknown", r.dim_device or "unknown", r.dim_action_type
        for grain, start in starts.items():
            for level in [("country_device_action", country, device, action), ("country", country, "Overall", "Overall"), ("action", "Overall", "Overall", action), ("overall", *["Overall"] * 3)]:
                key = (grain, str(start(dt.date.fromisoformat(r.ds))), *level)
                events[key] += 1
                visitors[key].add(r.logged_out_user_id)
                users[key].update({r.user_id} - {None})
    expected = {(*k, n, len(visitors[k]), len(users[k])) for k, n in events.items()}
    daily = website_fact.website_events_mart(spark, root).collect()
    longer = website_fact.website_events_mart_weekly(spark, root).collect()
    got = [("day", *r) for r in daily] + [tuple(r) for r in longer]
    assert len(got) == len(expected) and set(got) == expected
    assert website_fact.mart_rollup_dominance(spark, root).first().passed
