"""Identity groups, signup attribution, films by prior tier and transition lifts on hand-made rows."""

import datetime as dt
import statistics
import tempfile

import pytest

from dimforge.plans import attribution, identity, transitions

DAY = dt.datetime(2023, 1, 5)


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="dimforge-jobs-")


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_users_are_grouped_over_chains_of_devices(spark, folder):
    used = [("9", 1), ("10", 1), ("10", 2), ("ab", 2), ("alone", 5), ("m", 1), (None, 1), (None, 5), ("x", None), ("unknown device", 99), ("9", 1)]
    used += [(f"hot{k}", 7) for k in range(200)]
    write(spark, folder, "web_events", used, "user_id string, device_id long")
    write(spark, folder, "devices", [(d,) for d in (1, 2, 5, 7, 8)], "device_id long")
    got = {r.user_id: (r.group_id, r.num_users, r.num_devices) for r in identity.user_identity_groups(spark, folder).collect()}
    expected = {u: ("10", 4, 2) for u in ("9", "10", "ab", "m")} | {"alone": ("alone", 1, 1)} | {f"hot{k}": ("hot0", 200, 1) for k in range(200)}
    assert got == expected


def test_signups_are_credited_to_visits_from_outside_before_them(spark, folder):
    at = lambda h: DAY + dt.timedelta(hours=h)
    events = [("a", " Signed_Up", at(5)), ("a", "signed_up", at(9)), ("b", "signed_up", at(5)), ("c", "login", at(5)), (None, "signed_up", at(1)), ("tie", "signed_up", at(2))]
    write(spark, folder, "experiment_events", events, "user_id string, event_name string, event_time timestamp_ntz")
    hits = [
        ("a", None, 1), ("a", "https://twitter.com/x", 3), ("a", "https://www.quillhaven.com/", 4), ("a", "https://linkedin.com", 6), ("b", "https://linkedin.com", 6), ("c", None, 1),
        ("tie", "https://twitter.com", 2), ("tie", "https://linkedin.com", 2), ("tie", "https://linkedin.com", 2),
    ]
    write(spark, folder, "web_events", [(u, r, str(at(h))) for u, r, h in hits], "user_id string, referrer string, event_time string")
    got = {r.user_id: tuple(r)[1:] for r in attribution.signup_attribution(spark, folder).collect()}
    assert got == {
        "a": (at(5), "Direct", at(1), "Twitter", at(3)), "b": (at(5), None, None, None, None), "tie": (at(2), "LinkedIn", at(2), "LinkedIn", at(2)),
    }


def test_lift_compares_groups_page_pair_by_page_pair(spark):
    rows = [("p", "control", True, v) for v in (1.0, 2.0, 3.0)] + [("p", "red", False, v) for v in (11.0, 12.0, 13.0, 14.0)] + [("q", "control", True, 1.0), ("q", "red", False, 1.0), ("q", "red", False, 2.0)]
    (row,) = transitions.lift_by_pair(spark.createDataFrame(rows, "page string, group_name string, is_control boolean, seconds double"), ["page"], "seconds").collect()
    margin = 1.959964 * (statistics.variance([11, 12, 13, 14]) / 4 + statistics.variance([1, 2, 3]) / 3) ** 0.5
    assert (row.page, row.group_name, row.n_users, row.control_n_users, row.diff_seconds) == ("p", "red", 4, 3, 10.5)
    assert row.ci_low == pytest.approx(10.5 - margin, abs=1e-5) and row.ci_high == pytest.approx(10.5 + margin, abs=1e-5) and row.is_significant
