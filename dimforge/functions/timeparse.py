"""Parsing of raw event-time text.

Raw hit logs carry their time as text.  Two spellings are accepted, both UTC:

* ``YYYY-MM-DD HH:MM:SS`` with an optional fraction of 1 to 6 digits
* ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction of 1 to 3 digits and a
  trailing ``Z``

Anything else (empty text, ``N/A``, impossible dates such as month 13) is
unreadable and parses to null.  The shape is checked with a regular
expression first, because ``try_cast`` alone accepts many more spellings
(bare dates, missing seconds, other zones).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted spellings of an event time.
READABLE_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?Z)$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Return the event time as ``timestamp_ntz`` (UTC), or null when unreadable."""
    c = _col(text)
    stripped = F.regexp_replace(c, "Z$", "")
    return F.when(c.rlike(READABLE_TIME_PATTERN), stripped.try_cast("timestamp_ntz"))


def event_date(ts: Column | str) -> Column:
    """Calendar date (UTC) of a ``timestamp_ntz`` column."""
    return F.to_date(_col(ts))


def ts_literal(value: dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for a date (midnight) or a naive datetime."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def within(ts: Column | str, start: dt.date, end_exclusive: dt.date) -> Column:
    """Half-open time range test, written so Catalyst can push it into scans."""
    c = _col(ts)
    return (c >= ts_literal(start)) & (c < ts_literal(end_exclusive))


def month_bounds(month_start: dt.date) -> tuple[dt.date, dt.date]:
    """First day of the month and first day of the next month."""
    first = month_start.replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return first, nxt


def days_in_month(month_start: dt.date) -> int:
    first, nxt = month_bounds(month_start)
    return (nxt - first).days
