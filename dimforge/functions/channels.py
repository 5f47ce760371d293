"""Referrer channel classification by ordered rules.

A rule is ``(channel, kind, value)`` where ``kind`` is ``contains`` (the
referrer text contains ``value``, case-insensitively) or ``host`` (the host
part of the referrer URL equals ``value``, case-insensitively).  The first
matching rule wins; a null referrer is ``Direct`` and anything unmatched,
including empty text, is ``Other``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default marketing channel rules, in priority order.
DEFAULT_CHANNEL_RULES: tuple[tuple[str, str, str], ...] = (
    ("Onsite", "contains", "quillhaven"),
    ("Twitter", "host", "t.co"),
    ("Twitter", "contains", "twitter"),
    ("LinkedIn", "contains", "linkedin"),
    ("Instagram", "contains", "instagram"),
)

# Host of a URL: the text after the scheme up to the first slash, colon, query or fragment.
_HOST_PATTERN = r"^[a-z][a-z0-9+.\-]*://([^/:?#]*)"


def url_host(url: Column | str) -> Column:
    c = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(F.lower(c), _HOST_PATTERN, 1)


def referrer_channel(referrer: Column | str, rules=DEFAULT_CHANNEL_RULES) -> Column:
    """Channel name for a referrer column under ordered ``rules``."""
    ref = F.col(referrer) if isinstance(referrer, str) else referrer
    low = F.lower(ref)
    expr = None
    for channel, kind, value in rules:
        if kind == "contains":
            cond = low.contains(value.lower())
        elif kind == "host":
            cond = url_host(ref) == F.lit(value.lower())
        else:
            raise ValueError(f"unknown rule kind {kind!r}")
        expr = F.when(cond, F.lit(channel)) if expr is None else expr.when(cond, F.lit(channel))
    if expr is None:
        return F.when(ref.isNull(), F.lit("Direct")).otherwise(F.lit("Other"))
    return F.when(ref.isNull(), F.lit("Direct")).otherwise(expr.otherwise(F.lit("Other")))
