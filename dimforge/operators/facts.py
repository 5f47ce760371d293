"""Fact-table helpers: parsing and flags used when building deduplicated facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def minutes_played(text: Column | str) -> Column:
    """``MM:SS`` as minutes (MM + SS/60), bare ``MM`` as MM, anything else null."""
    c = F.trim(F.col(text) if isinstance(text, str) else text)
    mm = F.regexp_extract(c, r"^(\d+)(:(\d{1,2}))?$", 1)
    ss = F.regexp_extract(c, r"^(\d+)(:(\d{1,2}))?$", 3)
    ok = c.rlike(r"^\d+(:\d{1,2})?$")
    secs = F.when(ss == "", F.lit(0.0)).otherwise(ss.cast("double"))
    return F.when(ok, mm.cast("double") + secs / 60.0)


def comment_flag(comment: Column | str, token: str) -> Column:
    """True when the comment contains ``token`` (case-sensitive); null comment is false."""
    c = F.col(comment) if isinstance(comment, str) else comment
    return F.coalesce(c.contains(token), F.lit(False))


def flag_rate(fact: DataFrame, keys: list[str], flag: str, total_col: str, flagged_col: str, share_col: str) -> DataFrame:
    """Rows, flagged rows and their share per key."""
    return (
        fact.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(total_col), F.count_if(F.col(flag)).alias(flagged_col))
        .withColumn(share_col, F.col(flagged_col) / F.col(total_col))
    )
