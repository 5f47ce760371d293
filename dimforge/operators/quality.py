"""Data-quality checks.

Every check returns rows of ``(check, subject, failed_rows, total_rows,
passed)``.  Row-level checks on one table share a single scan: each subject is
one ``count_if`` in the same aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "check string, subject string, failed_rows bigint, total_rows bigint, passed boolean"


def _report(agg: DataFrame, check: str, subjects: list[str]) -> DataFrame:
    """Turn one aggregate row with ``_f_<i>`` and ``_total`` columns into report rows."""
    rows = F.array(
        *[
            F.struct(
                F.lit(check).alias("check"),
                F.lit(s).alias("subject"),
                F.col(f"_f_{i}").cast("bigint").alias("failed_rows"),
                F.col("_total").cast("bigint").alias("total_rows"),
            )
            for i, s in enumerate(subjects)
        ]
    )
    return agg.select(F.inline(rows)).withColumn("passed", F.col("failed_rows") == 0)


def row_checks(df: DataFrame, check: str, failures: dict[str, Column]) -> DataFrame:
    """One report row per subject: rows where the failure condition holds, in one scan."""
    subjects = list(failures)
    agg = df.agg(
        *[F.count_if(F.coalesce(failures[s], F.lit(False))).alias(f"_f_{i}") for i, s in enumerate(subjects)],
        F.count(F.lit(1)).alias("_total"),
    )
    return _report(agg, check, subjects)


def not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Required columns hold no nulls."""
    return row_checks(df, "not_null", {c: F.col(c).isNull() for c in cols})


def accepted_values(df: DataFrame, col: str, allowed: list[str], subject: str | None = None) -> DataFrame:
    """Values belong to ``allowed`` (exact match); nulls fail."""
    c = F.col(col)
    return row_checks(df, "accepted_values", {subject or col: c.isNull() | ~c.isin(*allowed)})


def unique_key(df: DataFrame, keys: list[str], subject: str | None = None) -> DataFrame:
    """The key is never null and never shared: failed rows are those breaking either rule."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    agg = counted.agg(
        F.coalesce(F.sum(F.when(any_null | (F.col("_n") > 1), F.col("_n"))), F.lit(0)).alias("_f_0"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_total"),
    )
    return _report(agg, "unique_key", [subject or ",".join(keys)])


def single_report(df: DataFrame, check: str, subject: str, failed: Column, total: Column) -> DataFrame:
    """A report row from one aggregate over ``df``."""
    agg = df.agg(failed.alias("_f_0"), total.alias("_total"))
    return _report(agg, check, [subject])


def rollup_dominance(
    mart: DataFrame, period: str, level_col: str, total_level: str, measure: str, subject: str | None = None
) -> DataFrame:
    """Each period's total row is at least as large as every finer row of that period."""
    totals = mart.where(F.col(level_col) == total_level).groupBy(period).agg(F.max(measure).alias("_total_m"))
    finer = mart.where(F.col(level_col) != total_level).join(totals, period, "left")
    bad = F.col("_total_m").isNull() | (F.col(measure) > F.col("_total_m"))
    return single_report(finer, "rollup_dominance", subject or measure, F.count_if(bad), F.count(F.lit(1)))


def reconcile(left: DataFrame, right: DataFrame, keys: list[str], measure: str, subject: str) -> DataFrame:
    """Totals agree key by key; keys present on one side only fail."""
    l = left.groupBy(*keys).agg(F.sum(measure).alias("_l"))
    r = right.groupBy(*keys).agg(F.sum(measure).alias("_r"))
    both = l.join(r, keys, "full")
    bad = ~F.col("_l").eqNullSafe(F.col("_r")) | F.col("_l").isNull() | F.col("_r").isNull()
    return single_report(both, "reconcile", subject, F.count_if(bad), F.count(F.lit(1)))


def is_ipv4(text: Column) -> Column:
    """Four dot-separated decimal parts 0-255, no spaces."""
    part = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d|0\d{1,2})"
    return text.rlike(rf"^{part}\.{part}\.{part}\.{part}$")


def is_ipv6(text: Column) -> Column:
    """Only hex digits and colons, with at least two colons."""
    return text.rlike(r"^[0-9A-Fa-f:]+$") & (F.length(F.regexp_replace(text, "[^:]", "")) >= 2)
