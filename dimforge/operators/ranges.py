"""Range lookups (an address inside a numbered range) as a binned equi-join.

Spark has no interval join; a plain non-equi join of events against ranges
is a nested loop.  Each range is exploded into the fixed-width bins it
overlaps, each key goes to its single bin, and the join is an equi-join on the
bin followed by the exact ``start <= key <= end`` test.  Non-overlapping
ranges put at most ``2^(32 - bin_bits) + ranges`` rows on the range side, a
bound that does not grow with the event data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d|0\d{1,2})"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"

BROADCAST_MAX_ROWS = 2_000_000


def ipv4_number(text: Column) -> Column:
    """a.b.c.d as a*2^24 + b*2^16 + c*2^8 + d for well-formed IPv4 text, else null."""
    parts = F.split(text, r"\.")
    num = F.lit(0).cast("bigint")
    for i in range(4):
        num = num * 256 + F.element_at(parts, i + 1).cast("bigint")
    return F.when(text.rlike(IPV4_PATTERN), num)


def broadcast_if_small(side: DataFrame) -> DataFrame:
    """``side`` of a join, to be broadcast if its row count is within ``BROADCAST_MAX_ROWS``.

    Without this, the other side is shuffled before adaptive execution has measured this one.
    """
    return F.broadcast(side) if side.count() <= BROADCAST_MAX_ROWS else side


def range_lookup(
    df: DataFrame,
    key: Column,
    ranges: DataFrame,
    start: str,
    end: str,
    carry: list[str],
    bin_bits: int = 16,
) -> DataFrame:
    """Left-join ``df`` to the range containing ``key`` (ranges must not overlap).

    The binned range side is broadcast only when its row count is within
    ``BROADCAST_MAX_ROWS``; otherwise both sides shuffle on the bin.
    """
    shift = 32 - bin_bits if bin_bits < 32 else 0
    binned = ranges.select(
        F.col(start).alias("_rs"), F.col(end).alias("_re"), *carry,
        F.explode(F.sequence(F.shiftright(F.col(start), shift), F.shiftright(F.col(end), shift))).alias("_bin"),
    )
    keyed = df.withColumn("_key", key).withColumn("_bin", F.shiftright(F.col("_key"), shift))
    right = broadcast_if_small(binned)
    cond = (keyed["_bin"] == right["_bin"]) & (keyed["_key"] >= right["_rs"]) & (keyed["_key"] <= right["_re"])
    j = keyed.join(right, cond, "left")
    return j.drop("_rs", "_re", "_key").drop(keyed["_bin"]).drop(right["_bin"])
