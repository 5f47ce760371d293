"""Stable hashes for assignment and surrogate ids.

``hash_bucket`` is the classic experiment bucketing rule: the first 8 hex
digits of the MD5 of ``salt + ':' + id`` read as an unsigned number, modulo
the number of buckets.  It is deterministic across processes, languages and
engines (DuckDB gives the same value), unlike per-process hash seeds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(salt: str | Column, ident: Column | str, buckets: int = 10000) -> Column:
    """Bucket in ``[0, buckets)`` for ``ident`` under ``salt``."""
    ident_c = F.col(ident) if isinstance(ident, str) else ident
    salt_c = F.lit(salt) if isinstance(salt, str) else salt
    digest = F.md5(F.concat(salt_c, F.lit(":"), ident_c))
    word = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(word, F.lit(buckets).cast("bigint"))


def stable_id64(*cols: Column | str) -> Column:
    """Non-null 64-bit hash of several columns (xxHash64, fixed seed)."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])
