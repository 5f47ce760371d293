"""JSON property bags for graph vertices and edges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(**fields: Column) -> Column:
    """A JSON object text with the given keys; null values keep their keys."""
    return F.to_json(
        F.struct(*[c.alias(k) for k, c in fields.items()]),
        {"ignoreNullFields": "false"},
    )
