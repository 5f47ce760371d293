"""Property-graph tables: typed vertices and typed edges with JSON property bags.

Vertices are ``(identifier, type, properties)``; edges are
``(subject_identifier, subject_type, object_identifier, object_type,
edge_type, properties)``.  Properties are JSON object text with null values
kept, read back with ``get_json_object``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.jsonprops import json_object


def vertices(df: DataFrame, identifier: Column, vertex_type: str, **props: Column) -> DataFrame:
    """One vertex per input row."""
    return df.select(
        identifier.cast("string").alias("identifier"),
        F.lit(vertex_type).alias("type"),
        json_object(**props).alias("properties"),
    )


def edges(
    df: DataFrame,
    subject: Column,
    subject_type: str,
    obj: Column,
    object_type: str,
    edge_type: str,
    **props: Column,
) -> DataFrame:
    """One edge per input row."""
    return df.select(
        subject.cast("string").alias("subject_identifier"),
        F.lit(subject_type).alias("subject_type"),
        obj.cast("string").alias("object_identifier"),
        F.lit(object_type).alias("object_type"),
        F.lit(edge_type).alias("edge_type"),
        json_object(**props).alias("properties"),
    )


def cooccurrence_edges(
    members: DataFrame,
    group: str,
    member: str,
    side: str,
    measure: str,
    same_side: str,
    other_side: str,
) -> DataFrame:
    """Member pairs that share a group, once per pair with subject id > object id.

    ``edge_type`` is ``same_side`` when both members are on the same side of
    the group, else ``other_side``.  Per (subject, object, edge type): the
    number of shared groups and each side's summed measure (null as 0).

    The pairs come from an equi-join on the group with a ``>`` residual, which
    halves the symmetric self-join.  The number of pairs per group grows with
    the square of the group's size, so this suits groups whose size is bounded
    by the domain (the players of one game), not open-ended groups.
    """
    a = members.select(
        F.col(group).alias("_g"), F.col(member).alias("subject_player_id"),
        F.col(side).alias("_s_side"), F.coalesce(F.col(measure), F.lit(0)).alias("_s_m"),
    )
    b = members.select(
        F.col(group).alias("_g"), F.col(member).alias("object_player_id"),
        F.col(side).alias("_o_side"), F.coalesce(F.col(measure), F.lit(0)).alias("_o_m"),
    )
    pairs = a.join(b, "_g").where(F.col("subject_player_id") > F.col("object_player_id"))
    kind = F.when(F.col("_s_side") == F.col("_o_side"), F.lit(same_side)).otherwise(F.lit(other_side))
    return pairs.groupBy("subject_player_id", "object_player_id", kind.alias("edge_type")).agg(
        F.count(F.lit(1)).alias("num_games"),
        F.sum("_s_m").cast("bigint").alias("subject_points"),
        F.sum("_o_m").cast("bigint").alias("object_points"),
    )


def prop(properties: Column | str, name: str, cast: str | None = None) -> Column:
    """Read one property of a JSON property bag."""
    c = F.col(properties) if isinstance(properties, str) else properties
    v = F.get_json_object(c, f"$.{name}")
    return v.cast(cast) if cast else v
