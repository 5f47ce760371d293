"""User accounts that belong together because they share devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.components import connected_components
from dimforge.sources.tables import read_table


def linked_groups(links: DataFrame, member: str, shared: str) -> DataFrame:
    """Groups of ``member`` values joined by chains of common ``shared`` values.

    Returns a row per member: ``member``, ``group_id`` (the group's smallest member), and the group's numbers of distinct
    members and shared values, ``num_members`` and ``num_shared``.  Links with a null join nothing.
    """
    # One letter before each value tells both sides of the graph apart.
    edges = links.select(F.concat(F.lit("m"), F.col(member)).alias("a"), F.concat(F.lit("s"), F.col(shared).cast("string")).alias("b"))
    nodes = connected_components(edges).select("component", F.substring("node", 1, 1).alias("side"), F.expr("substring(node, 2)").alias("value"))
    members = F.when(F.col("side") == "m", F.col("value"))
    groups = nodes.groupBy("component").agg(F.min(members).alias("group_id"), F.count(members).alias("num_members"), F.count_if(F.col("side") == "s").alias("num_shared"))
    return nodes.where("side = 'm'").join(groups, "component").select(F.col("value").alias(member), "group_id", "num_members", "num_shared")


def user_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of users who used the same known devices, directly or through a chain of other users."""
    used = read_table(spark, root, "web_events", ["user_id", "device_id"]).where("user_id IS NOT NULL AND device_id IS NOT NULL").distinct()
    known = used.join(read_table(spark, root, "devices", ["device_id"]), "device_id", "left_semi")
    return linked_groups(known, "user_id", "device_id").withColumnsRenamed({"num_members": "num_users", "num_shared": "num_devices"})
