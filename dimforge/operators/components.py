"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.sources.storage import checkpoint_root, delete_folder

_LINKS_PER_TASK = 500_000
_LEAST_TASKS = 16


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links``.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction does not matter.  Nodes
    whose links are all to themselves are components of their own; rows with a null are ignored.

    Every node's neighbours are linked to the smallest of them instead, first those above the node
    and then those below, until nothing changes.  The number of links never grows, a few rounds
    suffice, and each round is written to the shared checkpoint folder, so lineage stays short.  A
    round's table is deleted once the next one is stored.
    """
    spark = links.sparkSession
    folder = f"{checkpoint_root(spark)}/components-{uuid.uuid4().hex}"
    links = links.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ordered.write.parquet(f"{folder}/0")
    current = spark.read.schema(ordered.schema).parquet(f"{folder}/0")
    mark = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
    before = mark(current)
    for step in range(1, max_rounds + 1):
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b")
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("hub"), F.least("a", "low").alias("low"))
        above = both.join(lowest, F.col("a") == F.col("hub")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        loops = current.where("a = b")
        above = above.union(loops).distinct()
        lowest = above.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "hub")
        below = above.join(lowest, F.col("a") == F.col("hub")).select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
        # Few links need few files; the number of tasks follows the number of links.
        tasks = max(_LEAST_TASKS, before[0] // _LINKS_PER_TASK)
        below.select("l.a", "l.b").distinct().coalesce(tasks).write.parquet(f"{folder}/{step}")
        current = spark.read.schema(ordered.schema).parquet(f"{folder}/{step}")
        delete_folder(spark, f"{folder}/{step - 1}")
        after = mark(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    return current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
