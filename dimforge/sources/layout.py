"""Physical layouts: partitioned, bucketed and clustered writes, and file statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def bucketed_table(
    df: DataFrame,
    name: str,
    path: str,
    key: str,
    buckets: int,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as an external catalog table hashed into ``buckets`` buckets on ``key``.

    Rows are first shuffled on the bucket key into a multiple of ``buckets``
    partitions, so each task writes a share of one bucket: few files, and as
    many tasks as any other shuffle.  Two tables bucketed alike on the join key
    join without an exchange.
    """
    shares = -(-int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // buckets)
    w = df.repartition(buckets * shares, key).write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    return name


def clustered(df: DataFrame, by: list[str], sort_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Range-partition on ``sort_cols`` and sort within partitions.

    A hash of the other columns ends the range key, so even rows that agree in
    all of ``sort_cols`` spread over several tasks.  The local sort groups equal
    values into runs that Parquet's dictionary and run-length encodings compress
    well.  ``by`` must be a prefix of ``sort_cols``.
    """
    if list(sort_cols[: len(by)]) != list(by):
        raise ValueError("partition columns must lead the sort columns")
    others = [c for c in df.columns if c not in sort_cols and "map<" not in df.schema[c].dataType.simpleString()]  # maps have no hash
    keys = [*sort_cols, F.xxhash64(*others)] if others else sort_cols
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*sort_cols)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], dynamic: bool = True) -> None:
    """Write partitioned Parquet; with ``dynamic`` only the partitions present are replaced."""
    w = df.write.mode("overwrite")
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.partitionBy(*partition_by).parquet(path)


def file_stats(spark: SparkSession, tables: dict[str, str], partition_col: str | None = None) -> DataFrame:
    """Bytes and file counts per table (and partition) from the listing of its files; none is opened."""
    frames = []
    for label, path in tables.items():
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
        value = F.regexp_extract("path", f"/{partition_col}=([^/]+)/", 1) if partition_col else F.lit(None).cast("string")
        value = F.when(value != "__HIVE_DEFAULT_PARTITION__", value)
        frames.append(files.select(F.lit(label).alias("table_name"), value.alias("partition"), F.col("length").alias("file_size")))
    allf = frames[0]
    for f in frames[1:]:
        allf = allf.unionByName(f)
    return allf.groupBy("table_name", "partition").agg(
        F.count(F.lit(1)).alias("num_files"), F.sum("file_size").cast("bigint").alias("total_bytes")
    )
