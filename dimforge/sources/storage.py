"""Job state kept as Parquet tables in a shared folder.

Incremental jobs (daily date lists, cumulative snapshots, type 2 history,
monthly metric arrays) keep their state as tables partitioned by period.
Each step reads only the partition it depends on and replaces only the
partition it produces, so a step can be re-run safely and a stopped job
resumes from the last period it finished.  Reading state back from storage
also cuts the lineage between steps, so a long fold never builds a deep plan.

The folder comes from the session: ``spark.checkpoint.dir`` names the shared
folder a cluster provides.  Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, reduce
from importlib import resources

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimforge.sources.tables import table_path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs keep their state in that shared folder"
        )
    return root.rstrip("/")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete an intermediate folder that the caller wrote itself and no longer reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def input_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path``, ``length`` and ``modified`` of every Parquet file under ``folder``; contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folder)
    return files.select("path", "length", F.col("modificationTime").alias("modified"))


def input_state(spark: SparkSession, inputs: list[str]) -> str:
    """A short text that changes when a Parquet file under one of ``inputs`` is added, removed or rewritten."""
    files = reduce(DataFrame.union, [input_files(spark, folder) for folder in inputs])
    row = files.select(F.xxhash64("path", "length", "modified").alias("h")).agg(F.count("h"), F.bit_xor("h")).first()
    return f"{row[0]}-{(row[1] or 0) & (1 << 64) - 1:016x}"


@cache
def code_version() -> str:
    """A digest of this package's source, so that results of other versions are never reused."""
    package = resources.files(__package__.partition(".")[0])
    digest = hashlib.sha1()
    for part in ("functions", "operators", "plans", "sources"):
        for entry in sorted(package.joinpath(part).iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".py"):
                digest.update(entry.read_bytes())
    return digest.hexdigest()[:12]


@contextmanager
def open_writers(spark: SparkSession, files: int = 8) -> Iterator[None]:
    """Within the ``with`` block, tasks write up to ``files`` partitions side by side instead of sorting their rows first.

    For tables whose rows are already grouped by partition: each task meets few of them, and a sort of rows
    that were stored compressed would spill.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, files)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Workspace:
    """A folder of named state tables for one job family over one input."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_inputs(cls, spark: SparkSession, family: str, inputs: str, tables: list[str]) -> "Workspace":
        """Workspace of ``family`` over the ``tables`` it reads in the folder ``inputs``.

        Its path depends on the family, on the files of these tables and on this package's code.  A job that
        needs another's table reads it instead of rebuilding it, and changed input or code starts anew.
        """
        state = input_state(spark, [table_path(inputs, t) for t in tables])
        return cls(spark, f"{cls._home(spark, family, inputs)}/{code_version()}-{state}")

    @classmethod
    def lasting(cls, spark: SparkSession, family: str, inputs: str) -> "Workspace":
        """Workspace that stays while files are added: its jobs keep track of the files they have read."""
        return cls(spark, f"{cls._home(spark, family, inputs)}/{code_version()}")

    @classmethod
    def for_stream(cls, spark: SparkSession, family: str, inputs: str) -> "Workspace":
        """Workspace of streams, whose checkpoints outlast changes of the code."""
        return cls(spark, f"{cls._home(spark, family, inputs)}/stream")

    @staticmethod
    def _home(spark: SparkSession, family: str, inputs: str) -> str:
        return f"{checkpoint_root(spark)}/dimforge/{family}-{hashlib.sha1(inputs.rstrip('/').encode()).hexdigest()[:12]}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- reading -------------------------------------------------------------
    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).inputFiles()
            return True
        except AnalysisException:
            return False

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a stored table; with ``schema``, columns come back in its order.

        (Partition columns otherwise come last.)
        """
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.names)

    def read_partition(self, name: str, column: str, value, schema: StructType | None = None) -> DataFrame:
        """Rows of one partition; the filter prunes the directory listing."""
        return self.read(name, schema).where(F.col(column) == F.lit(value))

    def partition_values(self, name: str, column: str) -> list[str]:
        """Partition values present on storage, from the file listing (no scan)."""
        try:
            files = self.spark.read.parquet(self.path(name)).inputFiles()
        except AnalysisException:
            return []
        pat = re.compile(re.escape(column) + r"=([^/]+)/")
        return sorted({m.group(1) for f in files for m in [pat.search(f)] if m})

    # -- writing -------------------------------------------------------------
    def replace_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        """Write ``df``, replacing only the partitions it contains (dynamic overwrite)."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))

    @contextmanager
    def staged(self, df: DataFrame, name: str) -> Iterator[DataFrame]:
        """A stored copy of ``df`` that lasts as long as the ``with`` block.

        Used before replacing a partition that ``df`` itself reads from, and to
        evaluate a batch once that is used several times.
        """
        target = self.path(f"_staging/{name}-{uuid.uuid4().hex}")
        df.write.parquet(target)
        try:
            yield self.spark.read.schema(df.schema).parquet(target)
        finally:
            delete_folder(self.spark, target)

    # -- progress markers ------------------------------------------------------
    def mark_done(self, name: str, step: str) -> None:
        """Record that ``step`` of table ``name`` completed (idempotent)."""
        marker = self.spark.range(0, 1, 1, 1).select(F.lit(step).alias("step"))
        self.replace_partitions(marker.withColumn("done", F.col("step")), f"{name}__progress", ["done"])

    def done_steps(self, name: str) -> list[str]:
        return self.partition_values(f"{name}__progress", "done")

    def completed(self, name: str) -> bool:
        """Whether table ``name`` was written to the end."""
        return "all" in self.done_steps(name)

    # -- sequential folds ----------------------------------------------------
    def run_steps(self, name: str, steps: list, build, partition_col: str) -> None:
        """Run ``build(step)`` for each step in order, storing each as a partition.

        Each step writes exactly one partition and is marked as done after its
        write has committed, so a partition written in part never counts.
        Steps done are skipped up to the first missing one; from there every
        step is recomputed, because each step reads the partition of the one
        before.  A stopped job therefore resumes where it
        stopped, and a finished job is not recomputed.
        """
        done = set(self.done_steps(name))
        first_missing = next((i for i, s in enumerate(steps) if str(s) not in done), len(steps))
        for s in steps[first_missing:]:
            self.write_partition(build(s), name, partition_col, s)
            self.mark_done(name, str(s))

    def write_partition(self, df: DataFrame, name: str, column: str, value) -> None:
        """Replace partition ``column=value`` of table ``name`` with ``df`` (which holds only that value).

        Writes straight into the partition folder, which the output committer
        publishes on commit; reads of the table discover the partition column
        from the folder name.
        """
        df.drop(column).write.mode("overwrite").parquet(f"{self.path(name)}/{column}={value}")

    def ensure_partition(self, name: str, column: str, value, build, schema: StructType) -> DataFrame:
        """Read partition ``value`` of table ``name``, building and storing it first unless that was completed."""
        if str(value) not in self.done_steps(name):
            self.replace_partitions(build(), name, [column])
            self.mark_done(name, str(value))
        return self.read_partition(name, column, value, schema)
