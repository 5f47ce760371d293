"""Physical layouts and stored copies: hot values are split, file counts are right, nothing is left over."""

import tempfile

import pytest
from pyspark.sql import functions as F

from dimforge.operators.web import min_consecutive_gap
from dimforge.sources import layout
from dimforge.sources.storage import Workspace


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="dimforge-layout-")


def test_rows_that_agree_in_all_sort_columns_spread_over_tasks(spark):
    rows = spark.range(20_000).select(F.lit("2023-01-01").alias("day"), F.lit("Chrome").alias("browser"), "id")
    laid = layout.clustered(rows, ["day"], ["day", "browser"], partitions=8)
    sizes = [r["count"] for r in laid.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and len(sizes) == 8 and max(sizes) < 5_000


def test_file_stats_count_the_files_of_each_partition(spark, folder):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "id int, day string").repartition(1)
    layout.write_partitioned(rows, f"{folder}/t", ["day"])
    rows.where("day = 'b'").write.mode("append").partitionBy("day").parquet(f"{folder}/t")
    stats = {r.partition: r for r in layout.file_stats(spark, {"t": f"{folder}/t"}, "day").collect()}
    assert {k: r.num_files for k, r in stats.items()} == {"a": 1, "b": 2, None: 1}
    assert all(r.total_bytes > 0 and r.table_name == "t" for r in stats.values())


def test_smallest_gap_keeps_the_number_of_rows(spark):
    times = ["10:00:00", "10:00:00", "10:00:59.9", "10:01:00.1", "11:00:00"]
    rows = [("a", f"2023-01-01 {t}") for t in times] + [("b", "2023-01-01 10:00:00")] * 2
    df = spark.createDataFrame(rows, "user string, t string").select("user", F.col("t").cast("timestamp_ntz").alias("t"))
    assert [tuple(r) for r in min_consecutive_gap(df, ["user"], "t").collect()] == [("a", 200_000, 5)]


def test_a_partition_without_its_mark_is_built_again(spark, folder):
    ws = Workspace(spark, folder)
    built = []

    def build(step):
        built.append(step)
        return spark.range(1).select("id", F.lit(step).alias("step"))

    ws.run_steps("t", [1, 2], build, "step")
    ws.write_partition(build(3), "t", "step", 3)  # as a writer leaves it that stops before the mark
    ws.run_steps("t", [1, 2, 3], build, "step")
    assert built == [1, 2, 3, 3] and ws.done_steps("t") == ["1", "2", "3"]


def test_staged_copies_go_after_use(spark, folder):
    ws = Workspace(spark, folder)
    with ws.staged(spark.range(3), "copy") as copy:
        path = copy.inputFiles()[0].rsplit("/", 1)[0]
        assert copy.count() == 3
    assert spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).count() == 0 and "copy-" in path
