"""Streaming jobs: exactly-once dedup, late-row-correcting growth accounting, host hit counts."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.timeparse import month_bounds, parse_event_time, within
from dimforge.operators import growth as gr
from dimforge.plans.webdata import DEFAULT_MONTH
from dimforge.sources.storage import Workspace
from dimforge.sources.tables import table_path

FAMILY = "streaming"
DEDUP_KEY = ["game_id", "team_id", "player_id"]


def workspace(spark: SparkSession, root: str) -> Workspace:
    return Workspace.for_stream(spark, FAMILY, root)


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a file stream with the batch reader's schema.

    A table stored as a single file is streamed from its folder with a file
    name filter; a table stored as a folder is streamed as the folder.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    files = spark.read.parquet(path).inputFiles()
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(posixpath.dirname(files[0]))
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dedup_stream(source: DataFrame, keys: list[str], out_path: str, checkpoint: str):
    """Emit each key once to a Parquet table; the checkpoint holds the seen keys and progress.

    The file sink commits each batch exactly once (its metadata log names
    the files of committed batches), and the dedup state is restored from the
    checkpoint, so a restart neither repeats nor loses keys.
    """
    return (
        source.dropDuplicates(keys)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def game_details_stream_dedup(
    spark: SparkSession, root: str, source: DataFrame | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Box scores read as a stream, each (game, team, player) key written once.

    ``files_per_trigger`` bounds a batch, here and in the other streams; by default one batch takes all new files.
    """
    ws = workspace(spark, root)
    src = source if source is not None else stream_table(spark, root, "game_details", files_per_trigger)
    _run(dedup_stream(src, DEDUP_KEY, ws.path("game_details_dedup"), ws.path("_checkpoints/game_details_dedup")))
    return spark.read.schema(src.schema).parquet(ws.path("game_details_dedup"))


# -- host hit counts ------------------------------------------------------------------------


def host_hits_stream(
    spark: SparkSession, root: str, source: DataFrame | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Hits per (host, day) kept current as rows arrive, late rows included.

    A streaming aggregation without a watermark keeps every (host, day) count
    in state, so no row is ever too late.  Each batch emits the updated counts
    (update mode); ``foreachBatch`` replaces those keys in a table partitioned
    by day, rewriting only the days the batch touched.  Replaying a batch
    writes the same counts again, so the table is exact after a restart.
    """
    ws = workspace(spark, root)
    src = source if source is not None else stream_table(spark, root, "web_events", files_per_trigger)
    ts = parse_event_time("event_time")
    rows = src.where(F.col("host").isNotNull()).withColumn("event_date", F.to_date(ts)).where(F.col("event_date").isNotNull())
    counts = rows.groupBy("host", "event_date").agg(F.count(F.lit(1)).alias("hits"))
    table = "host_daily_hits"
    schema = "host string, hits bigint, event_date date"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        with ws.staged(batch.select("host", "hits", "event_date"), f"{table}-batch-{batch_id}") as updated:
            merge(updated, batch_id)

    def merge(updated: DataFrame, batch_id: int) -> None:
        dates = [r[0] for r in updated.select("event_date").distinct().collect()]
        if not dates:
            return
        if ws.exists(table):
            old = ws.read(table, spark.createDataFrame([], schema).schema).where(F.col("event_date").isin(*dates))
            kept = old.join(updated.select("host", "event_date"), ["host", "event_date"], "left_anti")
            merged = kept.unionByName(updated)
        else:
            merged = updated
        with ws.staged(merged, f"{table}-{batch_id}") as rows:
            ws.replace_partitions(rows, table, ["event_date"])

    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", ws.path("_checkpoints/host_daily_hits"))
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return ws.read(table, spark.createDataFrame([], schema).schema).select("host", "event_date", "hits")


# -- growth accounting --------------------------------------------------------------------------


def growth_accounting_stream(
    spark: SparkSession,
    root: str,
    source: DataFrame | None = None,
    month: dt.date = DEFAULT_MONTH,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Growth accounting kept current from a stream of hits, late rows included.

    Each batch reduces its rows to distinct (user, day) activity and keeps only
    pairs not seen before.  For the users with new activity, the timeline is
    recomputed from their whole activity, and the date partitions from the
    earliest new day onward are rewritten with those users' new rows beside
    everyone else's unchanged rows.  The timeline is written before the new
    activity is recorded, so a batch replayed after a failure redoes the same
    rewrite and then records the activity.
    """
    ws = workspace(spark, root)
    first, nxt = month_bounds(month)
    end = nxt - dt.timedelta(days=1)
    src = source if source is not None else stream_table(spark, root, "web_events", files_per_trigger)
    ts = parse_event_time("event_time")
    active = (
        src.where(F.col("user_id").isNotNull())
        .withColumn("_ts", ts)
        .where(within("_ts", first, nxt))
        .select("user_id", F.to_date("_ts").alias("active_date"))
    )
    act_table, timeline = "growth_stream_activity", "growth_stream_timeline"
    act_schema = spark.createDataFrame([], "user_id string, active_date date").schema
    tl_schema = gr.growth_timeline(spark.createDataFrame([], act_schema), "user_id", "active_date", end).schema

    def apply(batch: DataFrame, batch_id: int) -> None:
        days = batch.distinct()
        seen = ws.read(act_table, act_schema) if ws.exists(act_table) else spark.createDataFrame([], act_schema)
        with ws.staged(days.join(seen, ["user_id", "active_date"], "left_anti"), f"fresh-{batch_id}") as fresh:
            extend(seen, fresh, batch_id)

    def extend(seen: DataFrame, fresh: DataFrame, batch_id: int) -> None:
        earliest = fresh.agg(F.min("active_date")).first()[0]
        if earliest is None:
            return
        users = fresh.select("user_id").distinct()
        history = seen.join(users, "user_id", "left_semi").unionByName(fresh)
        redone = gr.growth_timeline(history, "user_id", "active_date", end).where(F.col("date") >= F.lit(earliest))
        if ws.exists(timeline):
            old = ws.read(timeline, tl_schema).where(F.col("date") >= F.lit(earliest))
            merged = old.join(users, "user_id", "left_anti").unionByName(redone)
        else:
            merged = redone
        with ws.staged(merged, f"timeline-{batch_id}") as rows:
            ws.replace_partitions(rows, timeline, ["date"])
        ws.append(fresh, act_table)

    q = (
        active.writeStream.foreachBatch(apply)
        .option("checkpointLocation", ws.path("_checkpoints/growth_stream"))
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return ws.read(timeline, tl_schema)


