"""Match tables laid out for shuffle-free joins, and the joins over them."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.timeparse import within
from dimforge.sources.layout import bucketed_table
from dimforge.sources.storage import Workspace
from dimforge.sources.tables import read_table

FAMILY = "matches"
BUCKETS = 16


def workspace(spark: SparkSession, root: str) -> Workspace:
    return Workspace.for_inputs(spark, FAMILY, root, ["matches", "match_details"])


def write_bucketed(spark: SparkSession, root: str, buckets: int = BUCKETS) -> tuple[str, str]:
    """Write matches (partitioned by completion day) and match details, both bucketed on match id.

    Returns the two table names.  Tables are external catalog tables whose
    files live in the job's workspace.
    """
    ws = workspace(spark, root)
    tag = uuid.uuid4().hex[:8]
    matches = read_table(spark, root, "matches").withColumn("completion_day", F.to_date("completion_date"))
    details = read_table(spark, root, "match_details")
    m_name = bucketed_table(matches, f"matches_bucketed_{tag}", ws.path(f"matches_bucketed_{tag}"), "match_id", buckets, ["completion_day"])
    d_name = bucketed_table(details, f"match_details_bucketed_{tag}", ws.path(f"match_details_bucketed_{tag}"), "match_id", buckets)
    return m_name, d_name


def bucketed_detail_join(spark: SparkSession, m_name: str, d_name: str) -> DataFrame:
    """Match details with their match's completion day: a join of co-bucketed tables (no exchange)."""
    m = spark.table(m_name).select("match_id", "completion_day")
    d = spark.table(d_name)
    return d.join(m, "match_id", "left").select(
        "match_id", "player_gamertag", "player_total_kills", "player_total_deaths", "completion_day"
    )


def matches_bucketed_load(spark: SparkSession, root: str) -> DataFrame:
    """Write both tables bucketed alike and read the details back with their completion day."""
    m_name, d_name = write_bucketed(spark, root)
    return bucketed_detail_join(spark, m_name, d_name)


def match_player_kills(
    spark: SparkSession, root: str, start: dt.date = dt.date(2016, 1, 1), end: dt.date = dt.date(2016, 2, 1)
) -> DataFrame:
    """Match details of matches completed in ``[start, end)``, row by row."""
    m = read_table(spark, root, "matches", ["match_id", "playlist_id", "is_team_game", "completion_date"]).where(
        within("completion_date", start, end)
    )
    d = read_table(spark, root, "match_details")
    return d.join(m, "match_id").select(
        "match_id", "player_gamertag", "player_total_kills", "player_total_deaths",
        "playlist_id", "is_team_game", "completion_date",
    )


def playlist_kill_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist: matches, joined player rows, total and mean kills."""
    m = read_table(spark, root, "matches", ["match_id", "playlist_id"])
    d = read_table(spark, root, "match_details", ["match_id", "player_total_kills"])
    j = d.join(m, "match_id")
    return j.groupBy("playlist_id").agg(
        F.count_distinct("match_id").alias("num_matches"),
        F.count(F.lit(1)).alias("player_rows"),
        F.sum("player_total_kills").cast("bigint").alias("total_kills"),
        F.avg("player_total_kills").alias("avg_kills"),
    )
