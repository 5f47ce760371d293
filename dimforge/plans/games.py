"""Deduplicated box-score fact and the analyses built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators import facts, quality
from dimforge.operators.relational import distinct_by_key, find_duplicates
from dimforge.plans.graph import APPEARANCE_KEY, appearances
from dimforge.sources.layout import clustered
from dimforge.sources.storage import Workspace
from dimforge.sources.tables import read_table

FAMILY = "games"
MEASURES = ["fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl", "blk", "TO", "pf", "pts", "plus_minus"]


def workspace(spark: SparkSession, root: str) -> Workspace:
    return Workspace.for_inputs(spark, FAMILY, root, ["game_details", "games"])


def game_detail_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """(game, team, player) keys appearing more than once in the raw box scores."""
    return find_duplicates(read_table(spark, root, "game_details", APPEARANCE_KEY), APPEARANCE_KEY)


def build_fact(spark: SparkSession, root: str) -> DataFrame:
    """The box-score fact: one row per appearance with game date, season and flags."""
    details = appearances(spark, root)
    games = distinct_by_key(read_table(spark, root, "games", ["game_id", "game_date_est", "season", "home_team_id"]), ["game_id"])
    j = details.join(games, "game_id")
    measure_names = {m: ("m_turnovers" if m == "TO" else f"m_{m}") for m in MEASURES}
    return j.select(
        F.col("game_date_est").alias("dim_game_date"),
        F.col("season").alias("dim_season"),
        F.col("game_id").alias("dim_game_id"),
        F.col("team_id").alias("dim_team_id"),
        F.col("player_id").alias("dim_player_id"),
        F.col("player_name").alias("dim_player_name"),
        F.col("start_position").alias("dim_start_position"),
        (F.col("team_id") == F.col("home_team_id")).alias("dim_is_playing_at_home"),
        facts.comment_flag("comment", "DNP").alias("dim_did_not_play"),
        facts.comment_flag("comment", "DND").alias("dim_did_not_dress"),
        facts.comment_flag("comment", "NWT").alias("dim_not_with_team"),
        facts.minutes_played("min").alias("m_minutes"),
        *[F.col(m).alias(n) for m, n in measure_names.items()],
    )


def game_details_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """Build the fact, check its key is unique, then write it partitioned by game date.

    The fact is staged first so the key check and the publish read the same
    rows; a failing check stops the publish.  Re-running replaces the dates
    it covers (dynamic partition overwrite).
    """
    ws = workspace(spark, root)
    fact = build_fact(spark, root)
    with ws.staged(fact, "fct_game_details") as staged:
        check = quality.unique_key(staged, ["dim_game_id", "dim_team_id", "dim_player_id"]).first()
        if not check["passed"]:
            raise ValueError(f"fact key is not unique: {check['failed_rows']} rows share a key")
        # Range-cluster on (date, game) so each task writes few date folders (few, larger files)
        # while a busy date is still split across tasks.
        laid = clustered(staged, ["dim_game_date"], ["dim_game_date", "dim_game_id"])
        ws.replace_partitions(laid, "fct_game_details", ["dim_game_date"])
    ws.mark_done("fct_game_details", "all")
    return ws.read("fct_game_details", fact.schema)


def player_not_with_team_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per player: fact rows, rows flagged not with team, and their share."""
    ws = workspace(spark, root)
    fact = ws.read("fct_game_details", build_fact(spark, root).schema) if ws.completed("fct_game_details") else game_details_fact_load(spark, root)
    return facts.flag_rate(fact, ["dim_player_id"], "dim_not_with_team", "num_games", "bad_games", "bad_game_pct")
