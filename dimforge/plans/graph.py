"""Property graph of games, players and teams, built from box scores.

Vertices: one per game, player and team.  Edges: ``plays_in`` (player to
game, one per appearance) and player-to-player ``shares_team`` /
``plays_against`` pairs.  Box-score rows repeat, so every job first keeps one
row per (game, team, player): the one with the most points (null lowest),
then the largest player name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators import graph as g
from dimforge.operators import quality
from dimforge.operators.relational import distinct_by_key, keep_max_per_key
from dimforge.sources.storage import Workspace
from dimforge.sources.tables import read_table

FAMILY = "graph"
APPEARANCE_KEY = ["game_id", "team_id", "player_id"]


def workspace(spark: SparkSession, root: str) -> Workspace:
    return Workspace.for_inputs(spark, FAMILY, root, ["game_details", "games", "teams"])


def appearances(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """One box-score row per (game, team, player) under the points-then-name rule."""
    raw = read_table(spark, root, "game_details")
    if columns:
        raw = raw.select(*sorted(set(columns) | set(APPEARANCE_KEY) | {"pts", "player_name"}))
    return keep_max_per_key(raw, APPEARANCE_KEY, ["pts", "player_name"])


def _store(ws: Workspace, df: DataFrame, table: str, partition_col: str) -> DataFrame:
    ws.replace_partitions(df, table, [partition_col])
    return ws.read(table, df.schema)


def game_vertices(spark: SparkSession, root: str) -> DataFrame:
    """One vertex per game with home points, away points and the winning team."""
    games = distinct_by_key(
        read_table(spark, root, "games", ["game_id", "home_team_id", "visitor_team_id", "pts_home", "pts_away", "home_team_wins"]),
        ["game_id"],
    )
    winner = (
        F.when(F.col("home_team_wins") == 1, F.col("home_team_id"))
        .when(F.col("home_team_wins") == 0, F.col("visitor_team_id"))
    )
    v = g.vertices(games, F.col("game_id"), "game", pts_home=F.col("pts_home"), pts_away=F.col("pts_away"), winning_team=winner)
    return _store(workspace(spark, root), v, "vertices", "type").where(F.col("type") == "game")


def _player_aggregates(rows: DataFrame) -> DataFrame:
    return rows.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count_distinct("game_id").alias("number_of_games"),
        F.coalesce(F.sum("pts"), F.lit(0)).cast("bigint").alias("total_points"),
        F.sort_array(F.collect_set("team_id")).alias("teams"),
    )


def player_vertices(spark: SparkSession, root: str) -> DataFrame:
    """One vertex per player: name, games, total points and teams."""
    agg = _player_aggregates(appearances(spark, root, ["game_id", "team_id", "player_id", "player_name", "pts"]))
    v = g.vertices(
        agg, F.col("player_id"), "player",
        player_name=F.col("player_name"), number_of_games=F.col("number_of_games"),
        total_points=F.col("total_points"), teams=F.col("teams"),
    )
    return _store(workspace(spark, root), v, "vertices", "type").where(F.col("type") == "player")


def team_vertices(spark: SparkSession, root: str) -> DataFrame:
    """One vertex per team from the repeated team extract."""
    teams = distinct_by_key(read_table(spark, root, "teams"), ["team_id"])
    v = g.vertices(
        teams, F.col("team_id"), "team",
        abbreviation=F.col("abbreviation"), nickname=F.col("nickname"), city=F.col("city"),
        arena=F.col("arena"), year_founded=F.col("yearfounded"),
    )
    return _store(workspace(spark, root), v, "vertices", "type").where(F.col("type") == "team")


def plays_in_edges(spark: SparkSession, root: str) -> DataFrame:
    """One player-to-game edge per appearance with position, points and team."""
    rows = appearances(spark, root, ["game_id", "team_id", "player_id", "player_name", "pts", "start_position", "team_abbreviation"])
    e = g.edges(
        rows, F.col("player_id"), "player", F.col("game_id"), "game", "plays_in",
        start_position=F.col("start_position"), pts=F.col("pts"), team_id=F.col("team_id"),
        team_abbreviation=F.col("team_abbreviation"),
    )
    return _store(workspace(spark, root), e, "edges", "edge_type").where(F.col("edge_type") == "plays_in")


def player_pair_edges(spark: SparkSession, root: str) -> DataFrame:
    """Player pairs that met in a game: teammates ``shares_team``, opponents ``plays_against``."""
    rows = appearances(spark, root, ["game_id", "team_id", "player_id", "player_name", "pts"])
    return g.cooccurrence_edges(rows, "game_id", "player_id", "team_id", "pts", "shares_team", "plays_against")


def _player_vertex_fields(spark: SparkSession, root: str) -> DataFrame:
    v = player_vertices(spark, root)
    return v.select(
        "identifier",
        "type",
        g.prop("properties", "player_name").alias("player_name"),
        g.prop("properties", "number_of_games", "bigint").alias("number_of_games"),
        g.prop("properties", "total_points", "bigint").alias("total_points"),
    )


def player_edge_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per player vertex: best game and summed points over its ``plays_in`` edges."""
    v = _player_vertex_fields(spark, root)
    e = plays_in_edges(spark, root).select(
        F.col("subject_identifier").alias("identifier"),
        F.col("subject_type").alias("type"),
        g.prop("properties", "pts", "int").alias("pts"),
    )
    j = v.join(e, ["identifier", "type"])
    return j.groupBy(
        F.col("identifier").cast("bigint").alias("player_id"), "player_name", "number_of_games", "total_points"
    ).agg(
        F.max("pts").alias("max_points_in_game"),
        F.coalesce(F.sum("pts"), F.lit(0)).cast("bigint").alias("edge_points"),
    )


def player_pair_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Shared games over each end's career points (zero counted as one) per player pair."""
    pairs = player_pair_edges(spark, root)
    v = _player_vertex_fields(spark, root).select(
        F.col("identifier").cast("bigint").alias("_id"), "player_name", "total_points"
    )
    s = v.select(F.col("_id").alias("subject_player_id"), F.col("player_name").alias("subject_name"), F.col("total_points").alias("_s_tot"))
    o = v.select(F.col("_id").alias("object_player_id"), F.col("player_name").alias("object_name"), F.col("total_points").alias("_o_tot"))
    j = pairs.join(s, "subject_player_id").join(o, "object_player_id")

    def per_point(total: str):
        return F.col("num_games") / F.when(F.col(total) == 0, F.lit(1)).otherwise(F.col(total))

    return j.select(
        "subject_player_id", "subject_name", "object_player_id", "object_name", "edge_type", "num_games",
        per_point("_s_tot").cast("double").alias("subject_games_per_point"),
        per_point("_o_tot").cast("double").alias("object_games_per_point"),
    )


def graph_totals_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Each player vertex's point total equals the sum over its ``plays_in`` edges."""
    v = _player_vertex_fields(spark, root).select(F.col("identifier").alias("player"), F.col("total_points").alias("points"))
    e = plays_in_edges(spark, root).select(
        F.col("subject_identifier").alias("player"),
        F.coalesce(g.prop("properties", "pts", "bigint"), F.lit(0)).alias("points"),
    )
    return quality.reconcile(v, e, ["player"], "points", "player_points")
