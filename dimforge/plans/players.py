"""Cumulative player dimension and its type 2 history, from ``player_seasons``.

``player_snapshots`` holds one row per player and season from the player's
first season to the latest season in the table: the season history (oldest
first), the latest non-null attributes, a scoring tier, the seasons since the
player last played and an active flag.  ``player_scd`` holds the runs of
equal (tier, active) values published as of a season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators import cumulative as cum
from dimforge.operators import scd
from dimforge.operators.relational import distinct_by_key
from dimforge.sources.storage import Workspace
from dimforge.sources.tables import read_table

FAMILY = "players"
KEY = "player_name"
ATTRS = ["height", "college", "country", "draft_year", "draft_round", "draft_number"]
STATS = ["gp", "pts", "reb", "ast"]
TRACKED = ["scoring_class", "is_active"]


def workspace(spark: SparkSession, root: str) -> Workspace:
    return Workspace.for_inputs(spark, FAMILY, root, ["player_seasons"])


def player_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per (player, season); repeated rows of a key are copies."""
    raw = read_table(spark, root, "player_seasons", [KEY, *ATTRS, "season", *STATS])
    return distinct_by_key(raw, [KEY, "season"])


def _backfill(rows: DataFrame, last_season) -> DataFrame:
    return cum.history_backfill(
        rows, KEY, "season", ATTRS, STATS, last_season, "season_stats", "current_season",
        cum.scoring_tier, "pts", "scoring_class",
    )


def _step(prev: DataFrame, cur: DataFrame, season: int) -> DataFrame:
    return cum.history_step(
        prev, cur, KEY, season, "season", ATTRS, STATS, "season_stats", "current_season",
        cum.scoring_tier, "pts", "scoring_class",
    )


def snapshot_schema(spark: SparkSession, root: str):
    return _backfill(player_rows(spark, root), F.lit(0)).schema


def _season_span(rows: DataFrame) -> tuple[int, int]:
    """First and latest season (one small aggregate)."""
    lo, hi = rows.agg(F.min("season"), F.max("season")).first()
    return int(lo), int(hi)


def player_snapshot_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every season's snapshot in one pass, written partitioned by season."""
    ws = workspace(spark, root)
    rows = player_rows(spark, root)
    snap = _backfill(rows, rows.agg(F.max("season")).scalar())
    ws.replace_partitions(snap, "player_snapshots", ["current_season"])
    ws.mark_done("player_snapshots", "all")
    return ws.read("player_snapshots", snap.schema)


def stored_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The stored snapshots, built once per workspace."""
    ws = workspace(spark, root)
    if not ws.completed("player_snapshots"):
        return player_snapshot_backfill(spark, root)
    return ws.read("player_snapshots", snapshot_schema(spark, root))


def player_snapshot_step(spark: SparkSession, root: str, season: int | None = None) -> DataFrame:
    """Advance the stored snapshot of ``season - 1`` by that season's rows; replaces ``season``."""
    ws = workspace(spark, root)
    rows = player_rows(spark, root)
    if season is None:
        season = _season_span(rows)[1]
    schema = snapshot_schema(spark, root)
    prev = stored_snapshots(spark, root).where(F.col("current_season") == F.lit(season - 1))
    out = _step(prev, rows.where(F.col("season") == F.lit(season)), season)
    with ws.staged(out, f"player_step-{season}") as staged:
        ws.replace_partitions(staged, "player_snapshots", ["current_season"])
    return ws.read_partition("player_snapshots", "current_season", season, schema)


def player_snapshot_fold(spark: SparkSession, root: str) -> DataFrame:
    """Apply the one-season step from the first season to the latest, storing each round.

    Every round reads the previous round's stored partition, so lineage stays
    one step deep and a stopped fold resumes from the last stored season.
    """
    ws = workspace(spark, root)
    rows = player_rows(spark, root)
    first, last = _season_span(rows)
    schema = snapshot_schema(spark, root)
    empty = spark.createDataFrame([], schema)

    def build(season: int) -> DataFrame:
        prev = empty if season == first else ws.read_partition("player_fold", "current_season", season - 1, schema)
        return _step(prev, rows.where(F.col("season") == F.lit(season)), season)

    ws.run_steps("player_fold", list(range(first, last + 1)), build, "current_season")
    return ws.read("player_fold", schema)


def latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each player's snapshot for the latest season (every player has one)."""
    snaps = stored_snapshots(spark, root)
    latest = player_rows(spark, root).agg(F.max("season")).scalar()
    return snaps.where(F.col("current_season") == latest)


def player_history_unnest(spark: SparkSession, root: str) -> DataFrame:
    """One row per played season, restored from the newest snapshot's history."""
    snap = latest_snapshots(spark, root)
    return snap.select(KEY, F.inline("season_stats")).select(KEY, "season", *STATS)


def player_improvement_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Last played season's points over the first's, read from the newest snapshot."""
    snap = latest_snapshots(spark, root)
    first, last, ratio = cum.first_last_ratio(F.col("season_stats"), "pts")
    return snap.select(
        KEY,
        first.alias("first_season_pts"),
        last.alias("last_season_pts"),
        ratio.alias("improvement_ratio"),
    )


def top_player_improvements(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` players with the largest improvement ratio (a distributed top-k)."""
    ratios = player_improvement_ratio(spark, root).where(F.col("improvement_ratio").isNotNull())
    order = [F.col("improvement_ratio").desc(), F.col(KEY).asc()]
    top = ratios.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), KEY, "improvement_ratio"
    )


# -- type 2 history -------------------------------------------------------------------


def _scd_backfill(snaps: DataFrame, as_of: int) -> DataFrame:
    return scd.scd2_backfill(snaps, KEY, "current_season", TRACKED, as_of, "start_season", "end_season", "current_season")


def player_scd_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Runs of equal (tier, active) per player, published as of the latest season."""
    ws = workspace(spark, root)
    snaps = stored_snapshots(spark, root)
    latest = _season_span(player_rows(spark, root))[1]
    hist = _scd_backfill(snaps, latest)
    ws.replace_partitions(hist, "player_scd", ["current_season"])
    return ws.read_partition("player_scd", "current_season", latest, hist.schema)


def player_scd_step(spark: SparkSession, root: str, season: int | None = None) -> DataFrame:
    """Advance the history published at ``season - 1`` by the snapshot of ``season``."""
    ws = workspace(spark, root)
    if season is None:
        season = _season_span(player_rows(spark, root))[1]
    snaps = stored_snapshots(spark, root)
    schema = _scd_backfill(snaps, 0).schema
    prev = ws.ensure_partition(
        "player_scd", "current_season", season - 1, lambda: _scd_backfill(snaps, season - 1), schema
    )
    cur = snaps.where(F.col("current_season") == F.lit(season))
    out = scd.scd2_step(prev, cur, KEY, TRACKED, season, "start_season", "end_season", "current_season")
    with ws.staged(out, f"player_scd-{season}") as staged:
        ws.replace_partitions(staged, "player_scd", ["current_season"])
    return ws.read_partition("player_scd", "current_season", season, schema)


def player_scd_as_of(spark: SparkSession, root: str, at: int = 2010) -> DataFrame:
    """Each player's run covering season ``at``, from the history published at the latest season."""
    hist = player_scd_backfill(spark, root)
    return scd.scd2_as_of(hist, at, "start_season", "end_season").select(
        KEY, "scoring_class", "is_active", "start_season", "end_season"
    )
