"""What a load changed: touched rows as they were against the rows as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.plans.ingest import ingest_games
from courtside.schemas import GAME_STATS
from courtside.session import new_folder
from courtside.sources.warehouse import Warehouse

LINE_KEY = ["game_id", "player_id"]
COMPARED = [c for c in GAME_STATS.fieldNames() if c not in LINE_KEY]


def line_changes(wh: Warehouse, before: DataFrame) -> DataFrame:
    """Player lines that differ from ``before`` (``game_id, player_id, stored``), with their game.

    ``before`` holds every touched key once, with its former row or null.
    Nulls equal each other.  Only the partitions of the touched games are read.
    """
    games = wh.read("game_list").select(F.col("id").alias("game_id"), "season", "game", "block")
    touched = wh.stage(before.join(games, "game_id"), "touched")
    lines = wh.possible_partners("game_stats", touched, "game_id").select(
        *LINE_KEY, F.struct(*COMPARED).alias("now"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"now.{c}")), F.lit(c)) for c in COMPARED]))
    new = F.col("stored").isNull()
    return touched.join(lines, LINE_KEY).select(
        "season", "game", "player_id", F.when(new, "added").otherwise("changed").alias("change"),
        F.when(new, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
        F.col("stored.points").alias("points_before"), F.col("now.points").alias("points_after")
        ).where((F.col("change") == "added") | (F.size("changed_columns") > 0))


def ingest_with_log(wh: Warehouse, game_pages: DataFrame, boxscores: DataFrame,
                    calendar: DataFrame) -> DataFrame:
    """Load game documents and list every player line that the load added or changed.

    ``changed_columns`` names the columns that differ, in the table's order,
    and is empty for added lines.  The log is kept in a folder of its own, so
    it stays as it is when later loads go on.
    """
    folder = new_folder(wh.spark, "change-log")
    ingest_games(wh, game_pages, boxscores, calendar, before=f"{folder}/before")
    line_changes(wh, wh.spark.read.parquet(f"{folder}/before")).write.parquet(f"{folder}/changes")
    wh.clear_staged()
    return wh.spark.read.parquet(f"{folder}/changes")
