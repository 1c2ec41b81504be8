"""Coverage of the calendar and reconciliation with published totals.

These plans answer "what is loaded, what is waiting, what is missing" from
the stored tables, the queue and the document verdicts, and compare the
league's published season totals with sums of the stored lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators import calendar as cal
from courtside.operators.dimensions import lines_in_listed_games, player_names
from courtside.operators.merge import merge_latest, version, with_versions
from courtside.plans import documents as docs
from courtside.plans.ingest import YEAR_VALUES, season_rows
from courtside.plans.player_reports import with_games_played


def accepted_sources(boxscores: DataFrame, game_pages: DataFrame, calendar: DataFrame,
                     team_list: DataFrame) -> DataFrame:
    """Per site id: whether an accepted box score and an accepted page exist."""
    box = (docs.boxscore_verdicts(boxscores, calendar).where("accepted")
           .select("source_id").distinct().withColumn("has_boxscore", F.lit(True)))
    pages = (docs.page_verdicts(game_pages, team_list).where("accepted")
             .select("source_id").distinct().withColumn("has_page", F.lit(True)))
    both = box.join(pages, "source_id", "full")
    return both.select("source_id", F.coalesce("has_page", F.lit(False)).alias("has_page"),
                       F.coalesce("has_boxscore", F.lit(False)).alias("has_boxscore"))


def missing_game_documents(work_items: DataFrame, calendar: DataFrame, game_pages: DataFrame,
                           boxscores: DataFrame, game_list: DataFrame,
                           team_list: DataFrame) -> DataFrame:
    """Every requested game: stored or not, and whether its documents are at hand."""
    requested = cal.expand_game_requests(work_items.dropDuplicates(["item_id"]), calendar)
    per_game = requested.groupBy("season", "game", "source_id").agg(
        F.count_distinct("item_id").alias("requests"))
    sources = accepted_sources(boxscores, game_pages, calendar, team_list)
    stored = game_list.select("season", "game").distinct().withColumn("stored", F.lit(True))
    out = (per_game.join(sources, "source_id", "left")
           .join(stored, ["season", "game"], "left"))
    return out.select("season", "game", "source_id",
                      F.coalesce("has_page", F.lit(False)).alias("has_page"),
                      F.coalesce("has_boxscore", F.lit(False)).alias("has_boxscore"),
                      F.coalesce("stored", F.lit(False)).alias("stored"), "requests")


def season_coverage(calendar: DataFrame, game_list: DataFrame, game_pages: DataFrame,
                    boxscores: DataFrame, team_list: DataFrame) -> DataFrame:
    """Per calendar season: stored, fetched-and-waiting, missing and out-of-range games."""
    cal_small = F.broadcast(calendar.select("season", "first_id", "n_games"))
    games = game_list.select("season", "game").join(cal_small, "season")
    in_range = (F.col("game") >= 1) & (F.col("game") <= F.col("n_games"))
    stored_counts = games.groupBy("season").agg(
        F.count_distinct(F.when(in_range, F.col("game"))).alias("stored"),
        F.count_if(~in_range).alias("outside"))
    ready = accepted_sources(boxscores, game_pages, calendar, team_list).where(
        F.col("has_page") & F.col("has_boxscore")).select("source_id")
    ready = cal.in_calendar(ready, calendar).where("in_calendar").select("season", "game")
    waiting = (ready.join(game_list.select("season", "game"), ["season", "game"], "left_anti")
               .groupBy("season").agg(F.count_distinct("game").alias("fetched")))
    out = (calendar.select("season", "n_games")
           .join(stored_counts, "season", "left").join(waiting, "season", "left"))
    stored = F.coalesce("stored", F.lit(0))
    fetched = F.coalesce("fetched", F.lit(0))
    return out.select("season", "n_games", stored.alias("stored"), fetched.alias("fetched"),
                      (F.col("n_games") - stored - fetched).cast("long").alias("missing"),
                      F.coalesce("outside", F.lit(0)).alias("outside"))


def published_season_totals(season_pages: DataFrame) -> DataFrame:
    """Season totals as a season ingest into an empty table would store them."""
    rows, _ = season_rows(season_pages)
    incoming = with_versions(
        rows.select("name", "season", "number", "team", *YEAR_VALUES,
                    version(F.col("fetched_at"), F.col("fetch_id"), None, F.col("row_no"))
                    .alias("_v")),
        F.col("_v"), ["number", "team"]).drop("_v")
    return merge_latest(None, incoming, ["name", "season"], ["number", "team", *YEAR_VALUES],
                        ["number", "team"])


def season_totals_reconciliation(season_pages: DataFrame, game_stats: DataFrame,
                                 game_list: DataFrame, player_list: DataFrame) -> DataFrame:
    """Published season totals beside the sums of stored lines, per name and season."""
    page = published_season_totals(season_pages).select(
        "name", "season", F.col("games").cast("long").alias("page_games"),
        F.col("points").cast("long").alias("page_points"),
        F.col("playing_seconds").cast("long").alias("page_seconds"))
    sums = [F.sum("points").alias("fact_points"), F.sum("seconds").alias("fact_seconds")]
    facts = with_games_played(lines_in_listed_games(game_stats, game_list), sums,
                              ("name", "season"), player_names(player_list)
                              ).withColumnRenamed("games", "fact_games")
    both = page.join(facts, ["name", "season"], "full")
    same = lambda a, b: F.coalesce(F.col(a) == F.col(b), F.lit(False))
    matches = same("page_games", "fact_games") & same("page_points", "fact_points") & \
        same("page_seconds", "fact_seconds")
    return both.select("name", "season", "page_games", "fact_games", "page_points",
                       "fact_points", "page_seconds", "fact_seconds", matches.alias("matches"))
