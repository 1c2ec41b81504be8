"""Ingest jobs: load fetched documents into a warehouse and report the result.

Each job creates a fresh warehouse folder under the session's shared folder
(``spark.checkpoint.dir``), loads the stored tables of ``tables_dir`` into it,
applies the documents of ``tables_dir`` and returns the resulting table.  A
deployment keeps one long-lived warehouse instead and calls the plans in
:mod:`courtside.plans.ingest` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import calendar as cal
from courtside.plans import changes
from courtside.plans import ingest as ing
from courtside.plans import team_reports as tr
from courtside.session import new_folder
from courtside.sources.tables import League
from courtside.sources.warehouse import Warehouse


def open_warehouse(spark: SparkSession, tables_dir: str, label: str = "warehouse") -> Warehouse:
    """A new warehouse holding the stored tables of ``tables_dir``."""
    t = League(spark, tables_dir)
    wh = Warehouse(spark, new_folder(spark, label))
    ing.bootstrap(wh, t.team_list, t.game_list, t.player_list, t.game_stats)
    return wh


def ingest_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the saved game pages and box scores; the resulting player lines by (season, game)."""
    t = League(spark, tables_dir)
    wh = open_warehouse(spark, tables_dir)
    ing.ingest_games(wh, t.game_pages, t.boxscores, t.season_calendar)
    return ing.stored_lines_with_games(wh)


def ingest_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the saved game documents; every player line that this added or changed."""
    t = League(spark, tables_dir)
    return changes.ingest_with_log(open_warehouse(spark, tables_dir), t.game_pages, t.boxscores,
                                   t.season_calendar)


def team_season_stats_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team season report over the tables after loading the saved game documents."""
    t = League(spark, tables_dir)
    wh = open_warehouse(spark, tables_dir)
    ing.ingest_games(wh, t.game_pages, t.boxscores, t.season_calendar)
    return tr.team_season_report(wh.table("game_list"), wh.table("game_stats"),
                                 wh.table("team_list"))


def ingest_season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the saved season statistics pages into the season totals table."""
    t = League(spark, tables_dir)
    wh = Warehouse(spark, new_folder(spark, "warehouse"))
    wh.create("year_stats")
    wh.create("rejects")
    ing.ingest_season_totals(wh, t.season_pages)
    return wh.table("year_stats")


def upsert_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge player ids and names of loadable box scores into the player table."""
    t = League(spark, tables_dir)
    wh = Warehouse(spark, new_folder(spark, "warehouse"))
    wh.load("team_list", t.team_list)
    wh.load("player_list", t.player_list.withColumn("bucket", ing.player_bucket(F.col("id"))))
    staged = ing.stage_game_documents(wh, t.game_pages, t.boxscores, t.season_calendar)
    choices = ing.page_choices(staged.pages)
    ing.merge_players(wh, ing.paired_lines(staged, choices))
    wh.clear_staged()
    return wh.table("player_list")


def register_new_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New ids for team names on accepted game pages that the team table lacks."""
    t = League(spark, tables_dir)
    staged = ing.game_documents(t.game_pages, t.boxscores, t.season_calendar, t.team_list)
    return ing.new_team_rows(staged.pages, t.team_list)


def resolve_matchup_team_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team ids of the home and away names of every accepted game page."""
    t = League(spark, tables_dir)
    staged = ing.game_documents(t.game_pages, t.boxscores, t.season_calendar, t.team_list)
    by_name = ing.team_ids_by_name(t.team_list)
    pages = staged.pages.where("accepted").select("fetch_id", "source_id", "home_team",
                                                  "away_team")
    pages = ing._resolve(pages, by_name, "home_team", "home_team_id")
    pages = ing._resolve(pages, by_name, "away_team", "away_team_id")
    return pages.select("fetch_id", "source_id", "home_team", "away_team", "home_team_id",
                        "away_team_id")


def assign_game_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game rows with new surrogate ids for loadable games not yet stored."""
    t = League(spark, tables_dir)
    staged = ing.game_documents(t.game_pages, t.boxscores, t.season_calendar, t.team_list)
    choices = ing.page_choices(staged.pages)
    teams = t.team_list.unionByName(ing.new_team_rows(staged.pages, t.team_list))
    return ing.new_game_rows(staged, choices, t.game_list, ing.team_ids_by_name(teams))


def _dedup_items(t: League) -> DataFrame:
    return t.work_items.dropDuplicates(["item_id"])


def load_work_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every queued request once and report its outcome.

    Valid game requests are served by one game ingest over the documents of
    all requested games; valid season requests by one season ingest over the
    requested seasons' pages -- set-based, not one job per request.
    """
    t = League(spark, tables_dir)
    items = _dedup_items(t)
    calendar = t.season_calendar
    games = cal.game_requests(items, calendar)
    game_ids = cal.expand_game_requests(items, calendar)
    years = items.where(F.col("dataset") == "year")
    year_elems = years.select("item_id", F.posexplode_outer("parameter").alias("_i", "_s"))
    calendar_seasons = F.broadcast(calendar.select(F.col("season").alias("_s"),
                                                   F.lit(True).alias("_known")))
    known = year_elems.join(calendar_seasons, "_s", "left")
    year_check = known.groupBy("item_id").agg(
        F.count("_i").alias("_n"),
        F.count_if(F.col("_known").isNull() & F.col("_i").isNotNull()).alias("_bad"))
    valid_years = year_check.where((F.col("_n") > 0) & (F.col("_bad") == 0)).select("item_id")
    year_seasons = (known.join(valid_years, "item_id", "left_semi")
                    .select("item_id", F.col("_s").alias("season")))

    wh = open_warehouse(spark, tables_dir)
    wh.create("year_stats")
    wanted_ids = game_ids.select("source_id").distinct()
    ing.ingest_games(wh, t.game_pages, t.boxscores, calendar, wanted=wanted_ids)
    wanted_seasons = F.broadcast(year_seasons.select("season").distinct())  # all in the calendar
    ing.ingest_season_totals(wh, t.season_pages.join(wanted_seasons, "season", "left_semi"))

    stored = wh.table("game_list").select(F.col("id").alias("game_id"), "season", "game")
    with_lines = stored.join(wh.table("game_stats").select("game_id").distinct(), "game_id",
                             "left_semi").select("season", "game", F.lit(True).alias("_loaded"))
    game_loaded = (game_ids.join(with_lines, ["season", "game"], "left")
                   .groupBy("item_id").agg(
                       F.count_distinct("source_id").alias("requested"),
                       F.count_distinct(F.when(F.col("_loaded"), F.col("source_id")))
                       .alias("loaded")))
    year_rows = wh.table("year_stats").select("season").distinct().withColumn("_loaded",
                                                                               F.lit(True))
    year_loaded = (year_seasons.distinct().join(year_rows, "season", "left")
                   .groupBy("item_id").agg(
                       F.count_distinct("season").alias("requested"),
                       F.count_distinct(F.when(F.col("_loaded"), F.col("season")))
                       .alias("loaded")))

    outcome = (items.select("item_id", "dataset")
               .join(games.select("item_id", F.col("valid").alias("_game_valid")), "item_id",
                     "left")
               .join(year_check, "item_id", "left")
               .join(game_loaded.select("item_id", F.col("requested").alias("_g_req"),
                                        F.col("loaded").alias("_g_load")), "item_id", "left")
               .join(year_loaded.select("item_id", F.col("requested").alias("_y_req"),
                                        F.col("loaded").alias("_y_load")), "item_id", "left"))
    is_game = F.col("dataset") == "game"
    is_year = F.col("dataset") == "year"
    valid = (F.when(is_game, F.coalesce(F.col("_game_valid"), F.lit(False)))
             .when(is_year, F.coalesce((F.col("_n") > 0) & (F.col("_bad") == 0), F.lit(False)))
             .otherwise(F.lit(False)))
    reason = (F.when(~(is_game | is_year) | F.col("dataset").isNull(), F.lit("unknown_dataset"))
              .when(~valid, F.lit("bad_parameter")))
    requested = F.when(valid, F.when(is_game, F.col("_g_req")).otherwise(F.col("_y_req")))
    loaded = F.when(valid, F.when(is_game, F.col("_g_load")).otherwise(F.col("_y_load")))
    return outcome.select(
        "item_id", "dataset", valid.alias("valid"), reason.alias("reason"),
        F.coalesce(requested, F.lit(0)).cast("long").alias("requested"),
        F.coalesce(loaded, F.lit(0)).cast("long").alias("loaded"))
