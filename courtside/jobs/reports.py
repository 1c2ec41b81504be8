"""Report jobs over a folder of league tables.

Each job takes the session and the folder holding the tables and returns the
report as a lazy DataFrame; the caller decides where it goes (``show``,
``write``, the JSON export).  Filtered variants take the request's values as
arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.plans import forecasts, player_form as form
from courtside.plans import player_reports as pr
from courtside.plans import similar_players as similar
from courtside.plans import team_ratings
from courtside.plans import team_reports as tr
from courtside.sources.tables import League


def player_game_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed player line with season, game ordinal, name, team and minutes."""
    t = League(spark, tables_dir)
    return pr.player_game_lines(t.game_stats, t.game_list, t.player_list, t.team_list)


def player_game_lookup(spark: SparkSession, tables_dir: str, season: str, game: int,
                       player_name: str) -> DataFrame:
    """One named player's line in one game of one season (name ignores case and accents)."""
    t = League(spark, tables_dir)
    return pr.player_game_lines(t.game_stats, t.game_list, t.player_list, t.team_list,
                                season=season, game=game, player_name=player_name)


def player_season_stats(spark: SparkSession, tables_dir: str, mode: str,
                        season: str | None = None, player_name: str | None = None,
                        more_stats: bool = True, advanced_stats: bool = True) -> DataFrame:
    """Season statistics per player name and season in the given aggregation mode."""
    t = League(spark, tables_dir)
    return pr.player_season_report(t.game_stats, t.game_list, t.player_list, mode,
                                   season=season, player_name=player_name,
                                   more_stats=more_stats, advanced_stats=advanced_stats)


def player_season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season sums per player name and season."""
    return player_season_stats(spark, tables_dir, "total")


def player_season_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season per-line averages per player name and season (zero-second lines included)."""
    return player_season_stats(spark, tables_dir, "avg")


def player_season_highs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest single-game value of every measure per player name and season."""
    return player_season_stats(spark, tables_dir, "max")


def player_season_lows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest single-game value of every measure per player name and season."""
    return player_season_stats(spark, tables_dir, "min")


def player_season_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population standard deviation of every per-game measure per player name and season."""
    return player_season_stats(spark, tables_dir, "stddev")


def player_season_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population variance of every per-game measure per player name and season."""
    return player_season_stats(spark, tables_dir, "variance")


def player_season_lookup(spark: SparkSession, tables_dir: str, season: str,
                         player_name: str) -> DataFrame:
    """Season averages of the players matching a name in one season."""
    return player_season_stats(spark, tables_dir, "avg", season=season,
                               player_name=player_name)


def player_id_season_shooting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shooting efficiency per player id and season."""
    t = League(spark, tables_dir)
    return pr.player_id_season_shooting(t.game_stats, t.game_list)


def player_season_spread_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of every per-game measure per player id and season, so namesakes stay apart."""
    t = League(spark, tables_dir)
    return pr.player_season_spread_by_id(t.game_stats, t.game_list)


def season_scoring_leaders(spark: SparkSession, tables_dir: str, top: int = 10,
                           min_games: int = 10) -> DataFrame:
    """Each season's leader board by points per game."""
    t = League(spark, tables_dir)
    return pr.season_scoring_leaders(t.game_stats, t.game_list, t.player_list, top, min_games)


def player_games_played(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games listed, played and started per player id and season."""
    t = League(spark, tables_dir)
    return pr.player_games_played(t.game_stats, t.game_list)


def fact_with_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player line widened with game, player and team attributes."""
    t = League(spark, tables_dir)
    return pr.fact_with_dimensions(t.game_stats, t.game_list, t.player_list, t.team_list)


def team_game_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each side's score and line count in each game of the fact."""
    return tr.team_game_points(League(spark, tables_dir).game_stats)


def game_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed game with home and away scores."""
    t = League(spark, tables_dir)
    return tr.game_scores(t.game_list, t.game_stats)


def team_game_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows per listed game with points scored, conceded and the result."""
    t = League(spark, tables_dir)
    return tr.team_game_views(t.game_list, t.game_stats)


def team_season_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring averages and home/away record per team name and season."""
    t = League(spark, tables_dir)
    return tr.team_season_report(t.game_list, t.game_stats, t.team_list)


def team_season_lookup(spark: SparkSession, tables_dir: str, season: str,
                       team_name: str) -> DataFrame:
    """The team season report for the teams matching a name in one season."""
    t = League(spark, tables_dir)
    return tr.team_season_report(t.game_list, t.game_stats, t.team_list,
                                 season=season, team_name=team_name)


def team_id_season_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring averages and record per team id and season."""
    t = League(spark, tables_dir)
    return tr.team_id_season_record(t.game_list, t.game_stats)


def player_team_season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season totals per player name, team and season."""
    t = League(spark, tables_dir)
    return pr.player_team_season_totals(t.game_stats, t.game_list, t.player_list, t.team_list)


def player_form(spark: SparkSession, tables_dir: str, window: int = 5) -> DataFrame:
    """After every game a player played, their last games against their season so far."""
    t = League(spark, tables_dir)
    return form.player_form(t.game_stats, t.game_list, window)


def similar_players(spark: SparkSession, tables_dir: str, most: int = 10,
                    min_games: int = 10) -> DataFrame:
    """For every player season, those of other players most alike in style of play."""
    t = League(spark, tables_dir)
    return similar.similar_players(t.game_stats, t.game_list, most, min_games)


def team_strength_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team's strength per season, corrected for its opponents and home advantage."""
    t = League(spark, tables_dir)
    return team_ratings.team_strength_ratings(t.game_list, t.game_stats)


def forecast_season_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home side's chance in every game of the newest season, and how it went."""
    t = League(spark, tables_dir)
    return forecasts.forecast_season(t.game_list, t.game_stats)
