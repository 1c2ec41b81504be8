"""Joins of the player-line fact to its game, player and team tables.

``team_list`` and ``season_calendar`` have a fixed, small size, so they are
broadcast.  ``game_list`` and ``player_list`` grow with the league and are
left to the planner: AQE broadcasts them when the runtime size allows and
otherwise sort-merges, splitting skewed keys (the ``player_id = 0``
placeholder) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def small(df: DataFrame) -> DataFrame:
    """Broadcast hint for the fixed-size tables (teams, calendar)."""
    return F.broadcast(df)


def game_keys(game_list: DataFrame) -> DataFrame:
    return game_list.select(F.col("id").alias("game_id"), "season", "game",
                            "home_team_id", "away_team_id")


def player_names(player_list: DataFrame) -> DataFrame:
    return player_list.select(F.col("id").alias("player_id"), "name")


def team_names(team_list: DataFrame) -> DataFrame:
    return small(team_list.select(F.col("id").alias("team_id"), "team"))


def listed_facts(game_stats: DataFrame, game_list: DataFrame,
                 player_list: DataFrame) -> DataFrame:
    """Player lines whose game and player are both listed, with season, game and name.

    Lines of unlisted games or players are left out (inner joins), so an
    unfiltered report equals the union of the filtered ones.
    """
    games = game_keys(game_list).select("game_id", "season", "game")
    return (game_stats.join(games, "game_id", "inner")
            .join(player_names(player_list), "player_id", "inner"))


def lines_in_listed_games(game_stats: DataFrame, game_list: DataFrame) -> DataFrame:
    """Player lines of listed games, with season and game ordinal."""
    games = game_keys(game_list).select("game_id", "season", "game")
    return game_stats.join(games, "game_id", "inner")
