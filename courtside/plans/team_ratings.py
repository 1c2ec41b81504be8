"""Team strength from scoring margins, corrected for opponents and home advantage."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.plans.team_reports import game_scores

# Workers get the functions with their code and need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RATINGS = ("season string, team_id bigint, games bigint, mean_margin double, schedule double, "
           "rating double, home_advantage double")


def rate_season(pairings: pd.DataFrame) -> pd.DataFrame:
    """Ratings from one season's pairings (``season, home, away, games, margin``).

    ``margin`` sums the home side's lead over all games of a pairing.  The
    ratings and the home advantage minimise the squared errors of the games'
    margins plus the squared ratings: one equation for each team and one for
    the home advantage.
    """
    teams, place = np.unique(pairings[["home", "away"]], return_inverse=True)
    home, away = place.reshape(-1, 2).T
    games = pairings["games"].to_numpy(float)
    margin = pairings["margin"].to_numpy(float)
    size = len(teams)
    met = np.zeros((size, size))
    np.add.at(met, (home, away), games)
    at_home, abroad, lead = met.sum(axis=1), met.sum(axis=0), np.zeros(size)
    np.add.at(lead, home, margin)
    np.add.at(lead, away, -margin)
    played = at_home + abroad
    equations = np.zeros((size + 1, size + 1))
    equations[:size, :size] = np.diag(played + 1) - met - met.T
    equations[:size, size] = equations[size, :size] = at_home - abroad
    equations[size, size] = games.sum()
    solved = np.linalg.solve(equations, np.append(lead, margin.sum()))
    rating = solved[:size]
    return pd.DataFrame({
        "season": pairings["season"].iloc[0], "team_id": teams, "games": played.astype("int64"),
        "mean_margin": lead / played, "schedule": (met + met.T) @ rating / played,
        "rating": rating, "home_advantage": solved[size]})


def team_strength_ratings(game_list: DataFrame, game_stats: DataFrame) -> DataFrame:
    """Every team's rating per season, with its mean margin and the strength of its opponents.

    Only games of two different teams with both scores count.  A season's
    games are added up per pairing first, so what one task solves grows with
    the number of teams in the league and not with its games.
    """
    pairings = (game_scores(game_list, game_stats)
                .where("home_team_id <> away_team_id")
                .where("home_points is not null and away_points is not null")
                .groupBy("season", F.col("home_team_id").alias("home"),
                         F.col("away_team_id").alias("away"))
                .agg(F.count(F.lit(1)).alias("games"),
                     F.sum(F.col("home_points") - F.col("away_points")).alias("margin")))
    return pairings.groupBy("season").applyInPandas(rate_season, RATINGS)
