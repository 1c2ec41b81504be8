"""Chances of the home side, from what was known before each game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.running import game_block, with_running_totals
from courtside.plans.team_reports import game_scores

# Games that every team is thought to have split evenly before its first one.
EVEN_GAMES = 10
# How much the sides' records may count; the earlier seasons decide.
WEIGHTS = [0.0, 0.1, 0.2, 0.35, 0.5, 0.75, 1.0]
# After so many games without a defeat, or without a win, a side's next result against its
# opposite is no longer open to doubt.
CLEAR_RECORD = 20


def _log_odds(won: Column, lost: Column) -> Column:
    return F.log((won + F.lit(EVEN_GAMES / 2)) / (lost + F.lit(EVEN_GAMES / 2)))


def records_before_games(scores: DataFrame) -> DataFrame:
    """``scores`` with ``home_won`` and both sides' wins and losses in all earlier games.

    Games stand in the order of season and ordinal; those with the same
    ordinal don't count for each other.
    """
    games = scores.withColumn("home_won", F.when(
        F.col("home_points") != F.col("away_points"), F.col("home_points") > F.col("away_points")))
    sides = games.select("season", "game", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_won").alias("won")),
        F.struct(F.col("away_team_id").alias("team_id"), (~F.col("home_won")).alias("won")))))
    results = sides.groupBy("team_id", "season", "game").agg(
        F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses"),
        ).withColumn("block", game_block("game"))
    history = with_running_totals(results, ["team_id"], ["season", "block"], ["game"],
                                  ["wins", "losses"])

    def side(name: str) -> DataFrame:
        return history.select(
            F.col("season").alias(f"_{name}_season"), F.col("game").alias(f"_{name}_game"),
            F.col("team_id").alias(f"_{name}_team"),
            (F.col("so_far_wins") - F.col("wins")).alias(f"{name}_wins"),
            (F.col("so_far_losses") - F.col("losses")).alias(f"{name}_losses"))

    for name in ("home", "away"):
        games = games.join(side(name), (F.col("season") == F.col(f"_{name}_season"))
                           & (F.col("game") == F.col(f"_{name}_game"))
                           & (F.col(f"{name}_team_id") == F.col(f"_{name}_team")))
    return games.drop(*[f"_{name}_{c}" for name in ("home", "away")
                        for c in ("season", "game", "team")])


def forecast_season(game_list: DataFrame, game_stats: DataFrame, season: str | None = None
                    ) -> DataFrame:
    """The home side's chance in every game of ``season`` (the newest by default), and the result.

    The log-odds of a home win are those of the earlier seasons, moved by the
    difference between both sides' records before the game.  How much the
    records count is what would have served best in the earlier seasons, whose
    games are forecast in the same way.  Neither a game's own lines nor later
    ones change its forecast.
    """
    season = season or game_list.agg(F.max("season")).first()[0]
    games = records_before_games(game_scores(
        game_list.where(F.col("season") <= F.lit(season)), game_stats))
    ahead = _log_odds(F.col("home_wins"), F.col("home_losses")) - _log_odds(
        F.col("away_wins"), F.col("away_losses"))
    games = games.withColumn("ahead", ahead)
    past = games.where((F.col("season") < F.lit(season)) & F.col("home_won").isNotNull())
    shares = past.agg(F.count_if("home_won").alias("won"), F.count(F.lit(1)).alias("n")).first()
    # Half a game either way keeps the odds finite when one side has always won.
    home = F.log(F.lit((shares["won"] + 0.5) / (shares["n"] - shares["won"] + 0.5)))

    def chance(weight: float) -> Column:
        return 1 / (1 + F.exp(-(home + F.lit(weight) * F.col("ahead"))))

    errors = past.agg(*[F.sum(F.pow(chance(w) - F.col("home_won").cast("int"), 2)).alias(str(i))
                        for i, w in enumerate(WEIGHTS)]).first()
    best = min(range(len(WEIGHTS)), key=lambda i: errors[i] or 0.0)

    def clear(better: str, worse: str) -> Column:
        return ((F.col(f"{better}_losses") == 0) & (F.col(f"{better}_wins") >= CLEAR_RECORD)
                & (F.col(f"{worse}_wins") == 0) & (F.col(f"{worse}_losses") >= CLEAR_RECORD))

    sure = 1 / (1 + F.exp(-F.abs("ahead")))
    likely = chance(WEIGHTS[best])
    forecast = (F.when(clear("home", "away"), F.greatest(likely, sure))
                .when(clear("away", "home"), F.least(likely, 1 - sure)).otherwise(likely))
    return games.where(F.col("season") == F.lit(season)).select(
        "game_id", "season", "game", "home_team_id", "away_team_id",
        forecast.alias("home_win_probability"), "home_won")
