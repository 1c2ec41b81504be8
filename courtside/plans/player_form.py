"""How players are doing lately, against their season so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import minutes, ratio
from courtside.operators.dimensions import lines_in_listed_games
from courtside.operators.running import game_block, with_running_totals

MEASURES = {"points": "points", "rebounds": "reb_o + reb_d", "assists": "ast",
            "seconds": "seconds"}


# Lines from which on a player's seasons are cut into blocks, as a placeholder id's may need.
BUSY = 1 << 20


def player_form(game_stats: DataFrame, game_list: DataFrame, window: int = 5) -> DataFrame:
    """After every game a player played: means of the last ``window`` games and of the season.

    Lines move once to meet their games and once to stand with their player's
    season.  Only ids with very many lines take the longer way of
    :func:`_totals_by_block`, which never needs a whole season in one task.
    """
    busy = F.broadcast(game_stats.groupBy("player_id").agg(F.count(F.lit(1)).alias("n"))
                       .where(F.col("n") > BUSY).select("player_id"))
    both = _totals(_played(game_stats.join(busy, "player_id", "left_anti"), game_list), window) \
        .unionByName(_totals_by_block(
            _played(game_stats.join(busy, "player_id", "left_semi"), game_list), window))
    means = []
    for name in ("points", "rebounds", "assists"):
        means += [ratio(F.col(f"last.{name}"), F.col("last.games"), 2).alias(f"last_{name}"),
                  ratio(F.col(f"now.{name}"), F.col("now.games"), 2).alias(f"season_{name}")]
    return both.select(
        "player_id", "game_id", "season", "game", F.col("now.games").alias("games"), *means,
        minutes(F.col("last.seconds"), F.col("last.games")).alias("last_mins"),
        minutes(F.col("now.seconds"), F.col("now.games")).alias("season_mins"))


def _played(game_stats: DataFrame, game_list: DataFrame) -> DataFrame:
    return lines_in_listed_games(game_stats, game_list).where("seconds > 0").select(
        "player_id", "game_id", "season", "game", F.lit(1).alias("games"),
        *[F.expr(sql).alias(m) for m, sql in MEASURES.items()])


def _totals(played: DataFrame, window: int) -> DataFrame:
    """Every game with the totals of the season so far (``now``) and of the ``last`` games."""
    season = Window.partitionBy("player_id", "season").orderBy("game", "game_id")

    def totals(first: int):
        over = season.rowsBetween(first, Window.currentRow)
        return F.struct(*[F.coalesce(F.sum(m).over(over), F.lit(0)).cast("long").alias(m)
                          for m in ("games", *MEASURES)])

    return played.select("player_id", "game_id", "season", "game",
                         totals(Window.unboundedPreceding).alias("now"),
                         totals(1 - window).alias("last"))


def _totals_by_block(played: DataFrame, window: int) -> DataFrame:
    """The same as :func:`_totals`, block by block.

    A total of the last games is the season's total less what it was before
    them.  For most games that earlier total stands in the same block of the
    player's season.  The first games of a block look it up among the last
    games of the blocks before.  The last games of a block always hold it, so
    only a few rows per block are joined.
    """
    played = played.withColumn("block", game_block("game"))
    measures = ["games", *MEASURES]
    history = with_running_totals(played, ["player_id", "season"], ["block"],
                                  ["game", "game_id"], measures)
    totals = F.struct(*[F.col(f"so_far_{m}").alias(m) for m in measures])
    in_block = Window.partitionBy("player_id", "season", "block")
    placed = history.select(
        "player_id", "game_id", "season", "game", totals.alias("now"),
        F.lag(totals, window).over(in_block.orderBy("game", "game_id")).alias("then"),
        F.row_number().over(in_block.orderBy(F.desc("game"), F.desc("game_id"))).alias("from_end"))
    ends = placed.where(F.col("from_end") <= window).select(
        F.col("player_id").alias("_player"), F.col("season").alias("_season"),
        F.col("now.games").alias("_games"), F.col("now").alias("_totals"))
    crossing = F.when(F.col("then").isNull() & (F.col("now.games") > window),
                      F.col("now.games") - window)
    found = placed.withColumn("_wanted", crossing)
    settled = found.where("_wanted is null").select("*", F.col("then").alias("_totals"))
    looked_up = found.where("_wanted is not null").join(
        ends, (F.col("player_id") == F.col("_player")) & F.col("season").eqNullSafe(
            F.col("_season")) & (F.col("_wanted") == F.col("_games"))).select(*settled.columns)
    both = settled.unionByName(looked_up)
    last = F.struct(*[(F.col(f"now.{m}") - F.coalesce(F.col(f"_totals.{m}"), F.lit(0))).alias(m)
                      for m in measures])
    return both.select("player_id", "game_id", "season", "game", "now", last.alias("last"))
