"""Checks of the stored tables: declared constraints, dangling keys, inconsistent lines.

Each check returns one row per offending row (or key) and rule, so a clean
table gives an empty result and the checks scale with the data: constraint
checks are one aggregation per key, dangling keys are anti-joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.schemas import GAME_NATURAL_KEY, PRIMARY_KEYS, TEXT_LIMITS

CHECKED_TABLES = ("game_stats", "game_list", "player_list", "team_list")


def _key_text(cols: list[str]) -> F.Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking not-null, text length, primary key or the unique game key.

    One row per (table_name, rule, key_text) with the number of rows involved.
    """
    parts = []
    for name in CHECKED_TABLES:
        df = tables[name]
        key = PRIMARY_KEYS[name]
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])
        too_long = reduce(lambda a, b: a | b,
                          [F.char_length(F.col(c)) > n for c, n in TEXT_LIMITS[name].items()])
        flagged = df.select(*key, F.when(any_null, 1).otherwise(0).alias("_null"),
                            F.when(too_long, 1).otherwise(0).alias("_long"))
        per_key = flagged.groupBy(*key).agg(
            F.sum("_null").alias("null"), F.sum("_long").alias("too_long"),
            F.count(F.lit(1)).alias("rows")).withColumn("key_text", _key_text(key))
        rules = per_key.select(
            "key_text", F.inline(F.array(
                F.struct(F.lit("null").alias("rule"), F.col("null").alias("occurrences")),
                F.struct(F.lit("too_long").alias("rule"), F.col("too_long").alias("occurrences")),
                F.struct(F.lit("duplicate_key").alias("rule"),
                         F.when(F.col("rows") > 1, F.col("rows")).otherwise(0)
                         .alias("occurrences")))))
        parts.append(rules.where(F.col("occurrences") > 0)
                     .select(F.lit(name).alias("table_name"), "rule", "key_text",
                             F.col("occurrences").cast("long").alias("occurrences")))
    games = tables["game_list"]
    dup_games = (games.groupBy(*GAME_NATURAL_KEY).agg(F.count(F.lit(1)).alias("occurrences"))
                 .where(F.col("occurrences") > 1)
                 .select(F.lit("game_list").alias("table_name"),
                         F.lit("duplicate_unique").alias("rule"),
                         _key_text(GAME_NATURAL_KEY).alias("key_text"),
                         F.col("occurrences").cast("long").alias("occurrences")))
    parts.append(dup_games)
    return reduce(DataFrame.unionByName, parts)


def orphan_fact_rows(game_stats: DataFrame, game_list: DataFrame, player_list: DataFrame,
                     team_list: DataFrame) -> DataFrame:
    """Player lines whose game, player or team is not listed, or whose team did not play."""
    games = game_list.select(F.col("id").alias("game_id"), "home_team_id", "away_team_id",
                             F.lit(True).alias("_game"))
    players = player_list.select(F.col("id").alias("player_id"), F.lit(True).alias("_player"))
    teams = F.broadcast(team_list.select(F.col("id").alias("team_id"), F.lit(True).alias("_team"))
                        .dropDuplicates(["team_id"]))
    facts = game_stats.select("game_id", "player_id", "team_id")
    joined = (facts.join(games.dropDuplicates(["game_id"]), "game_id", "left")
              .join(players.dropDuplicates(["player_id"]), "player_id", "left")
              .join(teams, "team_id", "left"))
    reasons = F.array(
        F.when(F.col("_game").isNull(), F.lit("unknown_game")),
        F.when(F.col("_player").isNull(), F.lit("unknown_player")),
        F.when(F.col("_team").isNull(), F.lit("unknown_team")),
        F.when(F.col("_game") & ~F.coalesce(
            (F.col("team_id") == F.col("home_team_id")) | (F.col("team_id") == F.col("away_team_id")),
            F.lit(False)), F.lit("team_not_in_game")))
    return (joined.select("game_id", "player_id", F.explode(F.array_compact(reasons))
                          .alias("reason")))


COUNTS = ["points", "turnover", "ast", "blk", "reb_d", "reb_o", "pfoul", "stl", "trey_m",
          "trey_a", "two_m", "two_a", "ft_m", "ft_a"]


def boxscore_sanity_violations(game_stats: DataFrame) -> DataFrame:
    """Player lines whose numbers contradict each other (one row per line and rule)."""
    made_over = ((F.col("two_m") > F.col("two_a")) | (F.col("trey_m") > F.col("trey_a"))
                 | (F.col("ft_m") > F.col("ft_a")))
    points_off = F.col("points") != (F.col("two_m") * 2 + F.col("trey_m") * 3 + F.col("ft_m"))
    negative = reduce(lambda a, b: a | b, [F.col(c) < 0 for c in [*COUNTS, "seconds"]])
    busy = reduce(lambda a, b: a | b, [F.col(c) != 0 for c in COUNTS]) | (F.col("starter") == 1)
    idle = (F.col("seconds") == 0) & busy
    rules = F.array(
        F.when(made_over, F.lit("made_over_attempted")),
        F.when(points_off, F.lit("points_mismatch")),
        F.when(negative, F.lit("negative")),
        F.when(idle, F.lit("idle_with_stats")))
    return game_stats.select("game_id", "player_id",
                             F.explode(F.array_compact(rules)).alias("rule"))
