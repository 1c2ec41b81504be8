"""Merges into the warehouse: what they rewrite, what they append, what they leave behind."""

import os
import re

from pyspark.sql import functions as F

from courtside.operators.merge import collapse_latest, version
from courtside.plans.ingest import bootstrap, stored_lines_with_games
from courtside.sources import warehouse
from courtside.sources.tables import League
from courtside.sources.warehouse import Warehouse

from helpers import rows_of, tables_dir


def files_of(root: str) -> dict[str, float]:
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def test_stored_lines_do_not_seek_their_games_again(spark, tmp_path):
    league = League(spark, tables_dir("sf0.001"))
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    late = league.game_list.agg(F.min("id")).first()[0]
    bootstrap(wh, league.team_list, league.game_list.where(F.col("id") != late),
              league.player_list, league.game_stats)
    wh.append("game_list", league.game_list.where(F.col("id") == late).withColumn(
        "block", wh.block_of(F.col("game"))))
    lines = stored_lines_with_games(wh)
    games = league.game_list.select(F.col("id").alias("game_id"), "season", "game")
    assert rows_of(lines) == rows_of(league.game_stats.join(games, "game_id").select(*lines.columns))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan.split("isnotnull(game")[0]


def test_possible_partners_are_all_lines_of_the_wanted_games(spark, tmp_path):
    league = League(spark, tables_dir("sf0.001"))
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    bootstrap(wh, league.team_list, league.game_list, league.player_list, league.game_stats)
    stored = wh.read("game_stats").where("game is not null")
    game = stored.agg(F.min("game_id")).first()[0]
    wanted = stored.where(F.col("game_id") == game)
    assert rows_of(wh.possible_partners("game_stats", wanted, "game_id")) == rows_of(wanted)


def plans_of_writes(spark, path: str) -> list[str]:
    """Plans of all writes to ``path``, in order."""
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    return [p for p in plans if "InsertIntoHadoopFsRelationCommand" in p and path in p]


def test_a_first_load_does_not_sort_player_lines_to_find_their_games(spark, tmp_path):
    league = League(spark, tables_dir("sf0.001"))
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    with warehouse.session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        bootstrap(wh, league.team_list, league.game_list, league.player_list, league.game_stats)
    assert rows_of(wh.table("game_stats")) == rows_of(league.game_stats)
    final = plans_of_writes(spark, wh.path("game_stats"))[0].split("== Initial Plan ==")[0]
    assert "ShuffledHashJoin" in final and "Sort" not in final.replace("ShuffledHashJoin", "")


def test_rows_with_one_version_give_the_latest_filled_value(spark):
    rows = spark.createDataFrame(
        [(1, "a", 5, 1), (1, "b", 6, 2), (1, "", 7, 3), (1, None, 8, 4), (2, "", 1, 1),
         (2, None, 2, 2), (None, "c", 3, 1)], "id long, name string, points int, at long")
    versioned = rows.select("id", "name", "points", version(f=F.col("at")).alias("_version"))
    latest = collapse_latest(versioned, ["id"], ["name", "points"], ["name"])
    assert rows_of(latest.select("id", "name", "points", "_version.f", "_nb_name.f")) == rows_of(
        spark.createDataFrame([(1, "b", 8, 4, 2), (2, None, 2, 2, None), (None, "c", 3, 1, 1)],
                              "id long, name string, points int, f long, g long"))
