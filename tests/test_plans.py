"""Physical plans of the reports: JVM-only, no cartesian products, pruned scans."""

import pytest

from courtside.jobs import quality, reports

from helpers import tables_dir

REPORTS = ["player_game_stats", "player_season_averages", "player_season_spread",
           "team_season_stats", "team_id_season_record", "fact_with_dimensions",
           "player_id_season_shooting"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_dealt_first(df) -> None:
    """Rows are dealt over all partitions below every search for repeated games."""
    lines = plan_text(df).splitlines()
    by_game = [i for i, line in enumerate(lines)
               if "Aggregate(keys=" in line and "game_id" in line.split("functions=")[0]]
    dealt = [i for i, line in enumerate(lines) if "REPARTITION_BY_NUM" in line]
    assert by_game and dealt and max(by_game) < min(dealt)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, name):
    plan = plan_text(getattr(reports, name)(spark, tables_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "MapInPandas"):
        assert node not in plan


def test_season_filter_reaches_the_game_scan(spark):
    df = reports.player_season_lookup(spark, tables_dir("sf0.001"), "2021-22", "x")
    plan = plan_text(df)
    assert "EqualTo(season,2021-22)" in plan


def test_fact_scan_reads_only_needed_columns(spark):
    df = reports.team_game_points(spark, tables_dir("sf0.001"))
    plan = plan_text(df)
    assert "ReadSchema: struct<game_id:bigint,points:int,team_id:bigint>" in plan


@pytest.mark.parametrize("name", ["player_season_averages", "player_season_spread",
                                  "player_team_season_totals"])
def test_no_shuffle_by_game_carries_measures(spark, name):
    plan = plan_text(getattr(reports, name)(spark, tables_dir("sf0.001")))
    by_game = [line for line in plan.splitlines()
               if "Aggregate(keys=" in line and "game_id" in line.split("functions=")[0]]
    assert by_game and all("functions=[]" in line for line in by_game)


@pytest.mark.parametrize("name", ["player_season_averages", "player_team_season_totals",
                                  "player_season_highs", "player_season_lows",
                                  "player_season_spread", "player_season_totals",
                                  "player_season_variance"])
def test_games_are_dealt_before_repeats_are_sought(spark, name):
    assert_dealt_first(getattr(reports, name)(spark, tables_dir("sf0.001")))


def test_games_are_dealt_before_totals_are_reconciled(spark):
    assert_dealt_first(quality.season_totals_reconciliation(spark, tables_dir("sf0.001")))


def test_named_game_lines_are_sought_before_games_are_joined(spark):
    plan = plan_text(reports.player_game_lookup(spark, tables_dir("sf0.001"), "2021-22", 3, "x"))
    assert "BroadcastHashJoin [player_id" in plan and "LeftSemi, BuildRight" in plan


def test_named_season_lines_are_sought_before_games_are_joined(spark):
    plan = plan_text(reports.player_season_lookup(spark, tables_dir("sf0.001"), "2021-22", "x"))
    assert "BroadcastHashJoin [player_id" in plan and "LeftSemi, BuildRight" in plan


def test_form_sorts_ordinary_seasons_in_one_pass(spark):
    plan = plan_text(reports.player_form(spark, tables_dir("sf0.001")))
    ordinary, *rest = plan.split("LeftAnti")
    assert len(rest) == 1
    assert ordinary.count("Window [") == 1
