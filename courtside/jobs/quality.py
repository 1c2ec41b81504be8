"""Checking jobs: constraints, dangling keys, inconsistent lines, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import quality as q
from courtside.plans import coverage as cov
from courtside.sources.tables import League


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows breaking not-null, length, primary-key or unique-game rules."""
    t = League(spark, tables_dir)
    return q.constraint_violations({name: t.table(name) for name in q.CHECKED_TABLES})


def orphan_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player lines pointing at a missing game, player or team, or a team not in the game."""
    t = League(spark, tables_dir)
    return q.orphan_fact_rows(t.game_stats, t.game_list, t.player_list, t.team_list)


def boxscore_sanity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player lines whose numbers contradict each other."""
    return q.boxscore_sanity_violations(League(spark, tables_dir).game_stats)


def missing_game_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested games: stored or not, and whether their documents are at hand."""
    t = League(spark, tables_dir)
    return cov.missing_game_documents(t.work_items, t.season_calendar, t.game_pages,
                                      t.boxscores, t.game_list, t.team_list)


def season_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored, waiting, missing and out-of-range games per calendar season."""
    t = League(spark, tables_dir)
    return cov.season_coverage(t.season_calendar, t.game_list, t.game_pages, t.boxscores,
                               t.team_list)


def season_totals_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published season totals compared with sums of the stored lines."""
    t = League(spark, tables_dir)
    return cov.season_totals_reconciliation(t.season_pages, t.game_stats, t.game_list,
                                            t.player_list)
