"""Report semantics on small hand-built tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

from courtside.functions import ratio
from courtside.jobs import reports
from courtside.plans.player_reports import season_statistics

from helpers import line, write_tables


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="courtside-rules-")


def test_average_counts_zero_second_rows_but_games_do_not(spark, folder):
    write_tables(spark, folder, {
        "game_list": [(1, "2021-22", 1, 1, 2), (2, "2021-22", 2, 1, 2)],
        "player_list": [(7, "P")], "team_list": [(1, "A"), (2, "B")],
        "game_stats": [line(7, 1, 1, points=10, seconds=600), line(7, 2, 1)]})
    row = reports.player_season_averages(spark, folder).collect()[0]
    assert row["games"] == 1 and row["points"] == 5.0


def test_population_spread_and_unknown_mode(spark, folder):
    write_tables(spark, folder, {
        "game_list": [(1, "2021-22", 1, 1, 2), (2, "2021-22", 2, 1, 2)],
        "player_list": [(7, "P")], "team_list": [(1, "A")],
        "game_stats": [line(7, 1, 1, points=1, seconds=60), line(7, 2, 1, points=3, seconds=60)]})
    row = reports.player_season_spread(spark, folder).collect()[0]
    assert row["points"] == 1.0 and row["mins"] == 0.0
    with pytest.raises(ValueError):
        reports.player_season_stats(spark, folder, "")


def test_percentages_are_ratios_of_sums_and_unclamped(spark):
    facts = spark.createDataFrame(
        [("P", "s", 1, 60, 0, 0, 1, 1, 0, 0, 3, 0, 0, 0, 0, 0, 0, 0, 0, 0),
         ("P", "s", 2, 60, 0, 0, 1, 9, 0, 0, 3, 0, 0, 0, 0, 0, 0, 0, 0, 0),
         ("Q", "s", 1, 60, 0, 0, 1, 0, 0, 0, 3, 0, 0, 0, 0, 0, 0, 0, 0, 0)],
        "name string, season string, game_id long, seconds int, two_m int, two_a int, "
        "trey_m int, trey_a int, ft_m int, ft_a int, points int, reb_o int, reb_d int, ast int, "
        "stl int, blk int, pfoul int, turnover int, oncourt_plus_minus int, starter int")
    rows = {r["name"]: r for r in season_statistics(facts, "total").collect()}
    assert rows["P"]["3point_percentage"] == 0.2
    assert rows["Q"]["3point_percentage"] is None


def test_exact_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(201, 200), (-1, 8), (0, 0), (1, 8)], "a long, b long")
    got = [r[0] for r in df.select(ratio(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [1.01, -0.13, None, 0.13]


def test_namesakes_and_traded_players_share_a_row(spark, folder):
    write_tables(spark, folder, {
        "game_list": [(1, "2021-22", 1, 1, 2), (2, "2021-22", 2, 1, 2)],
        "player_list": [(7, "Same"), (8, "Same")], "team_list": [(1, "A"), (2, "B")],
        "game_stats": [line(7, 1, 1, seconds=60), line(8, 1, 2, seconds=60),
                       line(7, 2, 2, seconds=60)]})
    rows = reports.player_season_totals(spark, folder).collect()
    assert len(rows) == 1 and rows[0]["games"] == 2


def test_ties_and_missing_sides_count_in_no_result(spark, folder):
    write_tables(spark, folder, {
        "game_list": [(1, "2021-22", 1, 1, 2), (2, "2021-22", 2, 1, 2)],
        "player_list": [(7, "P"), (8, "Q")], "team_list": [(1, "A"), (2, "B")],
        "game_stats": [line(7, 1, 1, points=90), line(8, 1, 2, points=90),
                       line(7, 2, 1, points=100)]})
    row = {r["team"]: r for r in reports.team_season_stats(spark, folder).collect()}["A"]
    assert (row["home_wins"], row["home_loss"], row["away_wins"], row["away_loss"]) == (0, 0, 0, 0)
    assert (row["avg_scores"], row["avg_loss_points"]) == (95.0, 90.0)


def test_unknown_team_kept_unknown_player_dropped(spark, folder):
    write_tables(spark, folder, {
        "game_list": [(1, "2021-22", 1, 1, 2)], "player_list": [(7, "P")],
        "team_list": [(1, "A")],
        "game_stats": [line(7, 1, 99, seconds=60), line(8, 1, 1, seconds=60)]})
    rows = reports.player_game_stats(spark, folder).collect()
    assert [(r["player_id"], r["team"]) for r in rows] == [(7, None)]


def test_lookup_matches_case_and_accents_and_quotes_plainly(spark, folder):
    # Names invented for the test.
    write_tables(spark, folder, {
        "game_list": [(1, "2021-22", 1, 1, 2)],
        "player_list": [(7, 'Jo"sé'), (8, "JOSE"), (9, "Jose X")],
        "team_list": [(1, "A")],
        "game_stats": [line(7, 1, 1, seconds=60), line(8, 1, 1, seconds=60),
                       line(9, 1, 1, seconds=60)]})
    assert [r["name"] for r in reports.player_season_lookup(spark, folder, "2021-22", 'jo"SE')
            .collect()] == ['Jo"sé']
    assert [r["name"] for r in reports.player_season_lookup(spark, folder, "2021-22", "josé")
            .collect()] == ["JOSE"]
    assert reports.player_season_lookup(spark, folder, "2021-22", "jose x ").count() == 0
    assert reports.player_game_lookup(spark, folder, "2021-22", 1, "jose").count() == 1


def test_sample_modes_and_count(spark, folder):
    write_tables(spark, folder, {
        "game_list": [(1, "2021-22", 1, 1, 2), (2, "2021-22", 2, 1, 2), (3, "2021-22", 3, 1, 2)],
        "player_list": [(7, "P"), (8, "Q")], "team_list": [(1, "A")],
        "game_stats": [line(7, 1, 1, points=1, seconds=60), line(7, 2, 1, points=3, seconds=60),
                       line(7, 3, 1, points=8, seconds=60), line(8, 1, 1, points=4)]})
    samp = {r["name"]: r for r in reports.player_season_stats(spark, folder, "stddev_samp")
            .collect()}
    var = {r["name"]: r for r in reports.player_season_stats(spark, folder, "var_samp").collect()}
    count = {r["name"]: r for r in reports.player_season_stats(spark, folder, "count").collect()}
    # points 1, 3, 8: sample variance 13, sample deviation 3.6056
    assert var["P"]["points"] == 13.0 and samp["P"]["points"] == 3.61
    assert var["Q"]["points"] is None and samp["Q"]["points"] is None
    assert count["P"]["points"] == 3.0 and count["Q"]["games"] == 0
