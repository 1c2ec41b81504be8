"""Report rows reproduced from hand-built league tables with known answers."""

import tempfile

import pytest

from courtside.jobs import reports

from helpers import line, write_tables

CALENDAR = [("2020-21", 13, 48, 2), ("2021-22", 73, 90, 6)]


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="courtside-golden-")


def test_player_season_average_golden_row(spark, folder):
    # 23 lines in 23 games: one all zero, 22 played, totals chosen to give the published row.
    games = [(g, "2021-22", g, 1, 2) for g in range(1, 24)]
    lines = [line(5, 1, 1, seconds=839, points=82, reb_o=20, reb_d=15, ast=33, stl=16, blk=3,
                  pfoul=38, turnover=24, trey_m=14, trey_a=44, two_m=15, two_a=38, ft_m=10,
                  ft_a=13)]
    lines += [line(5, g, 1, seconds=838) for g in range(2, 23)]
    lines += [line(5, 23, 1)]
    write_tables(spark, folder, {"game_list": games, "player_list": [(5, "Test Player")],
                                 "team_list": [(1, "A"), (2, "B")], "game_stats": lines,
                                 "season_calendar": CALENDAR})
    row = reports.player_season_averages(spark, folder).collect()[0].asDict()
    assert row["games"] == 22
    expected = {"mins": 13.36, "points": 3.57, "rebounds": 1.52, "assists": 1.43, "steals": 0.70,
                "blocks": 0.13, "personal_fouls": 1.65, "turnovers": 1.04,
                "3point_percentage": 0.3182, "field_goal_percentage": 0.3537,
                "free_throw_percentage": 0.7692, "effective_field_goal_percentage": 0.4390,
                "true_shooting_percentage": 0.4674}
    for column, value in expected.items():
        assert row[column] == pytest.approx(value, abs=1e-9), column


def test_team_season_golden_row(spark, folder):
    games, lines = [], []
    gid = 0

    def play(home, us, them):
        nonlocal gid
        gid += 1
        home_id, away_id = (1, 2) if home else (2, 1)
        games.append((gid, "2021-22", gid, home_id, away_id))
        lines.append(line(10, gid, 1, points=us))
        lines.append(line(20, gid, 2, points=them))

    for i in range(16):
        play(i < 7, 102, 95)
    for i in range(13):
        play(i < 8, 94, 101)
    play(False, 98, 101)
    write_tables(spark, folder, {"game_list": games, "team_list": [(1, "Us"), (2, "Them")],
                                 "player_list": [(10, "a"), (20, "b")], "game_stats": lines})
    rows = {r["team"]: r.asDict() for r in reports.team_season_stats(spark, folder).collect()}
    us = rows["Us"]
    assert (us["avg_scores"], us["avg_loss_points"]) == (98.40, 97.80)
    assert (us["home_wins"], us["home_loss"], us["away_wins"], us["away_loss"]) == (7, 8, 9, 6)
