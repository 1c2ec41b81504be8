"""Ratings, likeness, form and forecasts against plain readings of the tables."""

import tempfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from courtside.jobs import reports
from courtside.operators import running
from courtside.plans import player_form as form

from helpers import line, tables_dir, write_tables


def table(scale, name):
    return pd.read_parquet(f"{tables_dir(scale)}/{name}.parquet")


def scored_games(scale):
    points = table(scale, "game_stats").groupby(["game_id", "team_id"])["points"].sum()
    games = table(scale, "game_list")
    for side in ("home", "away"):
        keys = pd.MultiIndex.from_frame(games[["id", f"{side}_team_id"]])
        games[side] = points.reindex(keys).to_numpy()
    return games


def test_ratings_solve_the_least_squares(spark):
    got = reports.team_strength_ratings(spark, tables_dir("sf0.01")).toPandas()
    games = scored_games("sf0.01").dropna()
    games = games[games.home_team_id != games.away_team_id]
    assert set(got.season) == set(games.season)
    for season, part in games.groupby("season"):
        teams = sorted({*part.home_team_id, *part.away_team_id})
        rows = np.zeros((len(part) + len(teams), len(teams) + 1))
        place = {team: i for i, team in enumerate(teams)}
        for i, (home, away) in enumerate(zip(part.home_team_id, part.away_team_id)):
            rows[i, place[home]], rows[i, place[away]], rows[i, -1] = 1, -1, 1
        rows[len(part):, :-1] = np.eye(len(teams))
        lead = np.append((part.home - part.away).to_numpy(float), np.zeros(len(teams)))
        want = np.linalg.lstsq(rows, lead, rcond=None)[0]
        own = got[got.season == season].set_index("team_id").loc[teams]
        assert np.allclose(own.rating, want[:-1], atol=1e-6)
        assert np.allclose(own.home_advantage, want[-1], atol=1e-6)
        for team in teams[:5]:
            met = [(a, h - w) for h, w, a, b in zip(part.home, part.away, part.away_team_id,
                                                    part.home_team_id) if b == team]
            met += [(b, w - h) for h, w, a, b in zip(part.home, part.away, part.away_team_id,
                                                     part.home_team_id) if a == team]
            assert own.games[team] == len(met)
            assert own.mean_margin[team] == pytest.approx(np.mean([m for _, m in met]))
            assert own.schedule[team] == pytest.approx(
                np.mean([want[place[o]] for o, _ in met]), abs=1e-6)


def rounded(total, n):
    return float((Decimal(int(total)) / Decimal(int(n))).quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.parametrize("busy", [0, 1 << 20])
@pytest.mark.parametrize("block", [3, 4096])
def test_form_equals_a_plain_reading(spark, monkeypatch, block, busy):
    monkeypatch.setattr(running, "GAMES_PER_BLOCK", block)
    monkeypatch.setattr(form, "BUSY", busy)
    lines = table("sf0.001", "game_stats").merge(
        table("sf0.001", "game_list"), left_on="game_id", right_on="id")
    seasons, want = defaultdict(list), {}
    for r in lines[lines.seconds > 0].sort_values(["game", "game_id"]).itertuples():
        seen = seasons[r.player_id, r.season]
        seen.append((r.points, r.reb_o + r.reb_d, r.ast, r.seconds))
        last, whole = np.sum(seen[-5:], axis=0), np.sum(seen, axis=0)
        n_last, n = len(seen[-5:]), len(seen)
        means = [rounded(x, k) for a, b in zip(last[:3], whole[:3]) for x, k in ((a, n_last), (b, n))]
        want[r.player_id, r.game_id] = (r.season, r.game, n, *means, rounded(last[3], 60 * n_last),
                                        rounded(whole[3], 60 * n))
    got = {(r[0], r[1]): tuple(r)[2:] for r in
           reports.player_form(spark, tables_dir("sf0.001")).collect()}
    assert got == want


def forecasts(spark, tables):
    folder = write_tables(spark, tempfile.mkdtemp(prefix="courtside-forecast-"), tables)
    return {r.game: r for r in reports.forecast_season_games(spark, folder).collect()}


def test_forecasts_know_only_earlier_games(spark):
    games = [(s * 100 + g, f"202{s}", g, 1 + g % 2, 2 - g % 2) for s in (0, 1) for g in range(1, 41)]
    # Team 1 wins every game of the first season.
    stats = [line(team, i, team, points=9 if team == 1 else 5) for i, s, g, home, away in games
             for team in (home, away)]
    first = forecasts(spark, {"game_list": games, "game_stats": stats})
    assert len(first) == 40
    for game, r in first.items():
        assert (r.home_win_probability > 0.5) == (r.home_team_id == 1)
        assert r.home_won == (r.home_team_id == 1)
    # Now team 2 wins from game 20 of the second season on, and game 30 isn't played.
    later = [line(r[0], r[1], r[0], points=5 if r[0] == 1 else 9) if r[1] >= 120 else r
             for r in stats if r[1] != 130]
    second = forecasts(spark, {"game_list": games, "game_stats": later})
    for game in range(1, 21):
        assert second[game].home_win_probability == first[game].home_win_probability
    assert second[40].home_win_probability != first[40].home_win_probability
    assert second[30].home_won is None and second[30].home_win_probability is not None


def test_forecasts_are_no_worse_than_a_constant(spark):
    got = reports.forecast_season_games(spark, tables_dir("sf0.01")).toPandas()
    games = scored_games("sf0.01")
    past = games[(games.season < games.season.max()) & (games.home != games.away)].dropna()
    constant = (past.home > past.away).mean()
    decided = got[got.home_won.notna()]
    won = decided.home_won.astype(float)
    error = ((decided.home_win_probability - won) ** 2).mean()
    assert error <= ((constant - won) ** 2).mean() + 0.02
    assert len(got) == (games.season == games.season.max()).sum()
