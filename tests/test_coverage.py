"""Coverage jobs against plain pandas readings."""

import pandas as pd

from courtside.jobs import quality

from helpers import tables_dir
from test_documents import _regex_matchup
from test_monitoring import _accepted_boxes

SCALE = "odd"


def _accepted_page_sources(folder):
    out = set()
    for p in pd.read_parquet(f"{folder}/game_pages.parquet").drop_duplicates("fetch_id").itertuples():
        if p.status == 200 and p.html:
            home, away = _regex_matchup(p.html)
            if home and away and len(home) <= 10 and len(away) <= 10:
                out.add(p.source_id)
    return out


def test_season_coverage_and_missing_documents(spark):
    folder = tables_dir(SCALE)
    cal = pd.read_parquet(f"{folder}/season_calendar.parquet")
    games = pd.read_parquet(f"{folder}/game_list.parquet")
    box_ok = {b.source_id for b, ok, _ in _accepted_boxes(folder).values() if ok}
    page_ok = _accepted_page_sources(folder)
    want = {}
    for c in cal.itertuples():
        ordinals = set(games[games.season == c.season].game)
        stored = {g for g in ordinals if 1 <= g <= c.n_games}
        fetched = {g for g in range(1, c.n_games + 1) if g not in stored
                   and c.first_id + g - 1 in box_ok and c.first_id + g - 1 in page_ok}
        outside = int(((games.season == c.season) & ((games.game < 1) | (games.game > c.n_games))).sum())
        want[c.season] = (c.n_games, len(stored), len(fetched),
                          c.n_games - len(stored) - len(fetched), outside)
    got = {r.season: (r.n_games, r.stored, r.fetched, r.missing, r.outside)
           for r in quality.season_coverage(spark, folder).collect()}
    assert got == want

    missing = {(r.season, r.game): (r.has_page, r.has_boxscore, r.stored, r.requests)
               for r in quality.missing_game_documents(spark, folder).collect()}
    stored_keys = set(zip(games.season, games.game))
    for (season, game), (has_page, has_box, stored, requests) in missing.items():
        first = int(cal[cal.season == season].first_id.iloc[0])
        sid = first + game - 1
        assert (has_page, has_box, stored) == (sid in page_ok, sid in box_ok,
                                               (season, game) in stored_keys)
        assert requests >= 1
