"""Parsing and acceptance of box scores, game pages and season pages.

The documents below are made up for the tests, following the layouts the
league site uses.
"""

import datetime as dt
import html as htmllib
import json
import re
import tempfile

import pytest

from courtside.jobs import documents

from helpers import tables_dir
from helpers import write_tables

CALENDAR = [("2020-21", 13, 48, 2), ("2021-22", 73, 90, 6)]
T0 = dt.datetime(2022, 1, 1, 12, 0, 0)

DISCARDED = ["eff", "efgp", "profile_picture", "name", "position", "tsp", "ft_a", "trey_a",
             "two_a", "ugp", "mins", "two_m_two", "twop", "trey_m_trey", "treyp", "ft_m_ft",
             "ftp", "reb"]
KEPT = ["name_alt", "positive", "jersey", "two", "trey", "ft", "points", "seconds", "starter",
        "turnover", "ast", "blk", "reb_o", "reb_d", "ft_m", "pfoul", "player_id", "stl",
        "trey_m", "two_m"]


def numbered_record():
    rec = {f: str(i + 1) for i, f in enumerate(DISCARDED)}
    rec.update({f: str(i + 19) for i, f in enumerate(KEPT)})
    rec["starter"] = "〇"
    return rec


def blank_record():
    return {f: "" for f in DISCARDED + KEPT}


def body(home, away):
    return json.dumps({"data": {"home": home, "away": away}}, ensure_ascii=False)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="courtside-docs-")


def test_numbered_and_blank_records_clean_as_published(spark, folder):
    write_tables(spark, folder, {
        "season_calendar": CALENDAR,
        "boxscores": [(1, 13, T0, 200, body([blank_record()], [numbered_record()]))]})
    rows = sorted(documents.clean_boxscore_lines(spark, folder).collect(), key=lambda r: r.side)
    away, home = rows
    assert (home.side, home.position, away.side, away.position) == ("home", 0, "away", 0)
    assert home.name == "" and home.number == "" and home.player_id == 0 and home.starter == 0
    assert home.valid and all(home[c] == 0 for c in ["points", "seconds", "two_a", "ft_m"])
    expected = {"name": "19", "oncourt_plus_minus": 20, "number": "21", "two_a": 22,
                "trey_a": 23, "ft_a": 24, "points": 25, "seconds": 26, "starter": 1,
                "turnover": 28, "ast": 29, "blk": 30, "reb_o": 31, "reb_d": 32, "ft_m": 33,
                "pfoul": 34, "player_id": 35, "stl": 36, "trey_m": 37, "two_m": 38}
    assert {k: away[k] for k in expected} == expected and away.valid


def _bad(value):
    rec = numbered_record()
    rec["points"] = value
    return rec


def test_box_score_reasons_in_order(spark, folder):
    good = [numbered_record()]
    long_name = dict(numbered_record(), name_alt="一二三四五六七八九十十")
    cases = {
        1: (404, body(good, good), "no_body"),
        2: (200, "", "no_body"),
        3: (200, None, "no_body"),
        4: (200, '{"data": {"home": [', "bad_json"),
        5: (200, '{"data": null}', "no_data"),
        6: (200, body([], good), "empty_home"),
        7: (200, body(good, []), "empty_away"),
        8: (200, body(good, [_bad("1.5")]), "bad_value"),
        9: (200, body(good, [_bad("１２")]), "bad_value"),
        10: (200, body(good, [_bad("1_0")]), "bad_value"),
        11: (200, body(good, [_bad(" ")]), "bad_value"),
        12: (200, body(good, [long_name]), "too_long"),
        13: (200, body(good, good), None),
    }
    rows = [(fid, 13 if fid != 13 else 61, T0, status, text)
            for fid, (status, text, _) in cases.items()]
    rows.append((14, 74, T0, 200, body(good, [dict(numbered_record(), jersey="00")])))
    write_tables(spark, folder, {"season_calendar": CALENDAR, "boxscores": rows})
    got = {r.fetch_id: r.reason for r in
           documents.classify_boxscore_documents(spark, folder).collect()}
    want = {fid: reason for fid, (_, _, reason) in cases.items()}
    want[13] = "outside_calendar"  # site id 61 is one past the 2020-21 range
    want[14] = None
    assert got == want
    jerseys = {r.fetch_id: r.number for r in documents.clean_boxscore_lines(spark, folder)
               .where("side = 'away'").collect()}
    assert jerseys[14] == "00"


def page(home_classes, away_classes, home_text, away_text, extra=""):
    return (f'<html><head><meta charset="utf-8"><title>x</title></head><body>{extra}'
            f'<div class="{away_classes}"><h6 class="pb-0 mb-0 mt-2 fs14">{away_text}</h6></div>'
            f'<div class="{home_classes}"><h6 class="fs14 mt-2 mb-0 pb-0">{home_text}</h6></div>'
            '</body></html>')


def test_game_page_matchups(spark, folder):
    right = "col-lg-7 col-12 text-right align-self-center"
    left = "align-self-center text-left col-12 col-lg-7"
    pages = [
        (1, 73, T0, 200, page(left, right, "\n   Ho <b>Te</b> &amp; C\n ", " Away\tX ")),
        (2, 74, T0, 200, page(left, right, "", "A")),
        (3, 75, T0, 200, '<div class="col-lg-7 col-12 text-left">no</div>'),
        (4, 76, T0, 200, None),
        (5, 77, T0, 404, page(left, right, "H", "A")),
        (6, 78, T0, 200, page(left, right, "一二三四五六七八九十十", "A")),
        (7, 79, T0, 200, page(left, right, "北谷銀狼", "Bay Owls")),
    ]
    write_tables(spark, folder, {"season_calendar": CALENDAR, "game_pages": pages,
                                 "team_list": [(1, "北谷銀狼")]})
    got = {r.fetch_id: (r.home_team, r.away_team)
           for r in documents.game_page_matchups(spark, folder).collect()}
    assert got[1] == ("Ho Te & C", "Away\tX")
    assert got[2] == ("", "A") and got[3] == (None, None) and got[4] == (None, None)
    verdicts = {r.fetch_id: (r.reason, r.new_team)
                for r in documents.classify_game_pages(spark, folder).collect()}
    assert verdicts[1] == (None, True) and verdicts[2] == ("no_teams", False)
    assert verdicts[4][0] == "no_body" and verdicts[5][0] == "no_body"
    assert verdicts[6][0] == "too_long" and verdicts[7] == (None, True)


HEADER = ["球員", "背號", "球隊", "出賽", "時間 (分)", "兩分命中", "兩分出手", "兩分%", "三分命中",
          "三分出手", "三分%", "罰球命中", "罰球出手", "罰球%", "得分", "進攻籃板", "防守籃板", "籃板",
          "助攻", "抄截", "阻攻", "失誤", "犯規"]


def season_page(rows, header=HEADER):
    head = "".join(f"<th>{h}</th>" for h in header)
    body_rows = []
    for name, cells in rows:
        tds = "".join('<td>skip</td>' if c is None else f'<td data-total="{c}"><span>x</span></td>'
                      for c in cells)
        body_rows.append(f'<tr><th><a href="/p/1">{name}</a></th>{tds}</tr>')
    return ('<html><head><meta name="robots" content="noindex"></head><body><div>'
            f'<table id="main-table"><thead class="bg-deepgray"><tr>{head}</tr></thead>'
            f'<tbody>{"".join(body_rows)}</tbody></table></div></body></html>')


def cells(time="1034:07", points="142", extra=None):
    base = ["13", "北谷銀狼", "19", time, "41", "95", "43.2", "12", "49", "24.5", "24", "31",
            "77.4", points, "17", "51", "68", "46", "10", "5", "23", "44"]
    return base if extra is None else base[:3] + [extra] + base[3:]


def test_season_page_rows_and_totals(spark, folder):
    pages = [
        (1, "2021-22", 1, T0, season_page([("A&amp;B", cells()), ("C", cells(points="12.0"))])),
        (2, "2021-22", 2, T0, season_page([("D", cells(points=""))])),
        (3, "2021-22", 3, T0, season_page([("E", cells(time="1034"))])),
        (4, "2021-22", 4, T0, season_page([("F", cells()[:-1])])),
        (5, "2021-22", 5, T0, "<html><body>maintenance</body></html>"),
        (6, "2021-22", 6, T0, season_page([("G", cells(extra=None))], header=HEADER[:-1])),
        (7, "2021-22", 7, T0, season_page([])),
    ]
    write_tables(spark, folder, {"season_pages": pages})
    raw = {(r.fetch_id, r.row_no): r for r in documents.season_page_rows(spark, folder).collect()}
    assert raw[(1, 1)].name == "A&B" and len(raw[(1, 1)].cells) == 22
    totals = {(r.fetch_id, r.row_no): r for r in
              documents.clean_season_totals(spark, folder).collect()}
    first = totals[(1, 1)]
    assert first.playing_seconds == 62047 and first.points == 142 and first.valid
    assert (first.number, first.team, first.games, first.two_points_field_goals_made,
            first.personal_fouls) == ("13", "北谷銀狼", 19, 41, 44)
    assert totals[(1, 2)].points == 12
    assert not totals[(2, 1)].valid and not totals[(3, 1)].valid
    reasons = {r.fetch_id: (r.reason, r.rows) for r in
               documents.classify_season_pages(spark, folder).collect()}
    assert reasons == {1: (None, 2), 2: ("bad_value", 1), 3: ("bad_value", 1),
                       4: ("bad_width", 1), 5: ("no_table", 0), 6: ("bad_width", 1),
                       7: (None, 0)}


def _python_records(text):
    """Independent reading of a box-score body with the json module."""
    try:
        doc = json.loads(text)
    except (TypeError, ValueError):
        return []
    data = doc.get("data") if isinstance(doc, dict) else None
    if not isinstance(data, dict):
        return []
    if not isinstance(data.get("home"), list) or not isinstance(data.get("away"), list):
        return []
    out = []
    for side in ("home", "away"):
        for i, rec in enumerate(data[side]):
            out.append((side, i, rec.get("name_alt"), rec.get("positive"), rec.get("points")))
    return out


def test_player_records_agree_with_json_module(spark):
    import pandas as pd
    folder = tables_dir("sf0.01")
    raw = pd.read_parquet(f"{folder}/boxscores.parquet").drop_duplicates("fetch_id")
    want = sorted((int(r.fetch_id), *rec) for r in raw.itertuples()
                  for rec in _python_records(r.body))
    got = sorted((r.fetch_id, r.side, r.position, r.name_alt, r.positive, r.points) for r in
                 documents.boxscore_player_records(spark, folder).collect())
    assert got == want


_BLOCK = re.compile(r'<div class="([^"]*)">\s*<h6 class="([^"]*)">(.*?)</h6>', re.S)


def _regex_matchup(text):
    """Independent regex reading of the two team blocks, for the site's own layout."""
    found = {}
    for classes, heading, inner in _BLOCK.findall(text or ""):
        key = frozenset(classes.split())
        if frozenset(heading.split()) != {"pb-0", "mb-0", "mt-2", "fs14"}:
            continue
        name = htmllib.unescape(re.sub(r"<[^>]*>", "", inner)).strip("\n ")
        if key == {"col-lg-7", "col-12", "text-left", "align-self-center"}:
            found.setdefault("home", name)
        if key == {"col-lg-7", "col-12", "text-right", "align-self-center"}:
            found.setdefault("away", name)
    return found.get("home"), found.get("away")


def test_matchups_agree_with_regex_reading(spark):
    import pandas as pd
    folder = tables_dir("odd")
    raw = pd.read_parquet(f"{folder}/game_pages.parquet").drop_duplicates("fetch_id")
    want = {int(r.fetch_id): _regex_matchup(r.html) for r in raw.itertuples()}
    got = {r.fetch_id: (r.home_team, r.away_team)
           for r in documents.game_page_matchups(spark, folder).collect()}
    assert got == want


def test_cells_and_rows_left_open_are_read():
    from courtside.sources.pages import stats_table
    page = ('<table id="main-table"><thead><tr><th>a<th>b<tbody>'
            '<tr><th><a>One</a><td data-total="1">x<td data-total="2">y'
            '<tr><th>Two<td data-total="3"></table>')
    assert stats_table(page) == (["a", "b"], [
        {"row_no": 1, "name": "One", "cells": ["1", "2"]},
        {"row_no": 2, "name": "Two", "cells": ["3"]}])
