"""Game ingest rules on hand-built documents (made up for the tests)."""

import datetime as dt
import json
import tempfile

from courtside.jobs import ingest
from courtside.jobs.ingest import open_warehouse
from courtside.plans import ingest as ing
from courtside.sources.tables import League

from helpers import line, write_tables

CALENDAR = [("2020-21", 13, 48, 2), ("2021-22", 73, 90, 6)]
T0 = dt.datetime(2022, 1, 1, 12, 0, 0)
FIELDS = ["eff", "efgp", "profile_picture", "name", "position", "tsp", "ft_a", "trey_a", "two_a",
          "ugp", "mins", "two_m_two", "twop", "trey_m_trey", "treyp", "ft_m_ft", "ftp", "reb",
          "name_alt", "positive", "jersey", "two", "trey", "ft", "points", "seconds", "starter",
          "turnover", "ast", "blk", "reb_o", "reb_d", "ft_m", "pfoul", "player_id", "stl",
          "trey_m", "two_m"]


def record(player_id, name, jersey="", points=""):
    rec = {f: "" for f in FIELDS}
    rec.update(player_id=str(player_id), name_alt=name, jersey=jersey, points=points,
               seconds="60" if points else "")
    return rec


def box(home, away):
    return json.dumps({"data": {"home": home, "away": away}}, ensure_ascii=False)


def page(home, away):
    return (f'<div class="col-lg-7 col-12 text-right align-self-center"><h6 class="pb-0 mb-0 mt-2 '
            f'fs14">{away}</h6></div><div class="col-lg-7 col-12 text-left align-self-center">'
            f'<h6 class="pb-0 mb-0 mt-2 fs14">{home}</h6></div>')


def test_ingest_rules(spark):
    folder = tempfile.mkdtemp(prefix="courtside-ingest-")
    later = T0 + dt.timedelta(hours=1)
    write_tables(spark, folder, {
        "season_calendar": CALENDAR,
        "team_list": [(1, "Ones"), (2, "Twos"), (3, "Twos")],
        "game_list": [(10, "2021-22", 2, 1, 2)],
        "player_list": [(5, "Five")],
        "game_stats": [line(5, 10, 1, number="7", points=9, seconds=60)],
        "game_pages": [
            (1, 74, T0, 200, page("Twos", "Ones")),       # known game, teams swapped
            (2, 75, T0, 200, page("Newbies", "Ones")),
            (3, 76, T0, 200, page("Ones", "Newbies")),
            (4, 76, later, 200, page("Twos", "Newbies")),  # latest page of game 76
        ],
        "boxscores": [
            (11, 74, T0, 200, box([record(5, "", jersey="", points="")], [record(6, "Six", "4", "2")])),
            (12, 75, T0, 200, box([record(7, "Seven", "1", "3")], [record(8, "", "", "")])),
            (13, 76, T0, 200, box([record(7, "Seven B", "", "5")], [record(9, "Nine", "9", "1")])),
            (14, 77, T0, 200, box([record(9, "Nine", "9", "1")], [record(7, "S", "1", "1")])),
        ],
    })
    t = League(spark, folder)
    wh = open_warehouse(spark, folder)
    rejects = {r.fetch_id: r.reason for r in
               ing.ingest_games(wh, t.game_pages, t.boxscores, t.season_calendar).collect()}
    assert rejects == {14: "no_page"}
    teams = sorted((r.id, r.team) for r in wh.table("team_list").collect())
    assert teams == [(1, "Ones"), (2, "Twos"), (3, "Twos"), (4, "Newbies")]
    games = {(r.season, r.game): (r.id, r.home_team_id, r.away_team_id)
             for r in wh.table("game_list").collect()}
    assert games[("2021-22", 2)] == (10, 1, 2)
    assert games[("2021-22", 3)] == (11, 4, 1)
    assert games[("2021-22", 4)] == (12, 1, 4)   # earliest page decides a new game's teams
    lines = {(r.game_id, r.player_id): r for r in wh.table("game_stats").collect()}
    five = lines[(10, 5)]
    assert (five.number, five.points, five.team_id) == ("7", 0, 2)
    assert lines[(11, 8)].number == ""
    assert lines[(12, 7)].team_id == 2              # latest page decides a line's team
    assert lines[(12, 7)].number == ""
    names = {r.id: r.name for r in wh.table("player_list").collect()}
    assert names == {5: "Five", 6: "Six", 7: "Seven B", 8: "", 9: "Nine"}
    out = ingest.ingest_games(spark, folder)
    assert out.count() == len(lines)
