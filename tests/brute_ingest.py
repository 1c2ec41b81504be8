"""A plain-Python reading of the game-ingest rules, for comparison with the Spark job.

Row by row, in the documented order, with the json module and a regex page
reader; it shares no code with the library.
"""

import json
import re

import pandas as pd

from test_documents import _regex_matchup

COUNTS = ["positive", "two", "trey", "ft", "points", "seconds", "turnover", "ast", "blk",
          "reb_o", "reb_d", "ft_m", "pfoul", "stl", "trey_m", "two_m"]
STORED = {"positive": "oncourt_plus_minus", "two": "two_a", "trey": "trey_a", "ft": "ft_a"}
INT_RE = re.compile(r"-?[0-9]+")


def _int(text, bits=32):
    if text == "":
        return 0
    if not isinstance(text, str) or not INT_RE.fullmatch(text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def _records(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return "bad_json", None
    data = doc.get("data") if isinstance(doc, dict) else None
    if not isinstance(data, dict) or not isinstance(data.get("home"), list) \
            or not isinstance(data.get("away"), list):
        return "no_data", None
    if not data["home"]:
        return "empty_home", None
    if not data["away"]:
        return "empty_away", None
    lines, too_long = [], False
    for side in ("home", "away"):
        for pos, rec in enumerate(data[side]):
            if not isinstance(rec, dict):
                return "bad_value", None
            line = {"side": side, "position": pos, "name": rec.get("name_alt"),
                    "number": rec.get("jersey"), "player_id": _int(rec.get("player_id"), 64),
                    "starter": 1 if rec.get("starter") == "〇" else 0}
            for c in COUNTS:
                line[STORED.get(c, c)] = _int(rec.get(c))
            if any(line[k] is None for k in line if k not in ("side", "position")):
                return "bad_value", None
            too_long |= len(line["name"]) > 10 or len(line["number"]) > 5
            lines.append(line)
    if too_long:
        return "too_long", None
    return None, lines


def ingest(folder):
    read = lambda n: pd.read_parquet(f"{folder}/{n}.parquet")
    calendar = read("season_calendar")
    teams = read("team_list")
    games = read("game_list")
    players = read("player_list")
    stats = read("game_stats")

    def locate(sid):
        for c in calendar.itertuples():
            if c.first_id <= sid <= c.first_id + c.n_games - 1:
                return c.season, int(sid - c.first_id + 1)
        return None

    boxes = []
    for b in read("boxscores").drop_duplicates("fetch_id").itertuples():
        if b.status != 200 or not b.body:
            continue
        reason, lines = _records(b.body)
        if reason is None and locate(b.source_id) is not None:
            boxes.append((b.fetched_at, b.fetch_id, b.source_id, lines))
    pages = []
    for p in read("game_pages").drop_duplicates("fetch_id").itertuples():
        if p.status != 200 or not p.html:
            continue
        home, away = _regex_matchup(p.html)
        if not home or not away or len(home) > 10 or len(away) > 10:
            continue
        pages.append((p.fetched_at, p.fetch_id, p.source_id, home, away))
    latest, earliest = {}, {}
    for pg in sorted(pages, key=lambda x: (x[0], x[1])):
        latest[pg[2]] = pg
        earliest.setdefault(pg[2], pg)

    known = set(teams.team)
    new_names = sorted({n for pg in pages for n in pg[3:5]} - known)
    top = int(teams.id.max())
    team_rows = list(zip(teams.id, teams.team)) + [(top + i + 1, n) for i, n in enumerate(new_names)]
    by_name = {}
    for tid, name in team_rows:
        by_name[name] = min(tid, by_name.get(name, tid))

    paired = [b for b in boxes if b[2] in latest]
    game_ids = {(g.season, g.game): g.id for g in games.itertuples()}
    unseen = sorted({locate(b[2]) for b in paired} - set(game_ids))
    top = int(games.id.max())
    new_games = []
    for i, key in enumerate(unseen):
        game_ids[key] = top + i + 1
        season, game = key
        first = int(calendar[calendar.season == season].first_id.iloc[0])
        page = earliest[first + game - 1]
        new_games.append((top + i + 1, season, game, by_name[page[3]], by_name[page[4]]))
    new_teams = [(tid, name) for tid, name in team_rows if name in set(new_names)]

    names = dict(zip(players.id, players.name))
    lines_in_order = []
    for fetched_at, fetch_id, sid, lines in sorted(paired, key=lambda x: (x[0], x[1])):
        page = latest[sid]
        for ln in lines:
            lines_in_order.append((locate(sid), page, ln))
    for _, _, ln in lines_in_order:
        pid = ln["player_id"]
        if ln["name"] != "":
            names[pid] = ln["name"]
        else:
            names.setdefault(pid, "")

    table = {(r.game_id, r.player_id): r._asdict() for r in stats.itertuples(index=False)}
    value_cols = ["points", "oncourt_plus_minus", "seconds", "starter", "turnover", "ast", "blk",
                  "reb_d", "reb_o", "pfoul", "stl", "trey_m", "trey_a", "two_m", "two_a", "ft_m",
                  "ft_a"]
    for key_game, page, ln in lines_in_order:
        gid = game_ids[key_game]
        team = by_name[page[3] if ln["side"] == "home" else page[4]]
        key = (gid, ln["player_id"])
        row = table.get(key)
        if row is None:
            row = {"game_id": gid, "player_id": ln["player_id"], "number": ln["number"]}
            table[key] = row
        elif ln["number"] != "":
            row["number"] = ln["number"]
        for c in value_cols:
            row[c] = ln[c]
        row["team_id"] = team
    season_of = {gid: key for key, gid in game_ids.items()}
    out = []
    for (gid, pid), row in table.items():
        if gid in season_of:
            season, game = season_of[gid]
            out.append((season, game, pid, row["team_id"], row["number"],
                        *[row[c] for c in value_cols]))
    return sorted(out), sorted(names.items()), sorted(new_teams), sorted(new_games)
