"""Season ingest and reconciliation against a plain-Python reading of the pages."""

import html as htmllib
import re

import pandas as pd

from courtside.jobs import ingest, quality

from helpers import tables_dir

TIME, DROPPED = "時間 (分)", {"兩分%", "三分%", "罰球%", "籃板"}
TABLE = re.compile(r'<table id="main-table">(.*?)</table>', re.S)
ROW = re.compile(r"<tr>(.*?)</tr>", re.S)
TH = re.compile(r"<th[^>]*>(.*?)</th>", re.S)
TD = re.compile(r"<td([^>]*)>", re.S)
TOTAL = re.compile(r'data-total="([^"]*)"')
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
CLOCK = re.compile(r"([0-9]+):([0-9]+)(:.*)?")


def text(fragment):
    return htmllib.unescape(re.sub(r"<[^>]*>", "", fragment))


def whole(value):
    if value is None or not NUMBER.fullmatch(value):
        return None
    number = float(value)
    return int(number) if number == int(number) else None


def read_page(page):
    found = TABLE.search(page or "")
    if not found:
        return None, []
    head, _, body = found.group(1).partition("<tbody>")
    rows = ROW.findall(head)
    header = [text(h) for h in TH.findall(rows[0])] if rows else None
    out = []
    for i, row in enumerate(ROW.findall(body), start=1):
        names = TH.findall(row)
        cells = [htmllib.unescape(m.group(1)) for attrs in TD.findall(row)
                 for m in [TOTAL.search(attrs)] if m]
        out.append((i, text(names[0]) if names else None, cells))
    return header, out


def expected_totals(folder):
    pages = pd.read_parquet(f"{folder}/season_pages.parquet").drop_duplicates("fetch_id")
    applied = []
    for p in pages.itertuples():
        header, rows = read_page(p.html)
        if not p.html or header is None:
            continue
        if len(header) != 23 or TIME not in header or not DROPPED <= set(header):
            continue
        typed, ok = [], True
        for row_no, name, cells in rows:
            if len(cells) != 22:
                ok = False
                break
            labels = header[1:]
            kept = [c for lab, c in zip(labels, cells) if lab != TIME and lab not in DROPPED]
            clock = CLOCK.fullmatch([c for lab, c in zip(labels, cells) if lab == TIME][0])
            counts = [whole(v) for v in kept[2:]]
            if clock is None or any(v is None for v in counts):
                ok = False
                break
            if any(len(v) > 10 for v in (name, kept[0], kept[1])):
                ok = False
                break
            seconds = int(clock.group(1)) * 60 + int(clock.group(2))
            typed.append(((p.fetched_at, p.fetch_id, row_no), name, p.season, kept[0], kept[1],
                          counts, seconds))
        if ok:
            applied.extend(typed)
    table = {}
    for _, name, season, number, team, counts, seconds in sorted(applied, key=lambda r: r[0]):
        row = table.setdefault((name, season), {"number": "", "team": ""})
        row["number"] = number if number != "" else row["number"]
        row["team"] = team if team != "" else row["team"]
        row["counts"], row["seconds"] = counts, seconds
    return table


def test_season_ingest_matches_plain_python(spark):
    folder = tables_dir("odd")
    want = expected_totals(folder)
    got = {(r.name, r.season): r for r in ingest.ingest_season_totals(spark, folder).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        g = got[key]
        assert (g.number, g.team, g.playing_seconds) == (row["number"], row["team"], row["seconds"])
        assert [g[i] for i in range(3, 18)] == row["counts"]
    recon = {(r.name, r.season): r for r in quality.season_totals_reconciliation(spark, folder)
             .collect()}
    for key, row in want.items():
        assert recon[key].page_points == row["counts"][7]
        assert recon[key].page_seconds == row["seconds"]
