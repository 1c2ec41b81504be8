"""Monitoring and table jobs against plain pandas readings and round trips."""

import glob
import gzip
import json

import pandas as pd
import pytest

from courtside.jobs import documents

from brute_ingest import _records
from helpers import tables_dir
from test_documents import _regex_matchup

SCALE = "odd"


def _accepted_boxes(folder):
    cal = pd.read_parquet(f"{folder}/season_calendar.parquet")

    def in_calendar(sid):
        return any(c.first_id <= sid <= c.first_id + c.n_games - 1 for c in cal.itertuples())

    out = {}
    for b in pd.read_parquet(f"{folder}/boxscores.parquet").drop_duplicates("fetch_id").itertuples():
        ok = b.status == 200 and bool(b.body)
        lines = None
        if ok:
            reason, lines = _records(b.body)
            ok = reason is None and in_calendar(b.source_id)
        out[b.fetch_id] = (b, ok, lines if ok else None)
    return out


def test_duplicate_documents(spark):
    folder = tables_dir(SCALE)
    want = {}
    for table, key in (("game_pages", "fetch_id"), ("boxscores", "fetch_id"),
                       ("season_pages", "fetch_id"), ("work_items", "item_id")):
        df = pd.read_parquet(f"{folder}/{table}.parquet")
        for k, group in df.groupby(key):
            if len(group) > 1:
                rows = {tuple(tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else v
                              for v in r) for r in group.itertuples(index=False)}
                want[(table, int(k))] = (len(group), len(rows) == 1)
    got = {(r.source_table, r.id): (r.copies, r.identical)
           for r in documents.duplicate_documents(spark, folder).collect()}
    assert got == want


def test_latest_versions_and_name_history(spark):
    folder = tables_dir(SCALE)
    boxes = _accepted_boxes(folder)
    pages = pd.read_parquet(f"{folder}/game_pages.parquet").drop_duplicates("fetch_id")
    want = {}
    for p in pages.itertuples():
        home, away = _regex_matchup(p.html) if p.status == 200 and p.html else (None, None)
        ok = bool(home) and bool(away) and len(home) <= 10 and len(away) <= 10
        entry = want.setdefault(p.source_id, {"box": None, "page": None, "nb": 0, "np": 0})
        entry["np"] += 1
        if ok and (entry["page"] is None or (p.fetched_at, p.fetch_id) > entry["page"]):
            entry["page"] = (p.fetched_at, p.fetch_id)
    history = {}
    for fid, (b, ok, lines) in boxes.items():
        entry = want.setdefault(b.source_id, {"box": None, "page": None, "nb": 0, "np": 0})
        entry["nb"] += 1
        if ok:
            if entry["box"] is None or (b.fetched_at, b.fetch_id) > entry["box"]:
                entry["box"] = (b.fetched_at, b.fetch_id)
            for ln in lines:
                if ln["name"] != "":
                    h = history.setdefault((ln["player_id"], ln["name"]), [b.fetched_at, b.fetched_at, set()])
                    h[0], h[1] = min(h[0], b.fetched_at), max(h[1], b.fetched_at)
                    h[2].add(fid)
    got = {r.source_id: (r.boxscore_fetch_id, r.page_fetch_id, r.boxscore_versions, r.page_versions)
           for r in documents.latest_document_versions(spark, folder).collect()}
    assert got == {sid: (e["box"] and e["box"][1], e["page"] and e["page"][1], e["nb"], e["np"])
                   for sid, e in want.items()}
    names = {(r.player_id, r.name): (pd.Timestamp(r.first_seen), pd.Timestamp(r.last_seen), r.documents)
             for r in documents.player_name_history(spark, folder).collect()}
    assert names == {k: (pd.Timestamp(v[0]), pd.Timestamp(v[1]), len(v[2])) for k, v in history.items()}

