"""Calendar lookups, request expansion and document addresses."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from courtside.jobs import documents
from courtside.operators.calendar import explode_range

from helpers import write_tables

CALENDAR = [("2020-21", 13, 48, 2), ("2021-22", 73, 90, 6)]
T0 = dt.datetime(2022, 1, 1)


def test_explode_range_across_chunks(spark):
    df = spark.createDataFrame([(1, 1, 10), (2, 5, 3), (3, 7, 7), (4, None, 2)],
                               "k int, lo long, hi long")
    rows = explode_range(df, F.col("lo"), F.col("hi"), "n", chunk=3).select("k", "n").collect()
    assert sorted((r.k, r.n) for r in rows) == [(1, n) for n in range(1, 11)] + [(3, 7)]


def test_site_ids_outside_the_calendar_are_unknown(spark):
    folder = tempfile.mkdtemp(prefix="courtside-cal-")
    ids = [12, 13, 60, 61, 72, 73, 74, 162, 163]
    write_tables(spark, folder, {"season_calendar": CALENDAR,
                                 "boxscores": [(i, sid, T0, 200, "") for i, sid in enumerate(ids)]})
    got = {r.source_id: (r.season, r.game) for r in
           documents.resolve_source_ids(spark, folder).collect()}
    assert got == {12: (None, None), 13: ("2020-21", 1), 60: ("2020-21", 48), 61: (None, None),
                   72: (None, None), 73: ("2021-22", 1), 74: ("2021-22", 2),
                   162: ("2021-22", 90), 163: (None, None)}
    per_season = {}
    for r in documents.season_game_ids(spark, folder).collect():
        per_season.setdefault(r.season, []).append(r.source_id)
    assert sorted(per_season["2020-21"]) == list(range(13, 61))
    assert sorted(per_season["2021-22"]) == list(range(73, 163))


def test_requests_expand_and_reject(spark):
    folder = tempfile.mkdtemp(prefix="courtside-req-")
    items = [
        (1, "game", ["2020-21", "1", "5"], T0),
        (2, "game", ["2020-21", "5", "3"], T0),
        (3, "game", ["2021-22", "2"], T0),
        (4, "game", ["2021-22", "0", "2"], T0),
        (5, "game", ["2021-22", "89", "91"], T0),
        (6, "Game ", ["2021-22", "1"], T0),
        (7, "game", [" 2021-22", "1"], T0),
        (8, "game", ["2021-22"], T0),
        (9, "game", None, T0),
        (10, "year", ["2021-22", "2019-20"], T0),
        (3, "game", ["2021-22", "2"], T0),
    ]
    write_tables(spark, folder, {"season_calendar": CALENDAR, "work_items": items})
    got = sorted((r.item_id, r.source_id) for r in
                 documents.expand_work_items(spark, folder).collect())
    assert got == [(1, 13), (1, 14), (1, 15), (1, 16), (1, 17), (3, 74)]
    manifest = {(r.item_id, r.kind, r.key): r.url for r in
                documents.build_source_manifest(spark, folder, "https://site.test/").collect()}
    assert manifest[(1, "game_page", "13")] == "https://site.test/game/13"
    assert manifest[(1, "boxscore", "13")] == (
        "https://site.test/api/boxscore.php?id=13&away_tab=total&home_tab=total")
    assert manifest[(10, "season_page", "2021-22")] == "https://site.test/stat-player/2021-22/6#record"
    assert manifest[(10, "season_page", "2019-20")] == "https://site.test/stat-player/2019-20/2#record"
    assert len(manifest) == 5 * 2 + 2 + 2


def test_streamed_manifest_equals_batch_manifest(spark):
    from courtside.jobs import streams
    from helpers import tables_dir
    from helpers import rows_of
    folder = tables_dir("odd")
    base = "https://site.test"
    streamed = rows_of(streams.stream_work_items(spark, folder, base))
    assert streamed == rows_of(documents.build_source_manifest(spark, folder, base))


def test_request_outcomes(spark):
    from courtside.jobs import ingest
    from helpers import tables_dir
    folder = tables_dir("odd")
    rows = {r.item_id: r for r in ingest.load_work_items(spark, folder).collect()}
    items = spark.read.parquet(f"{folder}/work_items.parquet").dropDuplicates(["item_id"])
    assert set(rows) == {r.item_id for r in items.collect()}
    for item in items.collect():
        row = rows[item.item_id]
        if item.dataset not in ("game", "year"):
            assert (row.valid, row.reason, row.requested) == (False, "unknown_dataset", 0)
        elif not row.valid:
            assert (row.reason, row.requested, row.loaded) == ("bad_parameter", 0, 0)
        else:
            first, last = int(item.parameter[1]), int(item.parameter[-1])
            assert row.reason is None and row.requested == last - first + 1
            assert 0 <= row.loaded <= row.requested
