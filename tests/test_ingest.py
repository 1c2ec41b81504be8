"""Game and season ingest: agreement with a plain-Python reading, repeats, streams."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtside.jobs import ingest, streams
from courtside.jobs.ingest import open_warehouse
from courtside.plans import ingest as ing
from courtside.sources.tables import League

from brute_ingest import ingest as brute_ingest
from helpers import tables_dir
from helpers import rows_of

OUTPUT = ing.INGEST_OUTPUT


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_game_ingest_matches_plain_python(spark, scale):
    folder = tables_dir(scale)
    want_lines, want_players, want_teams, want_games = brute_ingest(folder)
    got = [tuple(r) for r in ingest.ingest_games(spark, folder).select(*OUTPUT).collect()]
    assert sorted(got) == want_lines
    got_players = sorted(tuple(r) for r in ingest.upsert_players(spark, folder).collect())
    assert got_players == want_players
    assert sorted(tuple(r) for r in ingest.register_new_teams(spark, folder).collect()) == want_teams
    assert sorted(tuple(r) for r in ingest.assign_game_ids(spark, folder).collect()) == want_games


def test_second_game_ingest_changes_nothing(spark):
    folder = tables_dir("odd")
    t = League(spark, folder)
    wh = open_warehouse(spark, folder)
    ing.ingest_games(wh, t.game_pages, t.boxscores, t.season_calendar)
    first = {n: rows_of(wh.table(n)) for n in ("team_list", "game_list", "player_list",
                                               "game_stats")}
    ing.ingest_games(wh, t.game_pages, t.boxscores, t.season_calendar)
    second = {n: rows_of(wh.table(n)) for n in first}
    assert first == second


def _split(spark, source, target, table, parts, seed):
    pdf = pd.read_parquet(f"{source}/{table}.parquet").sample(frac=1.0, random_state=seed)
    for i in range(parts):
        chunk = pdf.iloc[i::parts]
        spark.createDataFrame(chunk, League(spark, source).table(table).schema) \
            .coalesce(1).write.parquet(f"{target}/_{table}_{i}")
        produced = [f for f in os.listdir(f"{target}/_{table}_{i}") if f.endswith(".parquet")]
        os.rename(f"{target}/_{table}_{i}/{produced[0]}", f"{target}/{table}-{i:03d}.parquet")


def by_team_name(lines):
    """Player lines with the team's name in place of its id, where it has one."""
    return rows_of(lines.withColumn("team_id", F.when(F.col("team").isNull(), F.col("team_id"))))


def batch_lines(spark, source):
    t = League(spark, source)
    wh = open_warehouse(spark, source)
    ing.ingest_games(wh, t.game_pages, t.boxscores, t.season_calendar)
    return by_team_name(ing.stored_lines_with_teams(wh))


def test_stream_in_pieces_equals_batch(spark):
    source = tables_dir("odd")
    target = tempfile.mkdtemp(prefix="courtside-stream-")
    for name in ("team_list", "game_list", "player_list", "game_stats", "season_calendar"):
        pd.read_parquet(f"{source}/{name}.parquet").to_parquet(f"{target}/{name}.parquet")
    for i, name in enumerate(("game_pages", "boxscores", "season_pages")):
        _split(spark, source, target, name, 4, seed=i)
    streamed = streams.stream_game_ingest(spark, target, max_files=1)
    assert by_team_name(streamed) == batch_lines(spark, source)
    batch_seasons = rows_of(ingest.ingest_season_totals(spark, source))
    streamed_seasons = rows_of(streams.stream_season_ingest(spark, target, max_files=1))
    assert streamed_seasons == batch_seasons


def test_season_ingest_keeps_latest_row_and_nonblank_text(spark):
    folder = tables_dir("sf0.01")
    totals = ingest.ingest_season_totals(spark, folder)
    assert totals.groupBy("name", "season").count().where("count > 1").count() == 0
    assert totals.where(F.col("number").isNull() | F.col("team").isNull()).count() == 0


def test_stream_waits_for_pages_that_arrive_later(spark):
    source = tables_dir("odd")
    target = tempfile.mkdtemp(prefix="courtside-wait-")
    for name in ("team_list", "game_list", "player_list", "game_stats", "season_calendar"):
        pd.read_parquet(f"{source}/{name}.parquet").to_parquet(f"{target}/{name}.parquet")
    _split(spark, source, target, "boxscores", 1, seed=1)
    _split(spark, source, target, "game_pages", 3, seed=2)
    streamed = streams.stream_game_ingest(spark, target, max_files=1)
    assert by_team_name(streamed) == batch_lines(spark, source)


def test_stream_parses_each_document_once(spark, monkeypatch):
    from courtside.streaming import ingest as st
    source, parsed = tables_dir("odd"), []
    t = League(spark, source)
    wh = open_warehouse(spark, source)
    for name in st.LANDED:
        wh.create(name)
    want, stage = batch_lines(spark, source), ing.stage_game_documents

    def counted(wh, pages, boxes, calendar):
        parsed.append((pages.count(), boxes.count()))
        return stage(wh, pages, boxes, calendar)

    monkeypatch.setattr(ing, "stage_game_documents", counted)
    docs = st.game_document_stream(t.game_pages, t.boxscores)
    pages, boxes = docs.where("kind = 'page'"), docs.where("kind = 'box'")
    for batch in (boxes, pages):
        st.apply_game_documents(wh, t.season_calendar, batch)
    assert parsed == [(0, boxes.count()), (pages.count(), 0)]
    assert by_team_name(ing.stored_lines_with_teams(wh)) == want


def test_stream_restart_and_replay(spark):
    from courtside.streaming import ingest as st
    source = tables_dir("odd")
    target = tempfile.mkdtemp(prefix="courtside-restart-")
    for name in ("team_list", "game_list", "player_list", "game_stats", "season_calendar"):
        pd.read_parquet(f"{source}/{name}.parquet").to_parquet(f"{target}/{name}.parquet")
    staging = tempfile.mkdtemp(prefix="courtside-restart-parts-")
    _split(spark, source, staging, "boxscores", 2, seed=3)
    _split(spark, source, staging, "game_pages", 2, seed=4)
    t = League(spark, target)
    wh = open_warehouse(spark, target)
    checkpoint = f"{wh.root}/_checkpoints/games"

    def run():
        pages = st.read_stream(spark, target, "game_pages", 1)
        boxes = st.read_stream(spark, target, "boxscores", 1)
        st.start_game_ingest(wh, t.season_calendar, pages, boxes, checkpoint).awaitTermination()

    for part in (0, 1):
        for name in ("boxscores", "game_pages"):
            os.rename(f"{staging}/{name}-{part:03d}.parquet", f"{target}/{name}-{part:03d}.parquet")
        run()
    assert by_team_name(ing.stored_lines_with_teams(wh)) == batch_lines(spark, source)
    first = rows_of(ing.stored_lines_with_games(wh))
    # A name that was new got an id that no table had used, listed or not.
    known = {r.id for r in t.team_list.collect()}
    given = {r.id for r in wh.table("team_list").collect()} - known
    used = {r[0] for r in t.game_list.select(F.explode(F.array("home_team_id", "away_team_id")))
            .union(t.game_stats.select("team_id")).distinct().collect()}
    assert given and not given & used
    # Replaying an already applied batch changes nothing.
    replay = st.game_document_stream(
        spark.read.parquet(f"{target}/game_pages-000.parquet"),
        spark.read.parquet(f"{target}/boxscores-000.parquet"))
    st.apply_game_documents(wh, t.season_calendar, replay)
    assert rows_of(ing.stored_lines_with_games(wh)) == first
