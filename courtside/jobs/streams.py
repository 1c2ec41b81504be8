"""Streaming jobs over a folder of fetch tables, run until the available files are done.

Each job streams the fetch tables of ``tables_dir`` into a new warehouse with
a checkpoint under the shared folder and returns the resulting table once
every available file has been processed (``availableNow``).  A deployment
points the same functions of :mod:`courtside.streaming.ingest` at its
landing folders and lets them run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.jobs.ingest import open_warehouse
from courtside.plans import ingest as ing
from courtside.session import new_folder
from courtside.sources.tables import League
from courtside.sources.warehouse import Warehouse
from courtside.streaming import ingest as st


def stream_game_ingest(spark: SparkSession, tables_dir: str, max_files: int | None = None
                       ) -> DataFrame:
    """Game pages and box scores streamed into the league tables; the resulting lines."""
    t = League(spark, tables_dir)
    wh = open_warehouse(spark, tables_dir)
    pages = st.read_stream(spark, tables_dir, "game_pages", max_files)
    boxes = st.read_stream(spark, tables_dir, "boxscores", max_files)
    query = st.start_game_ingest(wh, t.season_calendar, pages, boxes,
                                 f"{wh.root}/_checkpoints/games")
    query.awaitTermination()
    return ing.stored_lines_with_teams(wh)


def stream_season_ingest(spark: SparkSession, tables_dir: str, max_files: int | None = None
                         ) -> DataFrame:
    """Season pages streamed into the season totals table."""
    wh = Warehouse(spark, new_folder(spark, "warehouse"))
    pages = st.read_stream(spark, tables_dir, "season_pages", max_files)
    query = st.start_season_ingest(wh, pages, f"{wh.root}/_checkpoints/seasons")
    query.awaitTermination()
    return wh.table("year_stats")


def stream_work_items(spark: SparkSession, tables_dir: str, base: str,
                      max_files: int | None = None) -> DataFrame:
    """Queued requests streamed into document addresses under the site ``base`` URL."""
    t = League(spark, tables_dir)
    wh = Warehouse(spark, new_folder(spark, "warehouse"))
    items = st.read_stream(spark, tables_dir, "work_items", max_files)
    query = st.start_work_items(wh, t.season_calendar, items, base.rstrip("/"),
                                f"{wh.root}/_checkpoints/work_items")
    query.awaitTermination()
    return wh.table("manifest")
