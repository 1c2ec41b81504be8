"""Streaming ingest of game documents, season pages and queued requests.

Each stream is a Structured Streaming query with a checkpoint folder and a
``foreachBatch`` sink that applies the batch to the warehouse with the same
versioned merges as the batch jobs.  Replaying a batch after a failure
rewrites the same versions, so it changes nothing, and a restarted query
continues from its checkpoint.

Game documents come in pairs (a page and a box score of one game) and either
may arrive first.  Every fetch is parsed in the batch that brings it, and what
it says is landed in tables partitioned by site id block.  Each batch then
loads the games it touched from everything landed for those games.  A box
score whose page has not arrived yet simply waits: it is loaded by the batch
that brings its page.
Because every line merge is ordered by the documents' own fetch time and id,
late or out-of-order deliveries never override newer versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.operators import calendar as cal
from courtside.plans import ingest as ing
from courtside.schemas import TABLES
from courtside.sources.warehouse import ITEM_BLOCK, LANDED, Warehouse

SOURCE_BLOCK = 4096


def read_stream(spark: SparkSession, folder: str, table: str,
                max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table``: one file, several, or a folder of them."""
    reader = spark.readStream.schema(TABLES[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def game_document_stream(pages: DataFrame, boxscores: DataFrame) -> DataFrame:
    """Both fetch streams as one stream of ``(kind, fetch_id, source_id, fetched_at, status, text)``."""
    p = pages.select(F.lit("page").alias("kind"), "fetch_id", "source_id", "fetched_at",
                     "status", F.col("html").alias("text"))
    b = boxscores.select(F.lit("box").alias("kind"), "fetch_id", "source_id", "fetched_at",
                         "status", F.col("body").alias("text"))
    return p.unionByName(b)


def _in_blocks(df: DataFrame) -> DataFrame:
    return df.withColumn("source_block",
                         F.floor(F.col("source_id") / F.lit(SOURCE_BLOCK)).cast("long"))


def land_game_documents(wh: Warehouse, calendar: DataFrame, batch: DataFrame) -> DataFrame:
    """Parse one batch of fetches and land what they say; returns the games they belong to."""
    pages = batch.where(F.col("kind") == "page").withColumnRenamed("text", "html")
    boxes = batch.where(F.col("kind") == "box").withColumnRenamed("text", "body")
    parsed = ing.stage_game_documents(wh, pages, boxes, calendar)
    fetches = _in_blocks(parsed.box)
    lines = parsed.lines.join(fetches.where("accepted").select("fetch_id", "source_block"),
                              "fetch_id")
    wh.append("landed_lines", lines)
    wh.append("landed_boxes", fetches)
    wh.append("landed_pages", _in_blocks(parsed.pages))
    touched = _in_blocks(parsed.box.select("source_id").union(parsed.pages.select("source_id")))
    return touched.distinct()


def landed_games(wh: Warehouse, games: DataFrame) -> ing.StagedGames:
    """Everything landed for ``games`` (``source_id, source_block``), once per fetch.

    A page arriving now completes box scores that landed in earlier batches,
    and the other way round.  A batch that is applied again lands its fetches
    again, so repeats are left out here.
    """
    def landed(name: str) -> DataFrame:
        return wh.read(name).where(wh.partition_filter(name, games)).drop("source_block")

    def fetches(name: str) -> DataFrame:
        return wh.stage(landed(name).join(games.select("source_id"), "source_id", "left_semi")
                        .dropDuplicates(["fetch_id"]), name)

    box = fetches("landed_boxes")
    lines = landed("landed_lines").join(box.select("fetch_id"), "fetch_id", "left_semi")
    return ing.StagedGames(box=box, pages=fetches("landed_pages"), lines=wh.stage(
        lines.dropDuplicates(["fetch_id", "side", "position"]), "landed_lines"))


def apply_game_documents(wh: Warehouse, calendar: DataFrame, batch: DataFrame,
                         used_team_ids: int = 0) -> None:
    """Land one batch of fetches and load the games it touches."""
    games = wh.stage(land_game_documents(wh, calendar, batch), "touched")
    ing.load_staged(wh, landed_games(wh, games), reject_unpaired=False,
                    used_team_ids=used_team_ids)


def start_game_ingest(wh: Warehouse, calendar: DataFrame, pages: DataFrame,
                      boxscores: DataFrame, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the streaming game ingest into ``wh``.

    Teams that it meets first get ids that no stored table has used.
    """
    for name in LANDED:
        wh.create(name)
    used = ing.highest_team_id(wh)
    docs = game_document_stream(pages, boxscores)
    writer = (docs.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _epoch: apply_game_documents(wh, calendar, df, used)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_season_ingest(wh: Warehouse, season_pages: DataFrame, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the streaming season-page ingest into ``wh``'s ``year_stats``."""
    wh.create("year_stats")
    wh.create("rejects")
    writer = (season_pages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _epoch: ing.ingest_season_totals(wh, df)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def apply_work_items(wh: Warehouse, calendar: DataFrame, base: str, batch: DataFrame) -> None:
    """Add the document addresses of one batch of requests, each (item, kind, key) once."""
    rows = cal.source_manifest(batch.dropDuplicates(["item_id"]), calendar, base)
    wh.append_new("manifest", rows, ["item_id", "kind", "key"],
                  F.floor(F.col("item_id") / ITEM_BLOCK))
    wh.clear_staged()


def start_work_items(wh: Warehouse, calendar: DataFrame, work_items: DataFrame, base: str,
                     checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start turning queued requests into document addresses."""
    wh.create("manifest")
    writer = (work_items.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _epoch: apply_work_items(wh, calendar, base, df)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
