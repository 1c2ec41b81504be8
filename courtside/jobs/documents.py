"""Jobs over the fetched documents: parsing, acceptance and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import calendar as cal
from courtside.plans import documents as docs
from courtside.sources.tables import League


def boxscore_player_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per player record of every box-score body, the used fields as raw text."""
    return docs.boxscore_records(League(spark, tables_dir).boxscores)


def clean_boxscore_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed player lines of every box-score record, invalid values flagged."""
    return docs.boxscore_lines(League(spark, tables_dir).boxscores)


def classify_boxscore_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acceptance and first rejection reason of every box-score fetch."""
    t = League(spark, tables_dir)
    return docs.boxscore_verdicts(t.boxscores, t.season_calendar).select(
        "fetch_id", "source_id", "fetched_at", "accepted", "reason")


def game_page_matchups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home and away team names read from every game page."""
    return docs.game_page_matchups(League(spark, tables_dir).game_pages).select(
        "fetch_id", "source_id", "fetched_at", "home_team", "away_team")


def classify_game_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acceptance, reason and new-team flag of every game-page fetch."""
    t = League(spark, tables_dir)
    return docs.page_verdicts(t.game_pages, t.team_list).select(
        "fetch_id", "source_id", "fetched_at", "accepted", "reason", "new_team")


def season_page_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column labels of the statistics table of every season page."""
    return docs.season_tables(League(spark, tables_dir).season_pages).select(
        "fetch_id", "season", "page_no", "header")


def season_page_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every body row of every season page: name cell and data-total values."""
    return docs.season_page_rows(League(spark, tables_dir).season_pages)


def clean_season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed season totals of every season-page row, with a ``valid`` flag."""
    return docs.season_totals_rows(League(spark, tables_dir).season_pages)


def classify_season_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acceptance, first rejection reason and row count of every season-page fetch."""
    verdicts = docs.season_page_verdicts(League(spark, tables_dir).season_pages)
    return verdicts.select("fetch_id", "season", "page_no", "accepted", "reason",
                           F.col("row_count").alias("rows"))


def latest_document_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest accepted box-score and page fetch per game, with version counts."""
    t = League(spark, tables_dir)
    box = docs.boxscore_verdicts(t.boxscores, t.season_calendar)
    page = docs.page_verdicts(t.game_pages, t.team_list)

    def latest(verdicts: DataFrame, prefix: str) -> DataFrame:
        version = F.when(F.col("accepted"), F.struct("fetched_at", "fetch_id"))
        return verdicts.groupBy("source_id").agg(
            F.max_by("fetch_id", version).alias(f"{prefix}_fetch_id"),
            F.count(F.lit(1)).alias(f"{prefix}_versions"))

    joined = latest(box, "boxscore").join(latest(page, "page"), "source_id", "full")
    return joined.select(
        "source_id", "boxscore_fetch_id", "page_fetch_id",
        F.coalesce("boxscore_versions", F.lit(0)).alias("boxscore_versions"),
        F.coalesce("page_versions", F.lit(0)).alias("page_versions"))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected documents and distinct sources per source table and reason."""
    t = League(spark, tables_dir)
    box = docs.boxscore_verdicts(t.boxscores, t.season_calendar).select(
        F.lit("boxscores").alias("source_table"), "reason", "fetch_id",
        F.col("source_id").cast("string").alias("source"), "accepted")
    page = docs.page_verdicts(t.game_pages, t.team_list).select(
        F.lit("game_pages").alias("source_table"), "reason", "fetch_id",
        F.col("source_id").cast("string").alias("source"), "accepted")
    season = docs.season_page_verdicts(t.season_pages).select(
        F.lit("season_pages").alias("source_table"), "reason", "fetch_id",
        F.concat_ws("|", F.col("season"), F.col("page_no").cast("string")).alias("source"),
        "accepted")
    rejected = box.unionByName(page).unionByName(season).where(~F.col("accepted"))
    return rejected.groupBy("source_table", "reason").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("source").alias("sources"))


def _accepted_lines(t: League) -> DataFrame:
    parsed = docs.boxscore_lines_with_flags(t.boxscores)
    accepted = (docs.boxscore_verdicts(t.boxscores, t.season_calendar, parsed)
                .where("accepted").select("fetch_id"))
    lines = parsed.where(F.col("side").isNotNull()).join(accepted, "fetch_id", "left_semi")
    return lines.select("fetch_id", "source_id", "fetched_at", "side", "position",
                        "player_id", "name")


def player_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty name each player id carried in accepted box scores, first and last seen."""
    lines = _accepted_lines(League(spark, tables_dir)).where(F.col("name") != "")
    return lines.groupBy("player_id", "name").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.count_distinct("fetch_id").alias("documents"))


def distinct_player_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (player_id, name) pairs of accepted box scores, '' included."""
    return _accepted_lines(League(spark, tables_dir)).select("player_id", "name").distinct()


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch and queue ids delivered more than once, and whether the copies are identical.

    Every row is reduced to a digest where it is read, so no document text is
    shuffled and the copies of an id are combined before the shuffle.
    """
    t = League(spark, tables_dir)
    sources = [("game_pages", t.game_pages, "fetch_id"), ("boxscores", t.boxscores, "fetch_id"),
               ("season_pages", t.season_pages, "fetch_id"), ("work_items", t.work_items, "item_id")]
    exact = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    out = None
    for name, df, key in sources:
        digest = F.sha2(F.to_json(F.struct(*df.columns), exact), 256)
        part = df.select(F.col(key).alias("id"), digest.alias("digest")).groupBy("id").agg(
            F.count(F.lit(1)).alias("copies"),
            (F.min("digest") == F.max("digest")).alias("identical")).where("copies > 1").select(
            F.lit(name).alias("source_table"), "id", "copies", "identical")
        out = part if out is None else out.unionByName(part)
    return out


def season_game_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every site game id of every calendar season, with its ordinal."""
    return cal.season_game_ids(League(spark, tables_dir).season_calendar)


def resolve_source_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season and ordinal of every game document's site id, or unknown."""
    t = League(spark, tables_dir)
    ids = t.game_pages.select("source_id").unionByName(t.boxscores.select("source_id"))
    return cal.resolve_source_ids(ids, t.season_calendar)


def expand_work_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site game ids asked for by valid queued game requests."""
    t = League(spark, tables_dir)
    items = t.work_items.dropDuplicates(["item_id"])
    return cal.expand_game_requests(items, t.season_calendar)


def build_source_manifest(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    """Document addresses needed by the queued requests, under the site ``base`` URL."""
    t = League(spark, tables_dir)
    return cal.source_manifest(t.work_items.dropDuplicates(["item_id"]), t.season_calendar, base)
