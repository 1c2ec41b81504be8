"""Loading fetched documents into the warehouse.

Game ingest, as one set-based job over every document at once:

1. classify box scores and pages; stage the accepted lines and the verdicts
   (the documents are parsed once, and the staged copy cuts the lineage);
2. pair each accepted box score with the latest accepted page of its game;
3. register unseen team names, then create game rows for unseen games;
4. merge player names, then merge the player lines by ``(game_id, player_id)``;
5. record rejected documents with their reason.

Dimensions are written before facts, every merge keeps versions, and a
second run over the same documents changes nothing.

Season ingest classifies whole season pages and merges their typed rows into
``year_stats`` by ``(name, season)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.dimensions import team_names
from courtside.operators.keys import sequential_ids
from courtside.operators.merge import version, with_versions
from courtside.plans import documents as docs
from courtside.schemas import SEASON_COUNTS
from courtside.sources.boxscores import COUNT_COLUMNS
from courtside.sources.warehouse import FETCH_BLOCK, PLAYER_BUCKETS, Warehouse

LINE_VALUES = ["points", "oncourt_plus_minus", "seconds", "starter", "turnover", "ast", "blk",
               "reb_d", "reb_o", "pfoul", "stl", "trey_m", "trey_a", "two_m", "two_a", "ft_m",
               "ft_a", "team_id"]
INGEST_OUTPUT = ["season", "game", "player_id", "team_id", "number", "points",
                 "oncourt_plus_minus", "seconds", "starter", "turnover", "ast", "blk", "reb_d",
                 "reb_o", "pfoul", "stl", "trey_m", "trey_a", "two_m", "two_a", "ft_m", "ft_a"]


def player_bucket(player_id) -> F.Column:
    return F.pmod(F.xxhash64(player_id), F.lit(PLAYER_BUCKETS)).cast("int")


def bootstrap(wh: Warehouse, team_list: DataFrame, game_list: DataFrame,
              player_list: DataFrame, game_stats: DataFrame) -> None:
    """Fill an empty warehouse from existing league tables (a one-time bulk load)."""
    wh.load("team_list", team_list)
    wh.load("game_list", game_list.withColumn("block", wh.block_of(F.col("game"))))
    wh.load("player_list", player_list.withColumn("bucket", player_bucket(F.col("id"))))
    games = game_list.select(F.col("id").alias("game_id"), "season", "game")
    stats = (game_stats.join(games, "game_id", "left")
             .withColumn("block", wh.block_of(F.col("game"))))
    wh.load("game_stats", stats, move=False)
    wh.create("year_stats")
    wh.create("rejects")


@dataclass
class StagedGames:
    """Parsed and classified game documents of one load, staged as Parquet."""

    box: DataFrame      # one row per box-score fetch: verdict, season, game
    lines: DataFrame    # cleaned lines of accepted box scores
    pages: DataFrame    # one row per page fetch: verdict and team names


def game_documents(game_pages: DataFrame, boxscores: DataFrame, calendar: DataFrame,
                   team_list: DataFrame, lines: DataFrame | None = None) -> StagedGames:
    """Classified game documents as lazy plans (see :func:`stage_game_documents`).

    ``lines`` may hold already-parsed records (from
    :func:`courtside.plans.documents.boxscore_lines_with_flags`).
    """
    lines = docs.boxscore_lines_with_flags(boxscores) if lines is None else lines
    box = docs.boxscore_verdicts(boxscores, calendar, lines)
    clean = (lines.where(F.col("side").isNotNull())
             .select("fetch_id", "side", "position", "name", "number", "player_id", "starter",
                     *COUNT_COLUMNS)
             .dropDuplicates(["fetch_id", "side", "position"]))
    pages = docs.page_verdicts(game_pages, team_list).select(
        "fetch_id", "source_id", "fetched_at", "accepted", "reason", "home_team", "away_team")
    return StagedGames(box=box, lines=clean, pages=pages)


def stage_game_documents(wh: Warehouse, game_pages: DataFrame, boxscores: DataFrame,
                         calendar: DataFrame, wanted: DataFrame | None = None) -> StagedGames:
    """Parse and classify once, write the results to work folders and read them back.

    The parsed records are written first, so the bodies are parsed a single
    time; verdicts and lines are derived from that copy.  Documents of games
    not in ``wanted`` (``source_id``) are left out after parsing, so that no
    join moves page or JSON text.
    """
    parsed = wh.stage(docs.boxscore_lines_with_flags(boxscores), "parsed")
    if wanted is not None:
        parsed = parsed.join(wanted, "source_id", "left_semi")
    lazy = game_documents(game_pages, boxscores, calendar, wh.table("team_list"), parsed)
    pages = lazy.pages if wanted is None else lazy.pages.join(wanted, "source_id", "left_semi")
    return StagedGames(box=wh.stage(lazy.box, "box"), lines=wh.stage(lazy.lines, "lines"),
                       pages=wh.stage(pages, "pages"))


def page_choices(pages: DataFrame) -> DataFrame:
    """Per game: names on the latest accepted page (lines) and the earliest (new game rows)."""
    accepted = pages.where("accepted")
    order = F.struct("fetched_at", "fetch_id")
    names = F.struct("home_team", "away_team", "fetched_at", "fetch_id")
    return accepted.groupBy("source_id").agg(
        F.max_by(names, order).alias("latest"), F.min_by(names, order).alias("earliest"))


def highest_team_id(wh: Warehouse) -> int:
    """The largest team id that any stored table uses, listed or not."""
    ids = [wh.table("team_list").select("id"), wh.table("game_stats").select("team_id"),
           wh.table("game_list").select(F.greatest("home_team_id", "away_team_id"))]
    return max((t.agg(F.max(t.columns[0])).first()[0] or 0 for t in ids), default=0)


def new_team_rows(pages: DataFrame, team_list: DataFrame, used: int = 0) -> DataFrame:
    """Unseen names on accepted pages with new ids in name order.

    They follow the largest stored id, and ``used`` if that is larger.
    """
    names = (pages.where("accepted")
             .select(F.explode(F.array("home_team", "away_team")).alias("team"))
             .distinct())
    unseen = names.join(team_list.select("team"), "team", "left_anti")
    top = team_list.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    return sequential_ids(unseen, ["team"], max(int(top), used)).select("id", "team")


def team_ids_by_name(team_list: DataFrame) -> DataFrame:
    """Smallest team id per exact name."""
    return team_list.groupBy("team").agg(F.min("id").alias("team_id"))


def _resolve(df: DataFrame, by_name: DataFrame, name_col: str, out: str) -> DataFrame:
    lookup = by_name.select(F.col("team").alias(f"_{out}_name"), F.col("team_id").alias(out))
    return df.join(lookup, df[name_col] == lookup[f"_{out}_name"], "left").drop(f"_{out}_name")


def paired_boxscores(staged: StagedGames, choices: DataFrame) -> DataFrame:
    """Accepted box scores that have an accepted page, with the latest page's names."""
    accepted = staged.box.where("accepted").select("fetch_id", "source_id", "fetched_at",
                                                   "season", "game")
    return accepted.join(choices.select("source_id", "latest"), "source_id", "inner")


def new_game_rows(staged: StagedGames, choices: DataFrame, game_list: DataFrame,
                  by_name: DataFrame) -> DataFrame:
    """Rows for loadable games not yet stored; ids continue after the largest stored id."""
    loadable = paired_boxscores(staged, choices).select("source_id", "season", "game").distinct()
    unseen = loadable.join(game_list.select("season", "game"), ["season", "game"], "left_anti")
    teams = unseen.join(choices.select("source_id", "earliest"), "source_id")
    teams = teams.select("season", "game", F.col("earliest.home_team").alias("home_team"),
                         F.col("earliest.away_team").alias("away_team"))
    teams = _resolve(teams, by_name, "home_team", "home_team_id")
    teams = _resolve(teams, by_name, "away_team", "away_team_id")
    top = game_list.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    keyed = teams.select("season", "game", "home_team_id", "away_team_id")
    return sequential_ids(keyed, ["season", "game"], int(top)).select(
        "id", "season", "game", "home_team_id", "away_team_id")


def _side_rank() -> F.Column:
    return F.when(F.col("side") == "home", 0).otherwise(1)


def paired_lines(staged: StagedGames, choices: DataFrame) -> DataFrame:
    """Lines of paired box scores with the latest page's names and their version."""
    pairs = paired_boxscores(staged, choices).select("fetch_id", "source_id", "fetched_at",
                                                     "season", "game", "latest")
    lines = staged.lines.join(pairs, "fetch_id")
    return lines.withColumn("side_team", F.when(F.col("side") == "home", F.col("latest.home_team"))
                            .otherwise(F.col("latest.away_team")))


def merge_players(wh: Warehouse, lines: DataFrame) -> None:
    """Merge the lines' player ids and names into the player table."""
    incoming = lines.select(
        F.col("player_id").alias("id"), "name", player_bucket(F.col("player_id")).alias("bucket"),
        version(F.col("fetched_at"), F.col("fetch_id"), _side_rank(), F.col("position"))
        .alias("_v"))
    wh.merge("player_list", with_versions(incoming, F.col("_v"), ["name"]).drop("_v"),
             ["id"], ["name", "bucket"], ["name"])


def merge_lines(wh: Warehouse, lines: DataFrame, by_name: DataFrame,
                before: str | None = None) -> None:
    """Merge player lines into ``game_stats``.

    The stored rows of the merged keys are first written to the folder
    ``before``, if one is given.
    """
    games = wh.table("game_list").select(F.col("id").alias("game_id"), "season", "game")
    rows = lines.join(games, ["season", "game"])
    rows = _resolve(rows, by_name, "side_team", "team_id")
    ver = version(F.col("fetched_at"), F.col("fetch_id"), _side_rank(), F.col("position"),
                  F.col("latest.fetched_at"), F.col("latest.fetch_id"))
    incoming = with_versions(
        rows.select("game_id", "player_id", "season", "game", "number", "team_id",
                    *[c for c in LINE_VALUES if c != "team_id"],
                    wh.block_of(F.col("game")).alias("block"), ver.alias("_v")),
        F.col("_v"), ["number"]).drop("_v")
    if before is not None:
        incoming = wh.stage(incoming, "incoming")
        wh.stored_rows("game_stats", incoming, ["game_id", "player_id"]).write.parquet(before)
    wh.merge("game_stats", incoming, ["game_id", "player_id"],
             [*LINE_VALUES, "number", "season", "block", "game"], ["number"])


def game_rejects(staged: StagedGames, choices: DataFrame, reject_unpaired: bool = True) -> DataFrame:
    """Rejected fetches with their reason; accepted box scores without a page are 'no_page'
    (unless ``reject_unpaired`` is off, as in a stream where the page may still come)."""
    box = staged.box.where(~F.col("accepted")).select(
        F.lit("boxscores").alias("source_table"), "fetch_id",
        F.col("source_id").cast("string").alias("source_key"), "reason")
    no_page = (staged.box.where("accepted").join(choices.select("source_id"), "source_id",
                                                  "left_anti")
               .select(F.lit("boxscores").alias("source_table"), "fetch_id",
                       F.col("source_id").cast("string").alias("source_key"),
                       F.lit("no_page").alias("reason")))
    pages = staged.pages.where(~F.col("accepted")).select(
        F.lit("game_pages").alias("source_table"), "fetch_id",
        F.col("source_id").cast("string").alias("source_key"), "reason")
    if not reject_unpaired:
        return box.unionByName(pages)
    return box.unionByName(no_page).unionByName(pages)


def record_rejects(wh: Warehouse, rejects: DataFrame) -> None:
    """Add rejected fetches to the rejects table, once per (source table, fetch)."""
    wh.append_new("rejects", rejects, ["source_table", "fetch_id"],
                  F.floor(F.col("fetch_id") / FETCH_BLOCK))


def ingest_games(wh: Warehouse, game_pages: DataFrame, boxscores: DataFrame,
                 calendar: DataFrame, reject_unpaired: bool = True,
                 wanted: DataFrame | None = None, before: str | None = None) -> DataFrame:
    """Load game documents into the warehouse; returns all rejected fetches.

    ``wanted`` (``source_id``) limits the load to these games.  ``before``
    names a new folder for the lines that the load touches, as they were.
    """
    return load_staged(wh, stage_game_documents(wh, game_pages, boxscores, calendar, wanted),
                       reject_unpaired, before)


def load_staged(wh: Warehouse, staged: StagedGames, reject_unpaired: bool = True,
                before: str | None = None, used_team_ids: int = 0) -> DataFrame:
    """Load parsed game documents, as :func:`ingest_games` does; returns all rejected fetches."""
    choices = page_choices(staged.pages)
    rejects = game_rejects(staged, choices, reject_unpaired)
    # Validate before any write: only accepted, paired documents go further.
    teams = wh.table("team_list")
    new_teams = new_team_rows(staged.pages, teams, used_team_ids)
    wh.append("team_list", new_teams)
    by_name = team_ids_by_name(wh.table("team_list"))
    lines = paired_lines(staged, choices)
    merge_players(wh, lines)
    new_games = new_game_rows(staged, choices, wh.table("game_list"), by_name)
    wh.append("game_list", new_games.withColumn("block", wh.block_of(F.col("game"))))
    merge_lines(wh, lines, by_name, before)
    record_rejects(wh, rejects)
    wh.clear_staged()
    return wh.table("rejects")


def stored_lines_with_games(wh: Warehouse) -> DataFrame:
    """Stored player lines of listed games with season and ordinal.

    Lines are stored with their game's, so only those that had no listed game then seek one.
    """
    games = wh.table("game_list").select(F.col("id").alias("game_id"), "season", "game")
    late = wh.read("game_stats").where("game is null").drop("season", "game").join(games, "game_id")
    return wh.read("game_stats").where("game is not null").select(*INGEST_OUTPUT).unionByName(
        late.select(*INGEST_OUTPUT))


def stored_lines_with_teams(wh: Warehouse) -> DataFrame:
    """:func:`stored_lines_with_games` with the team's name, null for an unlisted team."""
    lines = stored_lines_with_games(wh).join(team_names(wh.table("team_list")), "team_id", "left")
    at = INGEST_OUTPUT.index("team_id") + 1
    return lines.select(*INGEST_OUTPUT[:at], "team", *INGEST_OUTPUT[at:])


# ---------------------------------------------------------------- seasons

YEAR_VALUES = ["games", *SEASON_COUNTS, "playing_seconds"]


def season_rows(season_pages: DataFrame, typed: DataFrame | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """(typed rows of accepted pages, rejected pages) of season statistics pages.

    ``typed`` may hold the pages' typed rows already (see
    :func:`courtside.plans.documents.typed_season_rows`).
    """
    typed = docs.typed_season_rows(season_pages) if typed is None else typed
    verdicts = docs.season_page_verdicts(season_pages, typed)
    accepted = verdicts.where("accepted").select("fetch_id")
    rows = (typed.where(F.col("row_no").isNotNull()).join(accepted, "fetch_id", "left_semi")
            .select("fetch_id", "fetched_at", "row_no", "season", "name", "number", "team",
                    *YEAR_VALUES))
    rejected = verdicts.where(~F.col("accepted")).select(
        F.lit("season_pages").alias("source_table"), "fetch_id",
        F.concat_ws("|", F.col("season"), F.col("page_no").cast("string")).alias("source_key"),
        "reason")
    return rows, rejected


def merge_season_totals(wh: Warehouse, rows: DataFrame) -> None:
    """Merge typed season rows into ``year_stats``."""
    incoming = with_versions(
        rows.select("name", "season", "number", "team", *YEAR_VALUES,
                    version(F.col("fetched_at"), F.col("fetch_id"), None, F.col("row_no"))
                    .alias("_v")),
        F.col("_v"), ["number", "team"]).drop("_v")
    wh.merge("year_stats", incoming, ["name", "season"], ["number", "team", *YEAR_VALUES],
             ["number", "team"])


def ingest_season_totals(wh: Warehouse, season_pages: DataFrame) -> DataFrame:
    """Load season pages into ``year_stats``; returns all rejected fetches."""
    typed = wh.stage(docs.typed_season_rows(season_pages), "season_pages")
    rows, rejected = season_rows(season_pages, typed)
    merge_season_totals(wh, rows)
    record_rejects(wh, rejected)
    wh.clear_staged()
    return wh.table("rejects")
