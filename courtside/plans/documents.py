"""Fetched documents: parsed, classified and reduced to one row per fetch.

Repeated deliveries of a fetch are identical copies sharing a fetch id.
Parsing and classification are narrow, so copies are dropped only at the end,
on the few small columns each plan returns -- the page or JSON text is never
shuffled.  Hash aggregation combines copies map-side, so even a fetch
delivered millions of times costs one row per task in the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators import classify
from courtside.operators.season_totals import (TOTALS_COLUMNS, exploded_rows, page_flags,
                                               with_typed_totals)
from courtside.sources import boxscores as bx
from courtside.sources import pages


def boxscore_records(boxscores: DataFrame) -> DataFrame:
    """One row per player record (raw text of the 20 used fields)."""
    return bx.player_records(boxscores).dropDuplicates(["fetch_id", "side", "position"])


def boxscore_lines(boxscores: DataFrame) -> DataFrame:
    """One typed line per player record, with its ``valid`` flag."""
    return bx.clean_lines(boxscores).dropDuplicates(["fetch_id", "side", "position"])


def boxscore_lines_with_flags(boxscores: DataFrame) -> DataFrame:
    """Every record of every fetch, cleaned, with the fetch's document flags (not de-duplicated)."""
    return bx.with_clean_lines(bx.exploded_records(boxscores))


def boxscore_verdicts(boxscores: DataFrame, calendar: DataFrame,
                      lines: DataFrame | None = None) -> DataFrame:
    """One row per box-score fetch: acceptance, reason, season and game.

    Pass ``lines`` (from :func:`boxscore_lines_with_flags`) when they are
    already at hand, so the bodies are not parsed again.
    """
    lines = boxscore_lines_with_flags(boxscores) if lines is None else lines
    return classify.boxscore_verdicts(lines, calendar).select(
        "fetch_id", "source_id", "fetched_at", "accepted", "reason", "season", "game")


def game_page_matchups(game_pages: DataFrame) -> DataFrame:
    """Home and away team names of every game-page fetch."""
    return (pages.game_page_matchups(game_pages)
            .dropDuplicates(["fetch_id"])
            .select("fetch_id", "source_id", "fetched_at", "status", "has_html",
                    "home_team", "away_team"))


def page_verdicts(game_pages: DataFrame, team_list: DataFrame) -> DataFrame:
    """Game-page fetches with acceptance, reason, names and the new-team flag."""
    return classify.page_verdicts(game_page_matchups(game_pages), team_list)


def season_tables(season_pages: DataFrame) -> DataFrame:
    """Extracted statistics table (header and raw rows) of every season-page fetch."""
    return pages.season_page_tables(season_pages).dropDuplicates(["fetch_id"])


def season_page_rows(season_pages: DataFrame) -> DataFrame:
    """One row per table body row: the name cell and the data-total values."""
    tables = season_tables(season_pages)
    rows = tables.select("fetch_id", "season", "page_no", F.explode("rows").alias("r"))
    return rows.select("fetch_id", "season", "page_no", F.col("r.row_no").alias("row_no"),
                       F.col("r.name").alias("name"), F.col("r.cells").alias("cells"))


def typed_season_rows(season_pages: DataFrame) -> DataFrame:
    """Exploded, typed table rows of every season page (pages without rows keep one row)."""
    return with_typed_totals(exploded_rows(season_tables(season_pages)))


def season_page_verdicts(season_pages: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """Season-page fetches with acceptance, reason and row count."""
    typed = typed_season_rows(season_pages) if typed is None else typed
    return classify.season_page_verdicts(page_flags(typed))


def season_totals_rows(season_pages: DataFrame) -> DataFrame:
    """Typed totals of every table row of every season page, with ``valid``."""
    typed = typed_season_rows(season_pages).where(F.col("row_no").isNotNull())
    return typed.select("fetch_id", *TOTALS_COLUMNS)
