"""Document acceptance: each fetch is loaded whole or rejected with its first reason.

All checks run per document with higher-order functions over the parsed
arrays, so classifying needs no shuffle; only the final de-duplication of
repeated fetches (identical copies share a fetch id) shuffles, and it moves a
few small columns per fetch, never the document text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions import text_length
from courtside.operators.calendar import in_calendar

NAME_LIMIT = 10
NUMBER_LIMIT = 5
TEAM_LIMIT = 10


def _first_reason(*checks: tuple[str, Column]) -> Column:
    """The label of the first check that holds, else null."""
    expr = None
    for label, cond in checks:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def boxscore_verdicts(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per box-score fetch with ``accepted``, ``reason``, season and game.

    ``lines`` are the fetch's exploded, cleaned records (see
    :func:`courtside.sources.boxscores.with_clean_lines`); the per-record
    checks are combined per fetch by a group-by that Spark pre-aggregates
    map-side, so only a few flags per fetch cross the shuffle.  Repeated
    copies of a fetch are identical and collapse here too.

    Reasons, first that applies: no_body, bad_json, no_data, empty_home,
    empty_away, bad_value, too_long, outside_calendar.
    """
    is_line = F.col("side").isNotNull()
    long_text = ((text_length(F.col("name")) > NAME_LIMIT)
                 | (text_length(F.col("number")) > NUMBER_LIMIT))
    per_fetch = lines.groupBy("fetch_id").agg(
        *[F.max(c).alias(c) for c in ["source_id", "fetched_at", "status", "blank_body",
                                      "bad_json", "no_data", "home_size", "away_size"]],
        F.max(is_line & ~F.col("valid")).alias("bad_value"),
        F.max(is_line & F.coalesce(long_text, F.lit(False))).alias("too_long"))
    located = in_calendar(per_fetch, calendar)
    reason = _first_reason(
        ("no_body", (F.col("status") != 200) | F.col("blank_body")),
        ("bad_json", F.col("bad_json")),
        ("no_data", F.col("no_data")),
        ("empty_home", F.col("home_size") == 0),
        ("empty_away", F.col("away_size") == 0),
        ("bad_value", F.col("bad_value")),
        ("too_long", F.col("too_long")),
        ("outside_calendar", ~F.col("in_calendar")),
    )
    return located.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def page_verdicts(matchups: DataFrame, team_list: DataFrame) -> DataFrame:
    """Every game-page fetch with ``accepted``, ``reason`` and ``new_team``.

    Reasons: no_body, no_teams (a name null or ''), too_long (a name over 10
    characters).  ``new_team`` flags accepted pages naming a team whose exact
    text is not listed.
    """
    reason = _first_reason(
        ("no_body", (F.col("status") != 200) | ~F.col("has_html")),
        ("no_teams", _blank(F.col("home_team")) | _blank(F.col("away_team"))),
        ("too_long", (text_length(F.col("home_team")) > TEAM_LIMIT)
         | (text_length(F.col("away_team")) > TEAM_LIMIT)),
    )
    names = F.broadcast(team_list.select(F.col("team").alias("_known")).distinct())
    verdicts = matchups.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    home_known = names.select(F.col("_known").alias("_home_known"))
    away_known = names.select(F.col("_known").alias("_away_known"))
    flagged = (verdicts
               .join(home_known, verdicts.home_team == home_known._home_known, "left")
               .join(away_known, verdicts.away_team == away_known._away_known, "left"))
    new_team = F.col("accepted") & (F.col("_home_known").isNull() | F.col("_away_known").isNull())
    return flagged.withColumn("new_team", new_team).drop("_home_known", "_away_known")


def season_page_verdicts(flags: DataFrame) -> DataFrame:
    """Every season-page fetch with ``accepted``, ``reason`` and ``row_count``.

    Expects per-page flags (see :func:`courtside.operators.season_totals.page_flags`).
    Reasons, first that applies: no_body, no_table, bad_width, bad_value,
    too_long.  A page with a table but no body rows is accepted.
    """
    reason = _first_reason(
        ("no_body", ~F.col("has_html")),
        ("no_table", ~F.col("has_header")),
        ("bad_width", ~F.col("header_ok") | F.col("narrow_row")),
        ("bad_value", F.col("bad_row")),
        ("too_long", F.col("long_text")),
    )
    return flags.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
