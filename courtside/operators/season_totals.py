"""Season statistics table rows to typed season totals.

Cells pair with header labels 2..23.  Five columns are found by label
wherever they stand: playing time is converted to seconds, the three
percentages and total rebounds are dropped.  The other 17 cells are named by
position.  Rows are exploded first and typed with stacked projections, so
each intermediate array is built once per row and the rest is generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions import clock_to_seconds, text_length, whole_number
from courtside.schemas import SEASON_COUNTS

# Labels of the columns found by name: playing time ('M:SS') and the four
# derived columns that are not stored (two-point %, three-point %,
# free-throw %, total rebounds).
TIME_LABEL = "時間 (分)"
DROPPED_LABELS = ("兩分%", "三分%", "罰球%", "籃板")

HEADER_WIDTH = 23
ROW_CELLS = 22
POSITIONAL = ["number", "team", "games", *SEASON_COUNTS]
COUNTED = ["games", *SEASON_COUNTS]
TEXT_LIMIT = 10


def header_ok(header: Column, time_label: str = TIME_LABEL,
              dropped: tuple[str, ...] = DROPPED_LABELS) -> Column:
    """23 labels, with the time label and every dropped label present."""
    ok = F.size(header) == HEADER_WIDTH
    for label in (time_label, *dropped):
        ok = ok & F.array_contains(header, F.lit(label))
    return F.coalesce(ok, F.lit(False))


def exploded_rows(tables: DataFrame) -> DataFrame:
    """One row per table body row, with its page's header; a page without rows keeps one
    row with a null ``row_no``."""
    rows = tables.select("fetch_id", "season", "page_no", "fetched_at", "has_html", "header",
                         header_ok(F.col("header")).alias("header_ok"),
                         F.explode_outer("rows").alias("r"))
    return rows.select(*[c for c in rows.columns if c != "r"],
                       F.col("r.row_no").alias("row_no"), F.col("r.name").alias("name"),
                       F.col("r.cells").alias("cells"))


def with_typed_totals(rows: DataFrame, time_label: str = TIME_LABEL,
                      dropped: tuple[str, ...] = DROPPED_LABELS) -> DataFrame:
    """Add the typed totals, ``width_ok`` and ``valid`` to exploded table rows."""
    pairs = F.arrays_zip(F.slice(F.col("header"), 2, ROW_CELLS).alias("label"),
                         F.col("cells").alias("cell"))
    skip = [time_label, *dropped]
    kept = F.transform(F.filter(pairs, lambda p: ~F.coalesce(p["label"].isin(*skip), F.lit(False))),
                       lambda p: p["cell"])
    timed = F.filter(pairs, lambda p: p["label"] == F.lit(time_label))
    step = rows.select("*", kept.alias("_kept"), F.get(timed, 0)["cell"].alias("_time"))
    step = step.select("*", *[F.get(F.col("_kept"), i).alias(f"_v_{name}")
                              for i, name in enumerate(POSITIONAL)])
    width_ok = F.coalesce(F.size("cells") == ROW_CELLS, F.lit(False)) & F.col("header_ok")
    step = step.select(
        "*", F.col("_v_number").alias("number"), F.col("_v_team").alias("team"),
        *[whole_number(F.col(f"_v_{c}")).alias(c) for c in COUNTED],
        clock_to_seconds(F.col("_time")).alias("playing_seconds"),
        width_ok.alias("width_ok"))
    valid = F.col("width_ok") & F.col("playing_seconds").isNotNull()
    for c in COUNTED:
        valid = valid & F.col(c).isNotNull()
    helpers = ["_kept", "_time", *[f"_v_{n}" for n in POSITIONAL]]
    return step.withColumn("valid", F.coalesce(valid, F.lit(False))).drop(*helpers)


def page_flags(typed: DataFrame) -> DataFrame:
    """Per page: has text, has header, row count and whether any row is too narrow,
    invalid or holds an over-long text.  Pages arrive de-duplicated and hashed by
    fetch id, so this group-by needs no new shuffle."""
    is_row = F.col("row_no").isNotNull()
    too_long = ((text_length(F.col("name")) > TEXT_LIMIT) | (text_length(F.col("number")) > TEXT_LIMIT)
                | (text_length(F.col("team")) > TEXT_LIMIT))
    return typed.groupBy("fetch_id").agg(
        F.max("season").alias("season"), F.max("page_no").alias("page_no"),
        F.max("fetched_at").alias("fetched_at"), F.max("has_html").alias("has_html"),
        F.max(F.col("header").isNotNull()).alias("has_header"),
        F.max("header_ok").alias("header_ok"),
        F.count("row_no").alias("row_count"),
        F.max(is_row & ~F.col("width_ok")).alias("narrow_row"),
        F.max(is_row & ~F.col("valid")).alias("bad_row"),
        F.max(is_row & F.coalesce(too_long, F.lit(False))).alias("long_text"))


TOTALS_COLUMNS = ["row_no", "season", "name", "number", "team", *COUNTED,
                  "playing_seconds", "valid"]
