"""Box-score documents: JSON bodies to player records and typed lines.

A body is ``{"data": {"home": [record, ...], "away": [record, ...]}}`` with
38 text fields per record.  It is parsed once, JVM-side, into a VARIANT
(``try_parse_json``), which tells malformed text apart from well-formed JSON
of the wrong shape; the 20 used fields are then read as text.  Records of
both sides are stacked with ``transform`` + ``concat`` over the two arrays, so
home and away rows come from one scan, in array order, home first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions import blank_as_zero, starter_flag
from courtside.schemas import BOXSCORE_FIELDS, BOXSCORE_RECORD, BOXSCORE_RENAMES

_RECORD_DDL = BOXSCORE_RECORD.simpleString()

# Stored line columns in the order the line cleaner returns them.
COUNT_COLUMNS = [
    "oncourt_plus_minus", "two_a", "trey_a", "ft_a", "points", "seconds", "turnover",
    "ast", "blk", "reb_o", "reb_d", "ft_m", "pfoul", "stl", "trey_m", "two_m",
]
_SOURCE_OF = {v: k for k, v in BOXSCORE_RENAMES.items()}


def _side_records(doc: Column, side: str) -> Column:
    """The side's array as ``array<variant>``: null when absent or not an array."""
    return F.try_variant_get(doc, f"$.data.{side}", "array<variant>")


def parse_bodies(boxscores: DataFrame) -> DataFrame:
    """Add ``doc``, ``home`` and ``away`` (arrays of record structs, or null).

    A record that is not a JSON object becomes a null struct, which the line
    cleaner marks invalid.
    """
    # Inside a list, text after the document is an error or a further element.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(",null]")))
    element = lambda i: F.try_variant_get(listed, f"$[{i}]", "variant")
    doc = F.when(element(1).isNotNull() & element(2).isNull(), element(0))
    as_record = lambda v: F.try_variant_get(v, "$", _RECORD_DDL)
    return (boxscores
            .withColumn("doc", doc)
            .withColumn("home", F.transform(_side_records(F.col("doc"), "home"), as_record))
            .withColumn("away", F.transform(_side_records(F.col("doc"), "away"), as_record)))


def stacked_records() -> Column:
    """One array of ``struct(side, position, rec)`` over the parsed ``home`` and
    ``away`` columns: home records, then away; none unless both are arrays."""
    def tag(side: str):
        return lambda rec, i: F.struct(F.lit(side).alias("side"),
                                       i.cast("int").alias("position"),
                                       rec.alias("rec"))
    return F.concat(F.transform("home", tag("home")), F.transform("away", tag("away")))


def exploded_records(boxscores: DataFrame) -> DataFrame:
    """One row per player record of every fetch, carrying the fetch's document flags.

    A fetch without records (blank, malformed, wrong shape or empty arrays)
    keeps one row with a null ``side``, so it is never lost before it is
    classified.  Each body is parsed exactly once here.
    """
    parsed = parse_bodies(boxscores)
    rows = parsed.select(
        "fetch_id", "source_id", "fetched_at", "status",
        (F.col("body").isNull() | (F.col("body") == F.lit(""))).alias("blank_body"),
        F.col("doc").isNull().alias("bad_json"),
        (F.col("home").isNull() | F.col("away").isNull()).alias("no_data"),
        F.coalesce(F.size("home"), F.lit(-1)).alias("home_size"),
        F.coalesce(F.size("away"), F.lit(-1)).alias("away_size"),
        F.explode_outer(stacked_records()).alias("r"))
    return rows.select(
        *[c for c in rows.columns if c != "r"],
        F.col("r.side").alias("side"), F.col("r.position").alias("position"),
        *[F.col("r.rec")[f].alias(f) for f in BOXSCORE_FIELDS])


def with_clean_lines(records: DataFrame) -> DataFrame:
    """Add the typed line columns and ``valid`` to raw records (plain projections).

    Renames the look-alike fields (name <- name_alt, number <- jersey,
    oncourt_plus_minus <- positive, two_a <- two, trey_a <- trey, ft_a <- ft),
    maps the starter mark to 1/0, reads '' counts as 0 and flags any other
    non-integer text as invalid.  Names and numbers stay as written.
    """
    typed = records.select(
        "*",
        F.col("name_alt").alias("name"), F.col("jersey").alias("number"),
        blank_as_zero(F.col("player_id"), "bigint").alias("_player_id"),
        starter_flag(F.col("starter")).alias("_starter"),
        *[blank_as_zero(F.col(_SOURCE_OF.get(c, c))).alias(f"_{c}") for c in COUNT_COLUMNS])
    valid = F.lit(True)
    for c in ["player_id", *COUNT_COLUMNS]:
        valid = valid & F.col(f"_{c}").isNotNull()
    valid = valid & F.col("name").isNotNull() & F.col("number").isNotNull()
    raw = set(BOXSCORE_FIELDS)
    kept = [c for c in records.columns if c not in raw]
    return typed.select(
        *kept, "name", "number", F.col("_player_id").alias("player_id"),
        F.col("_starter").alias("starter"),
        *[F.col(f"_{c}").alias(c) for c in COUNT_COLUMNS],
        F.coalesce(valid, F.lit(False)).alias("valid"))


def player_records(boxscores: DataFrame) -> DataFrame:
    """One row per player record of every parsed body, the 20 used fields as raw text."""
    rows = exploded_records(boxscores).where(F.col("side").isNotNull())
    return rows.select("fetch_id", "source_id", "side", "position", *BOXSCORE_FIELDS)


LINE_COLUMNS = ["name", "number", "player_id", "starter", *COUNT_COLUMNS, "valid"]


def clean_lines(boxscores: DataFrame) -> DataFrame:
    """One typed line per player record, with ``valid`` false where a value is unusable."""
    rows = with_clean_lines(exploded_records(boxscores).where(F.col("side").isNotNull()))
    return rows.select("fetch_id", "source_id", "side", "position", *LINE_COLUMNS)
