"""The season calendar: site game ids, requested ranges and document addresses.

A season's site ids are ``first_id .. first_id + n_games - 1`` and a game's
ordinal is ``source_id - first_id + 1``.  The calendar has one row per season
(a fixed, small table), so every join to it is a broadcast join; the range
lookup is a broadcast nested-loop join against those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGITS = r"^[0-9]+\z"
RANGE_CHUNK = 65536

# Document addresses on the league site, relative to its base URL: a game's
# page, its box score, and a season's statistics page.
GAME_PAGE_URL = "/game/{source_id}"
BOXSCORE_URL = "/api/boxscore.php?id={source_id}&away_tab=total&home_tab=total"
SEASON_PAGE_URL = "/stat-player/{season}/{page_index}#record"
DEFAULT_PAGE_INDEX = 2


def explode_range(df: DataFrame, start: Column, end: Column, out: str,
                  chunk: int = RANGE_CHUNK) -> DataFrame:
    """One row per integer of ``start..end`` (inclusive) for every row of ``df``.

    A range is first cut into chunks of at most ``chunk`` numbers and the
    chunk rows are spread over the cluster, so a long range (a whole season)
    is never generated as one array in one task.  Rows whose range is null
    or empty give nothing.
    """
    first_chunk = F.floor(start / F.lit(chunk))
    last_chunk = F.floor(end / F.lit(chunk))
    chunks = df.select("*", start.alias("_lo"), end.alias("_hi"),
                       F.explode(F.when(start <= end, F.sequence(first_chunk, last_chunk)))
                       .alias("_chunk"))
    # Every request goes its own way, however many ask for the same range.
    spread = chunks.repartition(*chunks.columns)
    lo = F.greatest(F.col("_lo"), F.col("_chunk") * F.lit(chunk))
    hi = F.least(F.col("_hi"), F.col("_chunk") * F.lit(chunk) + F.lit(chunk - 1))
    rows = spread.select("*", F.explode(F.sequence(lo, hi)).alias(out))
    return rows.drop("_lo", "_hi", "_chunk")


def _calendar(calendar: DataFrame, *cols: str) -> DataFrame:
    return F.broadcast(calendar.select(*cols))


def season_game_ids(calendar: DataFrame) -> DataFrame:
    """Every (season, ordinal, site id) of the calendar; a season of 0 games gives none."""
    games = explode_range(calendar.select("season", "first_id", "n_games"),
                          F.lit(1).cast("long"), F.col("n_games").cast("long"), "game")
    return games.select("season", F.col("game").cast("int").alias("game"),
                        (F.col("first_id") + F.col("game") - 1).cast("long").alias("source_id"))


def in_calendar(df: DataFrame, calendar: DataFrame, source: str = "source_id") -> DataFrame:
    """Add ``season``, ``game`` and ``in_calendar`` for the site id in ``source``.

    Ids outside every season's range get nulls (no clamping to a neighbour).
    """
    cal = _calendar(calendar, F.col("season").alias("_cal_season"),
                    F.col("first_id").alias("_first"), F.col("n_games").alias("_n"))
    sid = F.col(source)
    cond = (sid >= F.col("_first")) & (sid <= F.col("_first") + F.col("_n") - 1)
    joined = df.join(cal, cond, "left")
    return (joined
            .withColumn("season", F.col("_cal_season"))
            .withColumn("game", (sid - F.col("_first") + 1).cast("int"))
            .withColumn("in_calendar", F.col("_cal_season").isNotNull())
            .drop("_cal_season", "_first", "_n"))


def resolve_source_ids(source_ids: DataFrame, calendar: DataFrame) -> DataFrame:
    """Season and ordinal of each distinct site id, or nulls when outside the calendar."""
    return in_calendar(source_ids.select("source_id").distinct(), calendar).select(
        "source_id", "season", "game", "in_calendar")


def _requested_range(parameter: Column) -> tuple[Column, Column]:
    start_text = F.get(parameter, 1)
    end_text = F.get(parameter, F.size(parameter) - 1)
    as_int = lambda t: F.when(t.rlike(_DIGITS), t.try_cast("int"))
    return as_int(start_text), as_int(end_text)


def game_requests(work_items: DataFrame, calendar: DataFrame) -> DataFrame:
    """Game items (dataset exactly 'game') with their range and a ``valid`` flag.

    ``parameter`` is ``[season, start, ..., end]``; one number means one game.
    Valid when the season is a calendar season exactly and
    ``1 <= start <= end <= n_games``.
    """
    games = work_items.where(F.col("dataset") == "game")
    start, end = _requested_range(F.col("parameter"))
    games = games.select("item_id", F.get(F.col("parameter"), 0).alias("season"),
                         start.alias("start"), end.alias("end"),
                         F.coalesce(F.size("parameter"), F.lit(-1)).alias("_len"))
    cal = _calendar(calendar, "season", "first_id", "n_games")
    joined = games.join(cal, "season", "left")
    valid = ((F.col("_len") >= 2) & F.col("first_id").isNotNull()
             & (F.col("start") >= 1) & (F.col("start") <= F.col("end"))
             & (F.col("end") <= F.col("n_games")))
    return joined.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_len")


def expand_game_requests(work_items: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per valid game item and requested ordinal, with its site id.

    The range is expanded only after the ``start <= end`` guard, since a
    reversed range would otherwise count down.
    """
    requests = game_requests(work_items, calendar).where("valid")
    expanded = explode_range(requests.select("item_id", "season", "first_id", "start", "end"),
                             F.col("start").cast("long"), F.col("end").cast("long"), "game")
    return expanded.select("item_id", "season", F.col("game").cast("int").alias("game"),
                           (F.col("first_id") + F.col("game") - 1).cast("long").alias("source_id"))


def _fill(template: str, **values: Column) -> Column:
    """``template`` with each ``{name}`` replaced by the column ``values[name]``."""
    parts: list[Column] = []
    rest = template
    while "{" in rest:
        head, _, tail = rest.partition("{")
        name, _, rest = tail.partition("}")
        parts += [F.lit(head), values[name]]
    parts.append(F.lit(rest))
    return F.concat(*parts)


def source_manifest(work_items: DataFrame, calendar: DataFrame, base: str) -> DataFrame:
    """Document addresses the queued requests need.

    Two per requested game (its page and its box score) and one per listed
    season of a 'year' item; the season page number comes from the calendar,
    2 for a season it does not hold.
    """
    base = base.rstrip("/")
    games = expand_game_requests(work_items, calendar)
    sid = F.col("source_id").cast("string")
    game_docs = games.select("item_id", F.inline(F.array(
        F.struct(F.lit("game_page").alias("kind"), sid.alias("key"),
                 _fill(base + GAME_PAGE_URL, source_id=sid).alias("url")),
        F.struct(F.lit("boxscore").alias("kind"), sid.alias("key"),
                 _fill(base + BOXSCORE_URL, source_id=sid).alias("url")))))
    years = (work_items.where(F.col("dataset") == "year")
             .select("item_id", F.explode("parameter").alias("key"))
             .where(F.col("key").isNotNull()))
    pages = _calendar(calendar, F.col("season").alias("key"), "page_index")
    page_index = F.coalesce(F.col("page_index"), F.lit(DEFAULT_PAGE_INDEX)).cast("string")
    year_docs = years.join(pages, "key", "left").select(
        "item_id", F.lit("season_page").alias("kind"), "key",
        _fill(base + SEASON_PAGE_URL, season=F.col("key"), page_index=page_index).alias("url"))
    return game_docs.unionByName(year_docs).dropDuplicates(["item_id", "kind", "key"])
