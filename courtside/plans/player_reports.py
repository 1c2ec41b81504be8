"""Player reports: game lines and season statistics by name.

Season statistics group by ``(name, season)`` -- namesakes and traded players
share a row, as in the league's season report.  Every measure is computed from
sums, counts, extremes and sums of squares.  These are added up per player id
before names are joined, and Spark combines them before each shuffle, so a
player holding a third of all lines costs a few partial rows per task.  Only
the count of distinct games moves one narrow row per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import (minutes, name_matches, population_variance, ratio,
                                 with_population_stddevs, with_sample_stddevs)
from courtside.operators.dimensions import (game_keys, lines_in_listed_games,
                                             listed_facts, player_names, small, team_names)

# Report column -> per-row expression, in report order.  The base measures
# come first; the extra measures follow the percentages.
BASE_MEASURES = {
    "points": "points",
    "rebounds": "reb_o + reb_d",
    "assists": "ast",
    "steals": "stl",
    "blocks": "blk",
    "personal_fouls": "pfoul",
    "turnovers": "turnover",
}
EXTRA_MEASURES = {
    "offensive_rebounds": "reb_o",
    "defensive_rebounds": "reb_d",
    "2points_made": "two_m",
    "2points_attempted": "two_a",
    "3points_made": "trey_m",
    "3points_attempted": "trey_a",
    "free_throw_made": "ft_m",
    "free_throw_attempted": "ft_a",
    "oncourt_plus_minus": "oncourt_plus_minus",
}
PERCENTAGES = ["field_goal_percentage", "3point_percentage", "free_throw_percentage"]
ADVANCED = ["effective_field_goal_percentage", "true_shooting_percentage"]

# Accepted aggregation modes.  The SQL names std, stddev and variance are
# read as population statistics; the sample forms have their own names.
MODES = {
    "total": "total", "sum": "total",
    "avg": "avg",
    "max": "max", "min": "min",
    "stddev": "stddev", "std": "stddev", "stddev_pop": "stddev",
    "variance": "variance", "var_pop": "variance",
    "count": "count",
    "stddev_samp": "stddev_samp", "var_samp": "var_samp",
}

GAME_LINE_COLUMNS = [
    ("defensive_rebounds", "reb_d"), ("offensive_rebounds", "reb_o"),
    ("assists", "ast"), ("blocks", "blk"), ("steals", "stl"),
    ("turnovers", "turnover"), ("personal_fouls", "pfoul"),
    ("3points_made", "trey_m"), ("3points_attempted", "trey_a"),
    ("2points_made", "two_m"), ("2points_attempted", "two_a"),
    ("free_throw_made", "ft_m"), ("free_throw_attempted", "ft_a"),
]


def lines_of_named_players(game_stats: DataFrame, player_list: DataFrame,
                           player_name: str) -> DataFrame:
    """Lines of the players whose name matches.

    Namesakes are few, so they are sought before the lines meet larger tables.
    """
    wanted = player_names(player_list).where(name_matches(F.col("name"), player_name))
    return game_stats.join(small(wanted.select("player_id")), "player_id", "left_semi")


def player_game_lines(game_stats: DataFrame, game_list: DataFrame,
                      player_list: DataFrame, team_list: DataFrame,
                      season: str | None = None, game: int | None = None,
                      player_name: str | None = None) -> DataFrame:
    """One row per listed player line: season, game, name, team and minutes.

    Optional filters narrow to one season, one game ordinal and players whose
    name matches ignoring case and accents.  The team is null when its id is
    not listed; the line stays.
    """
    if player_name is not None:
        game_stats = lines_of_named_players(game_stats, player_list, player_name)
    if season is not None:
        game_list = game_list.where(F.col("season") == F.lit(season))
    if game is not None:  # one game of a season has this ordinal
        game_list = small(game_list.where(F.col("game") == F.lit(game)))
    facts = listed_facts(game_stats, game_list, player_list)
    facts = facts.join(team_names(team_list), "team_id", "left")
    return facts.select(
        "game_id", "player_id", "season", "game", "name", "starter", "team",
        "number", minutes(F.col("seconds")).alias("mins"), "points",
        *[F.col(src).alias(dst) for dst, src in GAME_LINE_COLUMNS],
        "oncourt_plus_minus")


def _shooting(prefix: str = "") -> list[Column]:
    """Percentages as 4-place ratios of sums (never clamped)."""
    s = lambda c: F.col(prefix + c)
    return [
        ratio(s("fg_m"), s("fg_a"), 4).alias("field_goal_percentage"),
        ratio(s("trey_m"), s("trey_a"), 4).alias("3point_percentage"),
        ratio(s("ft_m"), s("ft_a"), 4).alias("free_throw_percentage"),
        ratio(s("efg_n"), s("fg_a") * 2, 4).alias("effective_field_goal_percentage"),
        ratio(s("ts_n"), s("ts_d"), 4).alias("true_shooting_percentage"),
    ]


def _shooting_sums() -> list[Column]:
    """Sums behind the percentages, computed in 64-bit integers."""
    long = lambda name: F.col(name).cast("long")
    return [
        F.sum(long("two_m") + long("trey_m")).alias("s_fg_m"),
        F.sum(long("two_a") + long("trey_a")).alias("s_fg_a"),
        F.sum("trey_m").alias("s_trey_m"),
        F.sum("trey_a").alias("s_trey_a"),
        F.sum("ft_m").alias("s_ft_m"),
        F.sum("ft_a").alias("s_ft_a"),
        F.sum(long("two_m") * 2 + long("trey_m") * 3).alias("s_efg_n"),
        (F.sum("points") * 50).alias("s_ts_n"),
        F.sum((long("two_a") + long("trey_a")) * 100 + long("ft_a") * 44).alias("s_ts_d"),
    ]


def _measure_aggregates(mode: str, measures: dict[str, str]) -> list[Column]:
    """Partial aggregates per measure (plus seconds) for ``mode``."""
    aggs = []
    for name, expr in {"mins": "seconds", **measures}.items():
        x = F.expr(expr).cast("long")
        if mode in ("total", "avg", "stddev", "variance", "stddev_samp", "var_samp"):
            aggs.append(F.sum(x).alias(f"sum_{name}"))
        if mode in ("stddev", "variance", "stddev_samp", "var_samp"):
            aggs.append(F.sum(x * x).alias(f"sq_{name}"))
        if mode == "max":
            aggs.append(F.max(x).alias(f"max_{name}"))
        if mode == "min":
            aggs.append(F.min(x).alias(f"min_{name}"))
    return aggs


def _measure_value(mode: str, name: str) -> Column:
    n = F.col("n_rows")
    is_mins = name == "mins"
    if mode == "total":
        total = F.col(f"sum_{name}")
        return minutes(total) if is_mins else total.cast("double")
    if mode == "avg":
        total = F.col(f"sum_{name}")
        return minutes(total, n) if is_mins else ratio(total, n, 2)
    if mode in ("max", "min"):
        value = F.col(f"{mode}_{name}")
        return minutes(value) if is_mins else value.cast("double")
    if mode == "count":
        return n.cast("double")
    if mode in ("stddev", "stddev_samp"):
        return F.col(f"sd_{name}")
    scale = 60 if is_mins else 1
    spread = (n.cast("decimal(38,0)") * F.col(f"sq_{name}").cast("decimal(38,0)")
              - F.col(f"sum_{name}").cast("decimal(38,0)") * F.col(f"sum_{name}").cast("decimal(38,0)"))
    if mode == "var_samp":
        return ratio(spread, n * (n - 1) * F.lit(scale), 2)
    return population_variance(F.col(f"sum_{name}"), F.col(f"sq_{name}"), n, scale=scale)


def with_games_played(lines: DataFrame, aggregates: list[Column], group_by: tuple[str, ...],
                      players: DataFrame | None = None) -> DataFrame:
    """``aggregates`` of ``lines`` per ``group_by``, and ``games``: distinct games with playing time.

    ``players`` (``player_id, name``) is joined after the lines are added up
    per player id, and drops lines of players it doesn't list.  Aggregates
    named ``max_...`` and ``min_...`` are extremes, all others are sums.

    Lines of a game seldom repeat a name, so a task that looks for repeats holds
    nearly all its rows.  They are dealt over all partitions first, so
    that this stays a small part of the table.
    """
    def named(df: DataFrame) -> DataFrame:
        return df if players is None else df.join(players, "player_id")

    own = [c for c in group_by if c in lines.columns]
    first = own if players is None else ["player_id", *own]
    added_up = named(lines.groupBy(*first).agg(*aggregates))
    values = [c for c in added_up.columns if c not in ("player_id", *group_by)]
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    games = (named(lines.where("seconds > 0").select(*first, "game_id"))
             .select(*group_by, "game_id").repartition(parts, *group_by, "game_id").distinct()
             .groupBy(*group_by).agg(F.count(F.lit(1)).alias("games")))
    combine = {"max": F.max, "min": F.min}
    return (added_up.select(*group_by, *values).unionByName(games, allowMissingColumns=True)
            .groupBy(*group_by).agg(
                F.coalesce(F.sum("games"), F.lit(0)).alias("games"),
                *[combine.get(v.split("_")[0], F.sum)(v).alias(v) for v in values]))


def season_statistics(lines: DataFrame, mode: str, more_stats: bool = True,
                      advanced_stats: bool = True,
                      group_by: tuple[str, ...] = ("name", "season"),
                      players: DataFrame | None = None) -> DataFrame:
    """Season statistics of ``lines`` grouped by ``group_by``.

    A name in ``group_by`` comes from ``players`` (``player_id, name``) if given.
    ``mode`` picks how measures combine: ``total`` (sums), ``avg`` (sum over
    all listed rows, zero-second rows included), ``max``/``min`` (single-game
    extremes), ``count`` (listed rows), ``stddev``/``variance`` (population)
    and ``stddev_samp``/``var_samp`` (sample; null for a single row), all exact.  ``games`` always
    counts distinct games with playing time; percentages are always ratios of
    season sums.  The variance report carries no percentages.
    """
    if mode not in MODES:
        raise ValueError(f"unknown aggregation mode {mode!r}; use one of {sorted(MODES)}")
    mode = MODES[mode]
    measures = {**BASE_MEASURES, **(EXTRA_MEASURES if more_stats else {})}
    with_percentages = mode not in ("variance", "var_samp")
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        *_measure_aggregates(mode, measures),
        *(_shooting_sums() if with_percentages else []),
    ]
    grouped = with_games_played(lines, aggs, group_by, players)
    if mode == "stddev":
        grouped = with_population_stddevs(grouped, [
            (f"sd_{m}", f"sum_{m}", f"sq_{m}", "n_rows", 60 if m == "mins" else 1)
            for m in ["mins", *measures]])
    if mode == "stddev_samp":
        grouped = with_sample_stddevs(grouped, [
            (f"sd_{m}", f"sum_{m}", f"sq_{m}", "n_rows", 60 if m == "mins" else 1)
            for m in ["mins", *measures]])
    shooting = _shooting("s_") if with_percentages else []
    columns = [
        *group_by, "games",
        _measure_value(mode, "mins").alias("mins"),
        *[_measure_value(mode, m).alias(m) for m in BASE_MEASURES],
        *shooting[:3],
        *[_measure_value(mode, m).alias(m) for m in (EXTRA_MEASURES if more_stats else {})],
        *(shooting[3:] if advanced_stats else []),
    ]
    return grouped.select(*columns)


def player_season_report(game_stats: DataFrame, game_list: DataFrame,
                         player_list: DataFrame, mode: str,
                         season: str | None = None, player_name: str | None = None,
                         more_stats: bool = True, advanced_stats: bool = True) -> DataFrame:
    """Season statistics per player name and season over listed lines.

    ``season`` filters exactly (and reaches the game table scan);
    ``player_name`` matches ignoring case and accents, grouping still by the
    stored spelling.
    """
    if player_name is not None:
        game_stats = lines_of_named_players(game_stats, player_list, player_name)
    lines, players = lines_in_listed_games(game_stats, game_list), player_names(player_list)
    if season is not None:
        lines = lines.where(F.col("season") == F.lit(season))
    return season_statistics(lines, mode, more_stats, advanced_stats, players=players)


def player_id_season_shooting(game_stats: DataFrame, game_list: DataFrame) -> DataFrame:
    """Shooting efficiency per player id and season, so namesakes stay apart.

    ``(game_id, player_id)`` is the fact's key, so games with playing time are
    a plain conditional count within one player id.
    """
    facts = lines_in_listed_games(game_stats, game_list)
    grouped = facts.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("seconds") > 0).alias("games"),
        F.sum("seconds").cast("long").alias("seconds"),
        F.sum("points").cast("long").alias("points"),
        *_shooting_sums())
    shooting = _shooting("s_")
    return grouped.select("player_id", "season", "rows", "games", "seconds", "points",
                          *shooting)


def player_season_spread_by_id(game_stats: DataFrame, game_list: DataFrame) -> DataFrame:
    """Population standard deviation of every measure per player id and season."""
    measures = {**BASE_MEASURES, **EXTRA_MEASURES}
    grouped = lines_in_listed_games(game_stats, game_list).groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("seconds") > 0).alias("games"),
        *_measure_aggregates("stddev", measures))
    spread = with_population_stddevs(grouped, [
        (f"sd_{m}", f"sum_{m}", f"sq_{m}", "rows", 60 if m == "mins" else 1)
        for m in ["mins", *measures]])
    return spread.select("player_id", "season", "rows", "games",
                         *[F.col(f"sd_{m}").alias(m) for m in ["mins", *measures]])


def season_scoring_leaders(game_stats: DataFrame, game_list: DataFrame, player_list: DataFrame,
                           top: int = 10, min_games: int = 10) -> DataFrame:
    """The ``top`` players of each season by points per line, among those with ``min_games``.

    Equal exact averages share a rank, so ties at the end add rows.
    """
    players = lines_in_listed_games(game_stats, game_list).groupBy("player_id", "season").agg(
        F.count_if(F.col("seconds") > 0).alias("games"), F.count(F.lit(1)).alias("n"),
        F.sum("points").alias("points")).where(F.col("games") >= min_games)
    average = F.col("points").cast("decimal(20,0)") / F.col("n").cast("decimal(20,0)")
    # Each task keeps only its own leaders before a season's players meet.
    best_first = Window.partitionBy("season").orderBy(F.desc("average"))
    ranked = players.withColumn("average", average).withColumn("rank", F.rank().over(best_first))
    return ranked.where(F.col("rank") <= top).join(
        player_names(player_list), "player_id", "left").select(
        "season", F.col("rank").cast("long").alias("rank"), "player_id", "name", "games",
        ratio(F.col("points"), F.col("n"), 2).alias("points_per_game"))


def player_games_played(game_stats: DataFrame, game_list: DataFrame) -> DataFrame:
    """Games listed, played (seconds > 0) and started per player id and season."""
    facts = lines_in_listed_games(game_stats, game_list)
    played = F.col("seconds") > 0
    return facts.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(played).alias("played"),
        F.count_if(played & (F.col("starter") == 1)).alias("starts"))


def fact_with_dimensions(game_stats: DataFrame, game_list: DataFrame,
                         player_list: DataFrame, team_list: DataFrame) -> DataFrame:
    """Every player line, none dropped, with season, game, name, team and side."""
    wide = (game_stats
            .join(game_keys(game_list), "game_id", "left")
            .join(player_names(player_list), "player_id", "left")
            .join(team_names(team_list), "team_id", "left"))
    is_home = (F.when(F.col("team_id") == F.col("home_team_id"), 1)
               .when(F.col("team_id") == F.col("away_team_id"), 0))
    return wide.select(
        "game_id", "player_id", "season", "game", "name", "team_id", "team",
        is_home.alias("is_home"), "points", "seconds", "starter", "number",
        "oncourt_plus_minus", "turnover", "ast", "blk", "reb_d", "reb_o", "pfoul",
        "stl", "trey_m", "trey_a", "two_m", "two_a", "ft_m", "ft_a",
        "home_team_id", "away_team_id")


def player_team_season_totals(game_stats: DataFrame, game_list: DataFrame,
                              player_list: DataFrame, team_list: DataFrame) -> DataFrame:
    """Season totals per player name, team and season: a traded player's stints stay apart.

    Lines of listed games and players; the team is the listed name of the
    line's team id (null when unlisted), so ids sharing a name merge.
    """
    lines = lines_in_listed_games(game_stats, game_list).join(
        team_names(team_list), "team_id", "left")
    return season_statistics(lines, "total", group_by=("name", "team", "season"),
                             players=player_names(player_list))
