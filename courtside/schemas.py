"""Schemas, keys and limits of the league tables and the fetched documents.

Stored tables carry their declared types; every column is required.  Raw
tables are fetched documents and queued requests as they arrive.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Integer measures of one player line, in stored column order.
LINE_COUNTS = [
    "points", "oncourt_plus_minus", "seconds", "starter", "turnover", "ast",
    "blk", "reb_d", "reb_o", "pfoul", "stl", "trey_m", "trey_a", "two_m",
    "two_a", "ft_m", "ft_a",
]

GAME_STATS = _struct(
    ("player_id", L), ("game_id", L), *[(c, I) for c in LINE_COUNTS],
    ("team_id", L), ("number", S))
GAME_LIST = _struct(("id", L), ("season", S), ("game", I),
                    ("home_team_id", L), ("away_team_id", L))
PLAYER_LIST = _struct(("id", L), ("name", S))
TEAM_LIST = _struct(("id", L), ("team", S))
SEASON_CALENDAR = _struct(("season", S), ("first_id", L), ("n_games", I),
                          ("page_index", I))

# Published season totals: name, number, team, then the counts in page order.
SEASON_COUNTS = [
    "two_points_field_goals_made", "two_points_field_goals_attempt",
    "three_points_field_goals_made", "three_points_field_goals_attempt",
    "free_throws_made", "free_throws_attempt", "points", "offense_rebounds",
    "defense_rebounds", "assists", "steals", "blocks", "turnovers",
    "personal_fouls",
]
YEAR_STATS = _struct(("name", S), ("number", S), ("team", S), ("games", I),
                     *[(c, I) for c in SEASON_COUNTS], ("playing_seconds", I),
                     ("season", S))

GAME_PAGES = _struct(("fetch_id", L), ("source_id", L), ("fetched_at", TS),
                     ("status", I), ("html", S))
BOXSCORES = _struct(("fetch_id", L), ("source_id", L), ("fetched_at", TS),
                    ("status", I), ("body", S))
SEASON_PAGES = _struct(("fetch_id", L), ("season", S), ("page_no", I),
                       ("fetched_at", TS), ("html", S))
WORK_ITEMS = _struct(("item_id", L), ("dataset", S),
                     ("parameter", T.ArrayType(S)), ("submitted_at", TS))

TABLES: dict[str, T.StructType] = {
    "game_stats": GAME_STATS,
    "game_list": GAME_LIST,
    "player_list": PLAYER_LIST,
    "team_list": TEAM_LIST,
    "season_calendar": SEASON_CALENDAR,
    "year_stats": YEAR_STATS,
    "game_pages": GAME_PAGES,
    "boxscores": BOXSCORES,
    "season_pages": SEASON_PAGES,
    "work_items": WORK_ITEMS,
}

# Primary keys of the stored tables, and the one extra unique key.
PRIMARY_KEYS = {
    "game_stats": ["game_id", "player_id"],
    "game_list": ["id"],
    "player_list": ["id"],
    "team_list": ["id"],
    "year_stats": ["name", "season"],
}
GAME_NATURAL_KEY = ["season", "game"]

# Declared text lengths (characters) of the stored tables.
TEXT_LIMITS = {
    "player_list": {"name": 10},
    "team_list": {"team": 10},
    "game_list": {"season": 10},
    "game_stats": {"number": 5},
    "year_stats": {"name": 10, "number": 10, "team": 10, "season": 10},
}

# Raw box-score fields kept by the cleaner, by raw name.  Four raw fields look
# like stored columns but hold other values (name, two_a, trey_a, ft_a); the
# stored ones come from name_alt, two, trey and ft.
BOXSCORE_FIELDS = [
    "name_alt", "positive", "jersey", "two", "trey", "ft", "points",
    "seconds", "starter", "turnover", "ast", "blk", "reb_o", "reb_d", "ft_m",
    "pfoul", "player_id", "stl", "trey_m", "two_m",
]
# Raw field -> stored column, for the renamed ones.
BOXSCORE_RENAMES = {
    "name_alt": "name", "jersey": "number", "positive": "oncourt_plus_minus",
    "two": "two_a", "trey": "trey_a", "ft": "ft_a",
}
BOXSCORE_RECORD = _struct(*[(f, S) for f in BOXSCORE_FIELDS])

# The value a box score uses to mark a starter (U+3007 IDEOGRAPHIC NUMBER ZERO).
STARTER_MARK = "〇"
