import math
import os

import duckdb

def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


RAW_AND_STORED = ["game_stats", "game_list", "player_list", "team_list", "season_calendar",
                  "game_pages", "boxscores", "season_pages", "work_items"]


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(df):
    return sorted((tuple(normalise(v) for v in row) for row in df.collect()), key=repr)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in RAW_AND_STORED:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(normalise(v) for v in r) for r in rel.fetchall()), key=repr)


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write small tables (lists of tuples in schema order) as ``<name>.parquet``; the rest empty."""
    from courtside.schemas import TABLES
    for name, schema in TABLES.items():
        if name == "year_stats":
            continue
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder


def line(player_id, game_id, team_id, number="7", **counts):
    """A game_stats row with zero counts unless given."""
    from courtside.schemas import LINE_COUNTS
    values = [counts.get(c, 0) for c in LINE_COUNTS]
    return (player_id, game_id, *values, team_id, number)
