"""Copying league tables between an external relational database and the lake.

Reads split each table into ``num_partitions`` key ranges, so the database
serves that many range queries in parallel instead of one full scan; the
bounds come from one ``min``/``max`` query on the key.  Writes append in
batches of 1,000 rows per statement batch from every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.schemas import TABLES

# Integer column each table is split on when read in parallel.
SPLIT_KEYS = {
    "game_stats": "game_id",
    "game_list": "id",
    "player_list": "id",
    "team_list": "id",
}
WRITE_BATCH = 1000


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               num_partitions: int = 64) -> DataFrame:
    """One league table read in parallel by ranges of its integer key."""
    key = SPLIT_KEYS[table]
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                              properties=properties).first())
    columns = TABLES[table].fieldNames()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties).select(*columns)
    df = spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]),
                         upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                         properties=properties)
    return df.select(*columns)


def copy_from_database(spark: SparkSession, url: str, properties: dict[str, str],
                       target_dir: str, tables: tuple[str, ...] = tuple(SPLIT_KEYS),
                       num_partitions: int = 64) -> dict[str, DataFrame]:
    """Copy tables into ``target_dir/<table>.parquet``; returns them read back from the lake."""
    out = {}
    for table in tables:
        read_table(spark, url, table, properties, num_partitions).write.mode("overwrite") \
            .parquet(f"{target_dir.rstrip('/')}/{table}.parquet")
        out[table] = spark.read.schema(TABLES[table]).parquet(
            f"{target_dir.rstrip('/')}/{table}.parquet")
    return out


def append_to_database(df: DataFrame, url: str, table: str,
                       properties: dict[str, str]) -> None:
    """Append ``df`` to ``table`` in statement batches of 1,000 rows."""
    df.write.option("batchsize", WRITE_BATCH).jdbc(url, table, mode="append",
                                                    properties=properties)
