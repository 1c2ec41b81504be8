"""Readers for the league tables.

A tables folder holds one Parquet dataset per table (``<name>.parquet``, a
file or a folder, partitioned or not).  Every read declares its schema, so no
footer inference runs and the column types are the stored ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from courtside.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table with its declared schema (extra partition columns are dropped)."""
    schema = TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return df.select(*schema.fieldNames())


@dataclass(frozen=True)
class League:
    """Lazy handles on the tables of one folder."""

    spark: SparkSession
    tables_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def game_stats(self) -> DataFrame:
        return self.table("game_stats")

    @property
    def game_list(self) -> DataFrame:
        return self.table("game_list")

    @property
    def player_list(self) -> DataFrame:
        return self.table("player_list")

    @property
    def team_list(self) -> DataFrame:
        return self.table("team_list")

    @property
    def season_calendar(self) -> DataFrame:
        return self.table("season_calendar")

    @property
    def game_pages(self) -> DataFrame:
        return self.table("game_pages")

    @property
    def boxscores(self) -> DataFrame:
        return self.table("boxscores")

    @property
    def season_pages(self) -> DataFrame:
        return self.table("season_pages")

    @property
    def work_items(self) -> DataFrame:
        return self.table("work_items")
