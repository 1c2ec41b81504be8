"""Saved responses on disk, read into the fetch-table shapes.

One file per fetched response, named by its key:

* game pages   ``<folder>/<source_id>[.<anything>].html``
* box scores   ``<folder>/<source_id>[.<anything>].json``
* season pages ``<folder>/<season>_<page_no>[.<anything>].html``

Each file is one row (``wholetext``).  ``fetched_at`` is the file's
modification time and ``fetch_id`` a 64-bit hash of its path, so saving a
refetch under another name adds a new version.  The files are read by the
file source in parallel splits; nothing passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    df = (spark.read.option("wholetext", True).option("pathGlobFilter", pattern)
          .text(folder))
    return df.select(
        F.col("value").alias("text"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("fetched_at"))


def _stem(name: F.Column) -> F.Column:
    return F.regexp_extract(name, r"^([^.]+)", 1)


def saved_game_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Game pages saved as ``<source_id>….html`` in the shape of ``game_pages``."""
    files = _files(spark, folder, "*.html")
    return files.select(F.xxhash64("file_path").alias("fetch_id"),
                        _stem(F.col("file_name")).try_cast("bigint").alias("source_id"),
                        "fetched_at", F.lit(200).alias("status"), F.col("text").alias("html"))


def saved_boxscores(spark: SparkSession, folder: str) -> DataFrame:
    """Box scores saved as ``<source_id>….json`` in the shape of ``boxscores``."""
    files = _files(spark, folder, "*.json")
    return files.select(F.xxhash64("file_path").alias("fetch_id"),
                        _stem(F.col("file_name")).try_cast("bigint").alias("source_id"),
                        "fetched_at", F.lit(200).alias("status"), F.col("text").alias("body"))


def saved_season_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Season pages saved as ``<season>_<page_no>….html`` in the shape of ``season_pages``."""
    files = _files(spark, folder, "*.html")
    stem = _stem(F.col("file_name"))
    return files.select(F.xxhash64("file_path").alias("fetch_id"),
                        F.regexp_extract(stem, r"^(.*)_[0-9]+$", 1).alias("season"),
                        F.regexp_extract(stem, r"_([0-9]+)$", 1).try_cast("int").alias("page_no"),
                        "fetched_at", F.col("text").alias("html"))
