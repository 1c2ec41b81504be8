"""Text that only looks like a number or a document, large sums, and tables kept as folders."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from courtside.functions import blank_as_zero, clock_to_seconds, population_variance, whole_number
from courtside.jobs import reports, streams
from courtside.operators.calendar import explode_range
from courtside.schemas import BOXSCORE_FIELDS, TABLES
from courtside.sources.boxscores import exploded_records, player_records
from courtside.streaming.ingest import read_stream

from helpers import line, rows_of, write_tables

GOOD = json.dumps({"data": {side: [{f: "1" for f in BOXSCORE_FIELDS}] for side in ("home", "away")}})


def test_a_final_newline_is_not_part_of_a_number(spark):
    df = spark.createDataFrame([("12\n",), ("12",)], "v string")
    got = df.select(blank_as_zero(F.col("v")), whole_number(F.col("v")),
                    clock_to_seconds(F.concat(F.lit("1:"), "v"))).collect()
    assert [tuple(r) for r in got] == [(None, None, None), (12, 12, 72)]


def test_only_whole_documents_with_both_sides_have_records(spark):
    one_side = json.dumps({"data": {"home": [{"name": "x"}]}})
    # Made-up damaged bodies after the good one.
    bodies = [GOOD, GOOD + " trailing", GOOD + ",{}", "1],[2", one_side, "null", "", None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "fetch_id long, body string")
    for name in ("source_id", "fetched_at", "status"):
        df = df.withColumn(name, F.lit(None).cast(TABLES["boxscores"][name].dataType))
    assert {r.fetch_id for r in player_records(df).collect()} == {0}
    bad = {r.fetch_id for r in exploded_records(df).where("bad_json and not blank_body").collect()}
    assert bad == {1, 2, 3}


def test_variance_of_very_large_groups(spark):
    # Half of 10^9 rows are 0 and half are 3000.
    n, half = 10**9, 5 * 10**8
    df = spark.createDataFrame([(3000 * half, 9 * 10**6 * half, n)], "s long, q long, n long")
    assert df.select(population_variance(F.col("s"), F.col("q"), F.col("n"))).first()[0] == 2250000.0


def test_the_largest_counts_give_percentages(spark):
    most = 2**31 - 1
    folder = write_tables(spark, tempfile.mkdtemp(prefix="courtside-"), {
        "game_stats": [line(1, 1, 1, two_m=most, two_a=most, trey_m=most, trey_a=most, ft_a=most,
                            seconds=1, points=most)],
        "game_list": [(1, "2020-21", 1, 1, 2)], "player_list": [(1, "A")]})
    row = reports.player_season_totals(spark, folder).first()
    assert row["field_goal_percentage"] == 1.0 and row["effective_field_goal_percentage"] == 1.25


def test_equal_requests_are_spread_over_tasks(spark):
    df = spark.range(1000).select("id", F.lit(1).alias("a"), F.lit(50).alias("b"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = explode_range(df, F.col("a"), F.col("b"), "game")
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 50_000 and max(sizes) < 15_000


@pytest.mark.parametrize("table", ["season_pages", "work_items"])
def test_streams_read_tables_kept_as_folders(spark, data_folder, table):
    folder = tempfile.mkdtemp(prefix="courtside-")
    stored = spark.read.parquet(f"{data_folder}/{table}.parquet")
    stored.repartition(3).write.parquet(f"{folder}/{table}.parquet")
    query = (read_stream(spark, folder, table).writeStream.format("memory").queryName(f"s_{table}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table(f"s_{table}").count() == stored.count() > 0


def test_the_season_stream_equals_the_batch_job_on_folders(spark, data_folder):
    from courtside.jobs import ingest
    folder = tempfile.mkdtemp(prefix="courtside-")
    for table in TABLES:
        if table != "year_stats":
            spark.read.parquet(f"{data_folder}/{table}.parquet").repartition(2).write.parquet(
                f"{folder}/{table}.parquet")
    streamed = rows_of(streams.stream_season_ingest(spark, folder))
    assert streamed == rows_of(ingest.ingest_season_totals(spark, folder)) and streamed
