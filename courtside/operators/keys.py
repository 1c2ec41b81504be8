"""Surrogate ids: consecutive numbers in a sort order, assigned in parallel.

A single ``row_number()`` window over all new keys would pull them into one
task.  Instead the keys are range-partitioned on the sort order and
materialised (so every branch sees the same partitioning), each partition is
counted, the few partition counts are turned into starting offsets, and
``row_number`` runs within each range partition only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import shared_root


def sequential_ids(keys: DataFrame, order: list[str], start: Column | int,
                   out: str = "id", partitions: int | None = None) -> DataFrame:
    """Number the distinct rows of ``keys`` start+1, start+2, ... in ``order``.

    ``start`` may be a literal or a one-row column expression's value passed as
    an int.  Ranges are sized by Spark's sampling; ``partitions`` defaults to
    the session's shuffle partitions.
    """
    spark = keys.sparkSession
    shared_root(spark)  # checkpoint() needs the shared folder
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (keys.distinct().repartitionByRange(n, *order)
              .withColumn("_range", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    local = Window.partitionBy("_range").orderBy(*order)
    numbered = (ranged.withColumn("_local", F.row_number().over(local))
                .join(F.broadcast(offsets), "_range"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return numbered.select(
        (start_col.cast("bigint") + F.col("_offset") + F.col("_local")).alias(out),
        *[c for c in keys.columns])
