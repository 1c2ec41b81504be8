"""Shards of near-equal size through a fixed number of virtual slots.

A record's id is hashed into one of thousands of slots, for good.  A small
map says which shard holds each slot.  Growing the corpus or the number of
shards edits the map, moving whole slots and no more of them than balance
needs; every edit is kept as a new version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def virtual_slot(id_column: Column, slots: int = SLOTS) -> Column:
    """The slot of a record; records without an id share one."""
    return F.pmod(F.xxhash64(id_column), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``virtual_slot, bytes, records`` for every slot, empty ones too.

    ``records`` has ``virtual_slot`` and ``size``.
    """
    spark = records.sparkSession
    used = records.groupBy("virtual_slot").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records"))
    every = spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(used, "virtual_slot", "left").fillna(0, ["bytes", "records"])


def rebalanced(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The slot-to-shard map ``virtual_slot, shard`` that balances ``sizes``.

    A slot stays in its ``current`` shard as long as that shard, filled with its
    largest slots first, keeps within an equal share; the others, largest first,
    each go to the shard that has least.
    """
    if current is None:
        placed = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        placed = sizes.join(current.where(F.col("shard") < shards), "virtual_slot", "left")
    filled = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    marked = (placed.select("virtual_slot", "bytes", "shard", F.sum("bytes").over(filled)
                            .alias("filled"), share.alias("share"))
              .withColumn("shard", F.when(F.col("filled") <= F.col("share"), F.col("shard"))))
    # The map has a fixed number of rows, so one row can hold it while slots are dealt in turn.
    slots = F.sort_array(F.collect_list(F.struct(
        (-F.col("bytes")).alias("less"), "virtual_slot", "shard")))
    loads = lambda entries: F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.aggregate(
            F.filter(entries, lambda e: e["shard"] == shard), F.lit(0).cast("long"),
            lambda total, e: total - e["less"]))
    one = marked.agg(slots.alias("slots")).select("slots", loads(F.col("slots")).alias("loads"))

    def deal(state: Column, entry: Column) -> Column:
        least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        added = F.transform(state["loads"], lambda load, i: F.when(
            i == least, load - entry["less"]).otherwise(load))
        return F.struct(added.alias("loads"),
                        F.concat(state["shards"], F.array(least)).alias("shards"))

    free = F.filter("slots", lambda e: e["shard"].isNull())
    dealt = F.aggregate(free, F.struct(F.col("loads"), F.array().cast("array<int>").alias("shards")),
                        deal)["shards"]
    moved = F.arrays_zip(F.transform(free, lambda e: e["virtual_slot"]).alias("virtual_slot"),
                         dealt.alias("shard"))
    stay = F.transform(F.filter("slots", lambda e: e["shard"].isNotNull()),
                       lambda e: F.struct(e["virtual_slot"].alias("virtual_slot"),
                                          e["shard"].alias("shard")))
    return one.select(F.inline(F.concat(stay, moved)))


def save_map(slot_map: DataFrame, folder: str, version: int) -> None:
    """Store the map as ``version``; a version is never written twice."""
    slot_map.coalesce(1).write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{folder}/version={version}")


def placed(records: DataFrame, slot_map: DataFrame, sizes: DataFrame, order: str) -> DataFrame:
    """``records`` with their ``shard`` and ``position`` in it, 0, 1, 2, ... without gaps.

    Positions go slot by slot and by ``order`` inside a slot, so no task handles
    more than a slot's records.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = slot_map.join(sizes, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("from"))
    inside = Window.partitionBy("virtual_slot").orderBy(order)
    return (records.withColumn("in_slot", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), "virtual_slot")
            .withColumn("position", F.col("from") + F.col("in_slot")).drop("from", "in_slot"))
