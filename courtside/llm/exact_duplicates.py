"""Exact duplicates by sorting whole texts.

Sampled splitters range-partition the texts, each partition is sorted, and
equal texts then stand side by side, where full comparison of neighbours finds
them.  The splitters also look at the id, so copies of one text may fill many
partitions; runs that a splitter has cut meet again by their digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.storage import checkpointed

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RUNS = "id long, digest string, part int, top long, size long, first boolean"


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, CAPITALS, CAPITALS.lower()))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text of a sorted partition, with what its run of equal texts has here."""
    part = TaskContext.get().partitionId()
    text, held = None, []

    def closed() -> pa.RecordBatch:
        ids = pa.concat_arrays(held)
        n = len(ids)
        same = lambda value, kind: pa.repeat(pa.scalar(value, kind), n)
        return pa.RecordBatch.from_arrays([
            ids, same(hashlib.sha256(text).hexdigest(), pa.string()), same(part, pa.int32()),
            same(ids[0].as_py(), pa.int64()), same(n, pa.int64()),
            pa.array(np.arange(n) == 0)], ["id", "digest", "part", "top", "size", "first"])

    done = []
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        texts, ids = batch.column("text").cast(pa.binary()), batch.column("id")
        differs = pc.not_equal(texts.slice(1), texts.slice(0, n - 1)).to_numpy(False)
        starts = [0, *(np.flatnonzero(differs) + 1).tolist()]
        for start, end in zip(starts, [*starts[1:], n]):
            here = texts[start].as_py()
            if text is not None and here != text:
                done.append(closed())
                held = []
            text = here
            held.append(ids.slice(start, end - start))
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
            done = []
    if text is not None:
        yield closed()


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the row that stays for its text.

    Texts are equal when they are identical after lower-casing A to Z; null
    counts as empty.  Of equal texts the row with the largest id stays, just
    one if that id repeats; a row without an id stays only where no equal text
    has one.  Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column).cast("long").alias("id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    # Splitters stay short however long the texts are, and cut groups of copies by their ids.
    opening = F.translate(F.left("text", F.lit(64)), CAPITALS, CAPITALS.lower())
    ranged = rows.repartitionByRange(parts, opening, F.octet_length("text"), F.desc("id"))
    runs = checkpointed(
        ranged.select("id", lower_ascii(F.col("text")).alias("text"))
        .sortWithinPartitions("text", F.desc_nulls_last("id")).mapInArrow(_runs, RUNS))
    # Only texts that a splitter has cut have more than one run.
    heads = runs.where("first")
    cut = (heads.groupBy("digest")
           .agg(F.count(F.lit(1)).alias("runs"), F.sum("size").alias("all"),
                F.max(F.struct("top", (-F.col("part")).alias("part"))).alias("best"))
           .where("runs > 1"))
    # Joined by partition too, so that copies of one text stay spread over many tasks.
    joined = runs.join(heads.select("digest", "part").join(cut, "digest"),
                       ["digest", "part"], "left")
    whole = F.col("runs").isNull()
    return joined.select(
        F.col("id").alias("doc_id"),
        F.when(whole, F.col("top")).otherwise(F.col("best.top")).alias("keep_id"),
        F.when(whole, F.col("size")).otherwise(F.col("all")).alias("group_size"),
        (F.col("first") & (whole | (F.col("part") == -F.col("best.part")))).alias("kept"),
        F.col("digest").alias("text_sha256"))
