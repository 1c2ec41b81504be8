"""Tokenized corpora in binary files that give any token by its position.

`write_tokens` encodes documents in ascending order of their id and writes
files in the form that `token_codes` describes, with a manifest of the files
that count.  Positions run on from file to file, so ``(position - start)`` of
a manifest row finds a token of the whole corpus in its file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.batches import text_batches
from courtside.llm.token_codes import NO_ID, TokenFile, encode_file
from courtside.llm.tokens import shared_encoder

MANIFEST = "part int, number int, file string, documents long, tokens long"


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, id_column: str = "doc_id",
                 text_column: str = "text", end_id: int = 1,
                 tokens_per_file: int = 1 << 24) -> None:
    """Write the token ids of every whole text, ``end_id`` after each, into ``folder``.

    Null texts count as empty; documents without an id come first; rows that
    repeat an id are all written, in no fixed order among themselves.  An
    attempt of a task that is lost may leave a file behind, which the manifest
    doesn't name.  ``folder`` must be a path or address that every executor
    can write.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file, end_id)
        store, root = fs.FileSystem.from_uri(folder)
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def flush() -> pa.RecordBatch:
            name = f"tokens-{part:06d}-{number:05d}-{uuid.uuid4().hex}.bin"
            ids, counts, tokens = (np.concatenate(column) for column in zip(*held))
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(encode_file(ids, counts, tokens))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()),
                "file": [name], "documents": [len(ids)], "tokens": [len(tokens)]})

        for batch in text_batches(batches, "text", 8 << 20):
            if not held and not number:
                store.create_dir(root, recursive=True)
            tokens, counts = encoder.encode(batch.column("text"))
            ids = pc.fill_null(batch.column("id"), int(NO_ID)).to_numpy()
            held.append((ids, counts, tokens))
            size += len(tokens)
            if size >= tokens_per_file:
                yield flush()
                number, held, size = number + 1, [], 0
        if held:
            yield flush()

    rows = docs.select(F.col(id_column).cast("long").alias("id"),
                       F.col(text_column).alias("text"))
    files = (rows.repartitionByRange(parts, "id").sortWithinPartitions("id")
             .mapInArrow(write, MANIFEST))
    files.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files in order, with the position in the corpus where each starts."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return (spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
            .withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's ``doc_id``, ``start`` in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` holds the tokens as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)

        def rows(found: list[tuple]) -> pa.RecordBatch:
            ids, starts, counts, tokens = zip(*found)
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()), "start": pa.array(starts, pa.int64()),
                "n_tokens": pa.array(counts, pa.int64()), "ids": pa.array(tokens, pa.binary())})

        for batch in batches:
            for entry in batch.to_pylist():
                with store.open_input_file(f"{root}/{entry['file']}") as source:
                    tokens = TokenFile(source.read())
                held, size = [], 0
                for doc_id, start, ids in tokens.documents():
                    held.append((doc_id, entry["start"] + start, len(ids), ids.tobytes()))
                    size += len(ids)
                    if size >= 1 << 20:
                        yield rows(held)
                        held, size = [], 0
                if held:
                    yield rows(held)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (read_manifest(spark, folder).select("file", "start").repartition(parts)
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
