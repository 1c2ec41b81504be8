"""Training sequences with balanced cost.

Attention makes a long document cost more than its tokens alone: a piece of n
tokens is taken to cost n plus n squared over `ATTENTION_SPAN`.  Documents are
placed from the longest to the shortest, each into the cheapest sequence that
still has room for it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import text_batches
from courtside.llm.tokens import shared_encoder

ATTENTION_SPAN = 2048
# Cheapest sequences that are asked for room before a document is cut.
TRIED = 8
# Words that the encoder remembers, and text that it takes at once.  Each task
# has an encoder, so these bound the memory of packing.
MOST_WORDS = 200_000
TEXT_BYTES = 4 << 20
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "`offset` long, ids binary")


def place(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that fill as few sequences as possible.

    All sequences but one are full.  A document longer than ``capacity`` fills
    whole sequences first; a document is cut when none of the cheapest
    sequences has room for all of it.
    """
    pieces, rest, sequence = [], [], 0
    for doc, length in enumerate(lengths):
        whole = length // capacity
        for i in range(whole):
            pieces.append((doc, i * capacity, capacity, sequence, 0))
            sequence += 1
        if length % capacity:
            rest.append((length % capacity, doc, whole * capacity))
    total = sum(length for length, _, _ in rest)
    count = -(-total // capacity)
    room = [capacity] * count
    if count:
        room[-1] = total - capacity * (count - 1)
    size = list(room)
    open_ones = [(0.0, i) for i in range(count)]
    for length, doc, start in sorted(rest, key=lambda x: (-x[0], x[1])):
        while length:
            tried = [heapq.heappop(open_ones) for _ in range(min(TRIED, len(open_ones)))]
            pick = next((x for x in tried if room[x[1]] >= length), tried[0])
            for other in tried:
                if other is not pick:
                    heapq.heappush(open_ones, other)
            cost, i = pick
            taken = min(length, room[i])
            pieces.append((doc, start, taken, sequence + i, size[i] - room[i]))
            room[i] -= taken
            if room[i]:
                heapq.heappush(open_ones, (cost + taken + taken * taken / ATTENTION_SPAN, i))
            start, length = start + taken, length - taken
    return pieces


def packed(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
           tokens_at_once: int = 1 << 21, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """The pieces of all documents, each with its token ``ids`` (little-endian unsigned 32-bit).

    ``start`` counts the document's tokens before the piece and ``offset`` the
    sequence's.  Null texts count as empty, so they are one end token.  Each
    task packs its documents in runs of about ``tokens_at_once`` tokens, and
    one sequence of a run may stay short.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file, end_id, most_words=MOST_WORDS)
        part, used = TaskContext.get().partitionId() << 40, 0
        held, size = [], 0

        def run() -> Iterator[pa.RecordBatch]:
            nonlocal used
            ids = pa.concat_arrays([x[0] for x in held])
            counts = np.concatenate([x[1] for x in held])
            tokens = np.concatenate([x[2] for x in held])
            firsts = np.cumsum(counts) - counts
            pieces = place(counts.tolist(), capacity)
            doc, start, length, sequence, offset = np.array(pieces, dtype=np.int64).T
            begin = (firsts[doc] + start).tolist()
            texts = [tokens[a:a + n].tobytes() for a, n in zip(begin, length.tolist())]
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(doc)), pa.array(start), pa.array(length),
                pa.array(counts[doc]), pa.array(part + used + sequence), pa.array(offset),
                pa.array(texts, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            used += int(sequence.max()) + 1

        for batch in text_batches(batches, "text", TEXT_BYTES):
            tokens, counts = encoder.encode(batch.column("text"))
            held.append((batch.column("id"), counts, tokens))
            size += len(tokens)
            if size >= tokens_at_once:
                yield from run()
                held, size = [], 0
        if held:
            yield from run()

    return docs.select(F.col(id_column).cast("long").alias("id"),
                       F.col(text_column).alias("text")).mapInArrow(pack, PIECES)
