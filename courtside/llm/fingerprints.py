"""Document fingerprints: bottom-k sketches of word shingles.

A sketch is the sorted list of a text's smallest different shingle hashes, at
most `SIZE` of them.  Sketches merge: the sketch of several parts is the
smallest values of their sketches together.  Two sketches estimate how many
shingles their texts share, and one how many it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import text_batches
from courtside.llm.shingles import text_shingles

SIZE = 128
BITS = 48  # of a hash value


def with_sketches(df: DataFrame, texts: dict[str, str], width: int = 5,
                  size: int = SIZE) -> DataFrame:
    """``df`` with each text column of ``texts`` replaced by the sketch it is mapped to.

    Null and empty texts have an empty sketch.  Equal texts have equal
    sketches.  A column that already has a sketch's name is replaced.
    """
    keep = [c for c in df.columns if c not in texts and c not in texts.values()]
    schema = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep),
                        *(f"`{name}` array<bigint>" for name in texts.values())])
    largest = next(iter(texts))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, largest):
            columns = [batch.column(c) for c in keep]
            for text in texts:
                found = [np.unique(s >> np.uint64(64 - BITS))[:size]
                         for s in text_shingles(batch.column(text), width)]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                values = np.concatenate([np.zeros(0, np.uint64), *found]).astype(np.int64)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(values)))
            yield pa.RecordBatch.from_arrays(columns, [*keep, *texts.values()])

    return df.select(*keep, *texts).mapInArrow(sketch, schema)


def merged(sketches: Column, size: int = SIZE) -> Column:
    """Aggregate: the sketch of all parts of a group.

    The values of a group meet in one task, so merge large groups in steps.
    """
    return F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list(sketches)))), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """The estimated share of common shingles in all shingles of both texts, 0 to 1.

    Exact where both sketches hold all shingles of their texts; two texts
    without words are alike.
    """
    both = F.sort_array(F.array_union(a, b))
    complete = (F.size(a) < size) & (F.size(b) < size)
    least = F.when(complete, both).otherwise(F.slice(both, 1, size))
    common = F.size(F.array_intersect(F.array_intersect(a, b), least))
    return F.when(F.size(least) == 0, 1.0).otherwise(common / F.size(least))


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """The estimated number of different shingles; exact below ``size``."""
    largest = F.element_at(sketch, -1) + 1
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise(
        (size - 1) * F.lit(float(1 << BITS)) / largest)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """The estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1.

    A text without words is contained in any.
    """
    alike = resemblance(a, b, size)
    total = distinct_shingles(a, size) + distinct_shingles(b, size)
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), alike / (1 + alike) * total / distinct_shingles(a, size)))


def as_text(sketch: Column) -> Column:
    """The sketch as a string of hexadecimal digits, twelve for each value."""
    return F.array_join(F.transform(sketch, lambda x: F.lpad(F.lower(F.hex(x)), BITS // 4, "0")),
                        "")
