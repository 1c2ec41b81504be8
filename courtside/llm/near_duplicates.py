"""Near duplicates by Order MinHash over word shingles.

Each shingle of five words carries its occurrence number, so a text's shingles
are all different.  For every table a text's two shingles with the smallest
hash values are taken and kept in text order; texts that agree on both fall
into one bucket.  Unlike plain MinHash this notices when passages have
changed places.

Inside a bucket, short signatures give the texts' strongest links, one fewer
than texts.  These links are then verified on the whole texts: shingles are
aligned within the band of shifts that the wanted similarity leaves open.
Texts joined by verified links form a class.

A link that fails may have stood in for a weaker one that holds, and a large
bucket is linked in blocks first.  So such buckets are gone through again, with
their texts at hand: texts outside a bucket's main class are compared with all
likely partners in other classes.  Most texts of a large bucket are in its main
class by then and only wait in their block; the others visit every block.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import text_batches
from courtside.llm.components import component_labels, with_more_links
from courtside.llm.shingles import mixed, text_shingles
from courtside.llm.storage import checkpointed, discard, written

WIDTH = 5  # words in a shingle
SIMILARITY = 0.8
TABLES = 8
BIN_BITS = 10
BINS = 1 << BIN_BITS  # of a signature
# Signatures are off by 0.0125 at most on average, so weaker links than this can't hold.
SLACK = 0.045
# Texts of a bucket that are linked at once.
BLOCK = 2048
# Texts, and words in them, that wait in a block, or visit one together, when a
# bucket is gone through again.
WIDE_BLOCK = 8192
WIDE_WORDS = 1 << 22

LINKS = 4

LINKS = "key long, a long, b long"

_SEEDS = mixed(np.arange(1, TABLES + 1, dtype=np.uint64)) | np.uint64(1)
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BIN_BITS)


def labelled(shingles: np.ndarray) -> np.ndarray:
    """Shingle hashes with repeats told apart by their occurrence number."""
    order = np.argsort(shingles, kind="stable")
    ordered = shingles[order]
    new = np.ones(len(ordered), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    if new.all():
        return shingles
    place = np.arange(len(ordered))
    occurrence = place - np.maximum.accumulate(np.where(new, place, 0))
    out = np.empty_like(shingles)
    out[order] = np.where(occurrence > 0, mixed(ordered + occurrence.astype(np.uint64)), ordered)
    return out


def bucket_keys(labels: np.ndarray) -> np.ndarray:
    """One key per table: the two least shingles of its own order, as they follow in the text."""
    first, second = np.zeros(TABLES, dtype=int), np.full(TABLES, len(labels) - 1)
    if len(labels) > 2:
        for table, seed in enumerate(_SEEDS):
            hashed = (labels ^ (seed >> np.uint64(7))) * seed
            first[table], second[table] = np.sort(np.argpartition(hashed, 1)[:2])
    return mixed(labels[first] * _SEEDS + mixed(labels[second] + _SEEDS)).view(np.int64)


def signature(labels: np.ndarray) -> bytes:
    """The least hash of each of `BINS` ranges, cut to a byte; 0 for a range without any."""
    ordered = np.sort(labels)
    at = np.searchsorted(ordered, _EDGES)
    found = ordered[np.minimum(at, len(ordered) - 1)]
    inside = (found >> np.uint64(64 - BIN_BITS)) == np.arange(BINS, dtype=np.uint64)
    return np.where(inside & (at < len(ordered)), found % np.uint64(255) + np.uint64(1),
                    np.uint64(0)).astype(np.uint8).tobytes()


def _likeness(signatures: np.ndarray, one: np.ndarray, either: np.ndarray) -> np.ndarray:
    """How alike ``one`` is to every row; ``either`` counts the bins that one of both fills."""
    # Eight bins at once; bins that both lack are equal too, and taken off again.
    equal = np.add.reduce((signatures == one).view(np.uint64), axis=1)
    equal = equal.view(np.uint8).reshape(len(signatures), 8).sum(axis=1, dtype=np.float32)
    return (equal - BINS) / either + 1


def strongest_links(signatures: np.ndarray, least: float) -> list[tuple[int, int]]:
    """A spanning forest of the most similar pairs, leaving out pairs below ``least``.

    Whatever two rows are joined by some chain of links of at least a given
    similarity are also joined by such a chain within the forest.
    """
    n = len(signatures)
    filled = (signatures != 0).astype(np.float32)
    sizes = filled.sum(axis=1)
    either = sizes[:, None] + sizes - filled @ filled.T
    best, link = np.full(n, -1.0), np.zeros(n, dtype=int)
    links, now = [], 0
    for _ in range(n - 1):
        best[now] = -np.inf
        alike = _likeness(signatures, signatures[now], either[now])
        closer = (alike > best) & (best > -np.inf)
        best[closer], link[closer] = alike[closer], now
        now = int(best.argmax())
        if best[now] >= least:
            links.append((int(link[now]), now))
    return links


def similarity(a: np.ndarray, b: np.ndarray, wanted: float = SIMILARITY) -> float:
    """The share of labelled shingles that two texts have in common in the same order.

    Texts at ``wanted`` or above can't shift a shingle by more places than all
    that differs between them, so pairs outside that band are left out.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if len(in_a) < wanted * (len(a) + len(b) - len(in_a)):
        return len(in_a) / (len(a) + len(b) - len(in_a))
    band = (1 - wanted) * (len(a) + len(b))
    near = np.abs(in_a - in_b) <= band
    follow = in_b[near][np.argsort(in_a[near])]
    if (np.diff(follow) > 0).all():
        common = len(follow)
    else:
        ends: list[int] = []  # the least end of an ascending run of each length
        for place in follow.tolist():
            at = bisect.bisect_left(ends, place)
            ends[at:at + 1] = [place]
        common = len(ends)
    return common / (len(a) + len(b) - common)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, "text"):
        contents, keys, signatures, words = [], [], [], []
        for shingles in text_shingles(batch.column("text"), WIDTH):
            contents.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).hexdigest())
            labels = labelled(shingles)
            keys.append(bucket_keys(labels) if len(labels) else [])
            signatures.append(signature(labels) if len(labels) else b"")
            words.append(len(labels))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(contents), pa.array(keys, pa.list_(pa.int64())),
             pa.array(signatures, pa.binary()), pa.array(words, pa.int64())],
            ["id", "content", "keys", "signature", "words"])


def _groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """The rows of each group of a partition sorted by the columns ``by``."""
    last, held = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(name).to_numpy() for name in by]
        new = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        cuts = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            group = tuple(c[start] for c in columns)
            if held and group != last:
                yield pa.Table.from_batches(held)
                held = []
            last = group
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _signatures(group: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(-1, BINS)


def _link_batches(found: Iterator[tuple[int, np.ndarray, list[tuple[int, int]]]]
                  ) -> Iterator[pa.RecordBatch]:
    """``key, a, b`` from each group's key, ids and links between its rows."""
    held, size = [], 0
    for key, ids, links in found:
        if links:
            ends = np.sort(ids[np.array(links)], axis=1)
            held.append((np.full(len(ends), key), ends[:, 0], ends[:, 1]))
            size += len(ends)
        if size >= 1 << 16:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)) for c in zip(*held)], ["key", "a", "b"])
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(c)) for c in zip(*held)], ["key", "a", "b"])


def _first_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strongest links within each block of a bucket."""
    return _link_batches(
        (group.column("key")[0].as_py(), group.column("id").to_numpy(),
         strongest_links(_signatures(group), SIMILARITY - SLACK))
        for group in _groups(batches, ["key", "block"]) if group.num_rows > 1)


def _links_of_visitors(group: pa.Table) -> list[tuple[int, int]]:
    """A link that holds from each visiting row to each other class with one among those waiting.

    Of two visitors the one with the greater label looks for the other, and
    texts that share several buckets are compared in the first of them only.
    """
    key, main = group.column("key")[0].as_py(), group.column("main")[0].as_py()
    classes, signatures = group.column("label").to_numpy(), _signatures(group)
    keys = pa.concat_arrays([c.flatten() for c in group.column("keys").chunks]
                            ).to_numpy().reshape(-1, TABLES)
    first = (keys == key).argmax(axis=1)
    waiting = np.flatnonzero(group.column("waits").to_numpy())
    there, labels_there = signatures[waiting], classes[waiting]
    filled = (there != 0).astype(np.float32)
    bins = filled.sum(axis=1)
    text = group.column("text")

    @lru_cache(maxsize=None)
    def shingles(row: int) -> np.ndarray:
        return labelled(text_shingles(pa.array([text[row].as_py()]), WIDTH)[0])

    links = []
    for row in np.flatnonzero(group.column("visits").to_numpy()).tolist():
        own = (signatures[row] != 0).astype(np.float32)
        alike = _likeness(there, signatures[row], bins + own.sum() - filled @ own)
        near = np.flatnonzero((alike >= SIMILARITY - SLACK) & (labels_there != classes[row])
                              & ((labels_there == main) | (labels_there < classes[row])))
        near = near[~(keys[waiting[near], :first[row]] == keys[row, :first[row]]).any(axis=1)]
        joined = set()
        for other in waiting[near[np.argsort(-alike[near], kind="stable")]].tolist():
            if classes[other] not in joined and similarity(shingles(row), shingles(other)) >= SIMILARITY:
                joined.add(classes[other])
                links.append((row, other))
    return links


def _second_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The verified links that visitors of a block find there."""
    return _link_batches(
        (group.column("key")[0].as_py(), group.column("id").to_numpy(), _links_of_visitors(group))
        for group in _groups(batches, ["key", "block", "party"]) if group.num_rows > 1)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, "one"):
        sides = [[labelled(s) for s in text_shingles(batch.column(side), WIDTH)]
                 for side in ("one", "other")]
        holds = [similarity(x, y) >= SIMILARITY for x, y in zip(*sides)]
        yield batch.select(["a", "b"]).filter(pa.array(holds, pa.bool_()))


def _block(texts: Column, size: int) -> Column:
    """The block of a text in a bucket of so many ``texts``, in blocks of about ``size``."""
    return F.pmod(F.xxhash64("key", "id"), F.ceil(texts / size))


def _verified(links: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs of ``links`` that hold on the whole texts, and those that don't.

    The pairs are written first: if they are few, they are sent to the texts
    and no other text moves.
    """
    pairs = written(links.select("a", "b").distinct(), "pairs")
    ends = written(pairs.select("a", "b", F.explode(F.array("a", "b")).alias("id")), "ends")
    both = (ends.join(texts, "id").groupBy("a", "b")
            .agg(F.min("text").alias("one"), F.max("text").alias("other")))
    held = written(both.mapInArrow(_verify, "a long, b long"), "held")
    failed = written(pairs.join(held, ["a", "b"], "left_anti"), "failed")
    discard(pairs, ends)
    return held, failed


def _links_between_classes(nodes: DataFrame, keys: DataFrame, labels: DataFrame,
                           texts: DataFrame) -> DataFrame:
    """Links that hold between different classes in the buckets of ``keys``."""
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = (nodes.select("id", "words", F.explode("keys").alias("key"))
               .join(keys, "key", "left_semi")
               .join(labels.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("label", F.coalesce("label", "id")))
    classes = members.groupBy("key", "label").agg(
        F.count(F.lit(1)).alias("n"), F.sum("words").alias("words"))

    def cuts(texts: Column, words: Column) -> Column:
        return F.ceil(F.greatest(texts / WIDE_BLOCK, words / WIDE_WORDS))

    several = classes.groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("words").alias("words"),
        F.max(F.struct("n", "words", "label")).alias("top")).where("n > top.n").select(
        "key", F.col("top.label").alias("main"), cuts(F.col("n"), F.col("words")).alias("blocks"),
        cuts(F.col("n") - F.col("top.n"), F.col("words") - F.col("top.words")).alias("parties"))

    def place(visits: Column, waits: Column, block: Column, party: Column) -> Column:
        return F.struct(visits.alias("visits"), waits.alias("waits"), block.alias("block"),
                        party.alias("party"))

    def upto(n: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(n) - 1)

    # Every text waits in its block for all parties.  The main class only waits: the
    # other end of each of its links visits it.
    block, party = (F.pmod(F.xxhash64("key", "id"), F.col(n)) for n in ("blocks", "parties"))
    waits = F.transform(upto("parties"), lambda x: place(F.lit(False), F.lit(True), block, x))
    visits = F.transform(upto("blocks"), lambda x: place(F.lit(True), x == block, x, party))
    placed = written(members.join(several, "key").select("key", "id", "label", "main", F.inline(
        F.when(F.col("label") == F.col("main"), waits).otherwise(
            F.concat(visits, F.filter(waits, lambda x: x["party"] != party))))), "places")
    wanted = (texts.join(placed.select("id").distinct(), "id", "left_semi")
              .groupBy("id").agg(F.min("text").alias("text")))
    order = ["key", "block", "party"]
    found = written(placed.join(nodes.select("id", "keys", "signature"), "id").join(wanted, "id")
                    .repartition(parts, *order).sortWithinPartitions(*order)
                    .mapInArrow(_second_links, LINKS).select("a", "b").distinct(), "links")
    discard(placed)
    return found


def near_duplicates(docs: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``doc_id, class_id, copies`` for every row of ``docs``.

    ``class_id`` is the smallest id of the row's class, its own id if nothing
    is like it; ``copies`` counts the rows with the same words.  Texts without
    words, null ones too, are one class.  A row without an id is in the class
    of rows with the same words, if one of them has an id, and else has a null
    class.  Rows that repeat an id are one document with the class of either.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        F.col(text_column).alias("text"))
    sketches = checkpointed(texts.mapInArrow(
        _sketches, "id long, content string, keys array<long>, signature binary, words long"))
    # Copies come down to one text each before anything is compared.
    classes = sketches.groupBy("content").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    nodes = sketches.join(classes.select("content", F.col("node").alias("id")), ["content", "id"],
                          "left_semi").dropDuplicates(["id"])
    buckets = nodes.select("id", F.explode("keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = (buckets.join(shared, "key")
              .select("id", "key", _block(F.col("n"), BLOCK).alias("block"))
              .join(nodes.select("id", "signature"), "id"))
    links = written(blocks.repartition(parts, "key", "block")
                    .sortWithinPartitions("key", "block")
                    .mapInArrow(_first_links, LINKS), "links")
    held, failed = _verified(links, texts)
    labels = component_labels(held)
    unsure = written(links.join(failed, ["a", "b"], "left_semi").select("key").unionByName(
        shared.where(F.col("n") > BLOCK).select("key")).distinct(), "unsure")
    discard(links, held, failed)
    more = _links_between_classes(nodes, unsure, labels, texts)
    labels = with_more_links(labels, more)
    discard(unsure, more)
    found = classes.join(labels, classes["node"] == labels["node"], "left").select(
        "content", "copies", F.coalesce("label", classes["node"]).alias("class_id"))
    return sketches.select("content", F.col("id").alias("doc_id")).join(found, "content").select(
        "doc_id", "class_id", "copies")
