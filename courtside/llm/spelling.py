"""Groups of spelling variants, found with an index of grams of variable length.

Two words are near if one inserted, deleted or replaced letter makes them
equal.  Such an edit leaves every gram alone that doesn't touch it, so near
words share grams.  Grams of one fixed length are either too common or too
long for short words; here each gram is as short as it can be while few words
hold it:

1. The dictionary lists the frequent grams, length by length; only frequent
   ones are looked at again with one more letter.
2. Wherever a word's letters stop being a frequent gram, a gram of the word
   ends.  It depends on its own letters alone, so an edit affects only the
   grams that it touches.
3. For every place where an edit can fall, the grams it doesn't affect are the
   same in both words.  One of them, chosen the same way in every word, is the
   list where the two meet.  If an edit affects all grams, what stands on
   either side of it takes their place.
4. The words of each list are compared, and only near ones leave it.

All lists are short, by the limit on grams or because their words differ in a
single place, so the work grows with the number of words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import text_batches
from courtside.llm.storage import written

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 5
LEAST_COUNT = 3
# A word is a variant of one that is so many times as frequent.
TIMES = 2
# Words that may share a gram, and letters of the longest gram.
FEW_WORDS = 64
MOST_LETTERS = 12
# Frequent grams of one length at most; with more words, FEW_WORDS grows instead.
MOST_GRAMS = 1 << 18
# Different words or grams that a task counts before it hands them on.
MOST_COUNTED = 300_000
BEGIN, END = "^", "$"


def words_of(text: str | None) -> list[str]:
    """The runs of letters of a text; only A to Z are made small."""
    return LETTERS.findall((text or "").encode().lower().decode())


def _counts(found: Iterator[list[str]], name: str) -> Iterator[pa.RecordBatch]:
    """``name, n`` from many lists; a value may come several times."""
    counts: Counter[str] = Counter()

    def handed_on():
        batch = pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
            [name, "n"])
        counts.clear()
        return batch

    for values in found:
        counts.update(values)
        if len(counts) > MOST_COUNTED:
            yield handed_on()
    yield handed_on()


def word_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``word, n`` for every word of at least `LEAST_LETTERS` letters and `LEAST_COUNT` uses."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counts((words_of(text) for batch in text_batches(batches, "text")
                        for text in batch.column("text").to_pylist()), "word")

    return (docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n long")
            .where(F.length("word") >= LEAST_LETTERS)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


def frequent_grams(words: DataFrame) -> frozenset[str]:
    """All grams of two to `MOST_LETTERS` letters that more than a few words hold.

    A word's ends count as letters.  At most `MOST_GRAMS` grams of each length
    can be frequent, whatever the number of words.
    """
    letters = words.agg(F.sum(F.length("word") + 2)).first()[0] or 0
    limit = max(FEW_WORDS, letters // MOST_GRAMS)
    spark, frequent, last = words.sparkSession, set(), None
    for size in range(2, MOST_LETTERS + 1):
        shared = spark.sparkContext.broadcast(last)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            begun = shared.value

            def grams(word: str) -> set[str]:
                marked = BEGIN + word + END
                return {marked[i:i + size] for i in range(len(marked) - size + 1)
                        if begun is None or marked[i:i + size - 1] in begun}

            return _counts((grams(word) for batch in batches
                            for word in batch.column("word").to_pylist()), "gram")

        found = (words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram")
                 .agg(F.sum("n").alias("n")).where(F.col("n") > limit).select("gram").toArrow())
        last = frozenset(found.column("gram").to_pylist())
        frequent |= last
        if not last:
            break
    return frozenset(frequent)


def meeting_lists(word: str, frequent: frozenset[str]) -> set[int]:
    """The lists in which a word meets every word that is one edit away."""
    marked = BEGIN + word + END
    size = len(marked)
    none = 1 << 32
    # The least gram that ends by each place, counted from the front, and the least that
    # begins from each place on, counted from the back.
    ended, begun = [none] * (size + 1), [none] * (size + 1)
    for start in range(size - 1):
        for end in range(start + 2, min(start + MOST_LETTERS, size) + 1):
            gram = marked[start:end]
            if gram not in frequent:
                ended[end] = min(ended[end], zlib.crc32(f"{start}<{gram}".encode()))
                begun[start] = zlib.crc32(f"{gram}>{size - start}".encode())
                break
    before, after = [0] * (size + 1), [0] * (size + 1)
    for i in range(1, size + 1):
        ended[i] = min(ended[i], ended[i - 1])
        before[i] = zlib.crc32(marked[i - 1].encode(), before[i - 1])
    for i in range(size - 1, -1, -1):
        begun[i] = min(begun[i], begun[i + 1])
        after[i] = zlib.crc32(marked[i].encode(), after[i + 1])
    lists = set()
    for left in range(1, size):
        # Nothing is lost here where a letter may come in; one letter where it may go or change.
        for right in (left, left + 1) if left < size - 1 else (left,):
            unaffected = min(ended[left], begun[right])
            lists.add(before[left] << 32 | after[right] if unaffected == none else unaffected)
    return {x - (1 << 64) if x >> 63 else x for x in lists}


def one_edit_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


def near_pairs(words: DataFrame) -> DataFrame:
    """``a, b, n_a, n_b`` for every two near words of ``words`` (``word, n``), once each."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [list(meeting_lists(word, frequent.value))
                     for word in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(lists, pa.list_(pa.int64())), batch.column("word"), batch.column("n")],
                ["lists", "word", "n"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: list[tuple] = []
        rows = (row for batch in batches for row in zip(*(
            batch.column(name).to_pylist() for name in ("list", "word", "n"))))
        for _, group in groupby(rows, lambda row: row[0]):
            members = sorted(group)
            for i, (_, a, n_a) in enumerate(members):
                pairs.extend((a, b, n_a, n_b) for _, b, n_b in members[i + 1:]
                             if one_edit_apart(a, b))
            if len(pairs) > 1 << 15:
                yield as_batch(pairs)
                pairs = []
        if pairs:
            yield as_batch(pairs)

    def as_batch(pairs: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*pairs)],
                                          ["a", "b", "n_a", "n_b"])

    indexed = (words.mapInArrow(index, "lists array<long>, word string, n long")
               .select(F.explode("lists").alias("list"), "word", "n"))
    return (indexed.repartition(parts, "list").sortWithinPartitions("list")
            .mapInArrow(merge, "a string, b string, n_a long, n_b long").distinct())


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the last word on the way from form to form.

    Each round doubles how far a word has come, and a form is at least `TIMES`
    as frequent as its word, so a handful of rounds reach the end.
    """
    reached = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = written(reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"),
            F.col("next").isNotNull().alias("moved")), "roots")
        reached = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return reached


def spelling_forms(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word that the texts use often enough.

    A word's ``form`` is its most frequent near word (of equal ones the first
    in code-point order), if that is at least twice as frequent; the ``root``
    is found by going from form to form.  ``n`` counts a word's uses and
    ``n_near`` its near words.  Null texts have no words.
    """
    words = written(word_counts(docs, text_column), "words")
    pairs = near_pairs(words)
    ends = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))))
    # The least of these structs is the most frequent near word.
    best = written(ends.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")), "near-words")
    known = words.join(best, "word", "left")
    form_n = -F.col("best.less")
    found = written(known.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form_n >= TIMES * F.col("n"), F.struct(
            F.col("best.near").alias("word"), form_n.alias("n"))).alias("form")), "forms")
    ways = roots(found.where("form is not null").select("word", F.col("form.word").alias("form")))
    return found.join(ways, "word", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n",
        "n_near", F.col("form.n").alias("form_n"))
