"""Quality scores put held-out good texts above bad ones. The texts are made up for the test."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from courtside.llm import quality

DOCS = "doc_id long, text string, score double"
WORDS = "the house stands near a river and many boats pass it every single day of summer".split()


def made_up(number, draw):
    """A plain text, or one of shouting, of repeats or of marks."""
    words = draw.choices(WORDS, k=draw.randint(5, 60))
    if number % 4:
        return " ".join(words) + ".", 1
    kind = number // 4 % 3
    return ([" ".join(words).upper(), " ".join(w for w in words for _ in range(6)),
             "$$ ".join(words)][kind], 0)


def test_held_out_texts(spark):
    draw = random.Random(5)
    found = [made_up(i, draw) for i in range(600)]
    docs = spark.createDataFrame([(i, text, 0.0) for i, (text, _) in enumerate(found)], DOCS)
    labels = spark.createDataFrame([(i, label) for i, (_, label) in enumerate(found)] + [
        (7000, 1), (8, None), (None, 0)], "doc_id long, quality int")
    model = quality.fit(docs.where("doc_id < 400"), labels, most_labelled=80)
    got = quality.with_quality(docs, model).where("doc_id >= 400").collect()
    right = [r.predicted == found[r.doc_id][1] for r in got]
    assert len(got) == 200 and np.mean(right) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 0.0), (2, "", 0.0), (None, "a", 0.0),
                                  (4, "word " * 100_000, 0.0)], DOCS)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    got = quality.with_quality(docs, quality.fit(docs, labels)).collect()
    assert {(r.score, r.predicted) for r in got} == {(0.5, 1)} and len(got) == 4
    assert quality.with_quality(docs.where("false"), quality.fit(docs, labels)).count() == 0


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["", "a", "Ab 12", None, "éé same same same", " ", "x" * 300, "ab"]
    together = quality.text_features(pa.array(texts))
    alone = np.concatenate([quality.text_features(pa.array([t], pa.string())) for t in texts])
    assert np.array_equal(together, alone)
    assert together[4, -1] == np.float32(2 / 4)


def test_every_labelled_text_is_learned_from(spark):
    draw = random.Random(6)
    found = [made_up(i, draw) for i in range(400)]
    labels = spark.createDataFrame([(i, label) for i, (_, label) in enumerate(found)],
                                   "doc_id long, quality int")
    rows = labels.toDF("id", "label")
    groups = quality.in_groups(rows, {1: 300, 0: 100}, 40).groupBy("group").pivot(
        "label", [0, 1]).count().collect()
    assert len(groups) == 8 and all(0 < g["0"] < 80 and 0 < g["1"] < 80 for g in groups)
    assert quality.in_groups(rows, {1: 300, 0: 100}, 40).select("id").distinct().count() == 400
    # One text, whichever it is, moves the weights.
    docs = spark.createDataFrame([(i, text, 0.0) for i, (text, _) in enumerate(found)], DOCS)
    before = quality.fit(docs, labels, most_labelled=40).weights
    for changed in (0, 1, 398, 399):
        other = docs.withColumn("text", F.when(F.col("doc_id") == changed, "#" * 50)
                                .otherwise(F.col("text")))
        assert not np.allclose(before, quality.fit(other, labels, most_labelled=40).weights)
