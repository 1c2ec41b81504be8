"""Text quality by ranking: scores learned from pairs of a better and a worse text.

The Bradley-Terry model gives every text a score, and says that one text is
better than another with a chance that is the logistic function of the
difference of their scores.  A score is a weighted sum of what the text is
made of, so the weights follow from logistic loss on the differences between
the members of pairs.  A text counts as good when its score reaches the
quantile that parts the labelled texts in their own proportion.

All labelled texts are dealt into groups of bounded size.  Each group gives
weights and a threshold, and the model is their mean, so every labelled text
has its part in it however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import text_batches
from courtside.llm.shingles import word_hashes

BUCKETS = 512
FEATURES = BUCKETS + 1
# Labelled texts of each label that one group holds, the pairs it makes of them, and the
# steps and settings of its descent.
MOST_LABELLED = 6000
PAIRS = 30_000
STEPS, RATE, MOMENTUM, DECAY = 400, 4.0, 0.9, 1e-4
# So many letters' worth of nothing is added to each text, which keeps very short ones near 0.
SHORT = 20
ROWS = 2000  # of features held at once


def _forms() -> np.ndarray:
    """What each byte counts as: small letter, capital, digit, part of another letter, or itself."""
    forms = np.arange(256, dtype=np.uint32)
    for first, last in ("az", "AZ", "09"):
        forms[ord(first):ord(last) + 1] = ord(first)
    forms[128:] = 128
    return forms


_FORMS = _forms()


def text_features(texts: pa.Array) -> np.ndarray:
    """A row for each text: how often each three forms follow each other, and repeated words.

    Frequencies enter by their square root.  The last column is the share of
    words that only repeat the word before them.
    """
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    sizes = np.diff(offsets)
    rows = np.repeat(np.arange(len(texts)), sizes)
    forms = np.concatenate([_FORMS[data], np.zeros(2, np.uint32)])
    threes = forms[:-2] << 16 | forms[1:-1] << 8 | forms[2:]
    inside = np.ones(len(data), bool)  # a sequence stays within its text
    for back in (1, 2):
        inside[np.maximum(offsets[1:] - offsets[0] - back, 0)[sizes >= back]] = False
    buckets = (threes * np.uint32(0x9E3779B1)) >> np.uint32(23)
    counts = np.bincount((rows * BUCKETS + buckets)[inside], minlength=len(texts) * BUCKETS)
    counts = counts.reshape(len(texts), BUCKETS)
    words, per_text = word_hashes(texts)
    repeats = np.zeros(len(words) + 1)
    repeats[1:-1] = words[1:] == words[:-1]
    ends = np.cumsum(per_text)
    repeats[(ends - per_text)[per_text > 0]] = 0
    repeated = np.diff(np.concatenate([[0], np.cumsum(repeats)[np.maximum(ends - 1, 0)]]))
    found = np.empty((len(texts), FEATURES), np.float32)
    found[:, :-1] = np.sqrt(counts / (counts.sum(axis=1, keepdims=True) + SHORT))
    found[:, -1] = repeated / np.maximum(per_text, 1)
    return found


def _feature_batches(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for start in range(0, batch.num_rows, ROWS):
        part = batch.slice(start, ROWS)
        yield part, text_features(part.column("text"))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    threshold: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance of each text to be better than one at the threshold."""
        return 1 / (1 + np.exp(self.threshold - features @ self.weights))


def rank(good: np.ndarray, bad: np.ndarray, share_good: float) -> QualityModel:
    """Weights that put each good text above each bad one, and the threshold between them.

    Pairs are drawn with a fixed seed, every text about equally often.  Without
    a good or a bad text nothing can be learned and every text scores 0.5.
    """
    weights = np.zeros(FEATURES)
    if not len(good) or not len(bad):
        return QualityModel(weights, 0.0)
    draw = np.random.default_rng(7)
    better, worse = (draw.permutation(np.resize(np.arange(len(x)), PAIRS)) for x in (good, bad))
    speed = np.zeros(FEATURES)
    for _ in range(STEPS):
        now = weights.astype(np.float32)
        wrong = 1 / (1 + np.exp((good @ now)[better] - (bad @ now)[worse]))
        pull = (np.bincount(better, wrong, len(good)).astype(np.float32) @ good
                - np.bincount(worse, wrong, len(bad)).astype(np.float32) @ bad)
        speed = MOMENTUM * speed + RATE * (pull / PAIRS - DECAY * weights)
        weights += speed
    scores = np.concatenate([good @ weights, bad @ weights])
    # A group may hold the labels in another proportion; together they weigh as in all labels.
    weight = np.concatenate([np.full(len(good), share_good / len(good)),
                             np.full(len(bad), (1 - share_good) / len(bad))])
    order = np.argsort(scores)
    last_below = np.searchsorted(np.cumsum(weight[order]), 1 - share_good - 1e-9)
    return QualityModel(weights, float(scores[order[last_below:last_below + 2]].mean()))


def in_groups(rows: DataFrame, totals: dict[int, int], most_labelled: int) -> DataFrame:
    """``rows`` (``id, label, ...``) with a ``group`` of about ``most_labelled`` rows of a label.

    ``totals`` counts the rows of each label.  Those of the rarer one stand in
    several groups, so that no group is without it.
    """
    groups = -(-max(totals.values(), default=1) // most_labelled)
    copies = F.lit(1)
    for label, n in totals.items():
        several = min(groups, max(1, groups * most_labelled // n))
        copies = F.when(F.col("label") == label, several).otherwise(copies)
    first = F.pmod(F.xxhash64("id"), F.lit(groups))
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), copies))).withColumn(
        "group", (first + F.col("copy")) % groups).drop("copy")


def fit(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED,
        id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality"
        ) -> QualityModel:
    """Learn from all texts of ``docs`` that ``labels`` marks as 1 (good) or 0 (bad).

    Texts that learn together are about ``most_labelled`` of either label at
    most.  Rows without an id or a label are left out.
    """
    known = labels.select(F.col(id_column).cast("string").alias("id"),
                          F.col(label_column).cast("int").alias("label")).where(
        "id is not null and label in (0, 1)")
    texts = docs.select(F.col(id_column).cast("string").alias("id"),
                        F.col(text_column).alias("text")).where("id is not null")
    totals = {r["label"]: r["n"] for r in known.join(texts.select("id"), "id").groupBy(
        "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    share_good = totals.get(1, 0) / max(sum(totals.values()), 1)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            for part, found in _feature_batches(batch):
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"),
                    "features": pa.array([row.tobytes() for row in found], pa.binary())})

    def learn(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")  # the same pairs whatever order the rows came in
        found = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float32).reshape(
            -1, FEATURES)
        label = rows.column("label").to_numpy()
        model = rank(found[label == 1], found[label == 0], share_good)
        return pa.table({"group": rows.column("group")[:1], "weights": [model.weights],
                         "threshold": [model.threshold]})

    # Features are small whatever the length of a text, so they are what meets the labels.
    rows = texts.mapInArrow(features, "id string, features binary").join(known, "id")
    models = in_groups(rows, totals, most_labelled).groupBy("group").applyInArrow(
        learn, "group long, weights array<double>, threshold double").collect()
    models.sort(key=lambda m: m["group"])
    if not models:
        return QualityModel(np.zeros(FEATURES), 0.0)
    return QualityModel(np.mean([m["weights"] for m in models], axis=0),
                        float(np.mean([m["threshold"] for m in models])))


def with_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id, score, predicted`` for every row, from its whole text alone.

    ``predicted`` is 1 where the score is 0.5 or more.  A null text counts as
    empty, and all empty texts share one score.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            for part, found in _feature_batches(batch):
                score = model.score(found)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("id"), "score": score,
                    "predicted": pa.array(score >= 0.5).cast(pa.int32())})

    rows = docs.select(F.col(id_column).cast("long").alias("id"),
                       F.col(text_column).alias("text"))
    return rows.mapInArrow(predict, "doc_id long, score double, predicted int")
