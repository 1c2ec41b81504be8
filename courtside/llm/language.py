"""Language identification with error-correcting output codes.

Every language has a codeword of plus and minus ones.  For each bit, a binary
classifier over letter sequences tells the languages with a plus from those
with a minus.  A text gets the language whose codeword its bits fit best,
where bits that separate their two sides well count more.  One wrong bit
rarely changes the answer.  A text that is long enough to tell and still fits
two codewords about as well is marked as ambiguous.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import text_batches

BUCKETS = 1 << 16
UNKNOWN = "und"
# Sequences of three bytes that count towards a text's evidence at most; beyond
# this a longer text is no surer, since its sequences depend on each other.
MOST_EVIDENCE = 60
# A text with full evidence is ambiguous when its language is less likely than this.
LEAST_SCORE = 0.6


def codewords(languages: int) -> np.ndarray:
    """A row of plus and minus ones for each language, as far apart as can be.

    Up to seven languages get every way to split them in two.  More get twelve
    bits for each doubling, the best of fifty seeded draws.
    """
    if languages < 2:
        return np.zeros((languages, 0), dtype=np.int8)
    if languages <= 7:
        bits = [b for b in itertools.product((1, -1), repeat=languages)
                if b[0] == 1 and -1 in b]
        return np.array(bits, dtype=np.int8).T
    width, draw = int(12 * np.ceil(np.log2(languages))), np.random.default_rng(7)
    found = []
    for _ in range(50):
        code = draw.choice(np.array([1, -1], dtype=np.int8), (languages, width))
        code = code[:, np.abs(code.sum(axis=0)) < languages]
        alike = code.astype(int) @ code.T - 2 * width * np.eye(languages, dtype=int)
        found.append((alike.max(), len(found), code))
    return min(found, key=lambda x: x[:2])[2]


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all three-byte sequences of the texts in lower case, and where each text starts.

    A blank on either side lets the first and last letters of a text count.
    """
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(texts, "")), "  ", "")
    offsets = np.frombuffer(padded.buffers()[1], dtype=np.int32)[
        padded.offset:padded.offset + len(padded) + 1].astype(np.int64)
    data = np.frombuffer(padded.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    data = data.astype(np.uint32)
    codes = np.zeros(len(data), dtype=np.uint32)
    codes[:-2] = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(16), offsets[:-1] - offsets[0]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # bits x buckets: the log odds of a plus
    trust: np.ndarray  # of each bit

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each text's most likely language, and how likely it is."""
        if len(self.languages) < 2:
            return np.zeros(len(texts), dtype=int), np.ones(len(texts))
        buckets, starts = _sequences(texts)
        counts = np.diff(np.append(starts, len(buckets)))
        evidence = np.minimum(counts, MOST_EVIDENCE) / counts
        margins = np.stack([np.add.reduceat(w[buckets], starts) for w in self.weights], 1)
        margins = margins * evidence[:, None]
        losses = np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.trust
        fit = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return losses.argmin(axis=1), 1 / fit.sum(axis=1)


def fit(labelled: DataFrame, text_column: str = "text", label_column: str = "lang"
        ) -> LanguageModel:
    """Learn from every row with a text and a label.

    What reaches the driver is one count per language and bucket, whatever the
    number of rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in text_batches(batches, "text"):
            coded = batch.column("label").dictionary_encode()
            labels = coded.indices.to_numpy()
            buckets, starts = _sequences(batch.column("text"))
            spans = np.diff(np.append(starts, len(buckets)))
            cells = np.repeat(labels.astype(np.int64) * BUCKETS, spans) + buckets
            found = np.bincount(cells, minlength=len(coded.dictionary) * BUCKETS)
            for label, row in zip(coded.dictionary.to_pylist(), found.reshape(-1, BUCKETS)):
                totals[label] = totals.get(label, 0) + row
        for label, row in totals.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict({
                "label": pa.repeat(pa.scalar(label), len(used)),
                "bucket": pa.array(used, pa.int64()), "n": pa.array(row[used], pa.int64())})

    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).alias("label"))
    counts = (rows.where("text is not null and label is not null")
              .mapInArrow(count, "label string, bucket long, n long")
              .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow())
    labels = counts.column("label").combine_chunks().dictionary_encode()
    names = labels.dictionary.to_pylist()
    order = np.argsort(names)
    table = np.full((len(names), BUCKETS), 0.5)
    if names:
        table[labels.indices.to_numpy(), counts.column("bucket").to_numpy()] += \
            counts.column("n").to_numpy()
    shares = (table / table.sum(axis=1, keepdims=True))[order]
    code = codewords(len(names))
    sides = [(shares[bit > 0].mean(axis=0), shares[bit < 0].mean(axis=0)) for bit in code.T]
    weights = np.array([np.log(plus / minus) for plus, minus in sides], dtype=np.float32)
    apart = np.array([min(plus @ w, -(minus @ w)) for (plus, minus), w in zip(sides, weights)])
    return LanguageModel([names[i] for i in order], code, weights.reshape(-1, BUCKETS),
                         apart / apart.mean() if len(apart) else apart)


def has_letters(text: Column) -> Column:
    """Whether a text has any letter; a null one has none."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def with_language(docs: DataFrame, model: LanguageModel, text_column: str = "text",
                  id_column: str = "doc_id") -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` for every row, from its whole text alone.

    A null text, a text without a letter and every text of a model that has
    learned no language are ``und`` with score 0, and not ambiguous.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed in size by languages x bits

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], dtype=object)
        for batch in text_batches(batches, "text"):
            language, score = known.predict(batch.column("text"))
            told = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
            lost = ~batch.column("lettered").to_numpy(False) | (not known.languages)
            language[lost], score[lost] = len(names) - 1, 0
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("id"), "lang_pred": pa.array(names[language], pa.string()),
                "score": score, "ambiguous": ~lost & (score < LEAST_SCORE) & (told >= MOST_EVIDENCE)})

    text = F.col(text_column)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"),
                       has_letters(text).alias("lettered"))
    return rows.mapInArrow(
        predict, "doc_id long, lang_pred string, score double, ambiguous boolean")
