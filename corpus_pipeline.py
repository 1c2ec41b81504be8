"""The training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before it kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import exact_duplicates, language, mixing, near_duplicates, packing, storage
from courtside.llm.jobs import MIX_SHARE, MIX_WEIGHTS, mix_levels, tokenizer_file
from courtside.session import new_folder


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any letter or text, and those torn between two languages.

    A short text isn't held to be torn, so it stays.  Languages are learned from
    the labels of ``docs``; without any label no text is held to be torn.
    """
    model = language.fit(docs)
    if model.languages:
        kept = (F.col("lang_pred") != language.UNKNOWN) & ~F.col("ambiguous")
        found = language.with_language(docs, model).select("doc_id", kept.alias("kept"))
    else:
        found = docs.select("doc_id", language.has_letters(F.col("text")).alias("kept"))
    return storage.rows_that_stay(docs, found, "doc_id", "text")


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    found = storage.checkpointed(
        exact_duplicates.exact_duplicates(docs).select("doc_id", "kept"))
    return storage.rows_that_stay(docs, found, "doc_id", "text")


def one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    found = near_duplicates.near_duplicates(docs)
    kept = F.col("doc_id") == F.col("class_id")
    return storage.rows_that_stay(docs, storage.checkpointed(
        found.select("doc_id", kept.alias("kept"))), "doc_id", "text")


def wanted_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose documents so that forms, languages and sources have their wanted shares.

    A row without an id can't be found again by it, so it is carried along whole.
    """
    whole = F.when(F.col("doc_id").isNull(), F.struct(*docs.columns))
    chosen = storage.checkpointed(mixing.mixed(docs, mix_levels(), MIX_WEIGHTS, MIX_SHARE,
                                               carried=whole).select("doc_id", "carried"))
    named = docs.join(chosen.select("doc_id").distinct(), "doc_id", "left_semi")
    return named.select(docs.columns).unionByName(
        chosen.where("doc_id is null").select("carried.*"))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.packed(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_each_text),
    ("near duplicates", one_of_each_class),
    ("mix", wanted_mix),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``<tables_dir>/documents.parquet``, each from what the last wrote."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        folder = f"{new_folder(spark, 'corpus')}/{number}"
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
