"""The corpus steps applied to a folder of tables.

Each function takes ``(spark, tables_dir, ...)`` and reads
``<tables_dir>/<table>.parquet``.  The folder of tokenizer files defaults to
the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import (chat_tree, conversation_repair, exact_duplicates, fingerprints,
                           language, mixing, near_duplicates, packing, quality, shards, spelling,
                           token_files, warc_archive)
from courtside.session import new_folder
from courtside.sources.tables import table_path

SHARDS = 16
# How much of a mixed corpus each form of text should give, and, within long
# texts, English a little less than the other languages.
MIX_WEIGHTS = {("long",): 2.0, ("medium",): 3.0, ("short",): 1.0, ("long", "en"): 0.8}
MIX_SHARE = 0.8


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprints of each text, of an edited form of it and of the text after it.

    ``texts`` has ``doc_id, text, edited_text, next_text``.
    """
    sketched = fingerprints.with_sketches(
        texts.select("doc_id", F.char_length("text").cast("long").alias("n_chars"),
                     F.sha2(F.encode("edited_text", "UTF-8"), 256).alias("edited_sha256"),
                     "text", "edited_text", "next_text"),
        {"text": "own", "edited_text": "edited", "next_text": "next"})
    own, edited, following = F.col("own"), F.col("edited"), F.col("next")
    return sketched.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(own).alias("fingerprint"),
        fingerprints.as_text(edited).alias("edited_fingerprint"),
        fingerprints.resemblance(own, edited).alias("near_edited"),
        fingerprints.resemblance(own, following).alias("near_next"),
        fingerprints.containment(own, edited).alias("kept_by_edit"),
        fingerprints.distinct_shingles(own).alias("shingles"))


def token_positions(spark: SparkSession, tables_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as addressable token files and list what the files hold."""
    folder = new_folder(spark, "tokens")
    token_files.write_tokens(_documents(spark, tables_dir), folder,
                             tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return token_files.read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list the records that the archive gives back."""
    folder = new_folder(spark, "archive")
    warc_archive.write_archive(spark.read.parquet(table_path(tables_dir, "pages")), folder)
    return warc_archive.read_records(spark, folder).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(_documents(spark, tables_dir))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and its place there, through a stored slot map.

    The map starts with the slots dealt in turn and is then edited once for
    the slots' real sizes.
    """
    text = F.encode("text", "UTF-8")
    records = _documents(spark, tables_dir).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
        shards.virtual_slot(F.col("doc_id")).alias("virtual_slot"))
    folder = new_folder(spark, "slot-map")
    sizes_folder = new_folder(spark, "slot-sizes")
    shards.slot_sizes(records).write.parquet(sizes_folder)
    sizes = spark.read.parquet(sizes_folder)
    shards.save_map(sizes.select("virtual_slot", (F.col("virtual_slot") % SHARDS).alias("shard")),
                    folder, version=0)
    shards.save_map(shards.rebalanced(sizes, SHARDS, shards.load_map(spark, folder, 0)),
                    folder, version=1)
    placed = shards.placed(records, shards.load_map(spark, folder, 1), sizes, "doc_id")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from the labels of four fifths of them."""
    docs = _documents(spark, tables_dir)
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0
    model = language.fit(docs.where(~held_out))
    return language.with_language(docs, model).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of those with the same text."""
    return exact_duplicates.exact_duplicates(_documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = packing.packed(_documents(spark, tables_dir),
                            tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def mix_levels() -> dict[str, Column]:
    """The tree of the mix: form of the text as its domain, then language, then source."""
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    form = F.when(size < 1000, "short").when(size < 10000, "medium").otherwise("long")
    return {"domain": form, "lang": F.col("lang"), "source": F.col("source")}


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that a corpus of the wanted mix uses, some of them twice."""
    return mixing.mixed(_documents(spark, tables_dir), mix_levels(), MIX_WEIGHTS, MIX_SHARE,
                        epochs=2)


def formatted_conversations(conversations: DataFrame,
                            tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations as prefix trees and list what reading the trees gives back."""
    file = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    folder = new_folder(conversations.sparkSession, "chat-trees")
    chat_tree.prefix_trees(conversations, file).write.parquet(folder)
    trees = conversations.sparkSession.read.parquet(folder)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chat_tree.read_conversations(trees, file).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(turns, "UTF-8"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.encode("learned", "UTF-8"), 256).alias("loss_sha256"), "formatted_chars")


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it."""
    return conversation_repair.repaired(turns)


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The common form of every word that the texts of ``docs`` use, and the root of its forms."""
    return spelling.spelling_forms(docs)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality, learned from the labels of two thirds of them."""
    docs = _documents(spark, tables_dir)
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1
    model = quality.fit(docs.where(~held_out),
                        spark.read.parquet(table_path(tables_dir, "labels")))
    return quality.with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")
