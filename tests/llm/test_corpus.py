"""Stages of the corpus pipeline on rows that lack a label or an id."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def test_documents_without_any_label_keep_their_place(spark):
    rows = [(1, "a clean text", None, "s"), (2, "12 ++", None, "s"), (3, None, None, "s"),
            (4, "ä", None, "s"), (None, "no id", None, "s")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = corpus_pipeline.known_language(spark, docs, "").collect()
    assert {r.doc_id for r in got} == {1, 4, None} and len(got) == 3


def test_the_mix_keeps_chosen_documents_without_an_id(spark):
    rows = [(i if i % 2 else None, f"text {i} of five words", "en", "s") for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = corpus_pipeline.wanted_mix(spark, docs, "")
    assert got.columns == docs.columns
    kept = [tuple(r) for r in got.collect()]
    assert len(kept) == 160 == len(set(kept)) and set(kept) <= set(rows)
    assert any(r[0] is None for r in kept)
