"""Connected components of a graph whose nodes have few links each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.storage import discard, written


def component_labels(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (``a, b``); the label is the least node reached.

    Each round a node takes the least label among its neighbours and then that
    label's own label, so a label crosses long chains in few rounds.
    """
    # Written, not checkpointed: Spark multiplies its guesses of a join's size from
    # checkpoint to checkpoint, until planning the next round takes for ever.
    both = written(links.select("a", "b").unionByName(
        links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    total = None
    while True:
        near = (both.join(labels, both["b"] == labels["node"])
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        closer = labels.join(near, "node").select("node", F.least("label", "near").alias("label"))
        onward = closer.select(F.col("node").alias("label"), F.col("label").alias("next"))
        last, labels = labels, written(closer.join(onward, "label").select(
            "node", F.col("next").alias("label")), "labels")
        discard(last)
        # Labels only ever fall, so an unchanged sum means that none has.
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == total:
            discard(both)
            return labels
        total = now


def with_more_links(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels after ``links`` have joined some components of a graph to each other.

    Only the components that the new links touch are gone through.
    """
    ends = links
    for end in ("a", "b"):
        known = labels.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label"))
        ends = ends.join(known, end, "left")
    joined = component_labels(ends.select(F.coalesce("a_label", "a").alias("a"),
                                          F.coalesce("b_label", "b").alias("b")))
    moved = labels.join(joined.select(F.col("node").alias("label"), F.col("label").alias("least")),
                        "label", "left").select("node", F.coalesce("least", "label").alias("label"))
    found = written(moved.unionByName(joined.join(labels, "node", "left_anti")), "labels")
    discard(joined, labels)
    return found
