"""Choosing documents so that a corpus follows target weights.

Targets are weights on the nodes of a tree, for example domain, language and
source.  A budget of tokens flows from the root to the leaves in proportion to
the weights.  What a node can't supply goes to its siblings first; only what a
whole branch lacks goes to the branch's own siblings.  Each leaf then gives
its documents in a seeded order, epoch after epoch, until its budget is met.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Steps of a leaf's seeded order; running sums go step by step, so a source
# with a large share of all documents is spread over as many groups.
STEPS = 1024


def word_count(text: Column) -> Column:
    """Words in a text, the measure of its tokens here; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(path: Sequence[str], weights: Mapping[tuple[str, ...], float]) -> Column:
    """The weight of the node at ``path``; 1 where none is given."""
    given = {k: v for k, v in weights.items() if len(k) == len(path)}
    if not given:
        return F.lit(1.0)
    table = F.create_map(*(F.lit(x) for k, v in given.items() for x in ("\x1f".join(k), float(v))))
    return F.coalesce(F.try_element_at(table, F.concat_ws("\x1f", *path)), F.lit(1.0))


def leaf_budgets(supply: DataFrame, levels: Sequence[str],
                 weights: Mapping[tuple[str, ...], float], share: float,
                 epochs: int) -> DataFrame:
    """``supply`` (``levels`` and ``tokens``, one row per leaf) with each leaf's ``budget``.

    The root's budget is ``share`` of all tokens, or what ``epochs`` uses of
    every document give if that is less.
    """
    nodes = None
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        children = (supply.groupBy(*path).agg(F.sum("tokens").cast("double").alias("supply"))
                    .withColumn("most", F.col("supply") * epochs)
                    .withColumn("weight", _weight(path, weights)))
        siblings = Window.partitionBy(*path[:-1])
        joined = (children.withColumn("budget", F.sum("supply").over(siblings) * min(share, epochs))
                  if nodes is None else children.join(nodes, path[:-1]))
        # In order of how soon they run dry: what is left for a node and those
        # after it, by weight, if all before it give everything they have.
        order = siblings.orderBy(F.col("most") / F.col("weight"), path[-1])
        before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0.0))
        onwards = F.sum("weight").over(order.rowsBetween(Window.currentRow,
                                                         Window.unboundedFollowing))
        rated = joined.withColumn("rate", (F.col("budget") - before) / onwards)
        lasting = F.when(F.col("most") > F.col("rate") * F.col("weight"), F.col("rate"))
        nodes = rated.withColumn("rate", F.max(lasting).over(siblings)).select(*path, F.coalesce(
            F.least(F.col("most"), F.col("rate") * F.col("weight")), F.col("most"))
            .alias("budget"))
    return supply.join(nodes, list(levels))


def mixed(docs: DataFrame, levels: Mapping[str, Column],
          weights: Mapping[tuple[str, ...], float], share: float, epochs: int = 1,
          seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
          carried: Column | None = None) -> DataFrame:
    """The chosen documents: ``doc_id``, the levels, ``tokens`` and ``epoch``, one row per use.

    ``levels`` names the tree's levels from the root down and says how to tell
    a document's place; a null is a place of its own, named ''.  ``weights``
    maps paths of places to weights above 0; other places weigh 1.  The budget
    is ``share`` of all tokens, and a document is used at most ``epochs``
    times.  A leaf stops before the document that would pass its budget.
    Rows that repeat an id are separate documents, and so are rows without one.
    ``carried`` is given back with each use in a column of that name.
    """
    names = list(levels)
    more = [] if carried is None else ["carried"]
    unnamed = F.when(F.col(id_column).isNull(), F.col(text_column))
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        *(F.coalesce(place.cast("string"), F.lit("")).alias(name)
          for name, place in levels.items()),
        word_count(F.col(text_column)).alias("tokens"),
        F.xxhash64(F.lit(seed), F.col(id_column), unnamed).alias("turn"),
        *(carried.alias(name) for name in more))
    rows = rows.withColumn("step", F.pmod("turn", F.lit(STEPS)).cast("int"))
    steps = rows.groupBy(*names, "step").agg(F.sum("tokens").alias("tokens"))
    leaves = leaf_budgets(steps.groupBy(*names).agg(F.sum("tokens").alias("tokens")),
                          names, weights, share, epochs)
    full = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(0)
    leaves = leaves.withColumn("full", full).select(
        *names, "full", (F.col("budget") - F.col("full") * F.col("tokens")).alias("rest"))
    earlier = Window.partitionBy(*names).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    starts = steps.select(*names, "step", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))
                          .alias("before")).join(leaves, names)
    so_far = Window.partitionBy(*names, "step").orderBy("turn", "doc_id", "tokens").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    reached = F.col("before") + F.sum("tokens").over(so_far)
    uses = F.least(F.lit(epochs), F.col("full") + (reached <= F.col("rest")).cast("int"))
    return (rows.join(starts, [*names, "step"]).withColumn("uses", uses.cast("int"))
            .where("uses > 0")
            .select("doc_id", *names, "tokens", *more,
                    F.explode(F.sequence(F.lit(0), F.col("uses") - 1)).alias("epoch")))
