"""Running totals of long histories, cut into blocks.

A window over everything a team or player ever did puts that history into one
task, however long it has grown.  Here a history is summed block by block;
what came before a block is added from the blocks' own totals, of which there
are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAMES_PER_BLOCK = 4096


def game_block(game: Column | str) -> Column:
    """The block that a game ordinal falls in."""
    game = F.col(game) if isinstance(game, str) else game
    return F.floor(game / GAMES_PER_BLOCK).cast("int")


def with_running_totals(rows: DataFrame, group: list[str], blocks: list[str], order: list[str],
                        measures: list[str]) -> DataFrame:
    """``rows`` with ``so_far_<measure>``: the total of the group's rows up to and including each.

    Rows stand in the order of ``blocks`` and then ``order``, which must tell
    the rows of a group apart.  A null measure counts as nothing.
    """
    sums = rows.groupBy(*group, *blocks).agg(*[F.sum(m).alias(m) for m in measures])
    earlier = Window.partitionBy(*group).orderBy(*blocks).rowsBetween(
        Window.unboundedPreceding, -1)
    before = sums.select(
        *[F.col(c).alias(f"_{c}") for c in (*group, *blocks)],
        *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"_before_{m}") for m in measures])
    within = Window.partitionBy(*group, *blocks).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    summed = rows.select("*", *[F.coalesce(F.sum(m).over(within), F.lit(0)).alias(f"_within_{m}")
                                for m in measures])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*group, *blocks)]
    return summed.join(before, same).select(
        *rows.columns, *[(F.col(f"_before_{m}") + F.col(f"_within_{m}")).cast("long")
                         .alias(f"so_far_{m}") for m in measures])
