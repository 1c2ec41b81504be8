"""Keyed merges: the latest version of each column wins, blanks never overwrite.

Every stored row carries ``_version``, a sortable struct.  Rows loaded before
versions existed hold ``tier = 0`` and sort below everything incoming
(``tier = 1``).  A merge unions the stored rows of the touched partitions
with the incoming rows and reduces each key with ``max_by`` -- an aggregate
Spark combines map-side, so a key with millions of incoming versions costs
one partial row per task.  Columns listed as *keep non-blank* take the latest
non-empty value, tracked in their own ``_nb_<column>`` version; a key seen
only with '' stores ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = T.StructType([
    T.StructField("tier", T.IntegerType()),
    T.StructField("t", T.TimestampType()),
    T.StructField("f", T.LongType()),
    T.StructField("s", T.IntegerType()),
    T.StructField("p", T.IntegerType()),
    T.StructField("pt", T.TimestampType()),
    T.StructField("pf", T.LongType()),
])


def version(t: Column | None = None, f: Column | None = None, s: Column | None = None,
            p: Column | None = None, pt: Column | None = None, pf: Column | None = None,
            tier: int = 1) -> Column:
    """A version struct; unused parts stay null (and sort first)."""
    def part(c, dtype):
        return (c if c is not None else F.lit(None)).cast(dtype)
    return F.struct(F.lit(tier).alias("tier"), part(t, "timestamp").alias("t"),
                    part(f, "bigint").alias("f"), part(s, "int").alias("s"),
                    part(p, "int").alias("p"), part(pt, "timestamp").alias("pt"),
                    part(pf, "bigint").alias("pf"))


def base_version() -> Column:
    """Version of rows loaded without one: below every incoming version."""
    return version(tier=0)


def nonblank_version_column(name: str) -> str:
    return f"_nb_{name}"


def nonblank_version(name: str) -> Column:
    """The version of an incoming row whose ``name`` is filled, else null."""
    return F.when(F.col(name) != F.lit(""), F.col("_version"))


def with_versions(df: DataFrame, ver: Column, keep_nonblank: list[str]) -> DataFrame:
    """Attach ``_version`` and the non-blank versions of ``keep_nonblank`` columns."""
    df = df.withColumn("_version", ver)
    for c in keep_nonblank:
        df = df.withColumn(nonblank_version_column(c), nonblank_version(c))
    return df


MARKS = 1 << 25  # bits that tell which rows may have a partner: 4 MB, however many rows there are


def with_partner_marks(rows: DataFrame, others: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``_partner``: false where surely no row of ``others`` has the same ``column``.

    The values of ``others`` are hashed to `MARKS` bits, which every task can
    hold.  So rows without a partner are told apart without moving any.  The
    more values there are, the more rows are marked by chance.
    """
    mark = F.xxhash64(column).bitwiseAND(F.lit(MARKS - 1))
    words = (others.select(mark.alias("_mark")).groupBy(F.shiftright("_mark", 6).alias("_word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(_mark & 63 as int))")).alias("_bits")))
    marked = rows.withColumn("_mark", mark).withColumn("_word", F.shiftright("_mark", 6)).join(
        F.broadcast(words), "_word", "left")
    found = F.coalesce(F.expr("getbit(_bits, cast(_mark & 63 as int)) = 1"), F.lit(False))
    return marked.select(*rows.columns, found.alias("_partner"))


def collapse_latest(incoming: DataFrame, key: list[str], columns: list[str],
                    keep_nonblank: list[str] = ()) -> DataFrame:
    """One row per key of ``incoming``: each column's value at the greatest version
    (keep-non-blank columns at their greatest non-blank version, else the latest).

    The rows are sorted by key, so they carry their version once; non-blank
    versions are told from it as the rows are combined.
    """
    versions = {"_version": F.col("_version"),
                **{nonblank_version_column(c): nonblank_version(c) for c in keep_nonblank}}
    latest = incoming.groupBy(*key).agg(
        F.max_by(F.struct(*columns), "_version").alias("_latest"),
        *[F.max_by(c, nonblank_version(c)).alias(f"_filled_{c}") for c in keep_nonblank],
        *[F.max(v).alias(name) for name, v in versions.items()])
    return latest.select(*key, *[
        F.coalesce(f"_filled_{c}", f"_latest.{c}").alias(c) if c in keep_nonblank
        else F.col(f"_latest.{c}").alias(c) for c in columns], *versions)


def merge_latest(stored: DataFrame | None, incoming: DataFrame, key: list[str],
                 columns: list[str], keep_nonblank: list[str] = ()) -> DataFrame:
    """One row per key of ``stored`` and ``incoming`` with each column's latest value.

    Both inputs carry ``columns``, ``_version`` and ``_nb_<c>`` for
    ``keep_nonblank``; stored rows with a null version count as oldest.  The
    incoming rows are collapsed per key first; stored rows are then matched by
    a full outer join and each column is chosen by comparing versions, so the
    bulk of stored rows passes through a join and a projection only.
    """
    hidden = ["_version", *[nonblank_version_column(c) for c in keep_nonblank]]
    wanted = [*key, *columns, *hidden]
    new = collapse_latest(incoming.select(*wanted), key, columns, keep_nonblank)
    if stored is None:
        return new.select(*wanted)
    old = stored.select(*wanted)
    new = new.select(*key, *[F.col(c).alias(f"_in_{c}") for c in [*columns, *hidden]])
    joined = old.join(new, key, "full_outer")
    old_version = F.coalesce(F.col("_version"), base_version())
    new_version = F.col("_in__version")
    take_new = new_version.isNotNull() & (old_version <= new_version)
    out = [F.col(k) for k in key]
    for c in columns:
        if c in keep_nonblank:
            continue
        out.append(F.when(take_new, F.col(f"_in_{c}")).otherwise(F.col(c)).alias(c))
    for c in keep_nonblank:
        nb = nonblank_version_column(c)
        old_nb = F.when(F.col(c) != F.lit(""), F.coalesce(F.col(nb), old_version))
        new_nb = F.col(f"_in_{nb}")
        new_wins_nb = new_nb.isNotNull() & (old_nb.isNull() | (old_nb <= new_nb))
        latest_any = F.when(take_new, F.col(f"_in_{c}")).otherwise(F.col(c))
        out.append(F.when(new_wins_nb, F.col(f"_in_{c}"))
                   .when(old_nb.isNotNull(), F.col(c))
                   .otherwise(latest_any).alias(c))
        out.append(F.when(new_wins_nb, new_nb).otherwise(old_nb).alias(nb))
    out.append(F.when(take_new, new_version).otherwise(old_version).alias("_version"))
    return joined.select(*out).select(*wanted)
