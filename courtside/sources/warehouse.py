"""The league warehouse: Parquet tables in one folder, upserted by partition.

Layout (``<root>/<table>``):

==============  =====================  ==========================================
table           partitioned by         hidden columns
==============  =====================  ==========================================
team_list       --                     --
game_list       season, block          --
player_list     bucket (hash of id)    ``_version``, ``_nb_name``
game_stats      season, block          ``game``, ``_version``, ``_nb_number``
year_stats      season                 ``_version``, ``_nb_number``, ``_nb_team``
rejects         source_table, block    --
landed_*        source_block           --
manifest        kind, block            --
==============  =====================  ==========================================

``block`` groups a season's games by ordinal (``(game - 1) / block_size``,
2^20 games -- a few hundred MB of player lines -- by default), so a load of
new games rewrites the few blocks they fall in, not the season, and no
partition grows without bound.  Writes of these tables are clustered by
partition; a partition with very many new rows is split over several tasks.
Rows that a merge leaves as they are, and the player lines of a first load, are
written by the tasks that have them, since moving them would cost more than all else.
A task keeps a file open for each of its few partitions. Sorting its rows by
partition first would hold them all at once.
Parquet has no in-place update, so a merge computes the new content of the
partitions that hold a key of the new rows and replaces exactly those with a
dynamic partition overwrite (Spark stages the files and swaps partitions at
commit); rows of all other partitions are appended.  One writer per warehouse
is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.merge import (VERSION, collapse_latest, merge_latest,
                                       with_partner_marks)
from courtside.schemas import (GAME_LIST, GAME_STATS, LINE_COUNTS, PLAYER_LIST, TEAM_LIST,
                               YEAR_STATS)

REJECTS = T.StructType([
    T.StructField("source_table", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("source_key", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def _extend(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(n, t) for n, t in fields])


PLAYER_BUCKETS = 64
# Fetches, or requests, whose rejects or addresses share a partition.
FETCH_BLOCK = 1 << 20
ITEM_BLOCK = 1 << 12

# Parsed game documents landed by the streaming ingest, by block of site ids.
_FETCH = [("fetch_id", T.LongType()), ("source_id", T.LongType()),
          ("fetched_at", T.TimestampType()), ("accepted", T.BooleanType()),
          ("reason", T.StringType())]
LANDED_PAGES = _extend(T.StructType(), *_FETCH, ("home_team", T.StringType()),
                       ("away_team", T.StringType()))
LANDED_BOXES = _extend(T.StructType(), *_FETCH, ("season", T.StringType()),
                       ("game", T.IntegerType()))
LANDED_LINES = _extend(
    T.StructType(), ("fetch_id", T.LongType()), ("side", T.StringType()),
    ("position", T.IntegerType()), ("name", T.StringType()), ("number", T.StringType()),
    ("player_id", T.LongType()), *[(c, T.IntegerType()) for c in LINE_COUNTS])
LANDED = {"landed_pages": LANDED_PAGES, "landed_boxes": LANDED_BOXES,
          "landed_lines": LANDED_LINES}
# Document addresses derived from the request queue.
MANIFEST = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("url", T.StringType()),
])

LAYOUT: dict[str, tuple[T.StructType, list[str]]] = {
    "team_list": (TEAM_LIST, []),
    "game_list": (_extend(GAME_LIST, ("block", T.IntegerType())), ["season", "block"]),
    "player_list": (_extend(PLAYER_LIST, ("bucket", T.IntegerType()), ("_version", VERSION),
                            ("_nb_name", VERSION)), ["bucket"]),
    "game_stats": (_extend(GAME_STATS, ("season", T.StringType()), ("block", T.IntegerType()),
                           ("game", T.IntegerType()), ("_version", VERSION),
                           ("_nb_number", VERSION)), ["season", "block"]),
    "year_stats": (_extend(YEAR_STATS, ("_version", VERSION), ("_nb_number", VERSION),
                           ("_nb_team", VERSION)), ["season"]),
    "rejects": (_extend(REJECTS, ("block", T.LongType())), ["source_table", "block"]),
    **{name: (_extend(schema, ("source_block", T.LongType())), ["source_block"])
       for name, schema in LANDED.items()},
    "manifest": (_extend(MANIFEST, ("block", T.LongType())), ["kind", "block"]),
}
# Tables whose partitions are bounded in size, written one file per partition.
CLUSTERED = {"game_list", "player_list", "game_stats", "year_stats", "manifest"}
# Partitions that a task writes side by side; it sorts only the rows left when it meets more.
OPEN_PARTITIONS = 32

PUBLIC = {
    "team_list": TEAM_LIST.fieldNames(),
    "game_list": GAME_LIST.fieldNames(),
    "player_list": PLAYER_LIST.fieldNames(),
    "game_stats": GAME_STATS.fieldNames(),
    "year_stats": YEAR_STATS.fieldNames(),
    "rejects": REJECTS.fieldNames(),
    **{name: schema.fieldNames() for name, schema in LANDED.items()},
    "manifest": MANIFEST.fieldNames(),
}


@dataclass(frozen=True)
class Loaded:
    """What became of a batch: how it was written, and how many of its rows were new or known."""

    path: str  # "append", "merge", or "none" for an empty batch
    received: int
    inserted: int
    updated: int


@contextmanager
def session_setting(spark: SparkSession, setting: str, value: object) -> Iterator[None]:
    """What Spark plans meanwhile follows ``value``; the former value returns afterwards."""
    former = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, former)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Partitioned writes keep up to `OPEN_PARTITIONS` files open instead of sorting their rows."""
    return session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_PARTITIONS)


def unsorted_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Joins look up one side, where each part of it is small, instead of sorting both.

    Small is what the session wants a task to read at most.
    """
    return session_setting(spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold",
                           spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"))


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    block_size: int = 1 << 20
    _staged: list[str] = field(default_factory=list, repr=False)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath

    def exists(self, name: str) -> bool:
        fs, p = self._fs(self.path(name))
        return bool(fs.exists(p))

    def read(self, name: str) -> DataFrame:
        """All stored columns, hidden ones included."""
        schema, _ = LAYOUT[name]
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())

    def table(self, name: str) -> DataFrame:
        """The public columns of a table."""
        return self.read(name).select(*PUBLIC[name])

    def create(self, name: str) -> None:
        """Create the table empty, with its stored types, unless it exists."""
        if self.exists(name):
            return
        schema, parts = LAYOUT[name]
        empty = self.spark.createDataFrame([], schema)
        writer = empty.write.mode("overwrite")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(name))

    def _writer(self, name: str, df: DataFrame, mode: str, unmoved: DataFrame | None = None):
        """Writer for ``df`` in the table's layout; clustered tables get few files per partition.

        The rows of ``unmoved`` are written too, by the tasks that have them.
        """
        _, parts = LAYOUT[name]
        df = self._conform(name, df)
        if parts and name in CLUSTERED:
            df = df.hint("rebalance", *parts)
        if unmoved is not None:
            df = df.unionByName(self._conform(name, unmoved))
        writer = df.write.mode(mode)
        return writer.partitionBy(*parts) if parts else writer

    def load(self, name: str, df: DataFrame, move: bool = True) -> None:
        """Write a whole table from rows that do not read it (a first, bulk load).

        With ``move`` off each task writes the rows it has, in more files.
        """
        if move:
            self._writer(name, df, "overwrite").parquet(self.path(name))
            return
        _, parts = LAYOUT[name]
        with unsorted_writes(df.sparkSession), unsorted_joins(df.sparkSession):
            self._conform(name, df).write.mode("overwrite").partitionBy(*parts).parquet(
                self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        with unsorted_writes(df.sparkSession) if name in CLUSTERED else nullcontext():
            self._writer(name, df, "append").parquet(self.path(name))

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        schema, _ = LAYOUT[name]
        missing = [f for f in schema.fields if f.name not in df.columns]
        for f in missing:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def replace(self, name: str, df: DataFrame, unmoved: DataFrame | None = None) -> None:
        """Replace the partitions present in ``df`` (the whole table if unpartitioned).

        ``unmoved`` may hold more rows of a partitioned table, written by the tasks that have them.

        ``df`` may read the table itself.  For a partitioned table Spark's
        dynamic partition overwrite writes into its own staging folder and
        swaps the touched partitions in only when every task has finished
        reading, so untouched partitions are never rewritten.  An
        unpartitioned table is written to a staging folder first and then
        copied over.
        """
        schema, parts = LAYOUT[name]
        if parts:
            with unsorted_writes(df.sparkSession):
                self._writer(name, df, "overwrite", unmoved) \
                    .option("partitionOverwriteMode", "dynamic").parquet(self.path(name))
            return
        staging = f"{self.root.rstrip('/')}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        self._writer(name, df, "overwrite").parquet(staging)
        staged = self.spark.read.schema(schema).parquet(staging).select(*schema.fieldNames())
        staged.write.mode("overwrite").parquet(self.path(name))
        fs, p = self._fs(staging)
        fs.delete(p, True)

    def merge(self, name: str, incoming: DataFrame, key: list[str], columns: list[str],
              keep_nonblank: list[str]) -> None:
        """Merge versioned rows into a partitioned table by ``key`` (see :func:`merge_latest`).

        Partitions that already hold a key of ``incoming`` are rewritten; the
        rows of all others are appended.  A merge that is cut short can be repeated.
        """
        incoming = self.stage(incoming, name)
        self._merge_staged(name, incoming, self._known_keys(name, incoming, key), key, columns,
                           keep_nonblank)

    def _known_keys(self, name: str, incoming: DataFrame, key: list[str]) -> DataFrame:
        """Keys of ``incoming`` that the table holds, with the partitions they stand in."""
        _, parts = LAYOUT[name]
        return self.possible_partners(name, incoming, key[0]).select(
            *dict.fromkeys([*key, *parts])).join(
            incoming.select(*key), key, "left_semi")

    def possible_partners(self, name: str, incoming: DataFrame, column: str) -> DataFrame:
        """Stored rows in the partitions of ``incoming`` whose ``column`` it may hold.

        None that it does hold is missing.
        """
        stored = self.read(name).where(self.partition_filter(name, incoming))
        return with_partner_marks(stored, incoming, column).where("_partner").drop("_partner")

    def _merge_staged(self, name: str, incoming: DataFrame, known: DataFrame, key: list[str],
                      columns: list[str], keep_nonblank: list[str]) -> None:
        conflict = self.partition_filter(name, known)
        self.append(name, collapse_latest(incoming.where(~conflict), key, columns, keep_nonblank))
        new = incoming.where(conflict)
        stored = with_partner_marks(self.read(name).where(conflict), new, key[0])
        self.replace(name, merge_latest(stored.where("_partner"), new, key, columns, keep_nonblank),
                     stored.where(~F.col("_partner")))

    def append_or_merge(self, name: str, incoming: DataFrame, key: list[str], columns: list[str],
                        keep_nonblank: list[str]) -> Loaded:
        """Load a batch of versioned rows in the cheapest way that its keys allow.

        An empty batch writes nothing.  A batch without a stored key is only
        appended, so no stored file changes.  Any other batch is merged.
        """
        if incoming.isEmpty():
            return Loaded("none", 0, 0, 0)
        incoming = self.stage(incoming, name)
        received = incoming.count()
        known = self.stage(self._known_keys(name, incoming, key), name)
        updated = incoming.join(known.select(*key), key, "left_semi").count()
        if updated:
            self._merge_staged(name, incoming, known, key, columns, keep_nonblank)
        else:
            self.append(name, collapse_latest(incoming, key, columns, keep_nonblank))
        return Loaded("merge" if updated else "append", received, received - updated, updated)

    def stored_rows(self, name: str, incoming: DataFrame, key: list[str]) -> DataFrame:
        """The keys of ``incoming``, each with its stored row as ``stored``, null for a new key.

        ``incoming`` has the table's partition columns; only the partitions
        that it names are read.
        """
        rows = self.possible_partners(name, incoming, key[0]).select(
            *key, F.struct(*PUBLIC[name]).alias("stored"))
        return incoming.select(*key).distinct().join(rows, key, "left")

    def append_new(self, name: str, rows: DataFrame, key: list[str], block: F.Column) -> None:
        """Append the rows whose ``key`` isn't stored yet, one row per key.

        Only the keys of the partitions that the rows fall in are read.
        """
        rows = self.stage(rows.dropDuplicates(key).withColumn("block", block), name)
        known = self.read(name).where(self.partition_filter(name, rows)).select(*key)
        self.append(name, self.stage(rows.join(known, key, "left_anti"), name))

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to a new work folder and read it back (computed once, lineage cut).

        The folder stays until :meth:`clear_staged`.
        """
        path = f"{self.root.rstrip('/')}/_work/{label}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        self._staged.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear_staged(self) -> None:
        """Remove the work folders that this object has written; nothing may read them any more."""
        while self._staged:
            fs, path = self._fs(self._staged.pop())
            fs.delete(path, True)

    def partition_filter(self, name: str, touched: DataFrame):
        """A filter selecting the stored partitions listed in ``touched``.

        The partition values are metadata (one row per touched partition), so
        they are collected and matched with ``isin`` on a key built from the
        partition columns only, which Spark evaluates per partition to prune.
        """
        _, parts = LAYOUT[name]
        key = self._partition_key(parts)
        values = [r[0] for r in touched.select(key.alias("k")).distinct().collect()]
        return key.isin(values) if values else F.lit(False)

    @staticmethod
    def _partition_key(parts: list[str]) -> F.Column:
        return F.concat_ws("\u0001", *[F.coalesce(F.col(p).cast("string"), F.lit("\u0000"))
                                       for p in parts])

    def block_of(self, game) -> F.Column:
        return F.floor((game - F.lit(1)) / F.lit(self.block_size)).cast("int")
