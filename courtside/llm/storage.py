"""Intermediate results under the session's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import new_folder, shared_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and written to the shared checkpoint folder.

    Spark removes the files with the DataFrame when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)


_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(df: DataFrame, label: str) -> DataFrame:
    """``df``, written as Parquet to a new shared folder and read back.

    Spark then knows its size before it plans a join with it, so a small table
    is broadcast and the other side isn't sorted and sent.
    """
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder)
    found = df.sparkSession.read.schema(df.schema).parquet(folder)
    _FOLDERS[found] = folder
    return found


def discard(*frames: DataFrame) -> None:
    """Remove what :func:`written` wrote for these; nothing may read them any more."""
    for frame in frames:
        path = frame.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(frame))
        conf = frame.sparkSession.sparkContext._jsc.hadoopConfiguration()
        path.getFileSystem(conf).delete(path, True)


def rows_that_stay(docs: DataFrame, verdicts: DataFrame, id_column: str,
                   text_column: str) -> DataFrame:
    """The rows of ``docs`` whose id has a ``kept`` verdict, all columns as they were.

    ``verdicts`` has ``id_column`` and ``kept``, one row per row of ``docs``.
    Rows without an id stay, since no verdict can name them.  Rows that repeat
    both id and text count as one row.  Only ids that go are joined, so the
    texts move between executors only when those ids are too many to broadcast.
    """
    verdicts = verdicts.select(id_column, "kept")
    per_id = verdicts.where(F.col(id_column).isNotNull()).groupBy(id_column).agg(
        F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    noted = written(per_id.where("n > 1 or not kept"), "verdicts")
    gone = noted.where(~F.col("kept")).select(id_column)
    repeated = noted.where("kept").select(id_column)
    if repeated.isEmpty():
        return docs.join(gone, id_column, "left_anti").select(docs.columns)
    once = docs.join(gone.unionByName(repeated), id_column, "left_anti")
    again = docs.join(repeated, id_column, "left_semi").dropDuplicates([id_column, text_column])
    return once.select(docs.columns).unionByName(again.select(docs.columns))
