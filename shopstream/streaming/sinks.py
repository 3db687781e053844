"""Exactly-once streaming sinks built on ``foreachBatch``.

A micro-batch may be replayed after a failure. Every sink here writes a
batch's output under a name derived from the batch id, replacing what a
previous attempt of the same batch wrote, so a replay never duplicates rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopstream.sources.sinks import upsert_window_counts


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Replace ``path/batch=<id>`` with ``df``."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/batch={batch_id:012d}")


def write_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``path/batch=<id>`` for another stream to read (:func:`stream_written`).

    The folder appears whole under its name or not at all, and what is there
    already stays, because its reader may have taken it.
    """
    spark, target = df.sparkSession, f"{path}/batch={batch_id:012d}"
    staged = f"{path}/_staged-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = folder(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder(target)):
        df.write.parquet(staged)
        fs.rename(folder(staged), folder(target))


def stream_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The batches of :func:`write_once` as a stream. The folder is made if nothing is written yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return spark.readStream.schema(schema).parquet(f"{path}/batch=*")


def append_by_batch(df: DataFrame, path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                    partition_by: Sequence[str] | None = None) -> DataStreamWriter:
    """Append each micro-batch (optionally transformed as a batch) to ``path/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, path, batch_id, partition_by or ())
    return df.writeStream.outputMode("append").foreachBatch(write)


def read_appended(spark, path: str, columns: Sequence[str]) -> DataFrame:
    """All rows an :func:`append_by_batch` sink holds, in ``columns`` order."""
    return spark.read.option("basePath", path).parquet(path).select(*columns)


def routed_by_batch(df: DataFrame, path: str, by: str) -> DataStreamWriter:
    """Append each micro-batch to ``path/batch=<id>/<by>=<value>/``: one output per value."""
    return append_by_batch(df, path, partition_by=[by])


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Compute a micro-batch once for several uses."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def upsert_by_batch(df: DataFrame, target: str, keys: Sequence[str], output_mode: str = "update",
                    transform: Callable[[DataFrame], DataFrame] | None = None,
                    by: Column | None = None) -> DataStreamWriter:
    """Upsert each micro-batch's rows into the window-count table ``target`` by ``keys``.

    Batch ``n`` writes version ``n`` of the parts (see ``by`` of
    :func:`upsert_window_counts`) that it touches, so replaying a batch writes
    the same parts from the same predecessors.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as held:  # as it came: a transform may make many rows of each
            upsert_window_counts(batch.sparkSession, transform(held) if transform else held, target, keys,
                                 version=batch_id, by=by)
    return df.writeStream.outputMode(output_mode).foreachBatch(write)


def flatten_window(df: DataFrame, col: str = "window") -> DataFrame:
    """Replace a window struct by ``window_start, window_end`` in front."""
    rest = [c for c in df.columns if c != col]
    return df.select(F.col(f"{col}.start").alias("window_start"), F.col(f"{col}.end").alias("window_end"), *rest)
