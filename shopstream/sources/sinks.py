"""Result sinks.

* :func:`write_results` -- a results table (Parquet folder), replaced on rewrite.
* :func:`published`, :func:`published_ingest` -- write a job's tables and return their rows.
* :func:`write_by_status` -- main and side outputs as one folder partitioned
  by a label column, written in one pass; rewriting replaces, never appends.
* :func:`write_curated_and_quarantine` -- good rows and bad rows of an ingest
  job in one pass.
* :func:`upsert_window_counts` -- keep the latest count per window in a
  window-count table. An upsert writes only the parts of the table whose keys it
  touches, under ``v=<version>/part=<part>/``; readers take each part's newest
  committed version. Re-running an upsert with the same rows, or replaying a
  streaming micro-batch under the same version, yields an identical table.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.session import new_run_dir


def col(name: str) -> Column:
    return F.col(name)


def new_table_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a results table under the session's shared folder."""
    return new_run_dir(spark, name)


def write_results(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def published(df: DataFrame, name: str, target: str | None = None, by: str | None = None) -> DataFrame:
    """Write ``df`` as results table ``target`` and return the table's rows.

    Without ``target`` the table gets a new folder under the shared one. With
    ``by`` each value of that column is an output of its own, ``target/<by>=<value>/``.
    Writing again replaces what is there. The result may be empty.
    """
    spark = df.sparkSession
    target = target or new_table_dir(spark, name)
    write_results(df, target, partition_by=[by] if by else None)
    return spark.read.schema(df.schema).option("basePath", target).parquet(target).select(*df.columns)


def published_ranking(ranked: DataFrame, leaderboard: Callable[[DataFrame], DataFrame], name: str,
                      target: str | None = None) -> DataFrame:
    """Write a ranking to ``target/ranking`` and its text reports to ``target/leaderboard``; return the ranking."""
    target = target or new_table_dir(ranked.sparkSession, name)
    ranking = published(ranked, name, f"{target}/ranking")
    write_results(leaderboard(ranking), f"{target}/leaderboard")
    return ranking


def published_ingest(df: DataFrame, bad: Column, name: str, target: str | None = None) -> DataFrame:
    """Write an ingest job's rows to ``target/route=curated`` and ``target/route=quarantine``; return both."""
    spark = df.sparkSession
    target = target or new_table_dir(spark, name)
    write_curated_and_quarantine(df, target, bad)
    return spark.read.schema(df.schema).option("basePath", target).parquet(target).select(*df.columns)


def write_by_status(df: DataFrame, path: str, by: str = "status") -> None:
    """One output per value of ``by`` (``path/<by>=<value>/``); replaces earlier content."""
    df.write.mode("overwrite").partitionBy(by).parquet(path)


def read_by_status(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a folder written by :func:`write_by_status` from ``like`` back, with its schema; it may be empty."""
    return spark.read.schema(like.schema).option("basePath", path).parquet(path)


def write_curated_and_quarantine(df: DataFrame, out: str, bad: Column) -> None:
    """Rows where ``bad`` holds go to ``out/route=quarantine``, the rest to ``out/route=curated``."""
    routed = df.withColumn("route", F.when(F.coalesce(bad, F.lit(True)), F.lit("quarantine"))
                           .otherwise(F.lit("curated")))
    routed.write.mode("overwrite").partitionBy("route").parquet(out)


ROWS_PER_FILE = 2_000_000  # about as many new rows of a part go to one task
WHOLE_EVERY = 100  # every such version holds all parts, so that readers need not look further back


def _children(spark: SparkSession, path: str) -> list[str]:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def _version_dir(target: str, version: int) -> str:
    return os.path.join(target, f"v={version:012d}")


def current_parts(spark: SparkSession, target: str, before: int | None = None) -> dict[str, str]:
    """The newest committed folder of each part of a window-count table, of versions ``before`` a given one."""
    parts: dict[str, str] = {}
    versions = sorted((int(name[2:]) for name in _children(spark, target) if name.startswith("v=")), reverse=True)
    for version in versions:
        if before is not None and version >= before:
            continue
        names = _children(spark, _version_dir(target, version))
        if "_SUCCESS" not in names:
            continue
        for name in names:
            if name.startswith("part="):
                parts.setdefault(name, os.path.join(_version_dir(target, version), name))
        if version % WHOLE_EVERY == 0:
            break
    return parts


def read_window_counts(spark: SparkSession, target: str) -> DataFrame | None:
    """The current rows of a window-count table, or None if it was never written."""
    parts = current_parts(spark, target)
    return spark.read.parquet(*parts.values()) if parts else None


def _write_version(spark: SparkSession, rows: DataFrame, target: str, version: int | None, by: Column | None,
                   combine: Callable[[DataFrame], DataFrame]) -> str:
    """Write the parts of ``target`` that ``rows`` touch, ``combine`` of their former rows; return the version's folder."""
    if version is None:
        version = max((int(name[2:]) for name in _children(spark, target) if name.startswith("v=")), default=-1) + 1
    part = F.coalesce((by if by is not None else F.lit(0)).cast("bigint"), F.lit(-1))
    older = current_parts(spark, target, before=version)
    sizes = rows.groupBy(part.alias("part")).count().collect()  # one row per open part
    touched = {f"part={row['part']}" for row in sizes}
    if version % WHOLE_EVERY == 0:
        touched |= older.keys()
    merged, before = rows, [older[name] for name in sorted(touched) if name in older]
    if before:
        merged = combine(spark.read.schema(rows.schema).parquet(*before))
    path = _version_dir(target, version)
    # Each part goes to a few tasks, or every task would write a file for every part.
    files = 1 + max((row["count"] for row in sizes), default=0) // ROWS_PER_FILE
    share = F.pmod(F.xxhash64(*rows.columns), F.lit(files))
    merged.withColumn("part", part).repartition("part", share).write.mode("overwrite").partitionBy("part").parquet(path)
    if not touched and not older:  # an empty table still has its columns
        rows.limit(0).write.mode("overwrite").parquet(os.path.join(path, "part=-1"))
    return path


def upsert_window_counts(spark: SparkSession, counts: DataFrame, target: str, keys: Sequence[str],
                         version: int | None = None, by: Column | None = None) -> DataFrame:
    """Replace the rows of ``target`` whose ``keys`` appear in ``counts``; add the rest.

    A NULL key replaces a NULL key. ``by`` is an integer that follows from the keys, such as the number of the
    hour. Rows with the same value form a part of the table, and only parts with
    rows in ``counts`` are written again. ``version`` names this upsert (a
    streaming batch id, so that a replayed batch gives the same table); by
    default it is the next one. ``counts`` is read several times, so it should be
    cached or cheap. Returns the table's current rows.
    """
    def replace(kept: DataFrame) -> DataFrame:
        new = counts.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys])
        return kept.join(new, same, "left_anti").unionByName(counts)
    _write_version(spark, counts, target, version, by, replace)
    return read_window_counts(spark, target)


def add_to_counts(spark: SparkSession, partial: DataFrame, target: str, add_up: Callable[[DataFrame], DataFrame],
                  version: int, by: Column) -> DataFrame:
    """Merge a micro-batch's ``partial`` aggregates into those that ``target`` holds.

    ``add_up`` aggregates rows of the table's form to one per key, and may see
    rows that are already whole. Parts and versions are those of
    :func:`upsert_window_counts`. Returns the rows of the parts just written:
    whatever ``partial`` touches, complete.
    """
    path = _write_version(spark, partial, target, version, by, lambda kept: add_up(kept.unionByName(partial)))
    return spark.read.schema(partial.schema).parquet(path)
