"""Order-dependent building blocks that stay balanced under key skew.

A per-key ``lag``/``lead`` or running frame puts every row of a key in one
sorted task; one attacked account or one click-fraud user can hold a third
of a feed. These helpers split each key's sequence into *buckets* -- a
column that never decreases along the order, such as the event second or
``seq div 65536`` -- and work in two levels:

1. inside each ``(key, bucket)`` partition with ordinary window functions;
2. across buckets with a per-``(key, bucket)`` summary (first row, last
   row, last non-null value, total), which has one row per bucket, so its
   per-key window is bounded by the number of buckets, not by the rows.

The summary is joined back on ``(key, bucket)``. Results equal the plain
per-key window functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.timecols import SECOND_US, floordiv, micros

ARRIVAL_BUCKET_ROWS = 1 << 16


def arrival_bucket(seq: str = "seq", rows: int = ARRIVAL_BUCKET_ROWS) -> Column:
    """Bucket of an arrival number: ``seq div rows``."""
    return floordiv(F.col(seq), rows)


def time_bucket(ts: str = "ts", width_us: int = 60 * SECOND_US) -> Column:
    """Bucket of an event time: fixed-width slices of the time line."""
    return floordiv(micros(ts), width_us)


def _order(cols: Sequence[str], reverse: bool) -> list[Column]:
    return [F.desc(c) if reverse else F.asc(c) for c in cols]


def neighbors(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
              value: Column, prev_name: str | None = "prev", next_name: str | None = "next") -> DataFrame:
    """Add the ``value`` of the previous and/or next row of the same key in ``order``.

    ``value`` is evaluated per row (usually a struct); the first row of a key
    has a NULL previous value and the last a NULL next value. ``order`` must
    be a total order within a key and ``bucket`` non-decreasing along it.
    """
    keys = list(keys)
    part = keys + ["_bkt"]
    t = df.withColumn("_bkt", bucket).withColumn("_val", value)
    w = Window.partitionBy(*part).orderBy(*_order(order, False))
    if prev_name:
        t = t.withColumn("_prev_in", F.lag("_val").over(w))
    if next_name:
        t = t.withColumn("_next_in", F.lead("_val").over(w))
    sort_key = F.struct(*[F.col(c) for c in order])
    summary = (df.withColumn("_bkt", bucket).withColumn("_val", value)
               .groupBy(*part)
               .agg(F.min_by("_val", sort_key).alias("_first"), F.max_by("_val", sort_key).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy("_bkt")
    edges = summary.select(*part, F.lag("_last").over(wb).alias("_prev_b"),
                           F.lead("_first").over(wb).alias("_next_b"))
    out = t.join(edges, part, "left")
    cols = [c for c in df.columns]
    if prev_name:
        cols.append(F.coalesce("_prev_in", "_prev_b").alias(prev_name))
    if next_name:
        cols.append(F.coalesce("_next_in", "_next_b").alias(next_name))
    return out.select(*cols)


def carry_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
               value: Column, name: str, strict: bool = False, reverse: bool = False) -> DataFrame:
    """Add the last non-NULL ``value`` at or before each row (of the same key, in ``order``).

    ``strict`` excludes the current row. ``reverse`` looks forward instead:
    the first non-NULL value at or after the row. ``bucket`` must be
    non-decreasing along ``order``.
    """
    keys = list(keys)
    part = keys + ["_bkt"]
    t = df.withColumn("_bkt", bucket).withColumn("_val", value)
    end = -1 if strict else Window.currentRow
    w = (Window.partitionBy(*part).orderBy(*_order(order, reverse))
         .rowsBetween(Window.unboundedPreceding, end))
    t = t.withColumn("_in", F.last("_val", ignorenulls=True).over(w))
    sort_key = F.when(F.col("_val").isNotNull(), F.struct(*[F.col(c) for c in order]))
    pick = F.min_by if reverse else F.max_by
    summary = (df.withColumn("_bkt", bucket).withColumn("_val", value)
               .groupBy(*part).agg(pick("_val", sort_key).alias("_edge")))
    wb = (Window.partitionBy(*keys).orderBy(F.desc("_bkt") if reverse else F.asc("_bkt"))
          .rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select(*part, F.last("_edge", ignorenulls=True).over(wb).alias("_from_b"))
    return (t.join(carried, part, "left")
            .select(*df.columns, F.coalesce("_in", "_from_b").alias(name)))


def running_max_before(df: DataFrame, order: str, value: str, name: str,
                       bucket_rows: int = ARRIVAL_BUCKET_ROWS) -> DataFrame:
    """Add the largest ``value`` among rows strictly before each row in ``order`` (a global order).

    Rows are bucketed by ``order div bucket_rows``; each bucket's running max
    is computed in parallel, and the maxima of earlier buckets come from a
    summary with one row per bucket.
    """
    b = floordiv(F.col(order), bucket_rows)
    t = df.withColumn("_bkt", b)
    w = Window.partitionBy("_bkt").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("_in", F.max(value).over(w))
    summary = df.withColumn("_bkt", b).groupBy("_bkt").agg(F.max(value).alias("_bmax"))
    wb = Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    before = summary.select("_bkt", F.max("_bmax").over(wb).alias("_from_b"))
    return (t.join(before, ["_bkt"], "left")
            .select(*df.columns, F.greatest("_in", "_from_b").alias(name)))


def first_n_flags(df: DataFrame, group: Sequence[str], instant: str, tiebreak: str, n: int) -> DataFrame:
    """Flag the first ``n`` rows of each group in ``(instant, tiebreak)`` order.

    Adds ``_pass`` (the row is among the first ``n``) and ``_next`` (the row
    is number ``n + 1``). ``instant`` is an integral column (an epoch second
    or microsecond). Rows are counted per ``(group, instant)`` first; a prefix
    sum over each group's distinct instants gives the rows before each
    instant. Rows are numbered within ``(group, instant)`` -- the
    partitioning the join already produced -- so no task ever holds a whole
    group: a user clicking one ad all day is split by second.
    """
    group = list(group)
    per_instant = df.groupBy(*group, instant).agg(F.count(F.lit(1)).alias("_c"))
    w = (Window.partitionBy(*group).orderBy(instant)
         .rowsBetween(Window.unboundedPreceding, -1))
    per_instant = per_instant.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    wr = Window.partitionBy(*group, instant).orderBy(tiebreak)
    pos = F.col("_before") + F.row_number().over(wr)
    t = df.join(per_instant, group + [instant]).withColumn("_pos", pos)
    return t.select(*df.columns, (F.col("_pos") <= n).alias("_pass"),
                    (F.col("_pos") == n + 1).alias("_next"))
