"""Event-time window counts, top-N ranking and text leaderboards.

Sliding windows
---------------
A window of length ``size`` that starts every ``slide`` is identified by its
start index ``k`` (start = ``k * slide``, epoch aligned, half-open). With
``m = size / slide`` a row at time ``t`` lies in the ``m`` windows
``k = p - m + 1 .. p`` where ``p = floor(t / slide)``.

Spark's ``window(ts, size, slide)`` copies every row into all ``m`` windows
before aggregating (720 copies for 1 h / 5 s). Here the ``k`` axis is cut into
blocks of :data:`BLOCK` times ``m`` window indices, and a row whose windows cross
a block edge is one row on each side. Rows with the same key and windows are
counted first. Each such count ``n`` then becomes *deltas* on the axis: ``+n``
where its windows start and ``-n`` one past where they end. A running sum over
the deltas gives the count of every window of the block; runs of equal counts
are expanded into output rows only at the end. So a ``(key, block)`` partition of
the running sum holds a bounded number of rows, whatever the data volume, key skew
or time span, and a keyless count is still spread over blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.timecols import duration_us, floordiv, format_utc, micros
from shopstream.session import shared_dir

BLOCK = 4  # a block of window indices spans so many window lengths
COUNTS_PER_TASK = 4_000_000  # a task that ranks windows has to sort its counts
UNBUFFERED = 200  # a shuffle to so many tasks or fewer is written as it comes, by Spark's default, and not held in memory


def tasks_for(counts: int) -> int:
    """How many tasks keep each one's share of ``counts`` rows at :data:`COUNTS_PER_TASK` or fewer on average."""
    return 16 + counts // COUNTS_PER_TASK


def _window_bounds(k: Column, slide_us: int, size_us: int) -> list[Column]:
    start = k * F.lit(slide_us)
    return [F.timestamp_micros(start).alias("window_start"),
            F.timestamp_micros(start + F.lit(size_us)).alias("window_end")]


def range_counts(df: DataFrame, keys: Sequence[str], lo: str, hi: str, m: int,
                 slide_us: int, size_us: int, count_name: str = "count", rows: int | None = None,
                 gathered: bool = False) -> DataFrame:
    """Count rows per key and window, where each row names its own window range.

    ``df[lo]`` .. ``df[hi]`` (inclusive window start indices, ``hi - lo < m``)
    are the windows a row counts in; a row with ``lo > hi`` counts nowhere.
    Returns ``window_start, window_end, *keys, count_name`` for every window
    holding at least one row. Given the number of ``rows``, these are dealt by key and
    block to as many tasks as their counts need (:func:`tasks_for`), and stay there.
    Counts that are ``gathered`` have a further column ``span``, by which they are
    partitioned: all counts of a window are in one task. Only runs of equal counts
    travel there, each once per span of neighbouring windows.
    """
    keys, width = list(keys), BLOCK * m
    if set(keys) & {"b", "k", "d", "span"}:
        raise ValueError("key columns may not be named b, k, d or span: those name the deltas and where they are")
    b, end = F.col("b"), F.col("_to") + 1
    blocks = F.array_distinct(F.array(floordiv(F.col(lo), width), floordiv(F.col(hi), width)))
    within = lambda part, length: [F.greatest("_from", part * length).alias("_from"),
                                   F.least("_to", (part + 1) * length - 1).alias("_to")]
    if rows is not None and tasks_for(rows * m) > UNBUFFERED:  # else a task would buffer all rows of a large file
        df = df.repartition(UNBUFFERED, *keys, lo)
    ranges = (df.where(F.col(lo) <= F.col(hi))
              .select(*keys, F.col(lo).alias("_from"), F.col(hi).alias("_to"), F.explode(blocks).alias("b"))
              .select(*keys, "b", *within(b, width)))
    if rows is not None:  # all further steps of a block run where its rows are
        ranges = ranges.repartition(tasks_for(rows * m), *keys, "b")
    alike = ranges.groupBy(*keys, "b", "_from", "_to").agg(F.count(F.lit(1)).alias("_n"))
    delta = lambda k, d: F.struct(k.alias("k"), d.alias("d"))
    deltas = F.array(delta(F.col("_from"), F.col("_n")), F.when(end < (b + 1) * width, delta(end, -F.col("_n"))))
    placed = alike.select(*keys, "b", F.explode(deltas).alias("e")).where(F.col("e").isNotNull()).select(*keys, "b", "e.*")
    w = Window.partitionBy(*keys, "b").orderBy("k")
    runs = (placed.select(*keys, "k", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_n"),
                    F.coalesce(F.lead("k").over(w), (b + 1) * width).alias("_next")))
    # Of several deltas at one place only the last has the whole sum, and only there the next place is another.
    runs = (runs.where((F.col("_n") > 0) & (F.col("_next") > F.col("k")))
            .select(*keys, "_n", F.col("k").alias("_from"), (F.col("_next") - 1).alias("_to")))
    kept = []
    if gathered:
        kept, together = ["span"], max(1, m // 5)
        spans = F.sequence(floordiv(F.col("_from"), together), floordiv(F.col("_to"), together))
        runs = (runs.select("*", F.explode(spans).alias("span")).repartition(tasks_for((rows or 0) * m), "span")
                .select("span", *keys, "_n", *within(F.col("span"), together)))
    return (runs.select(*kept, *keys, "_n", F.explode(F.sequence("_from", "_to")).alias("_k"))
            .select(*_window_bounds(F.col("_k"), slide_us, size_us), *keys, F.col("_n").alias(count_name), *kept))


def sliding_counts(df: DataFrame, keys: Sequence[str], ts: str, size: str, slide: str,
                   count_name: str = "count", rows: int | None = None, gathered: bool = False) -> DataFrame:
    """Rows per key in every window of length ``size`` starting every ``slide``.

    Same result as ``groupBy(window(ts, size, slide), *keys).count()`` with the
    window struct flattened to ``window_start, window_end``. For ``rows`` and ``gathered`` see :func:`range_counts`.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    m = size_us // slide_us
    p = floordiv(micros(ts), slide_us)
    ranged = df.select(*keys, (p - (m - 1)).alias("_lo"), p.alias("_hi"))
    return range_counts(ranged, keys, "_lo", "_hi", m, slide_us, size_us, count_name, rows, gathered)


def tumbling_key(ts: str, size: str) -> tuple[Column, int]:
    """Window index column of tumbling windows of ``size`` and the size in microseconds."""
    size_us = duration_us(size)
    return floordiv(micros(ts), size_us), size_us


def tumbling_bounds(index: str | Column, size_us: int) -> list[Column]:
    """``window_start, window_end`` of tumbling window ``index``."""
    k = F.col(index) if isinstance(index, str) else index
    return _window_bounds(k, size_us, size_us)


def tumbling_counts(df: DataFrame, keys: Sequence[str], ts: str, size: str,
                    count_name: str = "count") -> DataFrame:
    """Rows per key in tumbling windows of ``size``."""
    k, size_us = tumbling_key(ts, size)
    return (df.groupBy(k.alias("_k"), *keys).agg(F.count(F.lit(1)).alias(count_name))
            .select(*tumbling_bounds("_k", size_us), *keys, count_name))


def top_n(df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int | None,
          rank_name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... within each partition by ``order``; keep ranks up to ``n``.

    ``n=None`` keeps the complete ranking. With a limit Spark plans a
    ``WindowGroupLimit`` that keeps only the top ``n`` per partition on the
    map side, so the shuffle carries at most ``n`` rows per window and task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w).cast("long"))
    if n is not None:
        ranked = ranked.where(F.col(rank_name) <= n)
    return ranked


def complete_ranking(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                     rank_name: str = "rank") -> DataFrame:
    """Number all rows 1, 2, ... within each partition by ``order``, which must leave no ties.

    Spark cuts the sorted rows into ranges of like size, and a row's number is its
    place in its range plus the rows of its partition in earlier ranges. So no task
    sorts a whole partition, and ``partition`` may be empty. The ranges are
    checkpointed, because a range cut anew could hold other rows.
    """
    shared_dir(df.sparkSession)  # names the checkpoint folder
    ranges = (df.repartitionByRange(*[F.asc(c) for c in partition], *order)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    key = [*partition, "_range"]
    earlier = Window.partitionBy(*partition).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(*key).agg(F.count("*").alias("_rows"))
    before = sizes.select(*key, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (ranges.withColumn("_place", place).join(before, key)
            .select(*df.columns, (F.col("_place") + F.col("_before")).alias(rank_name)))


def leaderboard(ranked: DataFrame, key: str, count: str = "views", rank: str = "rank",
                rule_width: int = 32) -> DataFrame:
    """Fold each window's ranking into one text report.

    Line 1 is ``window end: yyyy-MM-dd HH:mm:ss`` (UTC), then one line per rank
    ``No<rank>: <key>=<value> <count>=<n>``, then a rule of ``=`` characters.
    ``ranked`` must already be limited to a few ranks per window.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(key).alias("v"),
                                                   F.col(count).alias("c"))))
    lines = F.transform(entries, lambda e: F.format_string(
        f"No%d: {key}=%s {count}=%d", e["r"], e["v"], e["c"]))
    return (ranked.groupBy("window_end").agg(lines.alias("_lines"))
            .select("window_end", F.array_join(F.concat(
                F.array(F.concat(F.lit("window end: "), format_utc("window_end"))),
                F.col("_lines"), F.array(F.lit("=" * rule_width))), "\n").alias("report")))
