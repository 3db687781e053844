"""Sliding-window counts over streams, in Spark's own aggregation state.

A row lies in ``size / slide`` windows. Spark's ``window()`` would copy it into
each of them and keep one state row per window and key. Here ``together``
neighbouring windows share a state row with one count for each, so a row is
copied once per such span of windows. The end of a span is its event time:
Spark drops what is late for it, and releases the span when the watermark has
passed it.

A span is released only after all its windows have ended by the usual watermark,
the largest event time of earlier micro-batches less ``delay``. So no window
loses a row that arrived before it ended.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.timecols import duration_us, floordiv, hour_number, micros
from shopstream.streaming.runner import start
from shopstream.streaming.sinks import write_batch

LAST_BATCH = 10**12 - 1  # the output folder of what the end of the input closes


@dataclass(frozen=True)
class SlidingCounts:
    """Rows per ``keys`` in windows of ``size`` that start every ``slide``."""

    keys: Sequence[str]
    size: str
    slide: str
    delay: str
    count_name: str = "count"
    together: int = 1

    def _micros(self) -> tuple[int, int]:
        size, slide = duration_us(self.size), duration_us(self.slide)
        if size % slide:
            raise ValueError("window size must be a multiple of the slide")
        return size, slide

    def spans(self, rows: DataFrame, ts: str = "ts") -> DataFrame:
        """``(span_end, *keys)`` with a watermark, and for each row the windows ``_lo`` to ``_hi`` that hold it.

        Windows are numbered by their start. Rows without event time lie in none.
        """
        size, slide = self._micros()
        last = floordiv(micros(ts), slide)
        rows = rows.select(*self.keys, (last - (size // slide - 1)).alias("_lo"), last.alias("_hi"))
        spans = F.sequence(floordiv(F.col("_lo"), self.together), floordiv(F.col("_hi"), self.together))
        end = F.timestamp_micros(((F.col("_span") + 1) * self.together - 1) * slide + size)
        behind = size + (self.together - 1) * slide + duration_us(self.delay)
        return (rows.select("*", F.explode(spans).alias("_span")).withColumn("span_end", end)
                .withWatermark("span_end", f"{behind} microseconds"))

    def counted(self, rows: DataFrame, ts: str = "ts") -> DataFrame:
        """``(span_end, *keys, n0, n1, ...)``: the counts of each span's windows.

        Spark adds up the copies of rows in a task before it shuffles them, with all
        groups of the task in memory. So rows are dealt out before they are copied,
        by key and hour: a few large files would otherwise make a few large tasks.
        """
        rows = rows.repartition(*self.keys, hour_number(ts))
        first = F.col("_span") * self.together
        counts = [F.count(F.when((first + i >= F.col("_lo")) & (first + i <= F.col("_hi")), 1)).alias(f"n{i}")
                  for i in range(self.together)]
        return self.spans(rows, ts).groupBy("span_end", *self.keys).agg(*counts)

    def windows(self, spans: DataFrame, *kept: str) -> DataFrame:
        """``(window_start, window_end, *keys, count)`` of every window with rows, and the columns ``kept`` of its span."""
        size, slide = self._micros()
        counts = F.array(*[f"n{i}" for i in range(self.together)])
        end = micros("span_end") - (self.together - 1 - F.col("_i")) * slide
        return (spans.select("span_end", *self.keys, F.posexplode(counts).alias("_i", self.count_name))
                .where(F.col(self.count_name) > 0)
                .select(F.timestamp_micros(end - size).alias("window_start"), F.timestamp_micros(end).alias("window_end"),
                        *self.keys, self.count_name, *kept))

    def open_spans(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """The spans that a stopped query has not released yet, from its state."""
        fields = ", ".join(f"n{i}: bigint" for i in range(self.together))
        state = spark.read.format("statestore").load(checkpoint)
        return (state.select("key.*", F.col("value").cast(f"struct<{fields}>").alias("v"))
                .select("span_end", *self.keys, "v.*"))


def open_groups(spark: SparkSession, checkpoint: str, key: str, values: str) -> DataFrame:
    """``(window, key, *values)`` of the groups that a stopped query's first aggregation still holds in its state."""
    operators = spark.read.format("state-metadata").load(checkpoint).select("operatorId").distinct().collect()
    for operator in operators:
        state = spark.read.format("statestore").option("operatorId", operator[0]).load(checkpoint)
        if key in state.schema["key"].dataType.names:
            return state.select("key.window", f"key.{key}", F.col("value").cast(f"struct<{values.replace(' ', ': ')}>").alias("v")
                                ).select("window", key, "v.*")
    raise ValueError(f"no aggregation by {key} in {checkpoint}")


def report_closed(counts: SlidingCounts, rows: DataFrame, name: str, checkpoint: str, path: str,
                  report: Callable[[DataFrame], DataFrame], until_caught_up: bool = True,
                  end_of_input: bool = False, gathered: bool = False) -> StreamingQuery:
    """Append ``report`` of the windows that a micro-batch closes to ``path``, each window once.

    With ``end_of_input`` nothing more will arrive: the query runs until it has
    caught up, and the windows that are still open are reported too. A report that
    needs all rows of a window in one place can have them ``gathered``: spans are
    shuffled before they become many windows, and the windows have the column
    ``span_end``, by which they are partitioned.
    """
    def write(spans: DataFrame, batch_id: int) -> None:
        closed = counts.windows(spans.repartition("span_end"), "span_end") if gathered else counts.windows(spans)
        write_batch(report(closed), path, batch_id)

    query = start(counts.counted(rows).writeStream.outputMode("append").foreachBatch(write), name, checkpoint,
                  until_caught_up or end_of_input)
    if end_of_input:
        query.awaitTermination()
        write(counts.open_spans(rows.sparkSession, checkpoint), LAST_BATCH)
    return query


def late_rows(rows: DataFrame, span_end: str = "span_end") -> DataFrame:
    """A stream whose progress counts, row by row, what arrives after the watermark has passed ``span_end``.

    ``rows`` has a watermark on that column. Aggregations report late rows after
    summing them up per key; deduplication drops them first. Its state holds a
    few rows for each distinct time.
    """
    salt = F.floor(F.rand() * 32)
    return rows.select(span_end, salt.alias("salt")).dropDuplicates([span_end, "salt"])
