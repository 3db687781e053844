"""Jobs over raw web-server log lines (``access_log``): parsing, URL counts
and rankings, and the counts a late-tolerant stream would finally report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.timecols import duration_us, floordiv, micros
from shopstream.operators import traffic
from shopstream.operators.sequence import running_max_before
from shopstream.operators.windows import range_counts
from shopstream.sources import sinks
from shopstream.sources.ingest import parse_access_log
from shopstream.sources.tables import read_table


def log_lines(spark: SparkSession, base: str, fail_fast: bool = False) -> DataFrame:
    """Parsed log records, with unparseable lines kept in ``rejected``; ``fail_fast`` ends the job at the first."""
    parsed = parse_access_log(read_table(spark, base, "access_log"))
    if not fail_fast:
        return parsed
    failed = F.raise_error(F.concat(F.lit("malformed line: "), "rejected")).cast("string")
    return parsed.withColumn("rejected", F.when(F.col("rejected").isNotNull(), failed))


def ingest_access_log(spark: SparkSession, base: str, target: str | None = None, fail_fast: bool = False) -> DataFrame:
    """Parsed lines, written to a curated table, and lines that do not parse to a quarantine table."""
    return sinks.published_ingest(log_lines(spark, base, fail_fast), F.col("rejected").isNotNull(),
                                  "ingest_access_log", target)


def requests(spark: SparkSession, base: str) -> DataFrame:
    return log_lines(spark, base).where(F.col("rejected").isNull())


def url_view_counts(spark: SparkSession, base: str) -> DataFrame:
    return traffic.url_view_counts(requests(spark, base))


def hot_urls_report(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Top 5 URLs per 10-minute window sliding by 5 seconds.

    The ranking is written to ``target/ranking``, one text report per window to
    ``target/leaderboard``, and lines that do not parse to ``target/rejected``.
    """
    target = target or sinks.new_table_dir(spark, "hot_urls_report")
    rejected = log_lines(spark, base).where(F.col("rejected").isNotNull()).select("line_no", "rejected")
    sinks.write_results(rejected, f"{target}/rejected")
    return sinks.published_ranking(traffic.hot_urls(requests(spark, base), n=5), traffic.url_leaderboard,
                                   "hot_urls_report", target)


def full_url_ranking(spark: SparkSession, base: str) -> DataFrame:
    return traffic.hot_urls(requests(spark, base), n=None)


def hot_urls_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return traffic.url_leaderboard(traffic.hot_urls(requests(spark, base), n=5))


def late_tolerant_url_counts(parsed: DataFrame, size: str = "10 minutes", slide: str = "5 seconds",
                             lateness: str = "60 seconds", order: str = "line_no") -> DataFrame:
    """URL counts as a stream replayed in ``order`` would finally report them.

    Before each line, ``M`` is the largest event time among earlier lines. The
    line counts in a window only if ``M <= window_end + lateness``; windows that
    had already closed drop it, later windows still count it. So the line's
    windows are the start indices ``max(p - m + 1, ceil((M - lateness - size) /
    slide)) .. p`` -- a range per row, counted with :func:`range_counts`.
    """
    size_us, slide_us, late_us = duration_us(size), duration_us(slide), duration_us(lateness)
    m = size_us // slide_us
    p = floordiv(micros("ts"), slide_us)
    with_max = running_max_before(parsed.select(order, "url", micros("ts").alias("_t")), order, "_t", "_m")
    oldest_open = -floordiv(-(F.col("_m") - F.lit(late_us + size_us)), slide_us)
    lo = F.when(F.col("_m").isNull(), p - (m - 1)).otherwise(F.greatest(p - (m - 1), oldest_open))
    ranged = (with_max.withColumn("ts", F.timestamp_micros("_t"))
              .select("url", lo.alias("_lo"), p.alias("_hi")))
    return range_counts(ranged, ["url"], "_lo", "_hi", m, slide_us, size_us, "views")


def url_view_counts_late_dropped(spark: SparkSession, base: str) -> DataFrame:
    return late_tolerant_url_counts(requests(spark, base))
