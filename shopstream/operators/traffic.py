"""Traffic analytics over the clickstream and the web log.

Inputs are the ingested forms: behavior rows carry ``user_id, item_id,
category_id, behavior, ts``; parsed log rows carry ``url, ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.hashing import DEFAULT_BITS, bitmap_offset
from shopstream.functions.timecols import micros
from shopstream.operators.windows import (
    leaderboard, sliding_counts, top_n, tumbling_bounds, tumbling_counts, tumbling_key)

PAGE_VIEW = "pv"


def page_view_rows(behavior: DataFrame) -> DataFrame:
    """Rows whose trimmed behavior is exactly ``pv`` (case-sensitive; NULL is not a view)."""
    return behavior.where(F.col("behavior") == F.lit(PAGE_VIEW))


def item_view_counts(views: DataFrame, size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """Views per item in sliding windows: ``window_start, window_end, item_id, views``."""
    return sliding_counts(views, ["item_id"], "ts", size, slide, "views")


def hot_items(views: DataFrame, n: int | None = 3, size: str = "1 hour",
              slide: str = "5 minutes") -> DataFrame:
    """Top ``n`` items per window by views, ties by item id: adds ``rank``."""
    counts = sliding_counts(views, ["item_id"], "ts", size, slide, "views", rows=views.count())
    ranked = top_n(counts, ["window_end"], [F.desc("views"), F.asc("item_id")], n)
    return ranked.select("window_start", "window_end", "rank", "item_id", "views")


def hot_items_by_category(views: DataFrame, n: int | None = 3, size: str = "1 hour",
                          slide: str = "5 minutes") -> DataFrame:
    """Top ``n`` items per window and category (rows with a category only)."""
    views = views.where(F.col("category_id").isNotNull())
    counts = sliding_counts(views, ["category_id", "item_id"], "ts", size, slide, "views", rows=views.count())
    ranked = top_n(counts, ["window_end", "category_id"], [F.desc("views"), F.asc("item_id")], n)
    return ranked.select("window_start", "window_end", "category_id", "rank", "item_id", "views")


def url_view_counts(requests: DataFrame, size: str = "10 minutes", slide: str = "5 seconds") -> DataFrame:
    """Requests per URL in sliding windows: ``window_start, window_end, url, views``."""
    return sliding_counts(requests, ["url"], "ts", size, slide, "views")


def hot_urls(requests: DataFrame, n: int | None = 5, size: str = "10 minutes",
             slide: str = "5 seconds") -> DataFrame:
    """Top ``n`` URLs per window (``n=None``: the full ranking), ties by URL code points."""
    counts = sliding_counts(requests, ["url"], "ts", size, slide, "views", rows=requests.count(), gathered=True)
    ranked = top_n(counts, ["span", "window_end"], [F.desc("views"), F.asc("url")], n)
    return ranked.select("window_start", "window_end", "rank", "url", "views")


def item_leaderboard(ranked: DataFrame) -> DataFrame:
    """One text report per window from :func:`hot_items` output."""
    return leaderboard(ranked, "item_id")


def url_leaderboard(ranked: DataFrame) -> DataFrame:
    """One text report per window from :func:`hot_urls` output."""
    return leaderboard(ranked, "url")


def page_views(views: DataFrame, size: str = "1 hour") -> DataFrame:
    """Views per tumbling window: ``window_start, window_end, views``."""
    return tumbling_counts(views, [], "ts", size, "views")


def unique_visitors(views: DataFrame, size: str = "1 hour") -> DataFrame:
    """Exact distinct users per tumbling window (two-stage distinct aggregation)."""
    k, size_us = tumbling_key("ts", size)
    return (views.groupBy(k.alias("_k")).agg(F.count_distinct("user_id").alias("visitors"))
            .select(*tumbling_bounds("_k", size_us), "visitors"))


def unique_visitors_bitmap(views: DataFrame, size: str = "1 hour", bits: int = DEFAULT_BITS) -> DataFrame:
    """Visitors per tumbling window as the set bits of a one-hash bitmap of ``bits`` bits.

    Each user id maps to one offset (:func:`bitmap_offset`); colliding users
    count once, so the result never exceeds the exact count. The bitmap is
    built from Spark's bitmap aggregates: 32768-bit chunks per window and
    bucket, merged map-side, then their set bits summed.
    """
    k, size_us = tumbling_key("ts", size)
    off = bitmap_offset("user_id", bits)
    chunks = (views.select(k.alias("_k"), off.alias("_off"))
              .groupBy("_k", F.bitmap_bucket_number("_off").alias("_bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_off")).alias("_bm")))
    return (chunks.groupBy("_k").agg(F.sum(F.bitmap_count("_bm")).cast("long").alias("visitors"))
            .select(*tumbling_bounds("_k", size_us), "visitors"))


def unique_visitors_hll(views: DataFrame, size: str = "1 hour", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per tumbling window (HyperLogLog++, relative error ``rsd``)."""
    k, size_us = tumbling_key("ts", size)
    return (views.groupBy(k.alias("_k"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("visitors"))
            .select(*tumbling_bounds("_k", size_us), "visitors"))


def traffic_summary(views: DataFrame, size: str = "1 hour", bits: int = DEFAULT_BITS) -> DataFrame:
    """Views, exact visitors and bitmap visitors per tumbling window, in one aggregation."""
    k, size_us = tumbling_key("ts", size)
    return (views.select(k.alias("_k"), "user_id", bitmap_offset("user_id", bits).alias("_off"))
            .groupBy("_k")
            .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("visitors"),
                 F.count_distinct("_off").alias("visitors_bitmap"))
            .select(*tumbling_bounds("_k", size_us), "views", "visitors", "visitors_bitmap"))


def running_unique_visitors(views: DataFrame, size: str = "1 hour") -> DataFrame:
    """After every view, the distinct visitors so far in its tumbling window.

    Views at the same instant share the value reached after all of them. The
    job never sorts a window's views in one task: it takes each user's first
    instant per window (an aggregation), counts first visits per instant,
    runs a prefix sum over the distinct instants of each window (at most one
    row per distinct timestamp), and joins that back to the views on their
    instant.
    """
    k, size_us = tumbling_key("ts", size)
    v = views.select(k.alias("_k"), "user_id", micros("ts").alias("_us"), "ts")
    firsts = (v.groupBy("_k", "user_id").agg(F.min("_us").alias("_us"))
              .groupBy("_k", "_us").agg(F.count(F.lit(1)).alias("_new")))
    instants = v.select("_k", "_us").distinct()
    w = Window.partitionBy("_k").orderBy("_us").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (instants.join(firsts, ["_k", "_us"], "left")
               .select("_k", "_us", F.sum(F.coalesce("_new", F.lit(0))).over(w).cast("long").alias("visitors")))
    return (v.join(running, ["_k", "_us"])
            .select(*tumbling_bounds("_k", size_us), "user_id", "ts", "visitors"))


def behavior_counts(behavior: DataFrame, size: str = "1 hour") -> DataFrame:
    """Events and distinct users per tumbling window and (trimmed) behavior, NULL included."""
    k, size_us = tumbling_key("ts", size)
    return (behavior.groupBy(k.alias("_k"), "behavior")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
            .select(*tumbling_bounds("_k", size_us), "behavior", "events", "users"))
