"""Jobs over the shop clickstream (``user_behavior``): trending items,
hourly page views and visitors, the behavior funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import recommend, shoppers, traffic
from shopstream.sources import sinks
from shopstream.sources.ingest import ingest_behavior, parse_behavior_lines
from shopstream.sources.tables import read_table


def behavior(spark: SparkSession, base: str) -> DataFrame:
    return ingest_behavior(read_table(spark, base, "user_behavior"))


def views(spark: SparkSession, base: str) -> DataFrame:
    return traffic.page_view_rows(behavior(spark, base))


def ingest_behavior_table(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Typed rows with a ``valid`` flag, written to a curated and a quarantine table."""
    return sinks.published_ingest(behavior(spark, base), ~sinks.col("valid"), "ingest_behavior_table", target)


def ingest_behavior_lines(spark: SparkSession, files: str, target: str | None = None,
                          fail_fast: bool = False) -> DataFrame:
    """Clickstream from text files: parsed rows to a curated table, malformed lines to a quarantine table."""
    parsed = parse_behavior_lines(spark.read.text(files), fail_fast)
    return sinks.published_ingest(parsed, sinks.col("rejected").isNotNull(), "ingest_behavior_lines", target)


def item_view_counts(spark: SparkSession, base: str) -> DataFrame:
    """Page views per item, 1-hour windows sliding by 5 minutes."""
    return traffic.item_view_counts(views(spark, base))


def hot_items_report(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Top 3 items per 1-hour window sliding by 5 minutes.

    The ranking is written to ``target/ranking``, one text report per window to ``target/leaderboard``.
    """
    return sinks.published_ranking(traffic.hot_items(views(spark, base), n=3), traffic.item_leaderboard,
                                   "hot_items_report", target)


def hot_items_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """One text report per window listing its top 3 items."""
    return traffic.item_leaderboard(traffic.hot_items(views(spark, base), n=3))


def hot_items_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Top 3 items per window within each category."""
    return traffic.hot_items_by_category(views(spark, base), n=3)


def hourly_page_views(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Page views per hour, written to a results table."""
    return sinks.published(traffic.page_views(views(spark, base)), "hourly_page_views", target)


def hourly_unique_visitors(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Distinct visitors per hour, written to a results table."""
    return sinks.published(traffic.unique_visitors(views(spark, base)), "hourly_unique_visitors", target)


def hourly_unique_visitors_bitmap(spark: SparkSession, base: str) -> DataFrame:
    return traffic.unique_visitors_bitmap(views(spark, base))


def unique_visitors_bitmap_upsert(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Bitmap visitor counts per hour, upserted into a window-count table.

    The table (``target``, or a new folder under the shared folder) keeps one
    row per window; rerunning leaves it unchanged. Returns the table's rows.
    """
    counts = hourly_unique_visitors_bitmap(spark, base)
    target = target or sinks.new_table_dir(spark, "unique_visitors_bitmap")
    return sinks.upsert_window_counts(spark, counts, target, keys=["window_start"])


def hourly_unique_visitors_hll(spark: SparkSession, base: str) -> DataFrame:
    return traffic.unique_visitors_hll(views(spark, base))


def hourly_traffic_summary(spark: SparkSession, base: str) -> DataFrame:
    return traffic.traffic_summary(views(spark, base))


def running_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    return traffic.running_unique_visitors(views(spark, base))


def hourly_behavior_counts(spark: SparkSession, base: str) -> DataFrame:
    return traffic.behavior_counts(behavior(spark, base))


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Visits per user, split at 30 minutes of inactivity."""
    return shoppers.sessions(behavior(spark, base))


def visitor_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the visitors first seen on each shop day, how many come back on each later day."""
    return shoppers.retention(behavior(spark, base))


def bought_after_viewing(spark: SparkSession, base: str) -> DataFrame:
    """For every viewed item, the 3 other items that its viewers most often went on to buy."""
    return shoppers.bought_after_viewing(behavior(spark, base))


def recommend_items(spark: SparkSession, base: str) -> DataFrame:
    """Ten new items for every user, learned from what all users view, favour, cart and buy close together."""
    return recommend.recommend_items(behavior(spark, base))
