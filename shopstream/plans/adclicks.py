"""Jobs over ad clicks (``ad_click_log``): the daily click cap, the
blacklist side output and per-province sliding statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.timecols import ts_from_seconds
from shopstream.operators import clicks
from shopstream.sources import sinks
from shopstream.sources.ingest import ingest_ad_clicks
from shopstream.sources.tables import read_table


def raw_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Clicks with values as stored and an event timestamp."""
    raw = read_table(spark, base, "ad_click_log")
    return raw.select("seq", "user_id", "ad_id", "province", "city", ts_from_seconds("event_time").alias("ts"))


def ingest_ad_clicks_table(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Typed rows with a ``valid`` flag, written to a curated and a quarantine table."""
    return sinks.published_ingest(ingest_ad_clicks(read_table(spark, base, "ad_click_log")), ~sinks.col("valid"), "ingest_ad_clicks_table", target)


def capped_ad_clicks(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Clicks that pass the daily cap, written to a curated table."""
    return sinks.published(clicks.cap_clicks(raw_clicks(spark, base)), "capped_ad_clicks", target)


def click_blacklist(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """One warning per capped user, ad and day, written to a blacklist table."""
    return sinks.published(clicks.click_blacklist(raw_clicks(spark, base)), "click_blacklist", target)


def ad_geo_statistics(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Clicks per province in 1-hour windows sliding by 5 seconds, written to ``target/counts``.

    The warnings of the daily cap go to ``target/blacklist``. The cap is computed
    once: its result is stored, and both outputs read it.
    """
    target = target or sinks.new_table_dir(spark, "ad_geo_statistics")
    flagged = sinks.published(clicks.flagged(raw_clicks(spark, base)), "flagged", f"{target}/flagged")
    sinks.write_results(clicks.warnings(flagged), f"{target}/blacklist")
    return sinks.published(clicks.clicks_by_province(flagged.where("_pass")), "counts", f"{target}/counts")


def daily_click_fraud_summary(spark: SparkSession, base: str) -> DataFrame:
    return clicks.daily_fraud_summary(raw_clicks(spark, base))
