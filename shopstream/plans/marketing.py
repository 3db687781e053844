"""Jobs over app-promotion events (``marketing_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.functions.timecols import ts_from_millis
from shopstream.operators import marketing
from shopstream.sources import sinks
from shopstream.sources.tables import read_table


def marketing_rows(spark: SparkSession, base: str) -> DataFrame:
    raw = read_table(spark, base, "marketing_events")
    return raw.select("user_id", "behavior", "channel", ts_from_millis("event_ms").alias("ts"))


def marketing_by_channel(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Windowed counts per channel and behavior, written to a results table."""
    return sinks.published(marketing.marketing_by_channel(marketing_rows(spark, base)), "marketing_by_channel", target)


def marketing_total(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Windowed counts across channels, written to a results table."""
    return sinks.published(marketing.marketing_total(marketing_rows(spark, base)), "marketing_total", target)


def marketing_install_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per promotion channel, how many users clicked, went on to download the app and then installed it."""
    return marketing.install_funnel(marketing_rows(spark, base))
