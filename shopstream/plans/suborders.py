"""Jobs over sub-order messages (``sub_order_msgs``): parsing and daily GMV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import gmv
from shopstream.sources import broker, sinks
from shopstream.sources.ingest import parse_sub_orders
from shopstream.sources.tables import read_table


def parsed_sub_orders(spark: SparkSession, base: str) -> DataFrame:
    """Typed sub-orders, one row per message, failed payloads kept in ``rejected``."""
    return parse_sub_orders(read_table(spark, base, "sub_order_msgs").drop("msg_time"))


def ingest_sub_orders(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Parsed messages, written to a curated table, and failed payloads to a quarantine table."""
    return sinks.published_ingest(parsed_sub_orders(spark, base), sinks.col("rejected").isNotNull(),
                                  "ingest_sub_orders", target)


def accepted(spark: SparkSession, base: str) -> DataFrame:
    return parsed_sub_orders(spark, base).where(F.col("rejected").isNull())


def site_daily_gmv(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Daily totals per site, written to ``target/totals``; payloads that do not parse go to ``target/rejected``."""
    target = target or sinks.new_table_dir(spark, "site_daily_gmv")
    rejected = parsed_sub_orders(spark, base).where(F.col("rejected").isNotNull()).select("msg_offset", "rejected")
    sinks.write_results(rejected, f"{target}/rejected")
    return sinks.published(gmv.site_daily_gmv(accepted(spark, base)), "totals", f"{target}/totals")


def site_daily_gmv_approx_orders(spark: SparkSession, base: str) -> DataFrame:
    return gmv.site_daily_gmv(accepted(spark, base), exact_orders=False)


def city_daily_gmv(spark: SparkSession, base: str) -> DataFrame:
    return gmv.city_daily_gmv(accepted(spark, base))


def customer_value(spark: SparkSession, base: str) -> DataFrame:
    """All customers ranked by what they spent, with their orders and first and last purchase."""
    return gmv.customer_value(accepted(spark, base))


def consume_sub_order_topic(spark: SparkSession, base: str,
                            starting_offsets: dict[int, int] | str = "earliest") -> DataFrame:
    """The sub-order topic's messages from chosen starting offsets (default: all),
    as ``msg_partition, msg_offset, msg_time, payload`` ready for parsing."""
    return broker.topic_messages(read_table(spark, base, "sub_order_msgs"), starting_offsets)
