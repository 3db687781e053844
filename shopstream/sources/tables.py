"""Declared schemas of the raw feeds and their table readers.

Every feed is read with its declared schema -- no inference -- so a file whose
columns drift fails at the scan instead of producing silently wrong types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # shop clickstream: one row per user action, time in epoch seconds
    "user_behavior": "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, event_time BIGINT",
    # raw web-server log lines with their arrival position
    "access_log": "line_no BIGINT, line STRING",
    # app-promotion funnel events, time in epoch milliseconds
    "marketing_events": "user_id STRING, behavior STRING, channel STRING, event_ms BIGINT",
    # ad clicks with the clicker's region, arrival number seq
    "ad_click_log": "seq BIGINT, user_id BIGINT, ad_id BIGINT, province STRING, city STRING, event_time BIGINT",
    # login attempts, arrival number seq
    "login_log": "seq BIGINT, user_id BIGINT, ip STRING, event_type STRING, event_time BIGINT",
    # order life-cycle events, arrival number seq
    "order_log": "seq BIGINT, order_id BIGINT, event_type STRING, tx_id STRING, event_time BIGINT",
    # payment-provider receipts, arrival number seq
    "receipt_log": "seq BIGINT, tx_id STRING, pay_channel STRING, event_time BIGINT",
    # sub-order messages as read from a topic: offset, partition, broker time, JSON text
    "sub_order_msgs": "msg_offset BIGINT, msg_partition INT, msg_time TIMESTAMP, payload STRING",
}


def table_path(base: str, name: str) -> str:
    """Location of feed ``name`` under folder ``base`` (one Parquet dataset each)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
