"""Jobs over login attempts (``login_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import logins
from shopstream.sources import broker, sinks
from shopstream.sources.ingest import ingest_logins
from shopstream.sources.tables import read_table


def login_rows(spark: SparkSession, base: str) -> DataFrame:
    return ingest_logins(read_table(spark, base, "login_log"))


def ingest_logins_table(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Typed rows with a ``valid`` flag, written to a curated and a quarantine table."""
    return sinks.published_ingest(login_rows(spark, base), ~sinks.col("valid"), "ingest_logins_table", target)


def login_fail_alerts(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Alerts in arrival order, written to a results table."""
    return sinks.published(logins.login_fail_alerts(login_rows(spark, base)), "login_fail_alerts", target)


def login_fail_pattern(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Fail-then-fail matches in event order, written to a results table."""
    return sinks.published(logins.login_fail_pattern(login_rows(spark, base)), "login_fail_pattern", target)


def login_fail_bursts(spark: SparkSession, base: str) -> DataFrame:
    return logins.login_fail_bursts(login_rows(spark, base))


def login_alerts_per_user_day(spark: SparkSession, base: str) -> DataFrame:
    return logins.alerts_per_user_day(login_rows(spark, base))


def suspected_takeovers(spark: SparkSession, base: str) -> DataFrame:
    """Successful logins right after a series of quick failures: password attacks that may have got in."""
    return logins.suspected_takeovers(login_rows(spark, base))


def publish_alerts_to_topic(spark: SparkSession, base: str, servers: str | None = None,
                            topic: str = "login-fail-alerts") -> DataFrame:
    """Login-failure alerts as unkeyed JSON text messages; published to ``topic`` when
    ``servers`` names a broker. Returns the messages."""
    messages = broker.as_messages(logins.login_fail_alerts(login_rows(spark, base)))
    if servers:
        broker.write_kafka(messages, servers, topic)
    return messages
