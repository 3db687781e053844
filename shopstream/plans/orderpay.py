"""Jobs over order events (``order_log``) and payment receipts (``receipt_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.functions.text import trim_blanks
from shopstream.functions.timecols import ts_from_seconds
from shopstream.operators import orders, payments
from shopstream.sources import sinks
from shopstream.sources.ingest import ingest_orders, ingest_receipts
from shopstream.sources.tables import read_table



def order_rows(spark: SparkSession, base: str) -> DataFrame:
    return ingest_orders(read_table(spark, base, "order_log"))


def receipt_rows(spark: SparkSession, base: str) -> DataFrame:
    return ingest_receipts(read_table(spark, base, "receipt_log"))


def ingest_orders_table(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Typed rows with a ``valid`` flag, written to a curated and a quarantine table."""
    return sinks.published_ingest(order_rows(spark, base), ~sinks.col("valid"), "ingest_orders_table", target)


def ingest_receipts_table(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Typed rows with a ``valid`` flag, written to a curated and a quarantine table."""
    return sinks.published_ingest(receipt_rows(spark, base), ~sinks.col("valid"), "ingest_receipts_table", target)


def order_pay_pattern(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Paid creates and timeouts, written to separate outputs."""
    return sinks.published(orders.order_pay_pattern(order_rows(spark, base)), "order_pay_pattern", target, by="status")


def order_status(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """One outcome per order; each status is an output of its own."""
    return sinks.published(orders.order_status(order_rows(spark, base)), "order_status", target, by="status")


def order_funnel_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Orders created per UTC hour, paid in time, paid late and timed out."""
    return orders.funnel_by_hour(orders.order_status(order_rows(spark, base)))


def order_deadline_verdicts(spark: SparkSession, base: str) -> DataFrame:
    return orders.order_deadline_verdicts(order_rows(spark, base))


def write_order_outcomes(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write order outcomes to a folder partitioned by status, then read the whole folder back.

    Writing again to the same ``target`` replaces its content."""
    target = target or sinks.new_table_dir(spark, "order_outcomes")
    outcomes = orders.order_status(order_rows(spark, base))
    sinks.write_by_status(outcomes, target)
    return sinks.read_by_status(spark, target, outcomes)


def order_payment_outcome(spark: SparkSession, base: str) -> DataFrame:
    o = order_rows(spark, base)
    return payments.payment_outcome(o, receipt_rows(spark, base), orders.order_status(o))


def match_payments(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Pairs of payments and receipts, written to a results table."""
    return sinks.published(payments.match_payments(order_rows(spark, base), receipt_rows(spark, base)), "match_payments", target)


def reconcile_payments(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Matched pairs, unmatched pays and unmatched receipts, each an output of its own."""
    return sinks.published(payments.reconcile_payments(order_rows(spark, base), receipt_rows(spark, base)),
                           "reconcile_payments", target, by="status")


def reconcile_payments_by_key(spark: SparkSession, base: str) -> DataFrame:
    return payments.reconcile_payments(order_rows(spark, base), receipt_rows(spark, base), tolerance=None)
