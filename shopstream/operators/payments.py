"""Payment matching and reconciliation of order events with provider receipts.

Pays are order events of any type with a non-empty trimmed ``tx_id`` (so a
``modify`` carrying an id takes part); receipts are all receipt rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.timecols import duration_us, floordiv, micros

MATCHED, UNMATCHED_PAY, UNMATCHED_RECEIPT = "matched", "unmatched_pay", "unmatched_receipt"


def pay_rows(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != F.lit("")))


def _bucketed(pays: DataFrame, receipts: DataFrame, tol_us: int) -> tuple[DataFrame, DataFrame]:
    """Tag both sides with time buckets of width ``2 * tol`` for an equi-join on
    ``(tx_id, bucket)``: a receipt sits in one bucket and a pay names the (at most
    two) buckets its ``[t - tol, t + tol]`` range touches, so candidate pairs are
    limited to receipts close in time, even for a transaction id that repeats a lot."""
    width = 2 * tol_us + 1
    r = receipts.withColumn("_b", floordiv(micros("r_ts"), width))
    lo, hi = floordiv(micros("p_ts") - F.lit(tol_us), width), floordiv(micros("p_ts") + F.lit(tol_us), width)
    p = pays.withColumn("_b", F.explode(F.array_distinct(F.array(lo, hi))))
    return p, r


def match_payments(orders: DataFrame, receipts: DataFrame, tolerance: str = "5 seconds") -> DataFrame:
    """Every pay/receipt pair with the same ``tx_id`` and ``pay - tol <= receipt <= pay + tol``."""
    tol = duration_us(tolerance)
    pays = pay_rows(orders).select("tx_id", "order_id", F.col("seq").alias("pay_seq"), F.col("ts").alias("p_ts"))
    recs = receipts.select("tx_id", F.col("seq").alias("receipt_seq"), F.col("ts").alias("r_ts"), "pay_channel")
    p, r = _bucketed(pays, recs, tol)
    cond = (micros("r_ts") >= micros("p_ts") - F.lit(tol)) & (micros("r_ts") <= micros("p_ts") + F.lit(tol))
    return (p.join(r, ["tx_id", "_b"]).where(cond)
            .select("tx_id", "order_id", "pay_seq", F.col("p_ts").alias("pay_ts"), "receipt_seq",
                    F.col("r_ts").alias("receipt_ts"), "pay_channel"))


def _earliest(df: DataFrame, fields: list[str]) -> DataFrame:
    key = F.struct("ts", "seq")
    return df.groupBy("tx_id").agg(*[F.min_by(f, key).alias(f) for f in fields])


def _reconcile(orders: DataFrame, receipts: DataFrame, tol_us: int | None) -> DataFrame:
    pays = _earliest(pay_rows(orders), ["order_id", "ts"]).withColumnRenamed("ts", "pay_ts")
    recs = _earliest(receipts, ["pay_channel", "ts"]).withColumnRenamed("ts", "receipt_ts")
    both = pays.join(recs, "tx_id", "full_outer")
    has_p, has_r = F.col("pay_ts").isNotNull(), F.col("receipt_ts").isNotNull()
    close = has_p & has_r
    if tol_us is not None:
        close = close & (F.abs(micros("pay_ts") - micros("receipt_ts")) <= F.lit(tol_us))
    null_ts = F.lit(None).cast("timestamp")
    outcomes = F.when(close, F.array(F.struct(F.lit(MATCHED).alias("s"), F.lit(True).alias("p"), F.lit(True).alias("r")))
                      ).otherwise(F.filter(F.array(
                          F.when(has_p, F.struct(F.lit(UNMATCHED_PAY).alias("s"), F.lit(True).alias("p"), F.lit(False).alias("r"))),
                          F.when(has_r, F.struct(F.lit(UNMATCHED_RECEIPT).alias("s"), F.lit(False).alias("p"), F.lit(True).alias("r")))),
                          lambda x: x.isNotNull()))
    e = both.select("*", F.explode(outcomes).alias("_o"))
    return e.select(
        "tx_id",
        F.when(F.col("_o.p"), F.col("order_id")).alias("order_id"),
        F.when(F.col("_o.p"), F.col("pay_ts")).otherwise(null_ts).alias("pay_ts"),
        F.when(F.col("_o.r"), F.col("pay_channel")).alias("pay_channel"),
        F.when(F.col("_o.r"), F.col("receipt_ts")).otherwise(null_ts).alias("receipt_ts"),
        F.col("_o.s").alias("status"))


def reconcile_payments(orders: DataFrame, receipts: DataFrame, tolerance: str | None = "5 seconds") -> DataFrame:
    """One-to-one reconciliation on the earliest pay and earliest receipt of each ``tx_id``
    (by event time, then ``seq``): ``matched`` when within ``tolerance`` (``None``: by key
    alone), otherwise an ``unmatched_pay`` and/or ``unmatched_receipt`` row."""
    return _reconcile(orders, receipts, None if tolerance is None else duration_us(tolerance))


def payment_outcome(orders: DataFrame, receipts: DataFrame, status: DataFrame,
                    tolerance: str = "5 seconds") -> DataFrame:
    """Order outcomes with the ``tx_id`` of each order's earliest pay and the earliest
    receipt of that id within ``tolerance`` of the pay (``settled`` when there is one)."""
    tol = duration_us(tolerance)
    first_pay = (orders.where(F.col("event_type") == "pay").groupBy("order_id")
                 .agg(F.min_by("tx_id", F.struct("ts", "seq")).alias("tx_id"),
                      F.min("ts").alias("p_ts")))
    instants = receipts.select("tx_id", F.col("ts").alias("r_ts")).distinct()
    p, r = _bucketed(first_pay.where(F.col("tx_id").isNotNull()), instants, tol)
    cond = (micros("r_ts") >= micros("p_ts") - F.lit(tol)) & (micros("r_ts") <= micros("p_ts") + F.lit(tol))
    settled = (p.join(r, ["tx_id", "_b"]).where(cond)
               .groupBy("order_id").agg(F.min("r_ts").alias("receipt_ts")))
    return (status.join(first_pay.select("order_id", "tx_id"), "order_id", "left")
            .join(settled, "order_id", "left")
            .select("order_id", "create_ts", "pay_ts", "status", "tx_id", "receipt_ts",
                    F.col("receipt_ts").isNotNull().alias("settled")))
