"""Order life-cycle outcomes over ingested order events (``seq, order_id, event_type, tx_id, ts``).

Only trimmed, case-sensitive ``create`` and ``pay`` events matter here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.timecols import duration_us, micros
from shopstream.operators.sequence import carry_last, time_bucket
from shopstream.operators.windows import tumbling_bounds, tumbling_key

CREATE, PAY = "create", "pay"
PAID, PAID_LATE, TIMEOUT, PAY_WITHOUT_CREATE = "paid", "paid_late", "timeout", "pay_without_create"


def create_pay_rows(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("event_type").isin(CREATE, PAY))


def order_pay_pattern(orders: DataFrame, within: str = "15 minutes") -> DataFrame:
    """Each create takes the first pay after it (event time, then ``seq``) of the same order:
    ``paid`` when that pay is less than ``within`` later, else ``timeout`` with no pay time.
    Several creates may take the same pay; a pay with no create before it gives nothing."""
    w_us = duration_us(within)
    rows = create_pay_rows(orders).select("seq", "order_id", "event_type", "ts")
    rows = carry_last(rows, ["order_id"], ["ts", "seq"], time_bucket("ts"),
                      F.when(F.col("event_type") == PAY, F.col("ts")), "_pay_ts",
                      strict=True, reverse=True)
    paid = F.col("_pay_ts").isNotNull() & (micros("_pay_ts") - micros("ts") < F.lit(w_us))
    return (rows.where(F.col("event_type") == CREATE)
            .select("order_id", F.col("seq").alias("create_seq"), F.col("ts").alias("create_ts"),
                    F.when(paid, F.col("_pay_ts")).alias("pay_ts"),
                    F.when(paid, F.lit(PAID)).otherwise(F.lit(TIMEOUT)).alias("status")))


def first_create_and_pay(orders: DataFrame) -> DataFrame:
    """Per order: earliest create time and earliest pay time (either may be NULL)."""
    et = F.col("event_type")
    return (create_pay_rows(orders).groupBy("order_id")
            .agg(F.min(F.when(et == CREATE, F.col("ts"))).alias("create_ts"),
                 F.min(F.when(et == PAY, F.col("ts"))).alias("pay_ts")))


def order_status(orders: DataFrame, timeout: str = "15 minutes") -> DataFrame:
    """One outcome per order: ``paid`` (pay before create + ``timeout``, a pay timed
    before its create included), ``paid_late``, ``timeout`` (no pay) or
    ``pay_without_create``."""
    t_us = duration_us(timeout)
    firsts = first_create_and_pay(orders)
    c, p = F.col("create_ts"), F.col("pay_ts")
    status = (F.when(c.isNull(), F.lit(PAY_WITHOUT_CREATE))
              .when(p.isNull(), F.lit(TIMEOUT))
              .when(micros(p) < micros(c) + F.lit(t_us), F.lit(PAID))
              .otherwise(F.lit(PAID_LATE)))
    return firsts.select("order_id", "create_ts", "pay_ts", status.alias("status"))


def funnel_by_hour(outcomes: DataFrame) -> DataFrame:
    """Orders by the UTC hour of their creation, and how many of them have each outcome of :func:`order_status`."""
    hour, size_us = tumbling_key("create_ts", "1 hour")
    count = lambda status: F.count(F.when(F.col("status") == status, 1))
    return (outcomes.where(F.col("create_ts").isNotNull()).groupBy(hour.alias("_k"))
            .agg(F.count("*").alias("created"), count("paid").alias("paid"), count("paid_late").alias("paid_late"),
                 count("timeout").alias("timed_out"))
            .select(*tumbling_bounds("_k", size_us), "created", "paid", "paid_late", "timed_out"))


def order_deadline_verdicts(orders: DataFrame, timeout: str = "15 minutes") -> DataFrame:
    """Per created order: deadline = earliest create + ``timeout``; ``paid`` when the
    earliest pay is before it, else ``timeout``."""
    t_us = duration_us(timeout)
    firsts = first_create_and_pay(orders).where(F.col("create_ts").isNotNull())
    deadline = F.timestamp_micros(micros("create_ts") + F.lit(t_us))
    paid = F.coalesce(micros("pay_ts") < micros("create_ts") + F.lit(t_us), F.lit(False))
    return firsts.select("order_id", deadline.alias("deadline"),
                         F.when(paid, F.lit(PAID)).otherwise(F.lit(TIMEOUT)).alias("status"))
