"""Daily sales totals from accepted sub-order messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.timecols import day_of
from shopstream.operators.windows import complete_ranking

# Business days are calendar days in UTC+8, so they change at 16:00 UTC.
BUSINESS_UTC_OFFSET_HOURS = 8


def daily_totals(subs: DataFrame, key: str, name: str, offset_hours: int = BUSINESS_UTC_OFFSET_HOURS,
                 exact_orders: bool = True, rsd: float = 0.01) -> DataFrame:
    """Per ``key`` and day: the earliest non-NULL ``name`` (by time, then offset), distinct
    orders, sub-order messages, total quantity and ``sum(price * quantity)``.

    ``exact_orders=False`` estimates the distinct orders with HyperLogLog++
    (relative error ``rsd``), the form a streaming aggregation can keep.
    """
    order_key = F.when(F.col(name).isNotNull(), F.struct("ts", "msg_offset"))
    orders = (F.count_distinct("order_id") if exact_orders
              else F.approx_count_distinct("order_id", rsd))
    return (subs.groupBy(key, day_of("ts", offset_hours).alias("day"))
            .agg(F.min_by(name, order_key).alias(name), orders.cast("long").alias("orders"),
                 F.count(F.lit(1)).cast("long").alias("sub_orders"),
                 F.sum("quantity").cast("long").alias("quantity"),
                 F.sum(F.col("price") * F.col("quantity")).cast("long").alias("gmv")))


def site_daily_gmv(subs: DataFrame, exact_orders: bool = True) -> DataFrame:
    return daily_totals(subs, "site_id", "site_name", exact_orders=exact_orders)


def city_daily_gmv(subs: DataFrame) -> DataFrame:
    return daily_totals(subs, "city_id", "city_name")


def totals_columns(key: str, name: str) -> Sequence[str]:
    return [key, "day", name, "orders", "sub_orders", "quantity", "gmv"]


def customer_value(subs: DataFrame) -> DataFrame:
    """All customers ranked by what they spent, ties by ``user_id``.

    Of a sub-order's messages only the latest counts, by time, then offset, so
    redelivered messages change nothing. Those without a customer are left out.
    """
    fields = ["user_id", "order_id", "price", "quantity", "ts"]
    latest = (subs.groupBy("sub_order_id").agg(F.max_by(F.struct(*fields), F.struct("ts", "msg_offset")).alias("m"))
              .select("m.*").where(F.col("user_id").isNotNull()))
    spent = latest.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("orders"), F.count("*").alias("sub_orders"), F.sum("quantity").alias("quantity"),
        F.sum(F.col("price") * F.col("quantity")).alias("gmv"), F.min("ts").alias("first_order_ts"),
        F.max("ts").alias("last_order_ts"))
    return complete_ranking(spent, [], [F.desc("gmv"), F.asc("user_id")]).select("rank", *spent.columns)
