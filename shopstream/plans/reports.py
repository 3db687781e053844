"""Reports that bring all feeds together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.timecols import day_of
from shopstream.operators import clicks, gmv, logins, orders, payments
from shopstream.plans.adclicks import raw_clicks
from shopstream.plans.clickstream import views
from shopstream.plans.logins import login_rows
from shopstream.plans.orderpay import order_rows, receipt_rows
from shopstream.plans.suborders import accepted

MEASURES = ["page_views", "visitors", "dropped_clicks", "login_alerts", "orders_created", "orders_paid",
            "unmatched_pays", "gmv"]


def daily_shop_report(spark: SparkSession, base: str) -> DataFrame:
    """One row per shop day (UTC+8) with traffic, click fraud, login attacks, orders, unmatched payments and sales.

    Each feed is first reduced to a row per day. A measure without anything that day is 0.
    """
    def per_day(rows: DataFrame, ts: str, **measures: Column) -> DataFrame:
        day = day_of(ts, gmv.BUSINESS_UTC_OFFSET_HOURS).alias("day")
        return rows.groupBy(day).agg(*[value.alias(name) for name, value in measures.items()])

    created = orders.order_status(order_rows(spark, base)).where(F.col("create_ts").isNotNull())
    unmatched = payments.reconcile_payments(order_rows(spark, base), receipt_rows(spark, base)).where(
        F.col("status") == payments.UNMATCHED_PAY)
    days = [
        per_day(views(spark, base), "ts", page_views=F.count("*"), visitors=F.count_distinct("user_id")),
        per_day(clicks.flagged(raw_clicks(spark, base)).where(~F.col("_pass")), "ts", dropped_clicks=F.count("*")),
        per_day(logins.login_fail_pattern(login_rows(spark, base)), "last_fail_ts", login_alerts=F.count("*")),
        per_day(created, "create_ts", orders_created=F.count("*"), orders_paid=F.count_if(F.col("status") == orders.PAID)),
        per_day(unmatched, "pay_ts", unmatched_pays=F.count("*")),
        per_day(accepted(spark, base), "ts", gmv=F.sum(F.col("price") * F.col("quantity"))),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), days)
    return together.groupBy("day").agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in MEASURES])
