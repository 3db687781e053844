"""Streams that keep totals, stopped after every micro-batch and started again from their checkpoint."""

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from shopstream.operators import gmv, logins, traffic
from shopstream.sources.ingest import ingest_behavior, ingest_logins, parse_sub_orders
from shopstream.sources.sinks import read_window_counts
from shopstream.sources.tables import SCHEMAS
from shopstream.streaming import detectors, jobs
from shopstream.streaming.runner import await_all

from tests.helpers import spark_rows
from tests.test_stream_windows import Feed

DAY_MS = 86_400_000


def _run_stopping(spark, scratch, table, batches, job):
    feed, out, checkpoint = Feed(spark, f"{scratch}/feed", SCHEMAS[table]), f"{scratch}/out", f"{scratch}/checkpoint"
    for batch in batches:
        feed.add(batch)
        await_all(job(feed.stream(), out, checkpoint))
        yield spark.createDataFrame([row for b in batches[:feed.files] for row in b], SCHEMAS[table])


def test_city_totals_count_messages_of_any_age(spark, scratch):
    def message(n, order, city, name, at):   # made-up messages
        return (n, 0, datetime(2026, 3, 2), json.dumps({
            "userId": 1, "orderId": order, "subOrderId": n, "siteId": 1, "siteName": "S", "cityId": city, "cityName": name,
            "warehouseId": 1, "merchandiseId": 1, "price": 5, "quantity": n, "orderStatus": 1, "isNewOrder": 0, "timestamp": at}))
    batches = [[message(1, 1, 7, "New", 9 * DAY_MS), message(2, 2, None, None, 9 * DAY_MS), (3, 0, datetime(2026, 3, 2), "{")],
               [message(4, 1, 7, "Old", 9 * DAY_MS - 1), message(5, 3, None, "Nowhere", 9 * DAY_MS)],
               [message(6, 1, 7, None, 2 * DAY_MS), message(7, 4, 7, "Older", 9 * DAY_MS - 2)]]
    for seen in _run_stopping(spark, scratch, "sub_order_msgs", batches, jobs.city_daily_gmv):
        accepted = parse_sub_orders(seen.drop("msg_time")).where("rejected is null")
        want = gmv.city_daily_gmv(accepted)
        assert spark_rows(read_window_counts(spark, f"{scratch}/out/totals"), want.columns) == spark_rows(want)
    assert [r["msg_offset"] for r in spark.read.parquet(f"{scratch}/out/rejected/*").collect()] == [3]


def test_login_alerts_go_on_over_micro_batches(spark, scratch):
    day = 86400   # made-up login attempts
    batches = [[(1, 1, "ip", "fail", day), (2, 1, "ip", "fail", day + 1), (3, 2, "ip", "fail", day)],
               [(4, 1, "ip", "fail", day + 2), (5, 2, "ip", "fail", 5 * day), (6, 1, "ip", "success", day)],
               [(7, 2, "ip", "fail", day - 1), (8, 1, "ip", "fail", day)]]
    for seen in _run_stopping(spark, scratch, "login_log", batches, detectors.login_alerts_per_user_day):
        alerts = logins.login_fail_alerts(ingest_logins(seen))
        want = alerts.groupBy("user_id", F.to_date("last_fail_ts").alias("day")).agg(F.count("*").alias("alerts"))
        assert spark_rows(read_window_counts(spark, f"{scratch}/out/counts"), want.columns) == spark_rows(want)


def test_hours_are_reported_once_and_open_ones_at_the_end(spark, scratch):
    view = lambda user, t: (user, 1, 1, "pv", t)
    batches = [[view(1, 0), view(1, 5), view(2, 3599)], [view(3, 1), view(1, 3600), view(2, 7300)], [view(4, 7400)],
               [view(4, 7500), view(4, 3700 * 3)]]
    for seen in _run_stopping(spark, scratch, "user_behavior", batches, jobs.hourly_traffic_summary):
        pass
    hours = f"{scratch}/out/hours"
    assert [r["views"] for r in spark.read.parquet(hours).orderBy("window_start").collect()] == [4, 1, 3]   # the fourth hour is open
    feed = Feed(spark, f"{scratch}/feed", SCHEMAS["user_behavior"])
    await_all(jobs.hourly_traffic_summary(feed.stream(), f"{scratch}/out", f"{scratch}/checkpoint", end_of_input=True))
    want = traffic.traffic_summary(traffic.page_view_rows(ingest_behavior(seen))).drop("visitors_bitmap")
    got = spark.read.parquet(hours)
    assert spark_rows(got, want.columns) == spark_rows(want)
    assert got.where(F.col("views_per_visitor") != F.col("views") / F.col("visitors")).count() == 0
