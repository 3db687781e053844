"""Rules of the shopper, funnel, takeover and customer jobs on small made-up rows with known results."""

import re

from pyspark.sql import functions as F

from shopstream.operators import gmv, logins, marketing, shoppers
from shopstream.operators.windows import complete_ranking


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def _actions(spark, *rows):
    df = spark.createDataFrame(rows, "user_id long, item_id long, behavior string, t long")
    return df.withColumn("ts", F.timestamp_seconds("t"))


def _seconds(*names):
    return [F.unix_seconds(n) for n in names]


def test_a_visit_ends_after_half_an_hour_without_action(spark):
    visits = shoppers.sessions(_actions(
        spark, (1, 5, "pv", 0), (1, 5, "pv", 0), (1, 6, "buy", 1799), (1, 5, None, 3598), (1, 5, "PV", 5398), (2, 5, "pv", 10)))
    got = _rows(visits, "user_id", *_seconds("session_start", "session_end"), "actions", "items", "views", "buys")
    assert got == [(1, 0, 3598, 4, 2, 2, 1), (1, 5398, 5398, 1, 1, 0, 0), (2, 10, 10, 1, 1, 1, 0)]


def test_retention_counts_users_once_a_day(spark):
    day = 86400
    got = shoppers.retention(_actions(
        spark, (1, 1, "pv", 0), (1, 2, "pv", 5), (1, 1, "pv", 2 * day), (2, 1, "pv", 15 * 3600), (3, 1, "pv", 16 * 3600),
        (3, 1, "buy", 4 * day)))   # the shop's second day begins at 16:00 UTC
    assert [(str(d), *r) for d, *r in _rows(got, "first_day", "days_later", "new_visitors", "visitors", "retention")] == [
        ("1970-01-01", 0, 2, 2, 1.0), ("1970-01-01", 2, 2, 1, 0.5), ("1970-01-02", 0, 1, 1, 1.0)]


def test_purchases_count_from_the_first_view_on(spark):
    got = shoppers.bought_after_viewing(_actions(
        spark, (1, 1, "pv", 10), (1, 1, "pv", 50), (1, 2, "buy", 10), (1, 3, "buy", 9), (1, 1, "buy", 60),
        (2, 1, "pv", 0), (2, 2, "buy", 5), (2, 2, "buy", 6), (2, 4, "buy", 5), (3, 1, "pv", 0)), n=2)
    assert _rows(got, "item_id", "rank", "bought_item_id", "buyers", "viewers") == [(1, 1, 2, 2, 3), (1, 2, 4, 1, 3)]


def test_funnel_steps_follow_each_other_within_a_channel(spark):
    events = spark.createDataFrame([
        ("a", "CLICK", None, 5), ("a", "DOWNLOAD", None, 5), ("a", "INSTALL", None, 5),
        ("b", "DOWNLOAD", "x", 1), ("b", "CLICK", "x", 2), ("b", "INSTALL", "x", 3),   # no download after the click
        ("c", "CLICK", "x", 1), ("c", "DOWNLOAD", "x", 4), ("c", "INSTALL", "x", 2), ("c", "INSTALL", "y", 9),
        ("d", "click", "y", 1)], "user_id string, behavior string, channel string, t long")
    got = marketing.install_funnel(events.withColumn("ts", F.timestamp_millis("t")))
    assert _rows(got, "channel", "clicked", "downloaded", "installed") == [("x", 2, 1, 0), (None, 1, 1, 1)]


def test_takeovers_need_an_unbroken_series(spark):
    # Made-up login attempts: (user, event type, second), numbered in order.
    attempts = [(1, "fail", 0), (1, "fail", 1), (1, "success", 2), (1, "success", 3), (1, "fail", 4), (1, "success", 5),
                (2, "fail", 0), (2, "fail", 1), (2, "success", 3), (3, "fail", 0), (3, "fail", 0), (3, None, 0), (3, "success", 0),
                (4, "fail", 10), (4, "fail", 12), (4, "fail", 13), (4, "success", 14)]
    rows = spark.createDataFrame([(i, u, f"10.0.0.{i % 2}", kind, t) for i, (u, kind, t) in enumerate(attempts)],
                                 "seq long, user_id long, ip string, event_type string, t long")
    got = logins.suspected_takeovers(rows.withColumn("ts", F.timestamp_seconds("t")))
    assert _rows(got, "seq", "user_id", *_seconds("login_ts", "first_fail_ts"), "fails", "fail_ips") == [
        (16, 4, 14, 12, 2, 2), (2, 1, 2, 0, 2, 2)]


def test_redelivered_messages_count_once(spark):
    subs = spark.createDataFrame([
        (1, 10, 100, 7, 5, 1, 0), (2, 10, 100, 7, 5, 3, 0), (3, 10, 101, 7, 1, 1, 9), (4, 11, 102, 8, 16, 1, 5),
        (5, 12, 103, 9, 99, 1, 5), (6, 12, 103, None, 99, 1, 6)],
        "msg_offset long, order_id long, sub_order_id long, user_id long, price long, quantity long, t long")
    got = gmv.customer_value(subs.withColumn("ts", F.timestamp_seconds("t")))
    assert _rows(got, "rank", "user_id", "orders", "sub_orders", "quantity", "gmv", *_seconds("first_order_ts", "last_order_ts")) == [
        (1, 7, 1, 2, 4, 16, 0, 9), (2, 8, 1, 1, 1, 16, 5, 5)]


def test_complete_ranking_over_many_ranges(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 3).alias("g"), F.pmod(F.hash("id"), F.lit(50)).alias("v"))
    for group in ([], ["g"]):
        got = complete_ranking(rows.repartition(7), group, [F.desc("v"), F.asc("id")]).collect()
        places = {}
        for row in sorted(got, key=lambda r: (-r["v"], r["id"])):
            places[row["g"] if group else 0] = place = places.get(row["g"] if group else 0, 0) + 1
            assert row["rank"] == place
        assert len(got) == 5000
    assert complete_ranking(rows.limit(0), ["g"], [F.desc("v"), F.asc("id")]).count() == 0


def test_visits_go_on_over_hours_with_few_shuffles(spark):
    # Made-up shoppers: one comes back every 25 minutes for hours and pauses once, another acts once an hour.
    steady = [60 * m for m in (50, 75, 100, 125, 150, 181, 206, 231, 239)]
    visits = shoppers.sessions(_actions(spark, *[(1, t, "pv", t) for t in steady], *[(2, 7, "buy", 3600 * h) for h in range(3)]))
    got = _rows(visits, "user_id", *_seconds("session_start", "session_end"), "actions", "items")
    assert got == [(1, 10860, 14340, 4, 4), (1, 3000, 9000, 5, 5), *[(2, 3600 * h, 3600 * h, 1, 1) for h in range(3)]]
    assert visits._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 6


def test_purchases_after_views_take_more_tasks_for_more_pairs(spark, monkeypatch):
    monkeypatch.setattr(shoppers, "ACTIONS_PER_TASK", 10)
    monkeypatch.setattr(shoppers, "PAIRS_PER_TASK", 5)
    # Made-up shoppers: each views items 0 to 4 and buys items 3 and 4.
    rows = [(u, i, "pv", i) for u in range(6) for i in range(5)] + [(u, i, "buy", 9) for u in range(6) for i in (3, 4)]
    best = shoppers.bought_after_viewing(_actions(spark, *rows))
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert f", {16 + 42 // 10})" in plan and f", {16 + 6 * 5 * 2 // 5})" in plan
    assert sorted(map(tuple, best.collect())) == [(i, rank, b, 6, 6) for i in range(5)
                                                  for rank, b in enumerate([b for b in (3, 4) if b != i], 1)]
