"""Streams over several micro-batches with late and repeated rows, and strict message parsing.

All feeds and messages here are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shopstream.sources.ingest import parse_sub_orders
from shopstream.sources.tables import SCHEMAS
from shopstream.sources.sinks import read_window_counts
from shopstream.streaming import detectors, jobs, stateful
from shopstream.streaming.runner import await_all, read_feed_stream

T0 = 1_772_442_000  # 2026-03-02 09:00 UTC


def run(spark, scratch, feed, batches, job):
    """Feed ``batches`` one by one to a streaming job and return its output folder."""
    for i, rows in enumerate(batches):
        path = f"{scratch}/feeds/{feed}/part={i}"
        spark.createDataFrame(rows, SCHEMAS[feed]).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(f"{path}/{name}", (T0 + i, T0 + i))
    stream = read_feed_stream(spark, f"{scratch}/feeds", feed, max_files_per_trigger=1)
    await_all(job(stream, f"{scratch}/out", f"{scratch}/checkpoints"))
    return f"{scratch}/out"


@pytest.fixture(params=["UTC", "America/Los_Angeles"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def events(*rows):
    """``(seq, order, type, seconds after T0)`` as order events."""
    return [(seq, order, kind, f"tx{order}" if kind == "pay" else "", T0 + at) for seq, order, kind, at in rows]


ORDERS = [
    events((1, 1, "create", 0), (2, 2, "create", 3000)),
    events((3, 3, "create", 100), (4, 1, "pay", 600)),    # order 3 is created late, behind the watermark
    events((5, 3, "pay", 700), (6, 1, "pay", 800)),       # order 1 pays again
    events((7, 1, "create", 10), (8, 9, "create", 9000)),  # order 1 is created again
    events((9, 1, "create", 20), (10, 10, "create", 12000)),
]


def test_each_order_gets_one_outcome(spark, scratch, zone):
    out = run(spark, scratch, "order_log", ORDERS, detectors.order_status)
    got = spark.read.option("basePath", f"{out}/outcomes").parquet(f"{out}/outcomes")
    rows = got.select("order_id", "status", F.unix_seconds("create_ts") - T0, F.unix_seconds("pay_ts") - T0)
    assert sorted(map(tuple, rows.collect())) == [(1, "paid", 0, 600), (3, "paid", 100, 700)]


def test_each_created_order_gets_one_verdict(spark, scratch, zone):
    out = run(spark, scratch, "order_log", ORDERS, detectors.order_deadline_verdicts)
    rows = spark.read.parquet(f"{out}/verdicts").select("order_id", "status", F.unix_seconds("deadline") - T0)
    found = {r[0]: (r[1], r[2]) for r in rows.collect()}
    assert rows.count() == len(found)
    assert found[1][1] == 900 and found[2] == ("timeout", 3900) and found[3][1] == 1000


def test_many_orders_share_state_rows(spark, scratch):
    ids = range(1, 1201)
    batches = [events(*[(i, i, "create", 0) for i in ids]), events(*[(5000 + i, i, "pay", 60) for i in ids if i % 2])]
    out = run(spark, scratch, "order_log", batches, detectors.order_status)
    paid = spark.read.option("basePath", f"{out}/outcomes").parquet(f"{out}/outcomes").where("status = 'paid'")
    assert sorted(r["order_id"] for r in paid.collect()) == [i for i in ids if i % 2]
    state = spark.read.format("statestore").option("stateVarName", "keys").load(f"{scratch}/checkpoints/outcomes")
    assert 0 < state.count() <= stateful.GROUPS


def test_late_click_counts_in_its_open_windows(spark, scratch):
    clicks = [[(1, 5, 7, "p", "c", T0)], [(2, 6, 7, "p", "c", T0 + 100)], [(3, 8, 7, "p", "c", T0)],
              [(4, 9, 7, "q", "c", T0 + 90000)], [(5, 9, 7, "q", "c", T0 + 90001)]]
    out = run(spark, scratch, "ad_click_log", clicks, detectors.ad_geo_statistics)
    counts = spark.read.option("basePath", f"{out}/counts").parquet(f"{out}/counts").where("province = 'p'")
    assert counts.agg(F.max("clicks")).first()[0] == 3


def test_visitor_is_counted_once_over_micro_batches(spark, scratch):
    views = [[(5, 1, 1, "pv", T0 + 60 * i)] for i in range(5)]
    out = run(spark, scratch, "user_behavior", views, jobs.running_unique_visitors)
    assert [r["visitors"] for r in read_window_counts(spark, f"{out}/hours").collect()] == [1]


GOOD = '"orderId":1,"subOrderId":2,"siteId":3,"price":4,"quantity":5'


@pytest.mark.parametrize("payload, accepted, site, seconds", [
    (f'{{{GOOD},"timestamp":1000,"siteName":"a"}}', True, "a", 1),
    (f' \n{{{GOOD},"timestamp":1000,"siteName":"a"}} ', True, "a", 1),
    (f'{{{GOOD},"timestamp":1000}} more', False, None, None),
    (f'{{{GOOD},"timestamp":1000}}{{}}', False, None, None),
    (f'{{{GOOD},"timestamp":1000}},{{}}', False, None, None),
    (f'[{{{GOOD},"timestamp":1000}}]', False, None, None),
    (f'{{{GOOD},"timestamp":1000}}'.replace('"', "'"), False, None, None),
    (f'{{{GOOD},"timestamp":1000,"siteName":77}}', True, None, 1),
    (f'{{{GOOD},"timestamp":1000,"siteName":{{"a":1}}}}', True, None, 1),
    (f'{{{GOOD},"timestamp":9223372036854775807}}', True, None, None),
    (f'{{{GOOD},"timestamp":"1000"}}', False, None, None),
    (None, False, None, None),
])
def test_sub_order_messages(spark, payload, accepted, site, seconds):
    msgs = spark.createDataFrame([(1, 0, dt.datetime(2026, 3, 2), payload)], SCHEMAS["sub_order_msgs"])
    row = parse_sub_orders(msgs).withColumn("at", F.unix_seconds("ts")).first()
    assert (row["order_id"] == 1) == accepted
    assert (row["rejected"] == (None if accepted else payload)) and (row["site_name"], row["at"]) == (site, seconds)


@pytest.mark.parametrize("job, folder", [
    (detectors.order_pay_pattern, "results"),
    (detectors.order_deadline_verdicts, "verdicts"),
    (detectors.order_status, "outcomes"),
    (detectors.login_fail_pattern, "matches"),
])
def test_many_keys_share_state_rows(spark, scratch, job, folder):
    feed = "login_log" if "login" in job.__name__ else "order_log"
    rows = [(i, i, "1.1.1.1", "fail", T0) if feed == "login_log" else (i, i, "create", "", T0) for i in range(1, 1201)]
    run(spark, scratch, feed, [rows], job)
    state = spark.read.format("statestore").option("stateVarName", "keys").load(f"{scratch}/checkpoints/{folder}")
    assert 0 < state.count() <= stateful.GROUPS
