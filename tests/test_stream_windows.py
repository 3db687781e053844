"""Streams that count in windows, cap clicks and upsert tables, over small made-up micro-batches."""

import glob
import json
import os
import time
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shopstream.operators.windows import top_n
from shopstream.sources.ingest import parse_event_lines
from shopstream.sources.sinks import current_parts, read_window_counts, upsert_window_counts
from shopstream.sources.tables import SCHEMAS
from shopstream.streaming import detectors, jobs
from shopstream.streaming.runner import await_all, read_line_stream
from shopstream.streaming.windows import SlidingCounts, report_closed

SIZE, SLIDE, DELAY = 10, 5, 2   # seconds

# (event second, key) per micro-batch
BATCHES = [
    [(0, "a"), (1, "a"), (7, "b"), (None, "a"), (4, "c")],
    [(12, "a"), (3, "a"), (3, "a"), (9, "b")],
    [(1, "b"), (21, "b"), (13, "a")],
    [(2, "late"), (40, "z"), (14, "a"), (-31, "late")],
    [(41, "a")],
]


class Feed:
    """A folder that gets one file per micro-batch."""

    def __init__(self, spark, path, schema):
        self.spark, self.path, self.schema, self.files = spark, path, schema, 0

    def add(self, rows):
        part = os.path.join(self.path, f"part={self.files}")
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.parquet(part)
        self.files += 1
        for f in glob.glob(os.path.join(part, "*.parquet")):
            os.utime(f, (1_000_000 + self.files, 1_000_000 + self.files))   # arrival order

    def stream(self):
        return (self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", 1)
                .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(self.path))


def expected_counts():
    """Per window the rows that arrive before it has ended by the watermark, and all rows."""
    certain, possible, seen = Counter(), Counter(), []
    for batch in BATCHES:
        watermark = max(seen) - DELAY if seen else None
        for t, key in batch:
            if t is None:
                continue
            for end in (s + SIZE for s in range(t - t % SLIDE - SIZE + SLIDE, t + 1, SLIDE)):
                possible[(end - SIZE, end, key)] += 1
                certain[(end - SIZE, end, key)] += watermark is None or end > watermark
        seen += [t for t, _ in batch if t is not None]
    return certain, possible


@pytest.mark.parametrize("together", [1, 3])
@pytest.mark.parametrize("stops", [False, True])
def test_windows_lose_only_rows_that_come_after_their_end(spark, scratch, together, stops):
    feed = Feed(spark, os.path.join(scratch, "feed"), "t long, key string")
    counts = SlidingCounts(["key"], f"{SIZE} seconds", f"{SLIDE} seconds", f"{DELAY} seconds", "n", together)
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")

    def run(**how):
        rows = feed.stream().select(F.timestamp_seconds("t").alias("ts"), "key")
        report_closed(counts, rows, "windows", checkpoint, out, lambda df: df, **how).awaitTermination()

    for batch in BATCHES:
        feed.add(batch)
        if stops:   # a stopped query goes on from its checkpoint
            run()
    run(end_of_input=True)
    rows = spark.read.option("basePath", out).parquet(out).select(
        F.unix_seconds("window_start"), F.unix_seconds("window_end"), "key", "n").collect()
    got = {tuple(r[:3]): r[3] for r in rows}
    certain, possible = expected_counts()
    assert len(got) == len(rows)   # each window is reported once
    assert all(got.get(w, 0) >= n for w, n in certain.items()) and all(n <= possible[w] for w, n in got.items())
    assert not any(end <= 0 for _, end, key in got if key == "late")   # the watermark was far past these


def test_a_complete_ranking_shuffles_spans_and_not_their_windows(spark, scratch):
    feed = Feed(spark, os.path.join(scratch, "feed"), "t long, key string")
    feed.add([(t, key) for t in range(0, 40, 3) for key in "abc"[:1 + t % 3 + t % 2]])
    counts = SlidingCounts(["key"], f"{SIZE} seconds", f"{SLIDE} seconds", f"{DELAY} seconds", "n", together=3)
    out, plans = os.path.join(scratch, "out"), []

    def ranked(closed):
        ranking = top_n(closed, ["span_end", "window_end"], [F.desc("n"), F.asc("key")], None)
        plans.append(ranking._jdf.queryExecution().executedPlan().toString())
        return ranking
    rows = feed.stream().select(F.timestamp_seconds("t").alias("ts"), "key")
    report_closed(counts, rows, "ranking", os.path.join(scratch, "checkpoint"), out, ranked, end_of_input=True, gathered=True)
    assert all(plan.count("hashpartitioning(") == 1 and "hashpartitioning(span_end" in plan for plan in plans)
    ranking = spark.read.parquet(f"{out}/*")
    assert ranking.count() == 9 * 2 and ranking.groupBy("window_end", "rank").count().where("count > 1").isEmpty()


def test_late_views_are_counted_row_by_row(spark, scratch):
    feed = Feed(spark, os.path.join(scratch, "feed"), "user_id long, item_id long, category_id int, behavior string, event_time long")
    feed.add([(u, 1, 1, "pv", 10_000 + u) for u in range(50)])
    feed.add([(1, 1, 1, "pv", 10_050)])   # Spark drops late rows by the watermark that the batch before had
    feed.add([(1, 1, 1, "pv", 100)] * 10 + [(2, 1, 1, "pv", 10_050)])
    run = await_all(jobs.late_page_views(feed.stream(), scratch, os.path.join(scratch, "checkpoint")))
    assert [(rows, late) for _, _, rows, late in run.dropped_late_rows() if rows] == [(50, 0), (1, 0), (11, 10)]


def test_cap_counts_over_batches_and_restarts(spark, scratch):
    feed = Feed(spark, os.path.join(scratch, "feed"),
                "seq long, user_id long, ad_id long, province string, city string, event_time long")
    click = lambda seq, user=1, day=0: (seq, user, 7, " North ", "Town", day * 86400 + seq)
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    batches = [[click(1), click(2), click(3, user=2)], [click(4), click(5), click(6, day=1)],
               [click(7, day=3)], [click(8), click(9, user=2)]]   # the last ones are late for their day
    for batch in batches:
        feed.add(batch)
        detectors.cap_clicks(feed.stream(), out, checkpoint, max_clicks=3).awaitTermination()
    passed = spark.read.parquet(f"{out}/clicks/*").select("seq", "province").collect()
    assert sorted(r["seq"] for r in passed) == [1, 2, 3, 4, 6, 7, 9] and {r["province"] for r in passed} == {"North"}
    warnings = spark.read.parquet(f"{out}/blacklist/*").collect()
    assert [(r["user_id"], r["seq"], r["message"]) for r in warnings] == [(1, 5, "Click over 3 times today.")]


def test_upserts_write_only_the_parts_they_touch(spark, scratch):
    table = os.path.join(scratch, "table")
    rows = lambda *r: spark.createDataFrame(r, "hour long, key string, n long")
    content = lambda: sorted(map(tuple, read_window_counts(spark, table).select("hour", "key", "n").collect()))
    assert upsert_window_counts(spark, rows(), table, ["hour", "key"], version=0, by=F.col("hour")).count() == 0
    upsert_window_counts(spark, rows((1, "a", 1), (1, "b", 1), (2, "a", 5)), table, ["hour", "key"], version=1, by=F.col("hour"))
    before = current_parts(spark, table)
    for _ in range(2):   # the second time is a replay
        upsert_window_counts(spark, rows((1, "b", 2), (3, "a", 1)), table, ["hour", "key"], version=2, by=F.col("hour"))
        assert content() == [(1, "a", 1), (1, "b", 2), (2, "a", 5), (3, "a", 1)]
    after = current_parts(spark, table)
    assert after["part=2"] == before["part=2"] and after["part=1"] != before["part=1"]
    upsert_window_counts(spark, rows((2, "a", 6)), table, ["hour", "key"], version=100, by=F.col("hour"))
    assert all("v=000000000100" in path for path in current_parts(spark, table).values())
    assert content() == [(1, "a", 1), (1, "b", 2), (2, "a", 6), (3, "a", 1)]


def test_lines_of_two_files_are_loaded_once_each(spark, scratch):
    lines, out, checkpoint = (os.path.join(scratch, d) for d in ("lines", "out", "checkpoint"))
    files = [["1,7, North ,Town,60,more", "1,7,North,Town", "1.5,7,North,Town,60"], ["2,7,,Town,61", "", "2,7,,Town,61"]]
    for rows in files:   # the second file arrives after a stop
        spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.mode("append").text(lines)
        await_all(jobs.ingest_event_lines({"ad_click": read_line_stream(spark, lines)}, out, checkpoint))
    good = spark.read.parquet(f"{out}/ad_click/*").select("user_id", "ad_id", "province", "city", F.unix_seconds("ts"))
    assert sorted(map(tuple, good.collect())) == [(1, 7, "North", "Town", 60), *[(2, 7, "", "Town", 61)] * 2]
    bad = spark.read.parquet(f"{out}/rejected/ad_click/*").collect()
    assert sorted(r[0] for r in bad) == ["", "1,7,North,Town", "1.5,7,North,Town,60"]
    order = parse_event_lines(spark.createDataFrame([("5,create,,60",)], "value string"), "order").first()
    assert order["order_id"] == 5 and order["tx_id"] is None and order["rejected"] is None


def test_totals_are_refreshed_while_a_stream_runs(spark, scratch):
    feed = Feed(spark, os.path.join(scratch, "feed"), SCHEMAS["sub_order_msgs"])
    message = lambda n: (n, 0, datetime(2026, 3, 2), json.dumps({
        "userId": 1, "orderId": n, "subOrderId": n, "siteId": 1, "siteName": "S", "cityId": 1, "cityName": "C",
        "warehouseId": 1, "merchandiseId": 1, "price": 5, "quantity": 2, "orderStatus": 1, "isNewOrder": 0,
        "timestamp": 1772409600000}))
    feed.add([message(1)])
    queries = jobs.site_daily_gmv(feed.stream(), scratch, os.path.join(scratch, "checkpoint"), until_caught_up=False,
                                  every="1 second")
    try:
        for orders in (1, 2):
            deadline = time.time() + 60
            while time.time() < deadline:
                totals = read_window_counts(spark, os.path.join(scratch, "totals"))
                if totals is not None and [r["orders"] for r in totals.collect()] == [orders]:
                    break
                time.sleep(0.5)
            else:
                pytest.fail(f"no total of {orders} orders")
            if orders == 1:
                feed.add([message(2)])
        assert all(q.isActive for q in queries.values())
    finally:
        for q in queries.values():
            q.stop()


def test_a_part_is_one_file_though_all_tasks_have_rows_of_it(spark, scratch):
    table, setting = os.path.join(scratch, "table"), "spark.sql.adaptive.enabled"
    rows = spark.range(1000).repartition(8).select((F.col("id") % 5).alias("hour"), F.col("id").alias("key"))
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")   # as in a micro-batch
    try:
        upsert_window_counts(spark, rows, table, ["hour", "key"], by=F.col("hour"))
    finally:
        spark.conf.set(setting, before)
    files = [glob.glob(os.path.join(part, "*.parquet")) for part in current_parts(spark, table).values()]
    assert [len(f) for f in files] == [1] * 5 and read_window_counts(spark, table).distinct().count() == 1000


def test_rows_are_dealt_out_before_they_are_copied(spark):
    rows = spark.range(20).select(F.timestamp_seconds("id").alias("ts"), (F.col("id") % 3).alias("key"))
    plan = SlidingCounts(["key"], "10 seconds", "1 second", "2 seconds").counted(rows)._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("HashAggregate") < plan.index("Generate explode") < plan.index("Exchange hashpartitioning(key")   # read from below
