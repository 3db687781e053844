"""Streaming jobs built from Spark's own streaming operators.

Each job takes raw feed streams (see :func:`.runner.read_feed_stream`), an
output folder and a checkpoint folder, starts its queries and returns them by
name. Event time is assigned right after parsing. Spark applies filters before
it looks for the largest event time, so the rows that count move the watermark.

* Tumbling window counts emit each window once, complete, when the
  watermark passes its end (append mode).
* Sliding window counts are kept per span of neighbouring windows
  (:mod:`shopstream.streaming.windows`); a ranking is computed per micro-batch
  over the windows that just became final. With ``end_of_input`` a job also
  reports the windows that are still open when it has caught up.
* Continuously revised counts are upserted into window-count tables after
  every micro-batch.
* Exact distinct counts chain two aggregations (per window and user, then
  per window), so no state row ever holds a window's set of users.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.hashing import DEFAULT_BITS, bitmap_offset
from shopstream.functions.text import trim_blanks
from shopstream.functions.timecols import duration_us, day_of, hour_number, ts_from_millis, ts_from_seconds
from shopstream.operators import marketing, traffic
from shopstream.operators.gmv import BUSINESS_UTC_OFFSET_HOURS
from shopstream.operators.payments import MATCHED, UNMATCHED_PAY, UNMATCHED_RECEIPT
from shopstream.operators.windows import top_n
from shopstream.session import use_rocksdb_state
from shopstream.sources.ingest import ingest_behavior, parse_access_log, parse_event_lines, parse_sub_orders
from shopstream.sources.sinks import add_to_counts, read_window_counts, upsert_window_counts
from shopstream.streaming import sinks, stateful
from shopstream.streaming.runner import start
from shopstream.streaming.windows import LAST_BATCH, SlidingCounts, late_rows, open_groups, report_closed

ASCENDING_DELAY = "1 millisecond"   # ascending timestamps: watermark = max time - 1 ms
LOG_DELAY = "61 seconds"            # 1 s disorder plus 60 s allowed lateness


def _parquet(df: DataFrame, path: str):
    return df.writeStream.outputMode("append").format("parquet").option("path", path)


def behavior_stream(raw: DataFrame) -> DataFrame:
    return ingest_behavior(raw).withWatermark("ts", ASCENDING_DELAY)


def views_stream(raw: DataFrame) -> DataFrame:
    return traffic.page_view_rows(behavior_stream(raw))


def hourly_page_views(raw: DataFrame, out: str, checkpoint: str, until_caught_up: bool = True) -> dict[str, StreamingQuery]:
    counts = views_stream(raw).groupBy(F.window("ts", "1 hour")).agg(F.count(F.lit(1)).alias("views"))
    return {"hourly_page_views": start(_parquet(sinks.flatten_window(counts), f"{out}/hours"),
                                       "hourly_page_views", f"{checkpoint}/hours", until_caught_up)}


def hourly_unique_visitors(raw: DataFrame, out: str, checkpoint: str, until_caught_up: bool = True) -> dict[str, StreamingQuery]:
    per_user = views_stream(raw).groupBy(F.window("ts", "1 hour"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_user.groupBy("window").agg(F.count(F.lit(1)).alias("visitors"))
    return {"hourly_unique_visitors": start(_parquet(sinks.flatten_window(counts), f"{out}/hours"),
                                            "hourly_unique_visitors", f"{checkpoint}/hours", until_caught_up)}


def hourly_traffic_summary(raw: DataFrame, out: str, checkpoint: str, until_caught_up: bool = True,
                           end_of_input: bool = False) -> dict[str, StreamingQuery]:
    """Views, exact visitors and views per visitor of every UTC hour, appended to ``out/hours`` once it is final.

    With ``end_of_input`` the hours that are still open when the job has caught
    up are reported too. They lie in the state of the first aggregation, one row
    per hour and user.
    """
    def summed(per_user: DataFrame) -> DataFrame:
        return per_user.groupBy("window").agg(F.sum("n").alias("views"), F.count("*").alias("visitors"))

    def report(hours: DataFrame, batch_id: int) -> None:
        hours = sinks.flatten_window(hours).withColumn("views_per_visitor", F.col("views") / F.col("visitors"))
        sinks.write_batch(hours, f"{out}/hours", batch_id)

    per_user = views_stream(raw).groupBy(F.window("ts", "1 hour"), "user_id").agg(F.count("*").alias("n"))
    query = start(summed(per_user).writeStream.outputMode("append").foreachBatch(report), "hourly_traffic_summary",
                  f"{checkpoint}/hours", until_caught_up or end_of_input)
    if end_of_input:
        query.awaitTermination()
        report(summed(open_groups(raw.sparkSession, f"{checkpoint}/hours", "user_id", "n bigint")), LAST_BATCH)
    return {"hourly_traffic_summary": query}


ITEM_WINDOWS = SlidingCounts(["item_id"], "1 hour", "5 minutes", ASCENDING_DELAY, "views", together=3)
CATEGORY_WINDOWS = SlidingCounts(["category_id", "item_id"], "1 hour", "5 minutes", ASCENDING_DELAY, "views", together=3)
URL_WINDOWS = SlidingCounts(["url"], "10 minutes", "5 seconds", LOG_DELAY, "views", together=12)
# Revised counts do not wait for the end of a span, so spans may be longer, and a line lies in fewer of them.
REVISED_URL_WINDOWS = replace(URL_WINDOWS, together=40)


def hot_items(raw: DataFrame, out: str, checkpoint: str, n: int = 3, until_caught_up: bool = True,
              end_of_input: bool = False) -> dict[str, StreamingQuery]:
    """Top ``n`` items of every 1-hour window sliding by 5 minutes, appended to
    ``out/ranking`` once the window is final."""
    def ranked(closed: DataFrame) -> DataFrame:
        return (top_n(closed, ["window_end"], [F.desc("views"), F.asc("item_id")], n)
                .select("window_start", "window_end", "rank", "item_id", "views"))
    return {"hot_items": report_closed(ITEM_WINDOWS, traffic.page_view_rows(ingest_behavior(raw)), "hot_items",
                                       f"{checkpoint}/ranking", f"{out}/ranking", ranked, until_caught_up, end_of_input)}


def hot_items_by_category(raw: DataFrame, out: str, checkpoint: str, n: int = 3, until_caught_up: bool = True,
                          end_of_input: bool = False) -> dict[str, StreamingQuery]:
    """Top ``n`` items of every category and 1-hour window sliding by 5 minutes, appended to
    ``out/ranking`` once the window is final."""
    views = traffic.page_view_rows(ingest_behavior(raw)).where(F.col("category_id").isNotNull())

    def ranked(closed: DataFrame) -> DataFrame:
        return (top_n(closed, ["window_end", "category_id"], [F.desc("views"), F.asc("item_id")], n)
                .select("window_start", "window_end", "category_id", "rank", "item_id", "views"))
    return {"hot_items_by_category": report_closed(CATEGORY_WINDOWS, views, "hot_items_by_category",
                                                   f"{checkpoint}/ranking", f"{out}/ranking", ranked, until_caught_up,
                                                   end_of_input)}


def _late_rows(rows: DataFrame, closes: str, name: str, checkpoint: str, until_caught_up: bool) -> dict[str, StreamingQuery]:
    writer = late_rows(rows, closes).writeStream.outputMode("append").format("noop")
    return {name: start(writer, name, f"{checkpoint}/late", until_caught_up)}


def late_page_views(raw: DataFrame, out: str, checkpoint: str, until_caught_up: bool = True) -> dict[str, StreamingQuery]:
    """Counts page views that come after their hour has closed; see :meth:`.runner.StreamRun.dropped_late_rows`."""
    hours = views_stream(raw).withColumn("window", F.window("ts", "1 hour"))
    return _late_rows(hours, "window", "hourly_page_views", checkpoint, until_caught_up)


def late_requests(raw: DataFrame, out: str, checkpoint: str, until_caught_up: bool = True) -> dict[str, StreamingQuery]:
    """Counts log lines that come after all their windows of the URL ranking have closed."""
    lines = log_stream(raw).where(F.col("rejected").isNull())
    last = F.floor(F.unix_seconds("ts") / 5) * 5 + 600  # the end of the last window that holds the line
    lines = lines.select(F.timestamp_seconds(last).alias("closes")).withWatermark("closes", "661 seconds")
    return _late_rows(lines, "closes", "hot_urls", checkpoint, until_caught_up)


def late_logins(raw: DataFrame, out: str, checkpoint: str, until_caught_up: bool = True) -> dict[str, StreamingQuery]:
    """Counts login attempts that come more than five seconds after later ones."""
    logins = raw.select(ts_from_seconds("event_time").alias("ts")).withWatermark("ts", "5 seconds")
    return _late_rows(logins, "ts", "login_fail_pattern", checkpoint, until_caught_up)


LATE_ROWS = {"user_behavior": late_page_views, "access_log": late_requests, "login_log": late_logins}


def log_stream(raw: DataFrame) -> DataFrame:
    """Parsed log lines with the watermark on their event time (unparsed lines have none)."""
    return parse_access_log(raw)


def rejected_lines(raw: DataFrame, out: str, checkpoint: str, name: str, until_caught_up: bool) -> StreamingQuery:
    """Lines that cannot be parsed, appended to ``out/rejected``."""
    bad = log_stream(raw).where(F.col("rejected").isNotNull()).select("line_no", "rejected")
    return start(_parquet(bad, f"{out}/rejected"), name, f"{checkpoint}/rejected", until_caught_up)


def hot_urls(raw: DataFrame, out: str, checkpoint: str, n: int | None = 5, until_caught_up: bool = True,
             end_of_input: bool = False) -> dict[str, StreamingQuery]:
    """Top ``n`` URLs (or all, with None) of every 10-minute window sliding by 5 seconds, appended to
    ``out/ranking`` once final (1 s disorder plus 60 s allowed lateness);
    unparseable lines to ``out/rejected``."""
    complete = n is None  # then no task can leave rows out before the shuffle

    def ranked(closed: DataFrame) -> DataFrame:
        window = ["span_end", "window_end"] if complete else ["window_end"]
        return (top_n(closed, window, [F.desc("views"), F.asc("url")], n)
                .select("window_start", "window_end", "rank", "url", "views"))
    return {"hot_urls_rejected": rejected_lines(raw, out, checkpoint, "hot_urls_rejected",
                                                until_caught_up or end_of_input),
            "hot_urls": report_closed(URL_WINDOWS, log_stream(raw).where(F.col("rejected").isNull()), "hot_urls",
                                      f"{checkpoint}/ranking", f"{out}/ranking", ranked, until_caught_up, end_of_input,
                                      gathered=complete)}


def url_view_counts(raw: DataFrame, out: str, checkpoint: str, until_caught_up: bool = True) -> dict[str, StreamingQuery]:
    """Latest count per window and URL, upserted into ``out/counts`` after every micro-batch."""
    counts = REVISED_URL_WINDOWS.counted(log_stream(raw).where(F.col("rejected").isNull()))
    writer = sinks.upsert_by_batch(counts, f"{out}/counts", ["window_end", "url"], transform=REVISED_URL_WINDOWS.windows,
                                   by=hour_number("window_end"))
    return {"url_view_counts": start(writer, "url_view_counts", f"{checkpoint}/counts", until_caught_up)}


def unique_visitors_bitmap(raw: DataFrame, out: str, checkpoint: str, bits: int = DEFAULT_BITS,
                           until_caught_up: bool = True) -> dict[str, StreamingQuery]:
    """Bitmap visitors per hour, upserted into ``out/hours`` after every micro-batch.

    The state holds one 32768-bit chunk per hour and bucket. Each batch's
    updated chunk counts are upserted into ``out/buckets``; the hours they
    touch are then re-summed from that table and upserted into ``out/hours``.
    """
    off = bitmap_offset("user_id", bits)
    chunks = (views_stream(raw).select("ts", off.alias("_off"))
              .groupBy(F.window("ts", "1 hour"), F.bitmap_bucket_number("_off").alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_off")).alias("bm")))
    flat = sinks.flatten_window(chunks).select("window_start", "window_end", "bucket",
                                               F.bitmap_count("bm").alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hour, day = hour_number("window_start"), F.unix_date(day_of("window_start"))
        with sinks.cached(batch) as changed:
            buckets = upsert_window_counts(spark, changed, f"{out}/buckets", ["window_start", "bucket"],
                                           version=batch_id, by=hour)
            hours = (buckets.join(changed.select("window_start").distinct(), "window_start")
                     .groupBy("window_start", "window_end").agg(F.sum("n").cast("long").alias("visitors")))
            with sinks.cached(hours) as counts:
                upsert_window_counts(spark, counts, f"{out}/hours", ["window_start"], version=batch_id, by=day)
    writer = flat.writeStream.outputMode("update").foreachBatch(write)
    return {"unique_visitors_bitmap": start(writer, "unique_visitors_bitmap", f"{checkpoint}/hours", until_caught_up)}


def running_unique_visitors(raw: DataFrame, out: str, checkpoint: str, until_caught_up: bool = True) -> dict[str, StreamingQuery]:
    """Live visitors so far per UTC hour: first visits per (hour, user), counted per hour
    and upserted into ``out/hours`` after every micro-batch."""
    firsts = views_stream(raw).withColumn("window", F.window("ts", "1 hour")).dropDuplicates(["window", "user_id"])
    counts = firsts.groupBy("window").agg(F.count(F.lit(1)).alias("visitors"))
    return {"running_unique_visitors": start(
        sinks.upsert_by_batch(sinks.flatten_window(counts), f"{out}/hours", ["window_start"],
                              by=F.unix_date(day_of("window_start"))),
        "running_unique_visitors", f"{checkpoint}/hours", until_caught_up)}


def _marketing_counts(raw: DataFrame, keys: list[str], out: str, checkpoint: str, name: str, label,
                      until_caught_up: bool, end_of_input: bool) -> dict[str, StreamingQuery]:
    counts = SlidingCounts(keys, "1 hour", "10 seconds", ASCENDING_DELAY, "events", together=30)
    rows = marketing.without_uninstalls(raw.withColumn("ts", ts_from_millis("event_ms")))
    return {name: report_closed(counts, rows, name, f"{checkpoint}/counts", f"{out}/counts", label, until_caught_up,
                                end_of_input)}


def marketing_by_channel(raw: DataFrame, out: str, checkpoint: str, until_caught_up: bool = True,
                         end_of_input: bool = False) -> dict[str, StreamingQuery]:
    """Events per channel and behavior, without uninstalls, in 1-hour windows sliding by 10 seconds."""
    return _marketing_counts(raw, ["channel", "behavior"], out, checkpoint, "marketing_by_channel", lambda c: c,
                             until_caught_up, end_of_input)


def marketing_total(raw: DataFrame, out: str, checkpoint: str, until_caught_up: bool = True,
                    end_of_input: bool = False) -> dict[str, StreamingQuery]:
    """All events but uninstalls per 1-hour window sliding by 10 seconds, under fixed labels."""
    def label(counts: DataFrame) -> DataFrame:
        return counts.select("window_start", "window_end", F.lit(marketing.TOTAL_CHANNEL).alias("channel"),
                             F.lit(marketing.TOTAL_BEHAVIOR).alias("behavior"), "events")
    return _marketing_counts(raw, [], out, checkpoint, "marketing_total", label, until_caught_up, end_of_input)


def ingest_access_log(raw: DataFrame, out: str, checkpoint: str, until_caught_up: bool = True) -> dict[str, StreamingQuery]:
    """Parsed lines to ``out/lines/.../route=curated``, bad lines to ``route=quarantine``."""
    routed = log_stream(raw).withColumn(
        "route", F.when(F.col("rejected").isNull(), F.lit("curated")).otherwise(F.lit("quarantine")))
    return {"ingest_access_log": start(sinks.routed_by_batch(routed, f"{out}/lines", "route"),
                                       "ingest_access_log", f"{checkpoint}/lines", until_caught_up)}


def sub_order_stream(raw: DataFrame) -> DataFrame:
    return parse_sub_orders(raw.drop("msg_time"))


def ingest_sub_orders(raw: DataFrame, out: str, checkpoint: str, until_caught_up: bool = True) -> dict[str, StreamingQuery]:
    routed = sub_order_stream(raw).withColumn(
        "route", F.when(F.col("rejected").isNull(), F.lit("curated")).otherwise(F.lit("quarantine")))
    return {"ingest_sub_orders": start(sinks.routed_by_batch(routed, f"{out}/messages", "route"),
                                       "ingest_sub_orders", f"{checkpoint}/messages", until_caught_up)}


def ingest_event_lines(lines: dict[str, DataFrame], out: str, checkpoint: str, fail_fast: bool = False,
                       until_caught_up: bool = True) -> dict[str, StreamingQuery]:
    """Load text lines of several feeds (:data:`shopstream.sources.ingest.EVENT_LINES`).

    Parsed rows are appended to ``out/<feed>``, malformed lines to ``out/rejected/<feed>``.
    """
    def load(feed: str) -> StreamingQuery:
        def write(batch: DataFrame, batch_id: int) -> None:
            bad = F.col("rejected").isNotNull()
            with sinks.cached(batch) as rows:
                sinks.write_batch(rows.where(~bad).drop("rejected"), f"{out}/{feed}", batch_id)
                sinks.write_batch(rows.where(bad).select("rejected"), f"{out}/rejected/{feed}", batch_id)
        parsed = parse_event_lines(lines[feed], feed, fail_fast)
        return start(parsed.writeStream.foreachBatch(write), f"{feed}_lines", f"{checkpoint}/{feed}", until_caught_up)
    return {f"{feed}_lines": load(feed) for feed in lines}


def site_daily_gmv(raw: DataFrame, out: str, checkpoint: str, until_caught_up: bool = True,
                   every: str | None = None) -> dict[str, StreamingQuery]:
    """Per site and UTC+8 day totals, refreshed in ``out/totals`` after every micro-batch.

    A query that runs on can refresh them at a fixed interval, ``every``.

    The streaming state is one row per site, day and order (so distinct
    orders stay exact without holding a set per day). Each batch's updated
    order rows are upserted into ``out/orders``; the site-days they touch are
    re-summed from it and upserted into ``out/totals``. Bad payloads go to
    ``out/rejected``.
    """
    parsed = sub_order_stream(raw)
    accepted = parsed.where(F.col("rejected").isNull()).withWatermark("ts", "1 day")
    day_window = F.window("ts", "1 day", "1 day", f"{24 - BUSINESS_UTC_OFFSET_HOURS} hours")
    named = F.when(F.col("site_name").isNotNull(), F.struct("ts", "msg_offset", "site_name"))
    per_order = (accepted.groupBy(day_window.alias("w"), "site_id", "order_id")
                 .agg(F.min(named).alias("first_named"), F.count(F.lit(1)).alias("sub_orders"),
                      F.sum("quantity").alias("quantity"),
                      F.sum(F.col("price") * F.col("quantity")).alias("gmv")))
    flat = per_order.select(day_of(F.col("w.start"), BUSINESS_UTC_OFFSET_HOURS).alias("day"), "site_id",
                            "order_id", "first_named", "sub_orders", "quantity", "gmv")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, day = batch.sparkSession, F.unix_date("day")
        with sinks.cached(batch) as changed:
            orders = upsert_window_counts(spark, changed, f"{out}/orders", ["site_id", "day", "order_id"],
                                          version=batch_id, by=day)
            totals = (orders.join(changed.select("site_id", "day").distinct(), ["site_id", "day"])
                      .groupBy("site_id", "day")
                      .agg(F.min("first_named").getField("site_name").alias("site_name"),
                           F.count(F.lit(1)).cast("long").alias("orders"),
                           F.sum("sub_orders").cast("long").alias("sub_orders"),
                           F.sum("quantity").cast("long").alias("quantity"),
                           F.sum("gmv").cast("long").alias("gmv")))
            with sinks.cached(totals) as counts:
                upsert_window_counts(spark, counts, f"{out}/totals", ["site_id", "day"], version=batch_id, by=day)
    rejected = parsed.where(F.col("rejected").isNotNull()).select("msg_offset", "rejected")
    return {
        "site_daily_gmv": start(flat.writeStream.outputMode("update").foreachBatch(write), "site_daily_gmv",
                                f"{checkpoint}/totals", until_caught_up, every),
        "site_daily_gmv_rejected": start(_parquet(rejected, f"{out}/rejected"), "site_daily_gmv_rejected",
                                         f"{checkpoint}/rejected", until_caught_up, every),
    }


def city_daily_gmv(raw: DataFrame, out: str, checkpoint: str, until_caught_up: bool = True,
                   every: str | None = None) -> dict[str, StreamingQuery]:
    """Per city and UTC+8 day totals, refreshed in ``out/totals`` after every micro-batch.

    A message counts however late it is, so there is no watermark. A micro-batch is
    summed up per city, day and order and added to ``out/orders``, a table with a
    part per day, from which the totals of the days it touches are summed again.
    Payloads that do not parse go to ``out/rejected``.
    """
    key, sums = ["city_id", "day"], ["sub_orders", "quantity", "gmv"]

    def add_up(orders: DataFrame) -> DataFrame:
        return orders.groupBy(*key, "order_id").agg(F.min("named").alias("named"), *[F.sum(c).alias(c) for c in sums])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, day = batch.sparkSession, F.unix_date("day")
        with sinks.cached(batch) as parsed:
            bad = F.col("rejected").isNotNull()
            sinks.write_batch(parsed.where(bad).select("msg_offset", "rejected"), f"{out}/rejected", batch_id)
            named = F.when(F.col("city_name").isNotNull(), F.struct("ts", "msg_offset", "city_name"))
            orders = add_up(parsed.where(~bad).select(
                "city_id", day_of("ts", BUSINESS_UTC_OFFSET_HOURS).alias("day"), "order_id", named.alias("named"),
                F.lit(1).cast("long").alias("sub_orders"), F.col("quantity").cast("long").alias("quantity"),
                (F.col("price") * F.col("quantity")).cast("long").alias("gmv")))
            with sinks.cached(orders) as partial:
                days = add_to_counts(spark, partial, f"{out}/orders", add_up, batch_id, day)
            totals = days.groupBy(*key).agg(F.min("named").getField("city_name").alias("city_name"),
                                            F.count("*").alias("orders"), *[F.sum(c).alias(c) for c in sums])
            with sinks.cached(totals) as counts:
                upsert_window_counts(spark, counts, f"{out}/totals", key, version=batch_id, by=day)
    return {"city_daily_gmv": start(sub_order_stream(raw).writeStream.foreachBatch(write), "city_daily_gmv",
                                    f"{checkpoint}/totals", until_caught_up, every)}


def pays_stream(raw_orders: DataFrame, delay: str) -> DataFrame:
    tx = trim_blanks("tx_id")
    return (raw_orders.select("seq", "order_id", tx.alias("tx_id"), ts_from_seconds("event_time").alias("pay_ts"))
            .withWatermark("pay_ts", delay)
            .where(F.col("tx_id").isNotNull() & (F.col("tx_id") != F.lit(""))))


def receipts_stream(raw_receipts: DataFrame, delay: str) -> DataFrame:
    return (raw_receipts.select("seq", trim_blanks("tx_id").alias("tx_id"), "pay_channel",
                                ts_from_seconds("event_time").alias("receipt_ts"))
            .withWatermark("receipt_ts", delay))


def _within(tol: str) -> Column:
    return ((F.col("receipt_ts") >= F.col("pay_ts") - F.expr(f"INTERVAL {tol}"))
            & (F.col("receipt_ts") <= F.col("pay_ts") + F.expr(f"INTERVAL {tol}")))


def match_payments(raw_orders: DataFrame, raw_receipts: DataFrame, out: str, checkpoint: str,
                   tolerance: str = "5 seconds", delay: str = "10 seconds",
                   until_caught_up: bool = True) -> dict[str, StreamingQuery]:
    """Stream-stream interval join; each side's rows are kept until the other side's
    watermark passes their time plus the tolerance."""
    p = pays_stream(raw_orders, delay).withColumnRenamed("seq", "pay_seq").withColumnRenamed("tx_id", "p_tx")
    r = receipts_stream(raw_receipts, delay).withColumnRenamed("seq", "receipt_seq")
    pairs = (p.join(r, (F.col("p_tx") == F.col("tx_id")) & _within(tolerance), "inner")
             .select("tx_id", "order_id", "pay_seq", "pay_ts", "receipt_seq", "receipt_ts", "pay_channel"))
    return {"match_payments": start(_parquet(pairs, f"{out}/pairs"), "match_payments",
                                    f"{checkpoint}/pairs", until_caught_up)}


def reconcile_payments(raw_orders: DataFrame, raw_receipts: DataFrame, out: str, checkpoint: str,
                       tolerance: str = "5 seconds", delay: str = "10 seconds",
                       until_caught_up: bool = True) -> dict[str, StreamingQuery]:
    """Two-stream reconciliation keyed by ``tx_id`` (:class:`.stateful.Reconcile`): pays and
    receipts, each with its own watermark, meet in one stateful operator, which runs on the
    slower of the two watermarks. Outcomes go to ``out/outcomes/batch=<id>/status=<value>``:
    one output each for matched pairs, unmatched pays and unmatched receipts."""
    use_rocksdb_state(raw_orders.sparkSession)
    pays = pays_stream(raw_orders, delay).select(
        "tx_id", F.lit(stateful.PAY_SIDE).alias("side"), "seq", F.col("pay_ts").alias("ts"),
        F.col("order_id").cast("string").alias("value"))
    receipts = receipts_stream(raw_receipts, delay).select(
        "tx_id", F.lit(stateful.RECEIPT_SIDE).alias("side"), "seq", F.col("receipt_ts").alias("ts"),
        F.col("pay_channel").alias("value"))
    tol = duration_us(tolerance)
    outcomes = stateful.per_key(
        pays.unionByName(receipts), "tx_id",
        stateful.Reconcile(tol, duration_us(delay) + tol, MATCHED, UNMATCHED_PAY, UNMATCHED_RECEIPT),
        stateful.RECONCILE_SCHEMA, drop_late=True)
    return {"reconcile_payments": start(sinks.routed_by_batch(outcomes, f"{out}/outcomes", "status"),
                                        "reconcile_payments", f"{checkpoint}/outcomes", until_caught_up)}


def read_upserted(spark, target: str) -> DataFrame | None:
    """The current rows of a table written by an upserting job."""
    return read_window_counts(spark, target)
