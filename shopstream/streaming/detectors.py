"""Streaming detectors built on the stateful processors of :mod:`.stateful`:
login-failure alerts, patterns and bursts, order outcomes and verdicts, and
the daily ad-click cap feeding per-province sliding counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.timecols import day_of, duration_us
from shopstream.operators.clicks import BLACKLIST_MESSAGE, MAX_CLICKS
from shopstream.operators.logins import FAIL
from shopstream.operators.orders import CREATE, PAY
from shopstream.session import use_rocksdb_state
from shopstream.sources.ingest import ingest_ad_clicks, ingest_logins, ingest_orders
from shopstream.sources.sinks import add_to_counts, current_parts, upsert_window_counts
from shopstream.streaming import sinks, stateful
from shopstream.streaming.runner import start
from shopstream.streaming.windows import SlidingCounts, report_closed

ASCENDING_DELAY = "1 millisecond"
LOGIN_DISORDER = "5 seconds"


def _parquet(df: DataFrame, path: str):
    return df.writeStream.outputMode("append").format("parquet").option("path", path)


def _logins(raw: DataFrame) -> DataFrame:
    use_rocksdb_state(raw.sparkSession)
    rows = ingest_logins(raw)
    return rows.select("user_id", "seq", "ts",
                       F.coalesce(F.col("event_type") == F.lit(FAIL), F.lit(False)).alias("fail"))


def login_fail_alerts(raw: DataFrame, out: str, checkpoint: str, within: str = "2 seconds",
                      until_caught_up: bool = True) -> dict[str, StreamingQuery]:
    """Arrival-order alerts; each user's last row is state, so the rule spans micro-batches."""
    alerts = stateful.per_key(_logins(raw), "user_id", stateful.ArrivalFailAlerts(duration_us(within)),
                              stateful.ALERT_SCHEMA, timed=False)
    return {"login_fail_alerts": start(_parquet(alerts, f"{out}/alerts"), "login_fail_alerts",
                                       f"{checkpoint}/alerts", until_caught_up)}


def login_alerts_per_user_day(raw: DataFrame, out: str, checkpoint: str, within: str = "2 seconds",
                              until_caught_up: bool = True) -> dict[str, StreamingQuery]:
    """Arrival-order alerts so far per user and UTC day, refreshed in ``out/counts`` after every micro-batch.

    There is no watermark, so a day's count may still rise after later days have begun.
    """
    def add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("user_id", "day").agg(F.sum("alerts").alias("alerts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        new = add_up(batch.select("user_id", day_of("last_fail_ts").alias("day"), F.lit(1).cast("long").alias("alerts")))
        with sinks.cached(new) as partial:
            add_to_counts(batch.sparkSession, partial, f"{out}/counts", add_up, batch_id, F.unix_date("day"))
    alerts = stateful.per_key(_logins(raw), "user_id", stateful.ArrivalFailAlerts(duration_us(within)),
                              stateful.ALERT_SCHEMA, timed=False)
    return {"login_alerts_per_user_day": start(alerts.writeStream.foreachBatch(write), "login_alerts_per_user_day",
                                               f"{checkpoint}/counts", until_caught_up)}


def login_fail_pattern(raw: DataFrame, out: str, checkpoint: str, within: str = "2 seconds",
                       disorder: str = LOGIN_DISORDER, until_caught_up: bool = True) -> dict[str, StreamingQuery]:
    """Event-time fail -> fail pairs; rows are matched once the watermark passes them."""
    rows = _logins(raw).withWatermark("ts", disorder)
    matches = stateful.per_key(rows, "user_id", stateful.EventFailPattern(duration_us(within)),
                               stateful.ALERT_SCHEMA, drop_late=True)
    return {"login_fail_pattern": start(_parquet(matches, f"{out}/matches"), "login_fail_pattern",
                                        f"{checkpoint}/matches", until_caught_up)}


def login_fail_bursts(raw: DataFrame, out: str, checkpoint: str, within: str = "2 seconds", min_fails: int = 2,
                      disorder: str = LOGIN_DISORDER, until_caught_up: bool = True) -> dict[str, StreamingQuery]:
    """Failure bursts with an event-time timer at the end of each open period."""
    rows = _logins(raw).withWatermark("ts", disorder)
    bursts = stateful.per_key(rows, "user_id", stateful.FailBursts(duration_us(within), min_fails),
                               stateful.BURST_SCHEMA, drop_late=True)
    return {"login_fail_bursts": start(_parquet(bursts, f"{out}/bursts"), "login_fail_bursts",
                                       f"{checkpoint}/bursts", until_caught_up)}


def _create_pay(raw: DataFrame) -> DataFrame:
    use_rocksdb_state(raw.sparkSession)
    rows = ingest_orders(raw).withWatermark("ts", ASCENDING_DELAY)
    return (rows.where(F.col("event_type").isin(CREATE, PAY))
            .select("order_id", "seq", "ts", (F.col("event_type") == F.lit(PAY)).alias("is_pay")))


def order_pay_pattern(raw: DataFrame, out: str, checkpoint: str, within: str = "15 minutes",
                      until_caught_up: bool = True) -> dict[str, StreamingQuery]:
    """Create-then-pay matching; paid results and timeouts to separate outputs
    (``out/results/batch=<id>/status=<value>``)."""
    results = stateful.per_key(_create_pay(raw), "order_id", stateful.CreateThenPay(duration_us(within)),
                               stateful.PATTERN_SCHEMA, drop_late=True)
    return {"order_pay_pattern": start(sinks.routed_by_batch(results, f"{out}/results", "status"),
                                       "order_pay_pattern", f"{checkpoint}/results", until_caught_up)}


def order_status(raw: DataFrame, out: str, checkpoint: str, timeout: str = "15 minutes", grace: str = "24 hours",
                 until_caught_up: bool = True) -> dict[str, StreamingQuery]:
    """Four-way order outcome, one output per status."""
    outcomes = stateful.per_key(_create_pay(raw), "order_id", stateful.OrderOutcome(
        duration_us(timeout), duration_us(grace)), stateful.STATUS_SCHEMA)
    return {"order_status": start(sinks.routed_by_batch(outcomes, f"{out}/outcomes", "status"),
                                  "order_status", f"{checkpoint}/outcomes", until_caught_up)}


def order_deadline_verdicts(raw: DataFrame, out: str, checkpoint: str, timeout: str = "15 minutes",
                            retain: str = "24 hours", until_caught_up: bool = True) -> dict[str, StreamingQuery]:
    """One verdict per created order at its deadline; it is remembered for ``retain``, so that
    repeated events do not bring a second one."""
    verdicts = stateful.per_key(_create_pay(raw), "order_id", stateful.DeadlineVerdict(
        duration_us(timeout), duration_us(retain)), stateful.VERDICT_SCHEMA)
    return {"order_deadline_verdicts": start(_parquet(verdicts, f"{out}/verdicts"), "order_deadline_verdicts",
                                             f"{checkpoint}/verdicts", until_caught_up)}


PROVINCE_WINDOWS = SlidingCounts(["province"], "1 hour", "5 seconds", ASCENDING_DELAY, "clicks", together=60)


def cap_clicks(raw: DataFrame, out: str, checkpoint: str, max_clicks: int = MAX_CLICKS,
               until_caught_up: bool = True) -> StreamingQuery:
    """Let the first ``max_clicks`` clicks per user, ad and UTC day pass.

    Clicks are taken in order of micro-batch, event time and ``seq``. Those that
    pass are appended to ``out/clicks``, and the next one gives a warning in
    ``out/blacklist``. A table of counters under the checkpoint folder, one part
    per day, carries the numbers from batch to batch: a batch reads and writes
    only the days that it has clicks of, so closed days cost nothing. A late click
    still finds its day's counter.
    """
    key, counters = ["user_id", "ad_id", "day"], f"{checkpoint}/counters"
    clicks = ingest_ad_clicks(raw).where(F.col("ts").isNotNull()).withColumn("day", day_of("ts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, day = batch.sparkSession, F.unix_date("day")
        with sinks.cached(batch) as new:
            # No more than the clicks up to the warning matter, so Spark sorts only that many per key and task.
            first = Window.partitionBy(*key).orderBy("ts", "seq")
            first = new.withColumn("place", F.row_number().over(first)).where(F.col("place") <= max_clicks + 1)
            days = [f"part={row[0]}" for row in new.select(day).distinct().collect()]
            parts = current_parts(spark, counters, before=batch_id)
            known = [parts[name] for name in days if name in parts]
            before = (spark.read.parquet(*known) if known else
                      new.select(*key, F.lit(0).cast("long").alias("clicks")).limit(0))
            first = first.join(before, key, "left").withColumn("place", F.col("place") + F.coalesce("clicks", F.lit(0)))
            with sinks.cached(first) as placed:
                sinks.write_once(placed.where(F.col("place") <= max_clicks).select(
                    "seq", "user_id", "ad_id", "province", "city", "ts"), f"{out}/clicks", batch_id)
                sinks.write_batch(placed.where(F.col("place") == max_clicks + 1).select(
                    *key, "seq", "ts", F.lit(BLACKLIST_MESSAGE.format(n=max_clicks)).alias("message")),
                    f"{out}/blacklist", batch_id)
            total = (new.groupBy(*key).agg(F.count("*").alias("new")).join(before, key, "left")
                     .select(*key, (F.col("new") + F.coalesce("clicks", F.lit(0))).alias("clicks")))
            with sinks.cached(total) as counts:
                upsert_window_counts(spark, counts, counters, key, version=batch_id, by=day)

    return start(clicks.writeStream.foreachBatch(write), "capped_clicks", f"{checkpoint}/clicks", until_caught_up)


def ad_geo_statistics(raw: DataFrame, out: str, checkpoint: str, max_clicks: int = MAX_CLICKS,
                      until_caught_up: bool = True, end_of_input: bool = False) -> dict[str, StreamingQuery]:
    """Clicks that pass the daily cap (:func:`cap_clicks`), counted per province in 1-hour
    windows sliding by 5 seconds: ``out/counts`` gets each window once it is final."""
    spark = raw.sparkSession
    capped = cap_clicks(raw, out, checkpoint, max_clicks, until_caught_up or end_of_input)
    if until_caught_up or end_of_input:
        capped.awaitTermination()
    passed = sinks.stream_written(spark, f"{out}/clicks", "seq long, user_id long, ad_id long, province string, "
                                                          "city string, ts timestamp")
    counts = report_closed(PROVINCE_WINDOWS, passed, "ad_geo_statistics", f"{checkpoint}/counts", f"{out}/counts",
                           lambda c: c, until_caught_up, end_of_input)
    return {"capped_clicks": capped, "ad_geo_statistics": counts}
