"""Login-failure detection over ingested logins (``seq, user_id, ip, event_type, ts``).

A failure is a row whose trimmed ``event_type`` is exactly ``fail``; every
other value, NULL included, is another event.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.timecols import day_of, duration_us, micros
from shopstream.operators.sequence import arrival_bucket, carry_last, neighbors, time_bucket

FAIL = "fail"
SUCCESS = "success"


def _is_fail() -> Column:
    return F.coalesce(F.col("event_type") == F.lit(FAIL), F.lit(False))


def login_fail_alerts(logins: DataFrame, within: str = "2 seconds") -> DataFrame:
    """Arrival-order alerts: a failure whose user's previous row (by ``seq``) is a failure
    and whose time is less than that failure's time plus ``within``.

    The test is one-sided, so an older failure arriving next also alerts.
    """
    w_us = duration_us(within)
    rows = logins.select("seq", "user_id", "ts", _is_fail().alias("fail"))
    rows = neighbors(rows, ["user_id"], ["seq"], arrival_bucket("seq"),
                     F.struct("fail", "seq", "ts"), prev_name="prev", next_name=None)
    hit = (F.col("fail") & F.col("prev.fail")
           & (micros("ts") < micros("prev.ts") + F.lit(w_us)))
    return rows.where(hit).select(
        "user_id", F.col("prev.seq").alias("first_fail_seq"), F.col("prev.ts").alias("first_fail_ts"),
        F.col("seq").alias("last_fail_seq"), F.col("ts").alias("last_fail_ts"))


def _event_order(logins: DataFrame) -> DataFrame:
    return logins.select("seq", "user_id", "ts", "ip", _is_fail().alias("fail"))


def login_fail_pattern(logins: DataFrame, within: str = "2 seconds", with_ip: bool = False) -> DataFrame:
    """Event-time pairs: a failure whose next row (by ``ts``, then ``seq``) is a failure
    less than ``within`` later. Pairs may overlap."""
    w_us = duration_us(within)
    rows = neighbors(_event_order(logins), ["user_id"], ["ts", "seq"], time_bucket("ts"),
                     F.struct("fail", "seq", "ts", "ip"), prev_name=None, next_name="next")
    hit = (F.col("fail") & F.col("next.fail")
           & (micros("next.ts") - micros("ts") < F.lit(w_us)))
    cols = ["user_id", F.col("seq").alias("first_fail_seq"), F.col("ts").alias("first_fail_ts"),
            F.col("next.seq").alias("last_fail_seq"), F.col("next.ts").alias("last_fail_ts")]
    if with_ip:
        cols += [F.col("ip").alias("first_ip"), F.col("next.ip").alias("last_ip")]
    return rows.where(hit).select(*cols)


def alerts_per_user_day(logins: DataFrame, within: str = "2 seconds") -> DataFrame:
    """Per user and UTC day of the second failure: match count, first and last alert
    time, and distinct trimmed IPs among the matched failures."""
    m = login_fail_pattern(logins, within, with_ip=True).withColumn("day", day_of("last_fail_ts"))
    ips = (m.select("user_id", "day", F.explode(F.array("first_ip", "last_ip")).alias("ip"))
           .groupBy("user_id", "day").agg(F.count_distinct("ip").alias("ips")))
    per_day = (m.groupBy("user_id", "day")
               .agg(F.count(F.lit(1)).alias("alerts"), F.min("last_fail_ts").alias("first_alert_ts"),
                    F.max("last_fail_ts").alias("last_alert_ts")))
    return per_day.join(ips, ["user_id", "day"]).select(
        "user_id", "day", "alerts", "first_alert_ts", "last_alert_ts", F.col("ips").cast("long"))


def suspected_takeovers(logins: DataFrame, within: str = "2 seconds", min_fails: int = 2) -> DataFrame:
    """Successes that directly end a series of at least ``min_fails`` failures of the same user.

    Rows go by ``ts``, then ``seq``, and each comes less than ``within`` after the
    one before. A series is named by its first failure and has at most one success.
    """
    order, minute = ["ts", "seq"], time_bucket("ts")
    rows = logins.select("seq", "user_id", "ts", "ip", _is_fail().alias("fail"),
                         F.coalesce(F.col("event_type") == F.lit(SUCCESS), F.lit(False)).alias("success"))
    rows = neighbors(rows, ["user_id"], order, minute, F.struct("fail", "ts"), prev_name="prev", next_name=None)
    goes_on = F.coalesce(F.col("prev.fail") & (micros("ts") - micros("prev.ts") < duration_us(within)), F.lit(False))
    rows = rows.withColumn("goes_on", goes_on)
    rows = carry_last(rows, ["user_id"], order, minute,
                      F.when(F.col("fail") & ~F.col("goes_on"), F.struct("ts", "seq")), "series")
    ended = F.max(F.when(F.col("success"), F.struct("seq", "ts", "ip"))).alias("login")
    return (rows.where(F.col("fail") | (F.col("success") & F.col("goes_on"))).groupBy("user_id", "series")
            .agg(ended, F.count_if("fail").alias("fails"),
                 F.count_distinct(F.when(F.col("fail"), F.col("ip"))).alias("fail_ips"))
            .where(F.col("login").isNotNull() & (F.col("fails") >= min_fails))
            .select("login.seq", "user_id", F.col("login.ts").alias("login_ts"), "login.ip",
                    F.col("series.ts").alias("first_fail_ts"), "fails", "fail_ips"))


BURST_SCHEMA = "user_id long, first_us long, last_us long, fails long"


def _greedy_bursts(w_us: int, min_fails: int):
    def split(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_us", "seq"])
        us = pdf["_us"].tolist()
        close_us = pdf["_close_us"].iloc[0]
        close_fail = pdf["_close_fail"].iloc[0]
        out, start, last, n = [], None, None, 0
        for t in us:
            if start is not None and t >= start + w_us:
                if n >= min_fails:
                    out.append((start, last, n))
                start = None
            if start is None:
                start, n = t, 0
            last, n = t, n + 1
        cancelled = (close_us is not None and not pd.isna(close_us) and not close_fail
                     and close_us < start + w_us)
        if n >= min_fails and not cancelled:
            out.append((start, last, n))
        uid = pdf["user_id"].iloc[0]
        return pd.DataFrame({
            "user_id": [uid] * len(out),
            "first_us": [o[0] for o in out],
            "last_us": [o[1] for o in out],
            "fails": [o[2] for o in out]})
    return split


def login_fail_bursts(logins: DataFrame, within: str = "2 seconds", min_fails: int = 2) -> DataFrame:
    """Bursts: a failure opens a period ``[t, t + within)``; later failures inside it add
    to it, any other event inside it cancels it; the first row at or after its end (or
    the end of the data) closes it, alerting when it holds at least ``min_fails``.

    Consecutive failures less than ``within`` apart form a *chain*, named by its
    first failure's ``(time, seq)``; periods never
    cross chain edges, since a gap of ``within`` always closes a period. A chain whose
    span is under ``within`` is a single period and is resolved with aggregates. Only
    longer chains need the greedy left-to-right split, done per chain in pandas, so
    the Python work is bounded by a chain's length, never by a user's rows.
    """
    w_us = duration_us(within)
    rows = _event_order(logins).withColumn("_us", micros("ts"))
    rows = neighbors(rows, ["user_id"], ["ts", "seq"], time_bucket("ts"),
                     F.struct("fail", "_us"), prev_name="prev", next_name="next")
    fails = rows.where("fail").withColumn(
        "_start", F.col("prev").isNull() | ~F.col("prev.fail")
        | (F.col("_us") >= F.col("prev._us") + F.lit(w_us)))
    fails = carry_last(fails, ["user_id"], ["ts", "seq"], time_bucket("ts"),
                       F.when(F.col("_start"), F.struct("_us", "seq")), "_chain")
    sort_key = F.struct("_us", "seq")
    chains = (fails.groupBy("user_id", "_chain")
              .agg(F.count(F.lit(1)).alias("fails"), F.max("_us").alias("_last"),
                   F.max_by("next", sort_key).alias("_close")))
    start_us = F.col("_chain._us")
    short = chains.where(F.col("_last") - start_us < F.lit(w_us))
    cancelled = (F.col("_close").isNotNull() & ~F.col("_close.fail")
                 & (F.col("_close._us") < start_us + F.lit(w_us)))
    simple = (short.where((F.col("fails") >= min_fails) & ~F.coalesce(cancelled, F.lit(False)))
              .select("user_id", F.timestamp_micros(start_us).alias("first_fail_ts"),
                      F.timestamp_micros("_last").alias("last_fail_ts"), F.col("fails").cast("long")))
    long_chains = chains.where(F.col("_last") - start_us >= F.lit(w_us)).select(
        "user_id", "_chain", F.col("_close._us").alias("_close_us"),
        F.coalesce(F.col("_close.fail"), F.lit(False)).alias("_close_fail"))
    long_rows = (fails.join(long_chains, ["user_id", "_chain"])
                 .select("user_id", "_chain", "_us", "seq", "_close_us", "_close_fail"))
    greedy = (long_rows.groupBy("user_id", "_chain")
              .applyInPandas(_greedy_bursts(w_us, min_fails), BURST_SCHEMA)
              .select("user_id", F.timestamp_micros("first_us").alias("first_fail_ts"),
                      F.timestamp_micros("last_us").alias("last_fail_ts"), "fails"))
    return simple.unionByName(greedy)

