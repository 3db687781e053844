"""Ingest jobs: raw feeds to typed, trimmed records.

Each job keeps one output row per input row. Tabular feeds get a ``valid``
flag (false when a field is missing, as a short line would be); text feeds
(log lines, JSON messages) get a ``rejected`` column that holds the raw text
when it does not parse, with every parsed column NULL. Nothing is dropped, so
a curated table and a quarantine table can both be written from one result
(see :mod:`shopstream.sources.sinks`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import empty_to_null, trim_blanks, trim_blanks_tabs
from shopstream.functions.timecols import ts_from_millis, ts_from_seconds


def _all_present(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def ingest_behavior(raw: DataFrame) -> DataFrame:
    """Clickstream rows: ``user_id, item_id, category_id, behavior, ts, valid``.

    ``behavior`` is trimmed of blanks (case kept); ``ts`` is ``event_time`` in
    epoch seconds.
    """
    return raw.select(
        "user_id", "item_id", "category_id",
        trim_blanks("behavior").alias("behavior"),
        ts_from_seconds("event_time").alias("ts"),
        _all_present("user_id", "item_id", "category_id", "behavior", "event_time").alias("valid"))


MAX_EPOCH_SECONDS = 9_223_372_036_854  # what a timestamp of microseconds can hold


def parse_behavior_lines(lines: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Comma-separated clickstream lines (column ``value``): ``user_id, item_id, category_id, behavior, ts, rejected``.

    A line needs whole numbers that fit their columns in fields 0, 1, 2 and 4;
    fields past those are ignored. Other lines are kept in ``rejected``, or end
    the job with ``fail_fast``.
    """
    field = lambda i: trim_blanks(F.get(F.split("value", ",", -1), F.lit(i)))
    number = lambda i, kind: F.when(field(i).rlike("^[+-]?[0-9]+$"), field(i).try_cast(kind))
    rows = lines.select("value", number(0, "bigint").alias("user_id"), number(1, "bigint").alias("item_id"),
                        number(2, "int").alias("category_id"), field(3).alias("behavior"),
                        number(4, "bigint").alias("seconds"))
    in_time = F.col("seconds").between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    good = F.coalesce(_all_present("user_id", "item_id", "category_id") & in_time, F.lit(False))
    bad_line = F.raise_error(F.concat(F.lit("malformed line: "), "value")).cast("string") if fail_fast else F.col("value")
    parsed = [F.when(good, F.col(c)).alias(c) for c in ("user_id", "item_id", "category_id", "behavior")]
    return rows.select(*parsed, ts_from_seconds(F.when(good, F.col("seconds"))).alias("ts"),
                       F.when(~good, bad_line).alias("rejected"))


# Fields of a text line and their types, in order; the last one is the event time in epoch seconds.
EVENT_LINES = {
    "ad_click": {"user_id": "bigint", "ad_id": "bigint", "province": "string", "city": "string", "event_time": "bigint"},
    "login": {"user_id": "bigint", "ip": "string", "event_type": "string", "event_time": "bigint"},
    "order": {"order_id": "bigint", "event_type": "string", "tx_id": "string", "event_time": "bigint"},
    "receipt": {"tx_id": "string", "pay_channel": "string", "event_time": "bigint"},
}


def parse_event_lines(lines: DataFrame, feed: str, fail_fast: bool = False) -> DataFrame:
    """Comma-separated lines (column ``value``) of a feed in ``EVENT_LINES``: its fields, ``ts`` and ``rejected``.

    All fields must be there, and numbers must be whole and fit their columns;
    fields past those are ignored. An order's empty ``tx_id`` becomes NULL. Other
    lines are kept in ``rejected``, or end the job with ``fail_fast``.
    """
    parts, fields = F.split("value", ",", -1), []
    for i, (name, kind) in enumerate(EVENT_LINES[feed].items()):
        text = trim_blanks(F.get(parts, F.lit(i)))
        fields.append((text if kind == "string" else F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast(kind))).alias(name))
    good = _all_present(*EVENT_LINES[feed]) & F.col("event_time").between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    good = F.coalesce(good, F.lit(False))
    bad_line = F.raise_error(F.concat(F.lit("malformed line: "), "value")).cast("string") if fail_fast else F.col("value")
    values = {name: F.col(name) for name in EVENT_LINES[feed] if name != "event_time"}
    if feed == "order":
        values["tx_id"] = empty_to_null("tx_id")
    return lines.select("value", *fields).select(
        *[F.when(good, value).alias(name) for name, value in values.items()],
        ts_from_seconds(F.when(good, F.col("event_time"))).alias("ts"), F.when(~good, bad_line).alias("rejected"))


def ingest_ad_clicks(raw: DataFrame) -> DataFrame:
    """Ad clicks: ``seq, user_id, ad_id, province, city, ts, valid`` (names trimmed)."""
    return raw.select(
        "seq", "user_id", "ad_id",
        trim_blanks("province").alias("province"), trim_blanks("city").alias("city"),
        ts_from_seconds("event_time").alias("ts"),
        _all_present("seq", "user_id", "ad_id", "province", "city", "event_time").alias("valid"))


def ingest_logins(raw: DataFrame) -> DataFrame:
    """Login attempts: ``seq, user_id, ip, event_type, ts, valid`` (text trimmed, case kept)."""
    return raw.select(
        "seq", "user_id",
        trim_blanks("ip").alias("ip"), trim_blanks("event_type").alias("event_type"),
        ts_from_seconds("event_time").alias("ts"),
        _all_present("seq", "user_id", "ip", "event_type", "event_time").alias("valid"))


def ingest_orders(raw: DataFrame) -> DataFrame:
    """Order events: ``seq, order_id, event_type, tx_id, ts, valid``.

    An empty transaction id (after trimming) becomes NULL and never makes a
    row invalid.
    """
    return raw.select(
        "seq", "order_id",
        trim_blanks("event_type").alias("event_type"),
        empty_to_null(trim_blanks("tx_id")).alias("tx_id"),
        ts_from_seconds("event_time").alias("ts"),
        _all_present("order_id", "event_type", "event_time").alias("valid"))


def ingest_receipts(raw: DataFrame) -> DataFrame:
    """Payment receipts: ``seq, tx_id, pay_channel, ts, valid``."""
    return raw.select(
        "seq",
        trim_blanks("tx_id").alias("tx_id"), trim_blanks("pay_channel").alias("pay_channel"),
        ts_from_seconds("event_time").alias("ts"),
        _all_present("seq", "tx_id", "pay_channel", "event_time").alias("valid"))


# Access-log lines: ``ip user - dd/MM/yyyy:HH:mm:ss +0000 METHOD url``; fields
# are separated by single spaces and counted from 0.
LOG_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"
LOG_MIN_FIELDS = 7


def parse_access_log(lines: DataFrame, line_col: str = "line", fail_fast: bool = False) -> DataFrame:
    """Parse web-server log lines into ``ip, user_id, ts, method, url, rejected``.

    Other columns of ``lines`` (such as ``line_no``) are kept in front. A line
    parses when it has at least 7 fields and field 3 is a real
    ``dd/MM/yyyy:HH:mm:ss`` date-time, read as UTC (field 4, the zone, is
    ignored). Otherwise every parsed column is NULL and ``rejected`` holds the
    raw line. With ``fail_fast`` the job raises on the first bad line.
    """
    line = F.col(line_col)
    fields = F.split(line, " ", -1)
    stamp = F.try_to_timestamp(
        F.concat(trim_blanks_tabs(F.get(fields, 3)), F.lit(" +0000")),
        F.lit(LOG_TIME_PATTERN + " Z"))
    ok = (F.size(fields) >= LOG_MIN_FIELDS) & stamp.isNotNull()
    keep = [c for c in lines.columns if c != line_col]

    def field(i: int) -> Column:
        return F.when(ok, trim_blanks_tabs(F.get(fields, i)))

    rejected = F.when(~ok | ok.isNull(), line)
    if fail_fast:
        rejected = F.when(~ok | ok.isNull(), F.raise_error(F.concat(F.lit("unparseable log line: "), line)))
    return lines.select(
        *keep,
        field(0).alias("ip"), field(1).alias("user_id"), F.when(ok, stamp).alias("ts"),
        field(5).alias("method"), field(6).alias("url"), rejected.alias("rejected"))


# JSON keys of a sub-order message (camelCase, matched case-sensitively), the
# column each becomes, and its type.
SUB_ORDER_FIELDS = [
    ("userId", "user_id", "BIGINT"),
    ("orderId", "order_id", "BIGINT"),
    ("subOrderId", "sub_order_id", "BIGINT"),
    ("siteId", "site_id", "BIGINT"),
    ("siteName", "site_name", "STRING"),
    ("cityId", "city_id", "BIGINT"),
    ("cityName", "city_name", "STRING"),
    ("warehouseId", "warehouse_id", "BIGINT"),
    ("merchandiseId", "merchandise_id", "BIGINT"),
    ("price", "price", "BIGINT"),
    ("quantity", "quantity", "BIGINT"),
    ("orderStatus", "order_status", "INT"),
    ("isNewOrder", "is_new_order", "INT"),
    ("timestamp", "timestamp", "BIGINT"),
]
# Keys that must be present as JSON integers for a message to be accepted.
SUB_ORDER_REQUIRED = ["orderId", "subOrderId", "siteId", "price", "quantity", "timestamp"]
MAX_MILLIS = (2 ** 63 - 1) // 1000  # what fits a timestamp of microseconds
SUB_ORDER_JSON_SCHEMA = ", ".join(f"`{k}` {t}" for k, _, t in SUB_ORDER_FIELDS)


def parse_sub_orders(msgs: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Parse JSON sub-order messages into typed rows with a ``rejected`` column.

    The payload must be exactly one JSON object; integer fields read as JSON strings,
    floats or null are NULL (the JSON reader's partial results), and so are text
    fields that are not JSON strings. A ``timestamp`` beyond the range of
    timestamps gives a NULL ``ts``. A message is
    accepted when all of :data:`SUB_ORDER_REQUIRED` are integers; otherwise
    every parsed column is NULL and ``rejected`` holds the payload. ``ts`` is
    the ``timestamp`` key in epoch milliseconds. Other columns of ``msgs``
    (offset, partition) are kept in front.
    """
    parsed = F.from_json(F.col(payload_col), SUB_ORDER_JSON_SCHEMA, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    payload = F.col(payload_col)
    # text after the object makes the enclosing list invalid or longer
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    ok = alone & payload.rlike(r"^\s*\{")
    for key in SUB_ORDER_REQUIRED:
        ok = ok & F.col("_j").getField(key).isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    keep = [c for c in msgs.columns if c != payload_col]

    def typed(key: str, kind: str) -> Column:
        is_text = F.schema_of_variant(F.variant_get("_v", f"$.{key}", "variant")) == "STRING"
        return F.col("_j").getField(key) if kind != "STRING" else F.when(is_text, F.col("_j").getField(key))

    cols = [F.when(ok, typed(k, kind)).alias(name) for k, name, kind in SUB_ORDER_FIELDS if k != "timestamp"]
    millis = F.col("_j").getField("timestamp")
    in_range = millis.between(-MAX_MILLIS, MAX_MILLIS)
    return (msgs.withColumns({"_j": parsed, "_v": F.try_parse_json(payload)})
            .select(*keep, *cols,
                    F.when(ok & in_range, ts_from_millis(millis)).alias("ts"),
                    F.when(~ok, F.col(payload_col)).alias("rejected")))


def accepted_sub_orders(msgs: DataFrame) -> DataFrame:
    """Parsed sub-orders that were accepted."""
    return parse_sub_orders(msgs).where(F.col("rejected").isNull())
