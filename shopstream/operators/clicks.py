"""Ad-click fraud capping and per-province ad statistics.

Input rows are ingested ad clicks (``seq, user_id, ad_id, province, city,
ts``). The cap keeps the first ``max_clicks`` clicks of each user, ad and UTC
day, in event-time then ``seq`` order; the user's other ads and days are
unaffected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import trim_blanks
from shopstream.functions.timecols import day_of, micros
from shopstream.operators.sequence import first_n_flags
from shopstream.operators.windows import sliding_counts

MAX_CLICKS = 100
BLACKLIST_MESSAGE = "Click over {n} times today."


def flagged(clicks: DataFrame, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """All clicks with their ``day``; ``_pass`` tells which survive the cap, ``_next`` which one breaks it."""
    keyed = clicks.withColumn("day", day_of("ts")).withColumn("_us", micros("ts"))
    return first_n_flags(keyed, ["user_id", "ad_id", "day"], "_us", "seq", max_clicks)


def cap_clicks(clicks: DataFrame, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """The clicks that survive the daily cap, columns as given."""
    return flagged(clicks, max_clicks).where("_pass").select(*clicks.columns)


def click_blacklist(clicks: DataFrame, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """One warning per user, ad and day that exceeds the cap, on click ``max_clicks + 1``."""
    return warnings(flagged(clicks, max_clicks), max_clicks)


def warnings(flagged_clicks: DataFrame, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """The warnings among clicks that :func:`flagged` has seen."""
    return flagged_clicks.where("_next").select(
        "user_id", "ad_id", "day", "seq", "ts", F.lit(BLACKLIST_MESSAGE.format(n=max_clicks)).alias("message"))


def clicks_by_province(passed: DataFrame, size: str = "1 hour", slide: str = "5 seconds") -> DataFrame:
    """Clicks per trimmed province (NULL its own group) in sliding windows."""
    return sliding_counts(passed.withColumn("province", trim_blanks("province")),
                          ["province"], "ts", size, slide, "clicks")


def ad_clicks_by_province(clicks: DataFrame, max_clicks: int = MAX_CLICKS, size: str = "1 hour",
                          slide: str = "5 seconds") -> DataFrame:
    """Sliding per-province counts of the clicks that pass the cap."""
    return clicks_by_province(cap_clicks(clicks, max_clicks), size, slide)


def daily_fraud_summary(clicks: DataFrame, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """Per UTC day: clicks, passed and dropped by the cap, blacklisted pairs and users.

    Only aggregates are needed: a pair with ``c`` clicks in a day passes
    ``min(c, max_clicks)`` of them.
    """
    pairs = (clicks.groupBy("user_id", "ad_id", day_of("ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("c")))
    over = F.col("c") > max_clicks
    return (pairs.groupBy("day")
            .agg(F.sum("c").cast("long").alias("clicks"),
                 F.sum(F.least("c", F.lit(max_clicks))).cast("long").alias("passed_clicks"),
                 F.count_if(over).cast("long").alias("blacklisted_pairs"),
                 F.count_distinct(F.when(over, F.col("user_id"))).cast("long").alias("blacklisted_users"))
            .select("day", "clicks", "passed_clicks",
                    (F.col("clicks") - F.col("passed_clicks")).alias("dropped_clicks"),
                    "blacklisted_pairs", "blacklisted_users"))
