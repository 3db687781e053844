"""App-promotion funnel counts (``user_id, behavior, channel, ts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.windows import sliding_counts

EXCLUDED_BEHAVIOR = "UNINSTALL"
TOTAL_CHANNEL = "app marketing"
TOTAL_BEHAVIOR = "total"


def without_uninstalls(events: DataFrame) -> DataFrame:
    """Drop rows whose behavior is exactly ``UNINSTALL`` (case-sensitive, untrimmed)."""
    return events.where(~F.col("behavior").eqNullSafe(F.lit(EXCLUDED_BEHAVIOR)))


def marketing_by_channel(events: DataFrame, size: str = "1 hour", slide: str = "10 seconds") -> DataFrame:
    """Events per channel and behavior (as stored) in sliding windows."""
    return sliding_counts(without_uninstalls(events), ["channel", "behavior"], "ts", size, slide, "events")


def marketing_total(events: DataFrame, size: str = "1 hour", slide: str = "10 seconds") -> DataFrame:
    """All events except uninstalls per sliding window, labelled ``app marketing`` / ``total``."""
    counts = sliding_counts(without_uninstalls(events), [], "ts", size, slide, "events")
    return counts.select("window_start", "window_end", F.lit(TOTAL_CHANNEL).alias("channel"),
                         F.lit(TOTAL_BEHAVIOR).alias("behavior"), "events")


def install_funnel(events: DataFrame) -> DataFrame:
    """Users per channel who clicked, then downloaded the app, then installed it (behaviors as stored).

    Steps count within one channel, NULL being one, and a step may come at the same
    time as the one before. Only a user's first click, the first download from then
    on and the last install matter.
    """
    key, at = ["channel", "user_id"], lambda kind: F.when(F.col("behavior") == kind, F.col("ts"))
    users = events.groupBy(*key).agg(F.min(at("CLICK")).alias("click"), F.max(at("INSTALL")).alias("install"))
    users = users.where(F.col("click").isNotNull())
    downloads = events.where(F.col("behavior") == "DOWNLOAD").select(
        F.col("channel").alias("d_channel"), F.col("user_id").alias("d_user"), F.col("ts").alias("download"))
    same = (F.col("channel").eqNullSafe(F.col("d_channel")) & (F.col("user_id") == F.col("d_user"))
            & (F.col("download") >= F.col("click")))
    steps = users.join(downloads, same, "left").groupBy(*key).agg(
        F.min("download").alias("download"), F.first("install").alias("install"))
    return steps.groupBy("channel").agg(
        F.count("*").alias("clicked"), F.count("download").alias("downloaded"),
        F.count_if(F.col("install") >= F.col("download")).alias("installed"))
