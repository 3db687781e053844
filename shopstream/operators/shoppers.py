"""What single shoppers do over time: visits, returning visitors, purchases after a view.

Input rows are ingested clickstream rows (``user_id, item_id, behavior, ts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.timecols import HOUR_US, day_of, duration_us, micros
from shopstream.operators.gmv import BUSINESS_UTC_OFFSET_HOURS
from shopstream.operators.sequence import time_bucket
from shopstream.operators.traffic import PAGE_VIEW, page_view_rows
from shopstream.operators.windows import top_n

BUY = "buy"
ACTIONS_PER_TASK = 500_000  # keeps the memory of a task the same for any number of actions
PAIRS_PER_TASK = 2_000_000


def sessions(behavior: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Visits: a user's actions that each come less than ``gap`` after the one before.

    A user's actions are split hour by hour, so that no task has to sort all that a
    crawler did. What continues a visit from hour to hour is found on one row per
    user and hour, and the actions themselves stay where their hour is.
    """
    is_a = lambda kind: F.count(F.when(F.col("behavior") == kind, 1))
    by_hour, pause = ["user_id", "hour"], F.lit(duration_us(gap))
    far = lambda ts, before: micros(ts) - micros(before) >= pause
    actions = (behavior.select("user_id", time_bucket("ts", HOUR_US).alias("hour"), "ts", "item_id", "behavior")
               .repartition(16 + behavior.count() // ACTIONS_PER_TASK, *by_hour).groupBy(*by_hour, "ts", "item_id")
               .agg(F.count("*").alias("actions"), is_a(PAGE_VIEW).alias("views"), is_a(BUY).alias("buys")))
    in_hour = Window.partitionBy(*by_hour).orderBy("ts")
    before = actions.withColumn("before", F.lag("ts").over(in_hour))
    opened = before.withColumn("opened", F.when(far("ts", "before"), F.col("ts"))).drop("before")  # after a pause in the same hour

    hours = opened.groupBy(*by_hour).agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.max("opened").alias("opened"))
    of_user = Window.partitionBy("user_id").orderBy("hour")
    hours = hours.withColumn("before", F.lag("last").over(of_user))
    hours = hours.withColumn("begins", F.when(F.col("before").isNull() | far("first", "before"), F.col("first")))
    earlier = F.last(F.coalesce("opened", "begins"), ignorenulls=True).over(of_user.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select(*by_hour, F.coalesce("begins", earlier).alias("entered"))

    so_far = F.max("opened").over(in_hour.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    placed = opened.withColumn("opened", so_far).join(hours, by_hour, "left")
    return (placed.groupBy("user_id", F.coalesce("opened", "entered").alias("session_start"), "item_id")
            .agg(F.max("ts").alias("ts"), *[F.sum(c).alias(c) for c in ("actions", "views", "buys")])
            .groupBy("user_id", "session_start")
            .agg(F.max("ts").alias("session_end"), F.sum("actions").alias("actions"), F.count("item_id").alias("items"),
                 F.sum("views").alias("views"), F.sum("buys").alias("buys")))


def retention(behavior: DataFrame, offset_hours: int = BUSINESS_UTC_OFFSET_HOURS) -> DataFrame:
    """Per day of a first view, how many of its new visitors view something ``days_later`` days later.

    A user is one row with the set of days on which they came, which the calendar bounds.
    """
    users = (page_view_rows(behavior).groupBy("user_id")
             .agg(F.collect_set(day_of("ts", offset_hours)).alias("days")))
    visits = users.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = (visits.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
              .agg(F.count("*").alias("visitors")))
    new = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return (counts.withColumn("new_visitors", new)
            .select("first_day", "days_later", "new_visitors", "visitors",
                    (F.col("visitors") / F.col("new_visitors")).alias("retention")))


def bought_after_viewing(behavior: DataFrame, n: int = 3) -> DataFrame:
    """Per viewed item the ``n`` other items that most of its viewers bought at or after their first view of it.

    Each user counts once per pair. Users without a purchase, such as crawlers,
    leave before pairs are formed. The number of tasks follows the number of actions
    and pairs, so that the memory of a task does not.
    """
    actions = behavior.where(F.col("behavior").isin(PAGE_VIEW, BUY)).select("user_id", "item_id", "behavior", "ts")
    times = actions.repartition(16 + behavior.count() // ACTIONS_PER_TASK, "user_id").groupBy("user_id", "item_id").agg(
        F.min(F.when(F.col("behavior") == PAGE_VIEW, F.col("ts"))).alias("first_view"),
        F.max(F.when(F.col("behavior") == BUY, F.col("ts"))).alias("last_buy"))
    views = times.where(F.col("first_view").isNotNull()).select("user_id", "item_id", "first_view")
    buys = times.where(F.col("last_buy").isNotNull()).select("user_id", F.col("item_id").alias("bought_item_id"), "last_buy")
    of_user = times.groupBy("user_id").agg((F.count("first_view") * F.count("last_buy")).alias("pairs"))
    most = of_user.agg(F.coalesce(F.sum("pairs"), F.lit(0))).first()[0]
    pairs = (views.join(buys, "user_id")
             .where((F.col("item_id") != F.col("bought_item_id")) & (F.col("last_buy") >= F.col("first_view")))
             .select("item_id", "bought_item_id").repartition(16 + most // PAIRS_PER_TASK, "item_id", "bought_item_id")
             .groupBy("item_id", "bought_item_id").agg(F.count("*").alias("buyers")))
    best = top_n(pairs, ["item_id"], [F.desc("buyers"), F.asc("bought_item_id")], n)
    viewers = views.groupBy("item_id").agg(F.count("*").alias("viewers"))
    return best.join(viewers, "item_id").select("item_id", "rank", "bought_item_id", "buyers", "viewers")
