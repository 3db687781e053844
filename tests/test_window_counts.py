"""How sliding windows are counted."""

import pytest
from pyspark.sql import functions as F

from shopstream.operators import traffic, windows
from shopstream.operators.windows import sliding_counts


def test_rows_are_summed_up_once_before_the_running_sum(spark):
    rows = spark.range(40).select((F.col("id") % 3).alias("item"), F.timestamp_seconds(F.col("id") * 7 - 90).alias("ts"))
    counts = sliding_counts(rows, ["item"], "ts", "1 minute", "10 seconds", "n")
    # One aggregation before and one after the shuffle: each keeps a table of its groups in a task's memory.
    assert counts._jdf.queryExecution().sparkPlan().toString().count("HashAggregate") == 2
    native = rows.groupBy(F.window("ts", "1 minute", "10 seconds").alias("w"), "item").count()
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, native.select("w.start", "w.end", "item", "count").collect()))


@pytest.mark.parametrize("rank", [traffic.hot_items, traffic.hot_items_by_category])
def test_rankings_take_more_tasks_for_more_views(spark, monkeypatch, rank):
    monkeypatch.setattr(windows, "COUNTS_PER_TASK", 100)
    views = spark.range(50).select(F.timestamp_seconds(F.col("id") * 60).alias("ts"), (F.col("id") % 5).alias("item_id"),
                                   F.lit(1).alias("category_id"))
    ranking = rank(views)
    assert f", {16 + 50 * 12 // 100})" in ranking._jdf.queryExecution().executedPlan().toString()
    assert ranking.groupBy("window_end").count().where("count > 3").isEmpty() and ranking.count() > 0


def exchanges(df):
    return [line.split("Exchange ")[1].split("(")[0] for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
            if "Exchange " in line]


def test_views_are_counted_where_they_were_dealt_to(spark):
    at = F.timestamp_seconds(F.col("id") * 60)
    views = spark.range(50).select(at.alias("ts"), (F.col("id") % 5).alias("item_id"), F.concat(F.lit("/"), F.col("id") % 5).alias("url"))
    for ranking in (traffic.hot_items(views), traffic.hot_urls(views)):
        assert len(exchanges(ranking)) == 2   # by key and block, then what is ranked by window
        plan = ranking._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" not in plan[plan.rindex("Exchange "):]   # no task adds up a whole file


def test_a_complete_url_ranking_shuffles_runs_and_not_windows(spark):
    rows = spark.range(300).select(F.timestamp_seconds(F.col("id") * F.col("id") % 4000 - 900).alias("ts"),
                                   F.concat(F.lit("/"), F.col("id") % 7).alias("url"))
    ranking = traffic.hot_urls(rows, n=None, size="1 minute", slide="5 seconds")
    assert exchanges(ranking) == ["hashpartitioning"] * 2
    assert "hashpartitioning(span" in ranking._jdf.queryExecution().executedPlan().toString()
    native = rows.groupBy(F.window("ts", "1 minute", "5 seconds").alias("w"), "url").count()
    native = windows.top_n(native, ["w"], [F.desc("count"), F.asc("url")], None).select("w.start", "w.end", "rank", "url", "count")
    assert sorted(map(tuple, ranking.collect())) == sorted(map(tuple, native.collect()))
