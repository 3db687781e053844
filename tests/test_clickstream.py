import pytest

from shopstream.plans import clickstream, reference_sql

from tests.helpers import assert_same

EXACT = [
    "item_view_counts", "hot_items_report", "hot_items_leaderboard", "hot_items_by_category",
    "hourly_page_views", "hourly_unique_visitors", "hourly_traffic_summary",
    "running_unique_visitors", "hourly_behavior_counts",
]


def test_ingest_behavior(spark, odd):
    assert_same(clickstream.ingest_behavior_table(spark, odd), odd, reference_sql("ingest_behavior"))
