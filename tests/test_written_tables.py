"""Jobs that write tables: what is on disk afterwards, also for empty feeds."""

import os

import pytest
from pyspark.sql import functions as F

from shopstream.plans import adclicks, clickstream, logins, marketing, orderpay, suborders, weblog
from shopstream.sources.tables import SCHEMAS

from tests.helpers import spark_rows

TABLES = [adclicks.capped_ad_clicks, adclicks.click_blacklist, clickstream.hourly_page_views,
          clickstream.hourly_unique_visitors, logins.login_fail_alerts, logins.login_fail_pattern,
          marketing.marketing_by_channel, marketing.marketing_total, orderpay.match_payments,
          orderpay.order_pay_pattern, orderpay.order_status, orderpay.reconcile_payments, clickstream.hot_items_report,
          weblog.hot_urls_report, adclicks.ad_geo_statistics, suborders.site_daily_gmv]
INGESTS = [adclicks.ingest_ad_clicks_table, clickstream.ingest_behavior_table, logins.ingest_logins_table,
           orderpay.ingest_orders_table, orderpay.ingest_receipts_table, suborders.ingest_sub_orders,
           weblog.ingest_access_log]


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("no-rows"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", INGESTS, ids=lambda j: j.__name__)
def test_bad_rows_go_to_quarantine(spark, odd, scratch, job):
    result = job(spark, odd, f"{scratch}/t")
    bad = F.col("rejected").isNotNull() if "rejected" in result.columns else ~F.col("valid")
    for route, rows in (("quarantine", result.where(bad)), ("curated", result.where(~bad))):
        path = f"{scratch}/t/route={route}"
        written = spark.read.parquet(path).count() if os.path.exists(path) else 0
        assert written == rows.count()


def test_rewriting_replaces_and_splits_by_status(spark, sf_small, scratch):
    first = spark_rows(orderpay.order_pay_pattern(spark, sf_small, f"{scratch}/t"))
    assert spark_rows(orderpay.order_pay_pattern(spark, sf_small, f"{scratch}/t")) == first
    assert {d for d in os.listdir(f"{scratch}/t") if "=" in d} == {"status=paid", "status=timeout"}


def test_side_outputs(spark, odd, scratch):
    def written(job, name):
        return spark_rows(spark.read.parquet(f"{scratch}/{job}/{name}"))

    ranking = clickstream.hot_items_report(spark, odd, f"{scratch}/items")
    assert written("items", "ranking") == spark_rows(ranking)
    assert written("items", "leaderboard") == spark_rows(clickstream.hot_items_leaderboard(spark, odd))
    ranking = weblog.hot_urls_report(spark, odd, f"{scratch}/urls")
    assert written("urls", "ranking") == spark_rows(ranking)
    assert written("urls", "leaderboard") == spark_rows(weblog.hot_urls_leaderboard(spark, odd))
    bad = weblog.log_lines(spark, odd).where("rejected is not null").select("line_no", "rejected")
    assert written("urls", "rejected") == spark_rows(bad) and bad.count()
    counts = adclicks.ad_geo_statistics(spark, odd, f"{scratch}/ads")
    assert written("ads", "counts") == spark_rows(counts)
    assert written("ads", "blacklist") == spark_rows(adclicks.click_blacklist(spark, odd))
    totals = suborders.site_daily_gmv(spark, odd, f"{scratch}/gmv")
    assert written("gmv", "totals") == spark_rows(totals)
    bad = suborders.parsed_sub_orders(spark, odd).where("rejected is not null").select("msg_offset", "rejected")
    assert written("gmv", "rejected") == spark_rows(bad) and bad.count()
    orderpay.order_status(spark, odd, f"{scratch}/orders")
    orderpay.reconcile_payments(spark, odd, f"{scratch}/receipts")
    assert "status=timeout" in os.listdir(f"{scratch}/orders") and "status=matched" in os.listdir(f"{scratch}/receipts")


def test_fail_fast_ends_at_a_bad_line(spark, odd, scratch):
    with pytest.raises(Exception, match="malformed line"):
        weblog.ingest_access_log(spark, odd, f"{scratch}/t", fail_fast=True)


@pytest.mark.parametrize("job", TABLES + INGESTS, ids=lambda j: j.__name__)
def test_empty_feeds_give_empty_tables(spark, no_rows, scratch, job):
    assert job(spark, no_rows, f"{scratch}/t").count() == 0
