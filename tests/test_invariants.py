"""Invariants that hold on any log, checked on the small and the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tillwright.operators import close, intraday, reconcile, sales
from tillwright.sources.tables import Tables

FOLDERS = ["sf0.001", "odd"]


def _tables(spark, data_root, folder):
    return Tables(spark, os.path.join(data_root, folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_control_totals_add_up(spark, data_root, folder):
    t = _tables(spark, data_root, folder)
    items = sales.daily_item_sales(t.trans_log)
    totals = sales.daily_totals(items)
    days = totals.filter(F.col("trans_date").isNotNull()).groupBy("store_id").agg(
        F.sum("records").alias("records"), F.sum("gross").alias("gross"), F.sum("net").alias("net")
    )
    overall = totals.filter(F.col("trans_date").isNull()).select("store_id", "records", "gross", "net")
    assert rows_of(days.collect()) == rows_of(overall.collect())
    by_items = items.groupBy("store_id").agg(F.count(F.lit(1)), F.sum("gross"))
    assert rows_of(by_items.collect()) == rows_of(overall.select("store_id", "records", "gross").collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_lane_tenders_sum_to_store_tenders(spark, data_root, folder):
    t = _tables(spark, data_root, folder)
    lanes = close.lane_tender_report(t.trans_log, t.tenders).groupBy(
        "store_id", "trans_date", "group_label"
    ).agg(F.sum("lines"), F.sum("value"))
    store = close.tender_report(t.trans_log, t.tenders).select(
        "store_id", "trans_date", "group_label", "lines", "value"
    )
    assert rows_of(lanes.collect()) == rows_of(store.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_intraday_total_is_sum_of_buckets(spark, data_root, folder):
    t = _tables(spark, data_root, folder)
    out = intraday.intraday_sales(t.trans_log)
    buckets = out.filter(F.col("bucket_start").isNotNull()).groupBy("store_id", "trans_date").agg(
        F.sum("total")
    )
    totals = out.filter(F.col("bucket_start").isNull()).select("store_id", "trans_date", "total")
    assert rows_of(buckets.collect()) == rows_of(totals.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_purge_keeps_plus_removes_equals_input(spark, data_root, folder):
    t = _tables(spark, data_root, folder)
    lane = t.lane_log
    verdicts = reconcile.reconcile(lane, t.trans_log)
    kept = reconcile.purge_verified(lane, verdicts).count()
    matched = verdicts.filter("verdict = 'MATCH'").agg(F.coalesce(F.sum("lane_rows"), F.lit(0))).first()[0]
    assert lane.count() - kept == matched
