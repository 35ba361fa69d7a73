"""Batch jobs over a folder of point-of-sale tables.

Each job takes ``(spark, source)``, where ``source`` is the folder holding the
tables as ``<name>.parquet``, and returns a DataFrame. Parameters that the
operators take (dates, as-of times) default to values derived from the data
itself, never from the clock, so a rerun over the same tables gives the same
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators import close, devices, intraday, inventory, masterdata, members, merge, nightly, reconcile, sales
from tillwright.sources import feeds
from tillwright.sources.tables import Tables

EXPORT_SOURCE = "office"


def last_day(lines: DataFrame):
    """Scalar-subquery column: the last trans_date of a log."""
    return lines.select(F.max("trans_date")).scalar()


# Item sales -----------------------------------------------------------------

def daily_item_sales(spark: SparkSession, source: str) -> DataFrame:
    """Per store, day and item: quantity sold, gross sales and the member and senior discounts."""
    return sales.daily_item_sales(Tables(spark, source).trans_log)


def all_tiers_item_sales(spark: SparkSession, source: str) -> DataFrame:
    """Daily item sales over the office archive and the lane-days that it has not received yet."""
    t = Tables(spark, source)
    return sales.daily_item_sales(merge.all_lines(t.trans_log, t.lane_log))


def daily_totals(spark: SparkSession, source: str) -> DataFrame:
    """Control totals of the daily item sales per store and day, and per store overall."""
    return sales.daily_totals(daily_item_sales(spark, source))


def sales_export(spark: SparkSession, source: str, since=None) -> DataFrame:
    """The outside sales export rows (check-digit UPC per store and day), from ``since`` on."""
    return sales.sales_export(Tables(spark, source).trans_log, EXPORT_SOURCE, start=since)


def sales_day_payloads(spark: SparkSession, source: str) -> DataFrame:
    """One JSON document per store-day of the sales export, replacing that day downstream."""
    return sales.sales_payloads(sales_export(spark, source))


def merchandise_item_keys(spark: SparkSession, source: str) -> DataFrame:
    """Every distinct code and department sold: merchandise or not, open ring or not, item key."""
    return sales.merchandise_item_keys(Tables(spark, source).trans_log)


def barcode_normalize(spark: SparkSession, source: str) -> DataFrame:
    """Each catalog code beside the check-digit form outside catalogs join on."""
    return sales.barcode_normalize(Tables(spark, source).products)


# End-of-day close -------------------------------------------------------------

def department_report(spark: SparkSession, source: str) -> DataFrame:
    """End-of-day department section: items and sales value per department and store-day."""
    t = Tables(spark, source)
    return close.department_report(t.trans_log, t.departments)


def tax_report(spark: SparkSession, source: str) -> DataFrame:
    """End-of-day tax section: count and sum of taxed and non-taxed tax lines per store-day."""
    return close.tax_report(Tables(spark, source).trans_log)


def discount_report(spark: SparkSession, source: str) -> DataFrame:
    """End-of-day discount section: basket discounts per percent and store-day."""
    return close.discount_report(Tables(spark, source).trans_log)


def tender_report(spark: SparkSession, source: str) -> DataFrame:
    """End-of-day tender section: money taken per tender name and store-day, cash back against cash."""
    t = Tables(spark, source)
    return close.tender_report(t.trans_log, t.tenders)


def lane_tender_report(spark: SparkSession, source: str) -> DataFrame:
    """The tender section per register: what each lane took per tender name and store-day."""
    t = Tables(spark, source)
    return close.lane_tender_report(t.trans_log, t.tenders)


def close_history(spark: SparkSession, source: str) -> DataFrame:
    """Section totals of the close for every store and every day of the log's range, empty days as zeros."""
    t = Tables(spark, source)
    return close.close_history(t.trans_log, t.departments, t.tenders)


def close_checksum(spark: SparkSession, source: str) -> DataFrame:
    """Per store-day: departments + tax - discounts - tenders, and whether it balances to the cent."""
    return close.close_checksum(Tables(spark, source).trans_log)


def close_range_report(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """The close of each store for a range of days (default: the last eight): groups, totals, checksums."""
    t = Tables(spark, source)
    return close.close_range_report(t.trans_log, t.departments, t.tenders, start, end)


def close_history_by_lane(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Tenders taken against sales due per lane and day, to find which register left a day unbalanced."""
    return close.close_history_by_lane(Tables(spark, source).trans_log, start, end)


def close_report(spark: SparkSession, source: str) -> DataFrame:
    """The printable close: all sections stacked in report order and numbered per store-day."""
    t = Tables(spark, source)
    return close.close_report(t.trans_log, t.departments, t.tenders)


def lane_close_report(spark: SparkSession, source: str, day=None) -> DataFrame:
    """The lane-side close of one day (default: the lane copy's last day).

    Per-lane tenders first, then the department, tax, discount and tender sections.
    """
    t = Tables(spark, source)
    lanes = t.lane_log
    return close.lane_close_report(
        lanes, t.departments, t.tenders, day if day is not None else last_day(lanes)
    )


def double_synced_baskets(spark: SparkSession, source: str) -> DataFrame:
    """Baskets that reached the archive more than once, which the close checksum can't show."""
    return reconcile.double_synced_baskets(Tables(spark, source).trans_log)


def unbalanced_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Baskets whose kept lines do not net to zero, to explain an unbalanced close."""
    return close.unbalanced_transactions(Tables(spark, source).trans_log)


def line_kinds(spark: SparkSession, source: str) -> DataFrame:
    """Lines, money and stock lines of each line kind per store-day, unscreened."""
    return close.line_kinds(Tables(spark, source).trans_log)


def screen_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Rows kept and dropped by each exclusion profile per store-day."""
    return close.screen_profiles(Tables(spark, source).trans_log)


# Inventory, intraday, reconciliation and nightly tables ----------------------


def inventory_deltas(spark: SparkSession, source: str) -> DataFrame:
    """Net quantity per transaction and item code of the lane copy, for the inventory system."""
    return inventory.inventory_deltas(Tables(spark, source).lane_log)


def latest_lane_line(spark: SparkSession, source: str) -> DataFrame:
    """Each lane's newest line and the transaction it belongs to."""
    return inventory.latest_line(Tables(spark, source).lane_log)


def latest_sale_deltas(spark: SparkSession, source: str) -> DataFrame:
    """Inventory deltas of the sale that just closed on each lane."""
    return inventory.latest_sale_deltas(Tables(spark, source).lane_log)


def inventory_on_hand(spark: SparkSession, source: str) -> DataFrame:
    """Stock per store and item: the latest shelf count less what sold since."""
    t = Tables(spark, source)
    return inventory.inventory_on_hand(t.stock_counts, t.trans_log)


def intraday_sales(spark: SparkSession, source: str) -> DataFrame:
    """Sales per quarter hour of each store-day, with a day total."""
    return intraday.intraday_sales(Tables(spark, source).trans_log)


def day_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Per lane-day fingerprints of the lane copy and of the office archive, stacked by side."""
    t = Tables(spark, source)
    return reconcile.both_fingerprints(t.lane_log, t.trans_log)


def purge_range(spark: SparkSession, source: str, days=None, end=None) -> DataFrame:
    """Per lane, the days a purge run covers: from its first day for ``days`` days or through ``end``."""
    return reconcile.purge_range(Tables(spark, source).lane_log, days, end)


def archive_reconcile(spark: SparkSession, source: str, end=None) -> DataFrame:
    """A verdict per lane-day: MATCH when the archive holds the lane's copy.

    MISMATCH when it does not, NO_LOCAL_DATA when the lane copy has no rows that day.
    """
    t = Tables(spark, source)
    return reconcile.reconcile(t.lane_log, t.trans_log, end)


def reconcile_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per store: lane-days found, matched and mismatched, and the rows a purge would remove."""
    return reconcile.reconcile_summary(archive_reconcile(spark, source))


def retention_tiers(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Rows, days and total of the clean sales log per store in each retention tier.

    The tiers are today, the last 15 days, the last 92 days and all time.
    """
    return nightly.retention_tiers(Tables(spark, source).trans_log, as_of)


def last_sold(spark: SparkSession, source: str) -> DataFrame:
    """When each catalog item last sold (null if never)."""
    t = Tables(spark, source)
    return nightly.last_sold(t.products, t.trans_log)


def product_quarter_summary(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Weekly and whole-quarter quantity and sales per item for the previous calendar quarter."""
    return nightly.product_quarter_summary(Tables(spark, source).trans_log, as_of)


def cashier_performance(spark: SparkSession, source: str) -> DataFrame:
    """Per store, day and cashier: baskets, items, sales, seconds ringing and average basket."""
    return nightly.cashier_performance(Tables(spark, source).trans_log)


def account_history(spark: SparkSession, source: str) -> DataFrame:
    """House-charge net per card and day, with the running balance."""
    return nightly.account_history(Tables(spark, source).trans_log)


def equity_history(spark: SparkSession, source: str) -> DataFrame:
    """Owner equity per card: total paid in, first and last purchase and payments."""
    return nightly.equity_history(Tables(spark, source).trans_log)


# Feeds and master data ------------------------------------------------------------


def feed_as_of(docs: DataFrame):
    """Default as-of time of a sync: the latest fetch time in its feed (a scalar subquery)."""
    return docs.select(F.max("fetched_at")).scalar()


def fold_product_text(spark: SparkSession, source: str) -> DataFrame:
    """Catalog descriptions and brands folded to printable ASCII."""
    return masterdata.fold_product_text(Tables(spark, source).products)


def member_feed_rows(spark: SparkSession, source: str) -> DataFrame:
    """Typed member rows of the feed documents, one per data row, with their feed position."""
    return feeds.member_rows(Tables(spark, source).member_feed).drop("fetched_at")


def product_feed_rows(spark: SparkSession, source: str) -> DataFrame:
    """Typed catalog rows of the feed documents, one per data row, with their feed position."""
    return feeds.product_rows(Tables(spark, source).product_feed).drop("fetched_at")


def member_feed_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Member feed rows that cannot be loaded, each with its reason and raw text."""
    return feeds.rejects(Tables(spark, source).member_feed, "member")


def feed_error_budget(spark: SparkSession, source: str) -> DataFrame:
    """Per feed: rejected and accepted rows, and whether a sync must abort."""
    t = Tables(spark, source)
    return feeds.error_budget(t.member_feed, "member").unionByName(
        feeds.error_budget(t.product_feed, "product")
    )


def conform_members(spark: SparkSession, source: str) -> DataFrame:
    """Pricing attributes of each fed member: member type, check rights, display name, card line."""
    return masterdata.conform_members(masterdata.latest_members(Tables(spark, source).member_feed))


def member_sync(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """The member pricing table after the feed and the house accounts.

    Not written; :func:`tillwright.plans.publish.member_sync` publishes it.
    """
    t = Tables(spark, source)
    docs = t.member_feed
    return masterdata.sync_members(t.custdata, masterdata.latest_members(docs), as_of if as_of is not None else feed_as_of(docs))


def member_contact_sync(spark: SparkSession, source: str) -> DataFrame:
    """The member contact table after the feed."""
    t = Tables(spark, source)
    return masterdata.sync_contacts(t.meminfo, masterdata.latest_members(t.member_feed))


def member_dates_sync(spark: SparkSession, source: str) -> DataFrame:
    """The membership dates table with an empty row for each fed card that had none."""
    t = Tables(spark, source)
    return masterdata.sync_dates(t.memdates, masterdata.latest_members(t.member_feed))


def member_patronage(spark: SparkSession, source: str) -> DataFrame:
    """Each member's purchases and discounts, the basis of patronage refunds."""
    t = Tables(spark, source)
    return members.member_patronage(t.custdata, t.trans_log)


def expired_member_discounts(spark: SparkSession, source: str) -> DataFrame:
    """Members who still shop, and get discounts, after their membership ended."""
    t = Tables(spark, source)
    return members.expired_member_discounts(t.memdates, t.trans_log, t.meminfo)


def shelf_tag_changes(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Items whose shelf tags must be printed or pulled when the catalog feed is applied."""
    return masterdata.shelf_tag_changes(Tables(spark, source).products, product_sync(spark, source, as_of))


def product_sync(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """The catalog after the feed, the short-code retirement and the sync marker.

    Not written; :func:`tillwright.plans.publish.product_sync` publishes it.
    """
    t = Tables(spark, source)
    docs = t.product_feed
    return masterdata.sync_products(t.products, docs, as_of if as_of is not None else feed_as_of(docs))


# Devices ----------------------------------------------------------------------


def device_events(spark: SparkSession, source: str) -> DataFrame:
    """Scanner-scale frames decoded into scan, weight and status events."""
    return devices.device_events(Tables(spark, source).device_frames)


def device_outages(spark: SparkSession, source: str) -> DataFrame:
    """Each silence long enough to count a scanner-scale as offline."""
    return devices.device_outages(Tables(spark, source).device_frames)


def weight_changes(spark: SparkSession, source: str) -> DataFrame:
    """Stable weights emitted only when they change, with monitor jumps flagged."""
    return devices.weight_changes(Tables(spark, source).device_frames)


def device_day_health(spark: SparkSession, source: str) -> DataFrame:
    """Per device and day: frames, scans, outages, seconds offline and the mode at day's end."""
    return devices.device_day_health(Tables(spark, source).device_frames)


def device_state(spark: SparkSession, source: str) -> DataFrame:
    """Per device after all its frames: mode, last weight, last sign of life, outages and scans."""
    return devices.device_state(Tables(spark, source).device_frames)

