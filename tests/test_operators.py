"""Operators on small hand-made rows, including odd ones (nulls, repeats, case noise)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import basket, log
from tillwright.functions.codes import with_outside_upc
from tillwright.functions.text import fold_ascii
from tillwright.operators import close, devices, inventory, reconcile, sales


def test_outside_upc_examples(spark):
    cases = {
        "0074808300001": "748083000011",
        "0000000099999": "99999",
        "0000010000000": "000100000009",
        "0400638133393": "4006381333931",
        "9999999999105": "9999999999105",
        "12.50DP105": "12.50DP105",
        "": "",
        "0000000000000": "",
        "00000012345678901": "123456789012",
        "123456": "1234565",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "c string")
    got = dict(with_outside_upc(df, "c", "o").collect())
    assert got.pop(None) is None
    assert got == cases


def test_fold_ascii(spark):
    # Made-up names with accents, ligatures and quotes.
    cases = {
        "Crème Brûlée": "Creme Brulee",
        "ÅSA Øster": "ASA Oster",
        "Straße œuvre Æble": "Strasse oeuvre AEble",
        "“Fresh” ‘n’ ½ CO₂": "\"Fresh\" 'n' 1/2 CO2",
        "plain ascii  ": "plain ascii  ",
        "日本": "??",
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert dict(df.select("s", fold_ascii(F.col("s"))).collect()) == cases


def test_discount_shares_and_flagship(spark):
    rows = [
        dict(total=10, discountable=1, percentDiscount=10, memType=10),  # senior member
        dict(total=10, discountable=1, percentDiscount=5, memType=1),
        dict(total=-4, discountable=1, percentDiscount=5, memType=1),  # refund keeps sign
        dict(total=3, discountable=0, percentDiscount=10, memType=10),
        dict(total=3, discountable=0, percentDiscount=10, memType=10),  # repeated line counts
        dict(upc="5.00DP121", department=121, total=5, trans_type="D"),
        dict(trans_status=None, total=100),  # null status dropped
        dict(trans_status="x", total=100),  # lower-case void dropped
        dict(emp_no=9999, total=100),
        dict(register_no=99, total=100),
    ]
    out = {r["item_key"]: r for r in sales.daily_item_sales(log(spark, *rows)).collect()}
    banana = out["0000000004011"]
    assert banana["gross"] == Decimal("22.00")
    assert banana["senior_discount"] == Decimal("0.5000")
    assert banana["member_discount"] == Decimal("0.5000") + Decimal("0.5000") - Decimal("0.2000")
    assert out["9999999999121"]["gross"] == Decimal("5.00")


def test_close_checksum_balanced_and_damaged(spark):
    good = basket(1, [("0000000004011", 105, 2), ("0000000004012", 102, 3)], [("CA", 5)])
    damaged = basket(2, [("0000000004011", 105, 4)], [("CC", 4)], day=dt.date(2026, 3, 4))[:-1]
    out = {r["trans_date"]: r for r in close.close_checksum(log(spark, *good, *damaged)).collect()}
    assert out[dt.date(2026, 3, 2)]["balanced"]
    assert out[dt.date(2026, 3, 3)]["checksum"] == 0  # empty day in the range
    assert out[dt.date(2026, 3, 4)]["checksum"] == Decimal("4.00")
    assert not out[dt.date(2026, 3, 4)]["balanced"]


def test_tender_report_cash_back_and_case(spark):
    rows = basket(1, [("0000000004011", 105, 10)], [("cc", 30)]) + [
        dict(trans_no=1, trans_id=9, trans_type="T", trans_subtype="DC", upc="0", department=0,
             description=" CASH BACK ", total=20),
    ]
    tenders = spark.createDataFrame([("CA", "Cash"), ("CC", "Credit Card")], "TenderCode string, TenderName string")
    out = {r["group_label"]: r for r in close.tender_report(log(spark, *rows), tenders).collect()}
    assert out["Credit Card"]["value"] == Decimal("30.00")
    assert out["Cash"]["value"] == Decimal("-20.00")
    assert out["Cash"]["sort_key"] == 1


def test_reconcile_verdicts_and_purge(spark):
    day1, day2, day3 = (dt.datetime(2026, 3, d, 9) for d in (1, 2, 4))
    lane = log(spark, dict(datetime=day1), dict(datetime=day2), dict(datetime=day2, trans_id=2),
               dict(datetime=day3), table="lane_log")
    archive = log(spark, dict(datetime=day1), dict(datetime=day2))
    v = {r["trans_date"].day: r["verdict"] for r in reconcile.reconcile(lane, archive).collect()}
    assert v == {1: "MATCH", 2: "MISMATCH", 3: "NO_LOCAL_DATA", 4: "MISMATCH"}
    kept = reconcile.purge_verified(lane, reconcile.reconcile(lane, archive))
    assert kept.count() == 3
    assert kept.columns == lane.columns


def _frames(spark, *rows):
    base = dt.datetime(2026, 3, 1, 8)
    data = [(1, base + dt.timedelta(seconds=s), i + 1, f) for i, (s, f) in enumerate(rows)]
    return spark.createDataFrame(data, "device_id int, ts timestamp_ntz, seq bigint, frame string")


def test_device_outage_examples(spark):
    assert devices.device_outages(_frames(spark, (0, "S140"), (5, "S143"))).count() == 0
    out = devices.device_outages(_frames(spark, (0, "S11123"), (9, "S141"), (14, "S141"))).collect()
    assert [r["seconds"] for r in out] == [9.0, 5.0]


def test_weight_changes_and_reset(spark):
    frames = _frames(spark, (0, "S11100"), (1, "S11100"), (2, "S144105"), (3, "S1440103"),
                     (10, "S143"), (11, "S141"), (12, "S143"))
    got = [(r["weight"], r["flagged"]) for r in devices.weight_changes(frames).orderBy("seq").collect()]
    # 100 once; 105 flagged (jump of 5); 103 not flagged; zero after a silence emits
    # nothing; the later stable zero outside READY emits 0.
    assert got == [(100, False), (105, True), (103, False), (0, False)]


def test_device_events_decoding(spark):
    frames = _frames(spark, (0, "S08A0123"), (1, "S08A"), (2, "S030110"), (3, "S1300004"),
                     (4, "S11"), (5, "S145"), (6, "S1"))
    ev = [r["event"] for r in devices.device_events(frames).orderBy("seq").collect()]
    assert ev == ["scan", "unknown", "scanner_status", "scale_status", "unknown", "under_zero", "unknown"]


def test_stock_on_hand_splits_the_day_of_the_count(spark):
    def at(day, hour, minute=0):
        return dt.datetime(2026, 3, day, hour, minute)

    counts = spark.createDataFrame(
        [(1, "A", at(5, 12), Decimal(10), 1), (1, "A", at(5, 12), Decimal(8), 1), (1, "A", at(1, 9), Decimal(99), 1), (1, "B", at(6, 0, 5), Decimal(5), 1), (1, "C", at(7, 8), Decimal(1), None)],
        "store_id int, upc string, counted_at timestamp_ntz, on_hand decimal(12,3), counted_by int",
    )
    sold = log(
        spark,
        dict(upc="A", datetime=at(4, 20), quantity=1),  # before the count
        dict(upc="A", datetime=at(5, 12), quantity=2),  # in the same second
        dict(upc="A", datetime=at(5, 12, 1), quantity=3),
        dict(upc="A", datetime=at(6, 9), quantity=-1),  # a return
        dict(upc="A", datetime=at(6, 9), quantity=4, trans_status="X"),
        dict(upc="B", datetime=at(6, 0, 10), trans_date=dt.date(2026, 3, 5), quantity=2),  # after midnight, booked to the day before
        dict(upc="C", datetime=at(9, 9), quantity=None),
    )
    got = {r.upc: (r.counted, r.sold_since, r.on_hand) for r in inventory.inventory_on_hand(counts, sold).collect()}
    assert got == {"A": (10, 2, 8), "B": (5, 2, 3), "C": (1, 0, 1)}
