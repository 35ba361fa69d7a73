"""One made-up store day worked through by hand, end to end: item sales, control totals,
every close section, the checksum, intraday buckets, the closing sale's inventory
deltas and the lane-day fingerprints. Also the worked barcode, member and catalog cases.
"""

import datetime as dt
import json
from decimal import Decimal as D

from pyspark.sql import functions as F

from tests.rows import log
from tillwright.functions.codes import with_outside_upc
from tillwright.operators import close, intraday, inventory, reconcile, sales

DAY = dt.date(2024, 3, 4)
# time, register, cashier, trans, type, subtype, status, upc, description, dept, qty, scale,
# total, discountable, percent, memType. All values are made up for the test.
GOLDEN = [
    ("09:05:00", 1, 10, 1, "I", "", "", "0074808300001", "Water", 101, "2", 0, "10.00", 1, 10, 10),
    ("09:05:10", 1, 10, 1, "I", "", "", "0000000004011", "Bananas", 105, "1.5", 1, "3.00", 1, 10, 10),
    ("09:05:20", 1, 10, 1, "D", "", "", "5.00DP121", "Equity", 121, "1", 0, "5.00", 0, 10, 10),
    ("09:05:30", 1, 10, 1, "S", "", "", "DISCOUNT", "", 0, "0", 0, "-1.30", 0, 10, 10),
    ("09:05:30", 1, 10, 1, "A", "", "", "TAX", "", 0, "0", 0, "0.00", 0, 10, 10),
    ("09:05:40", 1, 10, 1, "T", "DC", "", "0", "Debit", 0, "0", 0, "-36.70", 0, 10, 10),
    ("09:05:40", 1, 10, 1, "T", "DC", "", "0", "Cash Back", 0, "0", 0, "20.00", 0, 10, 10),
    ("13:15:00", 2, 11, 1, "I", "", "", "0000000000301", "Soap", 106, "10", 0, "20.00", 1, 0, 0),
    ("13:15:05", 2, 11, 1, "A", "", "", "TAX", "", 0, "0", 0, "1.33", 0, 0, 0),
    ("13:15:10", 2, 11, 1, "T", "CA", "", "0", "Cash", 0, "0", 0, "-21.33", 0, 0, 0),
    ("13:20:00", 1, 10, 2, "I", "", "X", "0074808300001", "Water", 101, "1", 0, "5.00", 1, 0, 0),
    ("13:29:59", 1, 9999, 1, "I", "", "", "0074808300001", "Water", 101, "1", 0, "7.00", 1, 0, 0),
    ("14:00:00", 99, 10, 1, "I", "", "", "0000000000301", "Soap", 106, "2", 0, "4.00", 1, 0, 0),
]
DEPARTMENTS = [(101, "Grocery"), (105, "Produce"), (106, "Household"), (121, "Equity")]
TENDERS = [("CA", "Cash"), ("CK", "Check"), ("CC", "Credit"), ("DC", "Debit"), ("EF", "EBT")]


def golden_rows(rows=GOLDEN):
    out = []
    for i, (t, reg, emp, tn, ty, sub, st, upc, desc, dept, qty, scale, total, disc, pct, mt) in enumerate(rows):
        out.append(dict(
            datetime=dt.datetime.combine(DAY, dt.time.fromisoformat(t)), register_no=reg, emp_no=emp,
            trans_no=tn, trans_id=i + 1, trans_type=ty, trans_subtype=sub, trans_status=st, upc=upc,
            description=desc, department=dept, quantity=qty, scale=scale, total=total,
            discountable=disc, percentDiscount=pct, memType=mt,
        ))
    return out


def _lookups(spark):
    return (
        spark.createDataFrame(DEPARTMENTS, "dept_no int, dept_name string"),
        spark.createDataFrame(TENDERS, "TenderCode string, TenderName string"),
    )


def test_item_sales_and_totals(spark):
    lines = log(spark, *golden_rows())
    got = {
        r["item_key"]: (r["quantity"], r["gross"], r["member_discount"], r["senior_discount"])
        for r in sales.daily_item_sales(lines).collect()
    }
    assert got == {
        "0074808300001": (D("2.000"), D("10.00"), D("0.5000"), D("0.5000")),
        "0000000004011": (D("1.500"), D("3.00"), D("0.1500"), D("0.1500")),
        "9999999999121": (D("1.000"), D("5.00"), D("0.0000"), D("0.0000")),
        "0000000000301": (D("10.000"), D("20.00"), D("0.0000"), D("0.0000")),
    }
    totals = sales.daily_totals(sales.daily_item_sales(lines)).filter(F.col("trans_date").isNotNull()).first()
    assert (totals["records"], totals["gross"], totals["net"]) == (4, D("38.00"), D("36.7000"))
    assert (totals["reported_gross"], totals["reported_net"]) == (D("33.00"), D("31.7000"))


def test_close_sections_and_checksum(spark):
    lines = log(spark, *golden_rows())
    departments, tenders = _lookups(spark)
    dept = {r["group_label"]: (r["items"], r["value"]) for r in close.department_report(lines, departments).collect()}
    assert dept == {
        "101 Grocery": (D("2.000"), D("10.00")), "105 Produce": (D("1.000"), D("3.00")),
        "106 Household": (D("10.000"), D("20.00")), "121 Equity": (D("1.000"), D("5.00")),
    }
    tax = {r["group_label"]: (r["lines"], r["value"]) for r in close.tax_report(lines).collect()}
    assert tax == {"Non-taxed": (1, D("0.00")), "Taxed": (1, D("1.33"))}
    disc = {r["group_label"]: (r["lines"], r["value"]) for r in close.discount_report(lines).collect()}
    assert disc == {"10%": (1, D("1.30"))}
    tend = {r["group_label"]: (r["lines"], r["value"]) for r in close.tender_report(lines, tenders).collect()}
    assert tend == {"Cash": (2, D("1.33")), "Debit": (1, D("36.70"))}
    lane = {
        (r["register_no"], r["group_label"]): (r["lines"], r["value"])
        for r in close.lane_tender_report(lines, tenders).collect()
    }
    assert lane == {(1, "Cash"): (1, D("-20.00")), (1, "Debit"): (1, D("36.70")), (2, "Cash"): (1, D("21.33"))}
    c = close.close_checksum(lines).first()
    assert (c["department_value"], c["tax_value"], c["discount_value"], c["tender_value"]) == (
        D("38.00"), D("1.33"), D("1.30"), D("38.03"))
    assert c["checksum"] == 0 and c["balanced"]
    order = [(r["section"], r["group_label"]) for r in
             close.close_report(lines, departments, tenders).orderBy("line_no").collect()]
    assert order == [
        ("department", "101 Grocery"), ("department", "105 Produce"), ("department", "106 Household"),
        ("department", "121 Equity"), ("tax", "Non-taxed"), ("tax", "Taxed"), ("discount", "10%"),
        ("tender", "Cash"), ("tender", "Debit"),
    ]


def test_variations(spark):
    departments, tenders = _lookups(spark)
    # Lane 2 cancelled: it leaves the item sales but stays in the close.
    cancelled = [dict(r, trans_status="Z") if r["register_no"] == 2 else r for r in golden_rows()]
    keys = {r["item_key"] for r in sales.daily_item_sales(log(spark, *cancelled)).collect()}
    assert "0000000000301" not in keys
    assert close.close_checksum(log(spark, *cancelled)).first()["balanced"]
    # Lane 2's tender line lost: the day is off by its amount.
    no_tender = [r for r in golden_rows() if not (r["register_no"] == 2 and r["trans_type"] == "T")]
    assert close.close_checksum(log(spark, *no_tender)).first()["checksum"] == D("21.33")
    # Departments without a lookup row share one '' row.
    moved = golden_rows()
    moved[0]["department"], moved[1]["department"] = 198, 199
    dept = {r["group_label"]: (r["items"], r["value"]) for r in
            close.department_report(log(spark, *moved), departments).collect()}
    assert dept[""] == (D("3.000"), D("13.00"))


def test_intraday_buckets(spark):
    got = {r["label"]: r["total"] for r in intraday.intraday_sales(log(spark, *golden_rows())).collect()}
    assert got == {" 9:00AM": D("18.00"), " 1:15PM": D("32.00"), " 2:00PM": D("4.00"), "Total": D("54.00")}


def test_closing_sale_deltas(spark):
    lines = log(spark, *golden_rows(), table="lane_log")
    got = {(r["register_no"], r["code"]): r["quantity"] for r in inventory.latest_sale_deltas(lines).collect()}
    # Lane 1's newest row belongs to the training cashier, so it sends nothing.
    assert got == {(2, "301"): D("10.000"), (99, "301"): D("2.000")}


def test_fingerprints_and_purge(spark):
    lane = log(spark, *golden_rows(), table="lane_log")
    fp = {r["register_no"]: (r["first_time"].time().isoformat(), r["last_time"].time().isoformat(),
                             r["quantity"], r["total"], r["rows"])
          for r in reconcile.day_fingerprints(lane).collect()}
    assert fp == {
        1: ("09:05:00", "13:29:59", D("6.50"), D("12.00"), 9),
        2: ("13:15:00", "13:15:10", D("10.00"), D("0.00"), 3),
        99: ("14:00:00", "14:00:00", D("2.00"), D("4.00"), 1),
    }
    rows = golden_rows()
    lane2 = [i for i, r in enumerate(rows) if r["register_no"] == 2]
    archived = [r for i, r in enumerate(rows) if r["register_no"] != 99 and i != lane2[-1]]
    verdicts = reconcile.reconcile(lane, log(spark, *archived))
    assert {r["register_no"]: r["verdict"] for r in verdicts.collect()} == {1: "MATCH", 2: "MISMATCH", 99: "MISMATCH"}
    assert reconcile.purge_verified(lane, verdicts).count() == 4


def test_worked_barcodes(spark):
    cases = {
        "0074808300001": "748083000011", "0003600029145": "036000291452",
        "0400638133393": "4006381333931", "0000000099999": "99999", "0000000100000": "1000009",
        "0000010000000": "000100000009", "9999999999121": "9999999999121",
    }
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    assert dict(with_outside_upc(df, "c", "o").collect()) == cases


def _feed(spark, keys, rows):
    body = json.dumps({"keys": keys, "data": rows})
    return spark.createDataFrame([(1, dt.datetime(2024, 3, 4, 6), body)], "doc_id bigint, fetched_at timestamp_ntz, body string")
