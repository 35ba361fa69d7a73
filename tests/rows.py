"""Small hand-made log rows for tests. All values are made up for the tests."""

import datetime as dt
from decimal import Decimal

from tillwright.sources.tables import schema_of

LOG_DEFAULTS = dict(
    store_id=1, datetime=dt.datetime(2026, 3, 2, 10, 0, 0), register_no=1, emp_no=7, trans_no=1,
    trans_id=1, trans_type="I", trans_subtype="", trans_status="", upc="0000000004011",
    description="Bananas", department=105, scale=0, quantity=Decimal("1.000"),
    total=Decimal("1.00"), discountable=0, percentDiscount=0, memType=0, card_no=5,
    trans_date=dt.date(2026, 3, 2),
)


def log(spark, *rows, table="trans_log"):
    """A log DataFrame from partial rows; missing fields take LOG_DEFAULTS."""
    schema = schema_of(table)
    full = []
    for r in rows:
        d = dict(LOG_DEFAULTS)
        d.update(r)
        if "datetime" in r and "trans_date" not in r:
            d["trans_date"] = r["datetime"].date()
        for k in ("quantity",):
            d[k] = None if d[k] is None else Decimal(str(d[k])).quantize(Decimal("0.001"))
        for k in ("total",):
            d[k] = None if d[k] is None else Decimal(str(d[k])).quantize(Decimal("0.01"))
        full.append(tuple(d[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def basket(trans_no, items, tenders, day=dt.date(2026, 3, 2), **extra):
    """Rows of one balanced basket: items as (upc, dept, total), tenders as (code, amount)."""
    out, t = [], dt.datetime.combine(day, dt.time(10, 0))
    line = 0
    for upc, dept, total in items:
        line += 1
        out.append(dict(trans_no=trans_no, trans_id=line, upc=upc, department=dept, total=total,
                        datetime=t + dt.timedelta(seconds=line), **extra))
    for code, amount in tenders:
        line += 1
        out.append(dict(trans_no=trans_no, trans_id=line, trans_type="T", trans_subtype=code, upc="0",
                        department=0, total=-amount, quantity=0, description="Tender",
                        datetime=t + dt.timedelta(seconds=line), **extra))
    return out
