"""Source helpers: the per-day JDBC split and recollation of string columns."""

import datetime as dt

import pytest

from tillwright.operators import collation
from tillwright.sources.jdbc import day_predicates


def test_day_predicates_cover_each_day_once():
    preds = day_predicates("trans_date", dt.date(2026, 2, 27), dt.date(2026, 3, 2))
    assert preds == [
        "trans_date = '2026-02-27'", "trans_date = '2026-02-28'",
        "trans_date = '2026-03-01'", "trans_date = '2026-03-02'",
    ]
    assert day_predicates("d", dt.date(2026, 1, 1), dt.date(2026, 1, 1)) == ["d = '2026-01-01'"]
    with pytest.raises(ValueError):
        day_predicates("d", dt.date(2026, 1, 2), dt.date(2026, 1, 1))


def test_recollate_merges_case_and_accents(spark):
    # Made-up brand names differing only by case and accents.
    df = spark.createDataFrame(
        [("Café", 1), ("cafe", 2), ("CAFE", 3), ("Tea", 4), (None, 5)], "brand string, n int"
    )
    out = collation.recollate(df)
    assert out.schema["n"].dataType.simpleString() == "int"
    assert out.groupBy("brand").count().count() == 3  # café, tea and null
    report = {r["column_name"]: r for r in collation.collation_report("t", df).collect()}
    assert list(report) == ["brand"]
    assert (report["brand"]["distinct_values"], report["brand"]["distinct_collated"]) == (4, 2)
    # Columns already on the target collation, or not on a listed one, stay as they are.
    again = collation.recollate(out)
    assert again.schema == out.schema
    untouched = collation.recollate(df, only_from=("UTF8_LCASE",))
    assert untouched.schema == df.schema
