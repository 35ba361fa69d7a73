"""End-of-day close: department, tax, discount and tender sections, their checksum,
the day history with empty days, the stacked printable report, and log profiles.

All sections of a report are computed in one pass: each screened line is
tagged with the sections it belongs to (a line may count in more than one),
exploded, and aggregated once, so the whole report costs one scan and one
shuffle. The two lookups (departments, tenders) are small tables; the planner
broadcasts them when their measured size is under the broadcast threshold and
shuffles otherwise.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.codes import positive_digits
from tillwright.functions.screens import (
    PROFILES,
    between_dates,
    is_department_line,
    is_discount,
    is_sale,
    is_tax,
    is_tender,
    keep,
    valid_lines,
)
from tillwright.rules import DEFAULT_RULES, StoreRules

SECTIONS = ("department", "tax", "discount", "tender")
_ZERO2 = Decimal("0.00")
_ZERO3 = Decimal("0.000")


def tender_code(rules: StoreRules = DEFAULT_RULES) -> Column:
    """Cash back counts against cash; otherwise the tender subtype, trimmed and upper-cased."""
    cash_back = F.upper(F.trim(F.col("description"))) == rules.cash_back_description.upper()
    return F.when(F.coalesce(cash_back, F.lit(False)), F.lit(rules.cash_code)).otherwise(
        F.upper(F.trim(F.col("trans_subtype")))
    )


def tender_rank(code: Column, matched: Column, rules: StoreRules = DEFAULT_RULES) -> Column:
    """Report order of a tender: the listed codes first, other matched codes, then unmatched."""
    listed = F.array_position(F.array(*[F.lit(c) for c in rules.tender_order]), code)
    n = len(rules.tender_order)
    return (
        F.when(~matched, F.lit(n + 2))
        .when(F.coalesce(listed, F.lit(0)) > 0, listed.cast("int"))
        .otherwise(F.lit(n + 1))
    )


def with_tender(lines: DataFrame, tenders: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Left join of the tender lookup on the computed tender code."""
    t = tenders.select("TenderCode", "TenderName")
    lines = lines.withColumn("tender_code", tender_code(rules))
    return lines.join(t, lines["tender_code"] == t["TenderCode"], "left")


def _line_keys(rules: StoreRules) -> dict[str, Column]:
    """Per screened line, the keys that decide which section rows it counts in."""
    tax = F.coalesce(is_tax(rules), F.lit(False))
    return {
        # Department section: any line with a department other than 0.
        "dept": F.when(F.coalesce(is_department_line(), F.lit(False)), F.col("department")),
        "tax_label": F.when(
            tax, F.when(F.col("total") == 0, F.lit("Non-taxed")).otherwise(F.lit("Taxed"))
        ),
        "is_discount": F.coalesce(is_discount(rules), F.lit(False)),
        "pct": F.when(F.coalesce(is_discount(rules), F.lit(False)), F.col("percentDiscount")),
        "is_tender": F.coalesce(is_tender(rules), F.lit(False)),
        "tender_code": F.when(F.coalesce(is_tender(rules), F.lit(False)), tender_code(rules)),
    }


def _section_entries(rules: StoreRules) -> list[Column]:
    """For a pre-aggregated key row, one struct per section it counts in (null where none)."""
    dept_label = F.when(
        F.col("dept_no").isNotNull(), F.concat_ws(" ", F.col("dept_no").cast("string"), "dept_name")
    ).otherwise(F.lit(""))

    def entry(cond, section, label, qty, value, key):
        return F.when(
            cond,
            F.struct(
                F.lit(section).alias("section"),
                label.cast("string").alias("group_label"),
                qty.cast("decimal(22,3)").alias("quantity"),
                value.cast("decimal(22,2)").alias("value"),
                key.cast("int").alias("sort_key"),
            ),
        )

    matched = F.col("TenderCode").isNotNull()
    lines = F.col("lines").cast("decimal(22,3)")
    return [
        entry(F.col("dept").isNotNull(), "department", dept_label, F.col("dept_qty"),
              F.col("total"), F.col("dept_no")),
        entry(F.col("tax_label").isNotNull(), "tax", F.col("tax_label"), lines, F.col("total"),
              F.when(F.col("tax_label") == "Non-taxed", F.lit(1)).otherwise(F.lit(2))),
        entry(F.col("is_discount"), "discount", F.concat(F.col("pct").cast("string"), F.lit("%")),
              lines, -F.col("total"), F.col("pct")),
        entry(F.col("is_tender"), "tender", F.col("TenderName"), lines, -F.col("total"),
              tender_rank(F.col("tender_code"), matched, rules)),
    ]


def section_rows(
    lines: DataFrame,
    departments: DataFrame,
    tenders: DataFrame,
    by_lane: bool = False,
    sections=SECTIONS,
    screen: bool = True,
    rules: StoreRules = DEFAULT_RULES,
) -> DataFrame:
    """All close sections in the report-row shape.

    Columns: store_id, trans_date, [register_no], section, group_label, quantity,
    value, sort_key.

    The screened lines are first reduced to one row per store-day and
    combination of section keys (department, tax label, discount percent,
    tender code); partial aggregation does that map-side, before the shuffle.
    The lookups, labels and the split into sections then work on those few
    rows, not on every log line. A line may count in more than one section.
    """
    if screen:
        lines = valid_lines(lines, "close", rules)
    cols = ["store_id", "trans_date"] + (["register_no"] if by_lane else [])
    bulk = F.coalesce(
        F.col("department").isin(*rules.bulk_departments) | (F.col("scale") == 1), F.lit(False)
    )
    keys = _line_keys(rules)
    reduced = lines.select(
        *cols, *[c.alias(k) for k, c in keys.items()],
        F.when(bulk, F.lit(Decimal("1.000"))).otherwise(F.col("quantity")).alias("dept_qty"),
        "total",
    ).groupBy(*cols, *keys).agg(
        F.sum("dept_qty").alias("dept_qty"),
        F.sum("total").alias("total"),
        F.count(F.lit(1)).alias("lines"),
    )
    d = departments.select("dept_no", "dept_name")
    t = tenders.select("TenderCode", "TenderName")
    joined = reduced.join(d, reduced["dept"] == d["dept_no"], "left").join(
        t, reduced["tender_code"] == t["TenderCode"], "left"
    )
    entries = [e for e, s in zip(_section_entries(rules), SECTIONS) if s in sections]
    tagged = joined.select(
        *cols, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e")
    )
    return tagged.groupBy(*cols, "e.section", "e.group_label").agg(
        F.sum("e.quantity").cast("decimal(22,3)").alias("quantity"),
        F.sum("e.value").cast("decimal(22,2)").alias("value"),
        F.min("e.sort_key").alias("sort_key"),
    )


def department_report(lines, departments, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Per store-day and department label: items and sales value."""
    empty_tenders = departments.sparkSession.createDataFrame([], "TenderCode string, TenderName string")
    rows = section_rows(lines, departments, empty_tenders, sections=("department",), rules=rules)
    return rows.select(
        "store_id", "trans_date", "group_label", F.col("quantity").alias("items"), "value",
        "sort_key",
    )


def tax_report(lines, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Per store-day: count and sum of tax lines, Taxed or Non-taxed."""
    sel = valid_lines(lines, "close", rules).filter(is_tax(rules))
    label = F.when(F.col("total") == 0, F.lit("Non-taxed")).otherwise(F.lit("Taxed"))
    return sel.groupBy("store_id", "trans_date", label.alias("group_label")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total").cast("decimal(22,2)").alias("value")
    )


def discount_report(lines, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Per store-day and basket percent: count and negated sum of discount lines."""
    sel = valid_lines(lines, "close", rules).filter(is_discount(rules))
    return sel.groupBy("store_id", "trans_date", "percentDiscount").agg(
        F.count(F.lit(1)).alias("lines"), (-F.sum("total")).cast("decimal(22,2)").alias("value")
    ).select(
        "store_id", "trans_date",
        F.concat(F.col("percentDiscount").cast("string"), F.lit("%")).alias("group_label"),
        "lines", "value", F.col("percentDiscount").alias("sort_key"),
    )


def _tender_rows(lines, tenders, by_lane, rules):
    sel = valid_lines(lines, "close", rules).filter(is_tender(rules))
    joined = with_tender(sel, tenders, rules)
    rank = tender_rank(F.col("tender_code"), F.col("TenderCode").isNotNull(), rules)
    keys = ["store_id", "trans_date"] + (["register_no"] if by_lane else [])
    return joined.groupBy(*keys, F.col("TenderName").alias("group_label")).agg(
        F.count(F.lit(1)).alias("lines"),
        (-F.sum("total")).cast("decimal(22,2)").alias("value"),
        F.min(rank).alias("sort_key"),
    )


def tender_report(lines, tenders, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Per store-day and tender name: count of tender lines and money taken."""
    return _tender_rows(lines, tenders, False, rules)


def lane_tender_report(lines, tenders, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """The tender section per lane (register); left out of the checksum."""
    return _tender_rows(lines, tenders, True, rules)


def day_spine(lines: DataFrame, keys=("store_id",), start=None, end=None) -> DataFrame:
    """Every store (or other ``keys``) of the log with every calendar day of a range.

    The range defaults to the log's first and last day, from scalar subqueries, so this is a per-store
    explode, not a join; its size is stores times days.
    """
    first = lines.select(F.min("trans_date")).scalar() if start is None else _day(start)
    last = lines.select(F.max("trans_date")).scalar() if end is None else _day(end)
    # A sequence would count down if the range were empty.
    days = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))
    return lines.select(*keys).distinct().select(*keys, F.explode(days).alias("trans_date"))


def _day(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def close_history(lines, departments, tenders, start=None, end=None, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Section totals for every store and day of a range (default: the whole log's), empty days as zeros."""
    totals = section_rows(between_dates(lines, start, end), departments, tenders, rules=rules)
    return _with_empty_days(totals, day_spine(lines, start=start, end=end))


def _with_empty_days(sections: DataFrame, spine: DataFrame) -> DataFrame:
    """Section totals for every row of the spine, zeros where the section is empty."""
    totals = sections.groupBy("store_id", "trans_date", "section").agg(F.sum("quantity").alias("q"), F.sum("value").alias("v"))
    every = spine.select("store_id", "trans_date", F.explode(F.array(*[F.lit(s) for s in SECTIONS])).alias("section"))
    return every.join(totals, ["store_id", "trans_date", "section"], "left").select(
        "store_id", "trans_date", "section",
        F.coalesce("q", F.lit(_ZERO3)).cast("decimal(22,3)").alias("quantity"),
        F.coalesce("v", F.lit(_ZERO2)).cast("decimal(22,2)").alias("value"),
    )


def close_range_report(lines, departments, tenders, start=None, end=None, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """The close of each store for a range of days: groups, section totals and the day's checksum.

    ``end`` defaults to the log's last day and ``start`` to a week before it. Days without sales have
    zero totals and no groups. The log is read for the range only, and all levels come from its few
    section rows.
    """
    end = lines.select(F.max("trans_date")).scalar() if end is None else _day(end)
    start = F.date_sub(end, 7) if start is None else _day(start)
    groups = section_rows(between_dates(lines, start, end), departments, tenders, rules=rules)
    totals = _with_empty_days(groups, day_spine(lines, start=start, end=end))
    owed = F.when(F.col("section").isin("department", "tax"), F.col("value")).otherwise(-F.col("value"))
    checksums = totals.groupBy("store_id", "trans_date").agg(F.sum(owed).cast("decimal(22,2)").alias("value"))
    none = {"group_label": F.lit(None).cast("string"), "sort_key": F.lit(None).cast("int")}
    rows = (
        groups.withColumn("level", F.lit("group"))
        .unionByName(totals.withColumns({**none, "level": F.lit("total")}))
        .unionByName(checksums.withColumns({
            **none, "level": F.lit("checksum"), "section": F.lit(None).cast("string"), "quantity": F.lit(None).cast("decimal(22,3)"),
        }))
    )
    section, *within = _report_order()
    order = Window.partitionBy("store_id", "trans_date").orderBy(section.asc_nulls_last(), F.col("level") == "total", *within)
    return rows.select(
        "store_id", "trans_date", F.row_number().over(order).cast("int").alias("line_no"),
        "level", "section", "group_label", "quantity", "value",
    )


def close_history_by_lane(lines, start=None, end=None, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Tenders taken against sales due for every lane and day of a range, days without rows included.

    Shows which register left a day unbalanced. A lane is any of the log but the training lane.
    """
    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("total"))), F.lit(_ZERO2))

    lane = ["store_id", "register_no"]
    taken = valid_lines(between_dates(lines, start, end), "close", rules).groupBy(*lane, "trans_date").agg(
        F.count_if(is_tender(rules)).alias("tender_lines"),
        (-total(is_tender(rules))).alias("tender_value"),
        (total(is_department_line()) + total(is_tax(rules)) + total(is_discount(rules))).alias("due_value"),
    )
    spine = day_spine(lines.filter(F.col("register_no") != rules.training_register_no), lane, start, end)
    values = spine.join(taken, [*lane, "trans_date"], "left").select(
        *lane, "trans_date", F.coalesce("tender_lines", F.lit(0)).cast("bigint").alias("tender_lines"),
        *[F.coalesce(c, F.lit(_ZERO2)).cast("decimal(22,2)").alias(c) for c in ("tender_value", "due_value")],
    )
    checksum = (F.col("due_value") - F.col("tender_value")).cast("decimal(22,2)")
    return values.withColumn("checksum", checksum).withColumn("balanced", F.col("checksum") == 0)


def close_checksum(lines, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Per store-day: departments + tax - discounts - tenders, and whether it is zero."""
    sel = valid_lines(lines, "close", rules)

    def part(cond, sign=1):
        v = F.sum(F.when(F.coalesce(cond, F.lit(False)), F.col("total")))
        return -v if sign < 0 else v

    parts = sel.groupBy("store_id", "trans_date").agg(
        part(is_department_line()).alias("d"),
        part(is_tax(rules)).alias("t"),
        part(is_discount(rules), -1).alias("s"),
        part(is_tender(rules), -1).alias("p"),
    )
    z = F.lit(_ZERO2)
    out = day_spine(lines).join(parts, ["store_id", "trans_date"], "left").select(
        "store_id", "trans_date",
        F.coalesce("d", z).cast("decimal(22,2)").alias("department_value"),
        F.coalesce("t", z).cast("decimal(22,2)").alias("tax_value"),
        F.coalesce("s", z).cast("decimal(22,2)").alias("discount_value"),
        F.coalesce("p", z).cast("decimal(22,2)").alias("tender_value"),
    )
    checksum = (
        F.col("department_value") + F.col("tax_value") - F.col("discount_value")
        - F.col("tender_value")
    ).cast("decimal(22,2)")
    return out.withColumn("checksum", checksum).withColumn("balanced", F.col("checksum") == 0)


def _report_order() -> list[Column]:
    section_rank = F.array_position(F.array(*[F.lit(s) for s in SECTIONS]), F.col("section"))
    # Unmatched departments ('' label, null key) go last.
    return [section_rank, F.col("sort_key").asc_nulls_last(), F.col("group_label")]


def close_report(lines, departments, tenders, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """All close sections stacked in report order, numbered per store-day."""
    rows = section_rows(lines, departments, tenders, rules=rules)
    w = Window.partitionBy("store_id", "trans_date").orderBy(*_report_order())
    return rows.select(
        "store_id", "trans_date", F.row_number().over(w).cast("int").alias("line_no"), "section",
        "group_label", F.col("quantity").alias("group_quantity"), F.col("value").alias("group_value"),
    )


def lane_close_report(lines, departments, tenders, day, rules: StoreRules = DEFAULT_RULES):
    """The lane-side report of one day: per-lane tenders, then the four sections."""
    one_day = lines.filter(F.col("trans_date") == F.lit(day).cast("date"))
    lane = section_rows(one_day, departments, tenders, by_lane=True, sections=("tender",), rules=rules)
    lane = lane.withColumn("section", F.lit("lane_tender"))
    store = section_rows(one_day, departments, tenders, rules=rules).withColumn(
        "register_no", F.lit(None).cast("int")
    )
    cols = ["store_id", "trans_date", "section", "register_no", "group_label", "quantity", "value"]
    return lane.select(*cols).unionByName(store.select(*cols))


def unbalanced_transactions(lines, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Baskets whose kept lines do not net to zero."""
    sel = valid_lines(lines, "close", rules)
    key = ["store_id", "trans_date", "register_no", "emp_no", "trans_no"]
    return (
        sel.groupBy(*key)
        .agg(
            F.sum("total").cast("decimal(22,2)").alias("balance"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_tender(rules)).alias("tender_rows"),
        )
        .filter(F.col("balance") != 0)
    )


def line_kind(rules: StoreRules = DEFAULT_RULES) -> Column:
    return (
        F.when(is_tender(rules), "tender")
        .when(is_tax(rules), "tax")
        .when(is_discount(rules), "discount")
        .when(is_sale(rules), "sale")
        .otherwise("other")
    )


def line_kinds(lines, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Lines and money of each line kind per store-day, unscreened."""
    stock = (F.col("trans_type") == rules.stock_type) & positive_digits(F.col("upc"))
    return lines.groupBy("store_id", "trans_date", line_kind(rules).alias("kind")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total").cast("decimal(22,2)").alias("total"),
        F.count_if(F.coalesce(stock, F.lit(False))).alias("stock_lines"),
    )


def screen_profiles(lines, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Rows kept and dropped by every exclusion profile, per store-day, in one pass."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for p in PROFILES:
        aggs.append(F.count_if(keep(p, rules)).alias(f"k_{p}"))
        aggs.append(F.sum(F.when(keep(p, rules), F.col("total"))).alias(f"t_{p}"))
    per_day = lines.groupBy("store_id", "trans_date").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(p).alias("profile"),
                F.col(f"k_{p}").alias("kept"),
                (F.col("n") - F.col(f"k_{p}")).alias("dropped"),
                F.coalesce(F.col(f"t_{p}"), F.lit(_ZERO2)).cast("decimal(22,2)").alias("kept_total"),
            )
            for p in PROFILES
        ]
    )
    return per_day.select("store_id", "trans_date", F.inline(entries))


# Reference SQL (DuckDB) over views named like the tables.
def _close_screen_sql(table: str) -> str:
    return (
        f"SELECT * FROM {table} WHERE trans_status IS NOT NULL AND upper(trim(trans_status)) <> 'X' "
        "AND emp_no <> 9999 AND register_no <> 99"
    )


def _sections_sql(table: str, lane: bool, sfx: str = "", lead: str = "WITH") -> str:
    """Stacked sections of a screened log as CTEs dep, tax, dis, ten (plus ``sfx``).

    ``lane`` adds register_no to the tender rows.
    """
    reg = "register_no," if lane else ""
    c, tt = f"c{sfx}", f"tt{sfx}"
    return f"""
{lead} {c} AS ({_close_screen_sql(table)}),
dep{sfx} AS (
  SELECT store_id, trans_date, 'department' AS section,
    CASE WHEN d.dept_no IS NULL THEN '' ELSE CAST(d.dept_no AS VARCHAR) || ' ' || d.dept_name END AS group_label,
    CAST(sum(CASE WHEN {c}.department IN (102, 113) OR {c}.scale = 1 THEN 1 ELSE {c}.quantity END) AS DECIMAL(22,3)) AS quantity,
    CAST(sum({c}.total) AS DECIMAL(22,2)) AS value, min(d.dept_no) AS sort_key
  FROM {c} LEFT JOIN departments d ON {c}.department = d.dept_no
  WHERE {c}.department <> 0 GROUP BY ALL),
tax{sfx} AS (
  SELECT store_id, trans_date, 'tax' AS section,
    CASE WHEN total = 0 THEN 'Non-taxed' ELSE 'Taxed' END AS group_label,
    CAST(count(*) AS DECIMAL(22,3)) AS quantity, CAST(sum(total) AS DECIMAL(22,2)) AS value,
    min(CASE WHEN total = 0 THEN 1 ELSE 2 END) AS sort_key
  FROM {c} WHERE trans_type = 'A' AND upc = 'TAX' GROUP BY ALL),
dis{sfx} AS (
  SELECT store_id, trans_date, 'discount' AS section, CAST(percentDiscount AS VARCHAR) || '%' AS group_label,
    CAST(count(*) AS DECIMAL(22,3)) AS quantity, CAST(-sum(total) AS DECIMAL(22,2)) AS value,
    min(percentDiscount) AS sort_key
  FROM {c} WHERE trans_type = 'S' AND upc = 'DISCOUNT' GROUP BY store_id, trans_date, percentDiscount),
{tt} AS (
  SELECT *, CASE WHEN upper(trim(description)) = 'CASH BACK' THEN 'CA'
                 ELSE upper(trim(trans_subtype)) END AS code
  FROM {c} WHERE trans_type = 'T'),
ten{sfx} AS (
  SELECT store_id, trans_date, {reg} 'tender' AS section, n.TenderName AS group_label,
    CAST(count(*) AS DECIMAL(22,3)) AS quantity, CAST(-sum(total) AS DECIMAL(22,2)) AS value,
    min(CASE WHEN n.TenderCode IS NULL THEN 7 WHEN {tt}.code = 'CA' THEN 1 WHEN {tt}.code = 'CK' THEN 2
             WHEN {tt}.code = 'CC' THEN 3 WHEN {tt}.code = 'DC' THEN 4 WHEN {tt}.code = 'EF' THEN 5 ELSE 6 END) AS sort_key
  FROM {tt} LEFT JOIN tenders n ON {tt}.code = n.TenderCode GROUP BY ALL)
"""


DEPARTMENT_REPORT_SQL = _sections_sql("trans_log", False) + """
SELECT store_id, trans_date, group_label, quantity AS items, value, sort_key FROM dep
"""

TAX_REPORT_SQL = _sections_sql("trans_log", False) + """
SELECT store_id, trans_date, group_label, CAST(quantity AS BIGINT) AS lines, value FROM tax
"""

DISCOUNT_REPORT_SQL = _sections_sql("trans_log", False) + """
SELECT store_id, trans_date, group_label, CAST(quantity AS BIGINT) AS lines, value, sort_key FROM dis
"""

TENDER_REPORT_SQL = _sections_sql("trans_log", False) + """
SELECT store_id, trans_date, group_label, CAST(quantity AS BIGINT) AS lines, value, sort_key FROM ten
"""

LANE_TENDER_REPORT_SQL = _sections_sql("trans_log", True) + """
SELECT store_id, trans_date, register_no, group_label, CAST(quantity AS BIGINT) AS lines, value, sort_key
FROM ten
"""

_SPINE_SQL = """
spine AS (
  SELECT s.store_id, CAST(d.day AS DATE) AS trans_date
  FROM (SELECT DISTINCT store_id FROM trans_log) s,
       generate_series((SELECT min(trans_date) FROM trans_log)::TIMESTAMP,
                       (SELECT max(trans_date) FROM trans_log)::TIMESTAMP, INTERVAL 1 DAY) AS d(day))
"""

CLOSE_HISTORY_SQL = _sections_sql("trans_log", False) + f""",
{_SPINE_SQL},
allrows AS (SELECT * FROM dep UNION ALL SELECT * FROM tax UNION ALL SELECT * FROM dis UNION ALL SELECT * FROM ten),
tot AS (SELECT store_id, trans_date, section, sum(quantity) AS q, sum(value) AS v FROM allrows GROUP BY ALL),
grid AS (SELECT store_id, trans_date, section FROM spine,
         (VALUES ('department'), ('tax'), ('discount'), ('tender')) AS x(section))
SELECT g.store_id, g.trans_date, g.section,
  CAST(coalesce(t.q, 0) AS DECIMAL(22,3)) AS quantity, CAST(coalesce(t.v, 0) AS DECIMAL(22,2)) AS value
FROM grid g LEFT JOIN tot t USING (store_id, trans_date, section)
"""

CLOSE_CHECKSUM_SQL = f"""
WITH c AS ({_close_screen_sql('trans_log')}),
{_SPINE_SQL},
p AS (
  SELECT store_id, trans_date,
    sum(CASE WHEN department <> 0 THEN total END) AS d,
    sum(CASE WHEN trans_type = 'A' AND upc = 'TAX' THEN total END) AS t,
    -sum(CASE WHEN trans_type = 'S' AND upc = 'DISCOUNT' THEN total END) AS s,
    -sum(CASE WHEN trans_type = 'T' THEN total END) AS p
  FROM c GROUP BY ALL),
v AS (
  SELECT spine.store_id, spine.trans_date,
    CAST(coalesce(d, 0) AS DECIMAL(22,2)) AS department_value, CAST(coalesce(t, 0) AS DECIMAL(22,2)) AS tax_value,
    CAST(coalesce(s, 0) AS DECIMAL(22,2)) AS discount_value, CAST(coalesce(p, 0) AS DECIMAL(22,2)) AS tender_value
  FROM spine LEFT JOIN p USING (store_id, trans_date))
SELECT *, CAST(department_value + tax_value - discount_value - tender_value AS DECIMAL(22,2)) AS checksum,
  (department_value + tax_value - discount_value - tender_value) = 0 AS balanced
FROM v
"""

CLOSE_HISTORY_BY_LANE_SQL = f"""
WITH c AS ({_close_screen_sql('trans_log')}),
lane AS (SELECT DISTINCT store_id, register_no FROM trans_log WHERE register_no <> 99),
spine AS (SELECT store_id, register_no, CAST(day AS DATE) AS trans_date FROM lane,
  generate_series((SELECT min(trans_date) FROM trans_log)::TIMESTAMP, (SELECT max(trans_date) FROM trans_log)::TIMESTAMP, INTERVAL 1 DAY) AS d(day)),
p AS (SELECT store_id, register_no, trans_date, count(*) FILTER (WHERE trans_type = 'T') AS n,
    -sum(total) FILTER (WHERE trans_type = 'T') AS taken,
    coalesce(sum(total) FILTER (WHERE department <> 0), 0) + coalesce(sum(total) FILTER (WHERE trans_type = 'A' AND upc = 'TAX'), 0)
      + coalesce(sum(total) FILTER (WHERE trans_type = 'S' AND upc = 'DISCOUNT'), 0) AS due
  FROM c GROUP BY ALL)
SELECT store_id, register_no, trans_date, coalesce(n, 0) AS tender_lines, CAST(coalesce(taken, 0) AS DECIMAL(22,2)) AS tender_value,
  CAST(coalesce(due, 0) AS DECIMAL(22,2)) AS due_value, CAST(coalesce(due, 0) - coalesce(taken, 0) AS DECIMAL(22,2)) AS checksum,
  coalesce(due, 0) = coalesce(taken, 0) AS balanced
FROM spine LEFT JOIN p USING (store_id, register_no, trans_date)
"""

CLOSE_REPORT_SQL = _sections_sql("trans_log", False) + """,
allrows AS (SELECT * FROM dep UNION ALL SELECT * FROM tax UNION ALL SELECT * FROM dis UNION ALL SELECT * FROM ten)
SELECT store_id, trans_date,
  CAST(row_number() OVER (PARTITION BY store_id, trans_date ORDER BY
    CASE section WHEN 'department' THEN 1 WHEN 'tax' THEN 2 WHEN 'discount' THEN 3 ELSE 4 END,
    sort_key NULLS LAST, group_label) AS INT) AS line_no,
  section, group_label, quantity AS group_quantity, value AS group_value
FROM allrows
"""

CLOSE_RANGE_REPORT_SQL = f"""
WITH last AS (SELECT max(trans_date) AS day FROM trans_log),
t AS (SELECT * FROM ({CLOSE_HISTORY_SQL}), last WHERE trans_date >= day - 7),
g AS (SELECT r.* FROM ({CLOSE_REPORT_SQL}) r, last WHERE trans_date >= day - 7),
a AS (
  SELECT store_id, trans_date, 'group' AS level, section, group_label, group_quantity AS quantity, group_value AS value, line_no AS place FROM g
  UNION ALL SELECT store_id, trans_date, 'total', section, NULL, quantity, value, 1000000 FROM t
  UNION ALL SELECT store_id, trans_date, 'checksum', NULL, NULL, NULL,
    CAST(sum(CASE WHEN section IN ('department', 'tax') THEN value ELSE -value END) AS DECIMAL(22,2)), 0 FROM t GROUP BY ALL)
SELECT store_id, trans_date, CAST(row_number() OVER (PARTITION BY store_id, trans_date ORDER BY
    CASE section WHEN 'department' THEN 1 WHEN 'tax' THEN 2 WHEN 'discount' THEN 3 WHEN 'tender' THEN 4 ELSE 5 END, place) AS INT) AS line_no,
  level, section, group_label, quantity, value
FROM a
"""

_LANE_DAY_SQL = "(SELECT * FROM lane_log WHERE trans_date = (SELECT max(trans_date) FROM lane_log))"

LANE_CLOSE_REPORT_SQL = (
    _sections_sql(_LANE_DAY_SQL, True, "_l")
    + _sections_sql(_LANE_DAY_SQL, False, "", lead=",")
    + """
SELECT store_id, trans_date, 'lane_tender' AS section, register_no, group_label, quantity, value FROM ten_l
UNION ALL SELECT store_id, trans_date, section, NULL, group_label, quantity, value FROM dep
UNION ALL SELECT store_id, trans_date, section, NULL, group_label, quantity, value FROM tax
UNION ALL SELECT store_id, trans_date, section, NULL, group_label, quantity, value FROM dis
UNION ALL SELECT store_id, trans_date, section, NULL, group_label, quantity, value FROM ten
"""
)

UNBALANCED_TRANSACTIONS_SQL = f"""
WITH c AS ({_close_screen_sql('trans_log')})
SELECT store_id, trans_date, register_no, emp_no, trans_no, CAST(sum(total) AS DECIMAL(22,2)) AS balance,
  count(*) AS rows, count(*) FILTER (WHERE trans_type = 'T') AS tender_rows
FROM c GROUP BY ALL HAVING sum(total) <> 0
"""

LINE_KINDS_SQL = """
WITH k AS (
  SELECT *, CASE WHEN trans_type = 'T' THEN 'tender'
                 WHEN trans_type = 'A' AND upc = 'TAX' THEN 'tax'
                 WHEN trans_type = 'S' AND upc = 'DISCOUNT' THEN 'discount'
                 WHEN trans_type IN ('I', 'D', 'M') THEN 'sale' ELSE 'other' END AS kind
  FROM trans_log)
SELECT store_id, trans_date, kind, count(*) AS lines, CAST(sum(total) AS DECIMAL(22,2)) AS total,
  count(*) FILTER (WHERE trans_type = 'I' AND regexp_matches(upc, '^[0-9]+$') AND regexp_matches(upc, '[1-9]'))
    AS stock_lines
FROM k GROUP BY ALL
"""

SCREEN_PROFILES_SQL = """
WITH f AS (
  SELECT store_id, trans_date, total,
    trans_status IS NOT NULL AND upper(trim(trans_status)) NOT IN ('D', 'X', 'Z') AND emp_no <> 9999
      AND register_no <> 99 AS k_sales,
    trans_status IS NOT NULL AND upper(trim(trans_status)) <> 'X' AND emp_no <> 9999
      AND register_no <> 99 AS k_close,
    trans_status IS NOT NULL AND upper(trim(trans_status)) <> 'X' AND emp_no <> 9999 AS k_inventory,
    true AS k_none
  FROM trans_log),
u AS (
  SELECT store_id, trans_date, 'sales' AS profile, k_sales AS k, total FROM f
  UNION ALL SELECT store_id, trans_date, 'close', k_close, total FROM f
  UNION ALL SELECT store_id, trans_date, 'inventory', k_inventory, total FROM f
  UNION ALL SELECT store_id, trans_date, 'none', k_none, total FROM f)
SELECT store_id, trans_date, profile, count(*) FILTER (WHERE k) AS kept, count(*) FILTER (WHERE NOT k) AS dropped,
  CAST(coalesce(sum(total) FILTER (WHERE k), 0) AS DECIMAL(22,2)) AS kept_total
FROM u GROUP BY ALL
"""
