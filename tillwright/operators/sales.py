"""Nightly item sales: daily item sales, control totals, export rows and day payloads.

The flagship is :func:`daily_item_sales`: per store, day and item, the
quantity sold, gross sales and the member and senior discounts given. It is
one screened scan and one hash aggregation; partial aggregation collapses the
best-selling items map-side before the shuffle, so hot items do not skew it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.codes import is_merchandise, is_open_ring, item_key, with_outside_upc
from tillwright.functions.screens import between_dates, valid_lines
from tillwright.rules import DEFAULT_RULES, StoreRules

EXPORT_HEADER = (
    "Source", "UPC", "SaleDate", "Department", "ItemCount", "GrossPrice",
    "MemberDiscount", "SeniorDiscount",
)


def discount_shares(rules: StoreRules = DEFAULT_RULES) -> tuple[Column, Column]:
    """(member share, senior share) of a line's total; zero unless discountable.

    The senior share is 5% of the total for seniors; the member share is the
    basket percent of the total less the senior share. Exact decimals, no
    rounding, negatives kept.
    """
    discountable = F.col("discountable") == 1
    pct = Decimal(rules.senior_percent) / 100
    senior = F.when(
        discountable & (F.col("memType") >= rules.senior_mem_type), F.col("total") * F.lit(pct)
    ).otherwise(F.lit(Decimal("0.00")))
    member = F.when(
        discountable, F.col("total") * F.col("percentDiscount") * F.lit(Decimal("0.01")) - senior
    ).otherwise(F.lit(Decimal("0.00")))
    return member, senior


def merchandise_lines(lines: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Keep merchandise lines and add their ``item_key``."""
    return lines.filter(is_merchandise(rules)).withColumn("item_key", item_key(rules))


def sales_lines(lines: DataFrame, start=None, end=None, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """The lines that item sales count, with ``item_key`` and both discount shares."""
    sel = between_dates(valid_lines(lines, "sales", rules), start, end)
    member, senior = discount_shares(rules)
    return merchandise_lines(sel, rules).withColumns(
        {"member_share": member, "senior_share": senior}
    )


def _sales_aggs():
    return [
        F.min("department").alias("department"),
        F.sum("quantity").cast("decimal(22,3)").alias("quantity"),
        F.sum("total").cast("decimal(22,2)").alias("gross"),
        F.sum("member_share").cast("decimal(24,4)").alias("member_discount"),
        F.sum("senior_share").cast("decimal(24,4)").alias("senior_discount"),
    ]


def daily_item_sales(
    lines: DataFrame, start=None, end=None, rules: StoreRules = DEFAULT_RULES
) -> DataFrame:
    """Per store, day and item key: department, quantity, gross and discount shares."""
    return sales_lines(lines, start, end, rules).groupBy(
        "store_id", "trans_date", "item_key"
    ).agg(*_sales_aggs())


def daily_totals(item_sales: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Control totals per store and day, plus one row per store (day null) for all days."""
    net = F.col("gross") - F.col("member_discount") - F.col("senior_discount")
    reported = F.col("department").isin(*rules.reported_departments)
    zero2, zero4 = F.lit(Decimal("0.00")), F.lit(Decimal("0.0000"))
    return (
        item_sales.rollup("store_id", "trans_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("gross").cast("decimal(22,2)").alias("gross"),
            F.sum(net).cast("decimal(24,4)").alias("net"),
            F.coalesce(F.sum(F.when(reported, F.col("gross"))), zero2).cast("decimal(22,2)").alias(
                "reported_gross"
            ),
            F.coalesce(F.sum(F.when(reported, net)), zero4).cast("decimal(24,4)").alias(
                "reported_net"
            ),
            F.grouping_id().alias("_g"),
        )
        .filter(F.col("_g") < 3)
        .drop("_g")
    )


def sales_export(
    lines: DataFrame, source: str, start=None, end=None, rules: StoreRules = DEFAULT_RULES
) -> DataFrame:
    """The outside sales file: daily item sales keyed by the outside check-digit UPC.

    The UPC is computed per line before the single aggregation, so the export
    needs no second shuffle and codes that meet in one outside UPC are merged.
    """
    sel = with_outside_upc(sales_lines(lines, start, end, rules), "item_key", "UPC", rules)
    agg = sel.groupBy("store_id", F.col("trans_date").alias("SaleDate"), "UPC").agg(*_sales_aggs())
    return agg.select(
        F.lit(source).alias("Source"),
        "store_id",
        "SaleDate",
        "UPC",
        F.col("department").alias("Department"),
        F.col("quantity").alias("ItemCount"),
        F.col("gross").alias("GrossPrice"),
        F.col("member_discount").alias("MemberDiscount"),
        F.col("senior_discount").alias("SeniorDiscount"),
    )


def sales_payloads(export: DataFrame) -> DataFrame:
    """One JSON document per store-day of the export that replaces that day downstream.

    ``{"replace": day, "header": [...], "data": [[cells as strings], ...]}`` with the
    data rows sorted by UPC. One store-day is one document by design of the
    receiving side; its size is bounded by the catalog, not by the log.
    """
    cells = F.array(
        *[
            F.date_format(F.col(c), "yyyy-MM-dd") if c == "SaleDate" else F.col(c).cast("string")
            for c in EXPORT_HEADER
        ]
    )
    grouped = export.groupBy("store_id", "SaleDate").agg(
        F.sort_array(F.collect_list(F.struct(F.col("UPC").alias("k"), cells.alias("row")))).alias(
            "rows"
        )
    )
    doc = F.struct(
        F.date_format("SaleDate", "yyyy-MM-dd").alias("replace"),
        F.array(*[F.lit(h) for h in EXPORT_HEADER]).alias("header"),
        F.transform("rows", lambda r: r["row"]).alias("data"),
    )
    return grouped.select(
        "store_id",
        "SaleDate",
        F.size("rows").cast("bigint").alias("row_count"),
        F.to_json(doc).alias("payload"),
    )


def merchandise_item_keys(lines: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Every distinct (upc, department) sold: merchandise or not, open ring or not, item key."""
    pairs = lines.select("upc", "department").distinct()
    merch = is_merchandise(rules)
    ring = is_open_ring(rules)
    return pairs.select(
        "upc",
        "department",
        merch.alias("is_merchandise"),
        ring.alias("is_open_ring"),
        F.when(merch, item_key(rules)).alias("item_key"),
    )


def barcode_normalize(products: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Each catalog code beside its outside check-digit form."""
    return with_outside_upc(products.select("upc"), "upc", "outside_upc", rules)


# Reference SQL (DuckDB) over views named like the tables.
SALES_LINES_SQL = """
  SELECT *,
    CASE WHEN regexp_matches(upc, '^-?[0-9.]+DP+[0-9]+$') THEN '9999999999' || CAST(department AS VARCHAR)
         ELSE upc END AS item_key,
    CASE WHEN discountable = 1 AND memType >= 10 THEN total * 0.05 ELSE 0 END AS senior_share,
    CASE WHEN discountable = 1 THEN total * percentDiscount * 0.01
         - CASE WHEN memType >= 10 THEN total * 0.05 ELSE 0 END ELSE 0 END AS member_share
  FROM trans_log
  WHERE trans_status IS NOT NULL AND upper(trim(trans_status)) NOT IN ('D', 'X', 'Z')
    AND emp_no <> 9999 AND register_no <> 99
    AND ((regexp_matches(upc, '^[0-9]+$') AND regexp_matches(upc, '[1-9]') AND department > 0)
         OR regexp_matches(upc, '^-?[0-9.]+DP+[0-9]+$'))
"""

DAILY_ITEM_SALES_SQL = f"""
WITH s AS ({SALES_LINES_SQL})
SELECT store_id, trans_date, item_key, min(department) AS department,
  CAST(sum(quantity) AS DECIMAL(22,3)) AS quantity, CAST(sum(total) AS DECIMAL(22,2)) AS gross,
  CAST(sum(member_share) AS DECIMAL(24,4)) AS member_discount,
  CAST(sum(senior_share) AS DECIMAL(24,4)) AS senior_discount
FROM s GROUP BY store_id, trans_date, item_key
"""

ALL_TIERS_ITEM_SALES_SQL = DAILY_ITEM_SALES_SQL.replace("FROM trans_log", """FROM (
  SELECT * FROM trans_log UNION ALL BY NAME SELECT * FROM lane_log l WHERE NOT EXISTS (
    SELECT 1 FROM trans_log a WHERE a.store_id = l.store_id AND a.register_no = l.register_no AND a.trans_date = l.trans_date))""")

DAILY_TOTALS_SQL = f"""
WITH d AS ({DAILY_ITEM_SALES_SQL}),
r AS (
  SELECT store_id, trans_date, count(*) AS records, sum(gross) AS gross,
    sum(gross - member_discount - senior_discount) AS net,
    coalesce(sum(CASE WHEN department IN (101,102,103,105,106,108,112,113,114) THEN gross END), 0) AS reported_gross,
    coalesce(sum(CASE WHEN department IN (101,102,103,105,106,108,112,113,114)
             THEN gross - member_discount - senior_discount END), 0) AS reported_net
  FROM d GROUP BY GROUPING SETS ((store_id, trans_date), (store_id)))
SELECT store_id, trans_date, CAST(records AS BIGINT) AS records, CAST(gross AS DECIMAL(22,2)) AS gross,
  CAST(net AS DECIMAL(24,4)) AS net, CAST(reported_gross AS DECIMAL(22,2)) AS reported_gross,
  CAST(reported_net AS DECIMAL(24,4)) AS reported_net
FROM r
"""

def outside_upc_sql(c: str) -> str:
    """DuckDB expression for the outside check-digit form of code column ``c``."""
    p = f"(CASE WHEN length({c}) < 13 THEN lpad({c}, 13, '0') ELSE {c} END)"
    digits = " + ".join(
        f"{w} * CAST(substr({p}, {i + 1}, 1) AS INT)" for i, w in enumerate("3131313131313")
    )
    short = (
        f"(starts_with({c}, '999999999') OR length(ltrim({c}, '0')) < 5 "
        f"OR (length(ltrim({c}, '0')) = 5 AND ltrim({c}, '0') <= '99999'))"
    )
    w = f"(CASE WHEN {short} THEN {c} ELSE {p} || CAST((10 - ({digits}) % 10) % 10 AS VARCHAR) END)"
    t = f"ltrim({w}, '0')"
    big = f"(length({t}) > 8 OR (length({t}) = 8 AND {t} > '99999999'))"
    return (
        f"(CASE WHEN NOT regexp_matches({c}, '^[0-9]+$') THEN {c} "
        f"WHEN {big} AND length({t}) < 12 THEN lpad({t}, 12, '0') ELSE {t} END)"
    )


NIGHTLY_SALES_EXPORT_SQL = f"""
WITH s AS ({SALES_LINES_SQL})
SELECT 'office' AS Source, store_id, trans_date AS SaleDate, {outside_upc_sql('item_key')} AS UPC,
  min(department) AS Department, CAST(sum(quantity) AS DECIMAL(22,3)) AS ItemCount,
  CAST(sum(total) AS DECIMAL(22,2)) AS GrossPrice,
  CAST(sum(member_share) AS DECIMAL(24,4)) AS MemberDiscount,
  CAST(sum(senior_share) AS DECIMAL(24,4)) AS SeniorDiscount
FROM s GROUP BY store_id, trans_date, {outside_upc_sql('item_key')}
"""

LATE_SALES_REFRESH_SQL = f"""
SELECT * FROM ({NIGHTLY_SALES_EXPORT_SQL})
WHERE SaleDate >= (SELECT max(trans_date) - INTERVAL 1 DAY FROM trans_log)
"""

MERCHANDISE_ITEM_KEYS_SQL = """
WITH p AS (SELECT DISTINCT upc, department FROM trans_log),
f AS (SELECT upc, department,
  coalesce(regexp_matches(upc, '^[0-9]+$') AND regexp_matches(upc, '[1-9]') AND department > 0, false)
    OR coalesce(regexp_matches(upc, '^-?[0-9.]+DP+[0-9]+$'), false) AS is_merchandise,
  coalesce(regexp_matches(upc, '^-?[0-9.]+DP+[0-9]+$'), false) AS is_open_ring
  FROM p)
SELECT upc, department, is_merchandise, is_open_ring,
  CASE WHEN is_open_ring THEN '9999999999' || CAST(department AS VARCHAR)
       WHEN is_merchandise THEN upc END AS item_key
FROM f
"""

BARCODE_NORMALIZE_SQL = f"SELECT upc, {outside_upc_sql('upc')} AS outside_upc FROM products"

SALES_DAY_PAYLOADS_SQL = f"""
WITH e AS ({NIGHTLY_SALES_EXPORT_SQL})
SELECT store_id, SaleDate, count(*) AS row_count,
  CAST(json_object(
    'replace', strftime(SaleDate, '%Y-%m-%d'),
    'header', ['Source', 'UPC', 'SaleDate', 'Department', 'ItemCount', 'GrossPrice', 'MemberDiscount', 'SeniorDiscount'],
    'data', list([Source, UPC, strftime(SaleDate, '%Y-%m-%d'), CAST(Department AS VARCHAR),
                  CAST(ItemCount AS VARCHAR), CAST(GrossPrice AS VARCHAR), CAST(MemberDiscount AS VARCHAR),
                  CAST(SeniorDiscount AS VARCHAR)] ORDER BY UPC NULLS FIRST)) AS VARCHAR) AS payload
FROM e GROUP BY store_id, SaleDate
"""
