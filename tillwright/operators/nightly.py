"""Nightly summary tables: retention tiers, last sale per item, the quarter's item
summary, cashier performance, house-charge and owner-equity histories.

These jobs are named by the nightly schedule but defined here: the formulas
below are this library's own definitions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.screens import is_sale, keep, valid_lines
from tillwright.operators.sales import merchandise_lines
from tillwright.rules import DEFAULT_RULES, StoreRules

TIERS = (("today", 0), ("d15", 14), ("d92", 91), ("all", None))
_ZERO2 = Decimal("0.00")


def retention_tiers(lines: DataFrame, as_of=None, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Rows, days and total of the clean sales log per store in each retention tier.

    One pass: the log is reduced to one row per store-day first (map-side
    combined), then each store's days are folded into the four tiers.
    """
    as_of_col = (
        lines.select(F.max("trans_date")).scalar() if as_of is None else F.lit(as_of).cast("date")
    )
    kept = keep("sales", rules) & (F.col("trans_date") <= as_of_col)
    per_day = lines.groupBy("store_id", "trans_date").agg(
        F.count_if(kept).alias("n"), F.sum(F.when(kept, F.col("total"))).alias("t")
    )
    aggs = []
    for name, back in TIERS:
        in_tier = F.col("n") > 0
        if back is not None:
            in_tier = in_tier & (F.col("trans_date") >= F.date_sub(as_of_col, back))
        aggs += [
            F.sum(F.when(in_tier, F.col("n")).otherwise(0)).alias(f"r_{name}"),
            F.count_if(in_tier).alias(f"d_{name}"),
            F.sum(F.when(in_tier, F.col("t"))).alias(f"t_{name}"),
        ]
    per_store = per_day.groupBy("store_id").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("tier"),
                F.col(f"r_{name}").cast("bigint").alias("rows"),
                F.col(f"d_{name}").cast("bigint").alias("days"),
                F.coalesce(F.col(f"t_{name}"), F.lit(_ZERO2)).cast("decimal(22,2)").alias("total"),
            )
            for name, _ in TIERS
        ]
    )
    return per_store.select("store_id", F.inline(entries)).select(
        "tier", "store_id", "rows", "days", "total"
    )


def last_sold(products: DataFrame, lines: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Latest sale time of each catalog item (refunds count), null when never sold."""
    sold = (
        valid_lines(lines, "sales", rules)
        .filter(F.col("trans_type") == rules.stock_type)
        .groupBy("upc")
        .agg(F.max("datetime").alias("last_sold"))
    )
    return products.select("upc").join(sold, "upc", "left")


def product_quarter_summary(lines: DataFrame, as_of=None, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Weekly and whole-quarter quantity and sales per item for the previous calendar quarter."""
    if as_of is None:
        as_of_col = F.date_add(lines.select(F.max("trans_date")).scalar(), 1)
    else:
        as_of_col = F.lit(as_of).cast("date")
    q_end = F.trunc(as_of_col, "quarter")
    q_start = F.add_months(q_end, -3)
    sel = valid_lines(lines, "sales", rules).filter(
        (F.col("trans_date") >= q_start) & (F.col("trans_date") < q_end)
    )
    items = merchandise_lines(sel, rules).withColumn(
        "week", F.date_trunc("week", F.col("trans_date")).cast("date")
    )
    return (
        items.rollup("item_key", "week")
        .agg(
            F.sum("quantity").cast("decimal(22,3)").alias("quantity"),
            F.sum("total").cast("decimal(22,2)").alias("gross"),
            F.grouping_id().alias("_g"),
        )
        .filter(F.col("_g") <= 1)
        .select("item_key", "week", "quantity", "gross")
    )


def cashier_performance(lines: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Per store, day and cashier: baskets, items, sales, seconds ringing and average basket."""
    sel = valid_lines(lines, "sales", rules)
    sale = is_sale(rules)
    baskets = sel.groupBy("store_id", "trans_date", "register_no", "emp_no", "trans_no").agg(
        F.sum(F.when(sale, F.col("quantity"))).alias("items"),
        F.sum(F.when(sale, F.col("total"))).alias("sales"),
        F.timestamp_diff("SECOND", F.min("datetime"), F.max("datetime")).alias("seconds"),
    )
    per = baskets.groupBy("store_id", "trans_date", "emp_no").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.coalesce(F.sum("items"), F.lit(Decimal("0.000"))).cast("decimal(22,3)").alias("items"),
        F.coalesce(F.sum("sales"), F.lit(_ZERO2)).cast("decimal(22,2)").alias("sales"),
        F.sum("seconds").cast("bigint").alias("seconds"),
    )
    return per.withColumn(
        "avg_basket", F.round(F.col("sales") / F.col("baskets"), 2).cast("decimal(22,2)")
    )


def account_history(lines: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """House-charge net per card and day, with the running balance in date order.

    The running sum is a window over one card's days, so its size is bounded by
    the number of days, however many lines a card has.
    """
    sel = valid_lines(lines, "sales", rules).filter(
        (F.col("department") == rules.house_charge_department) & F.col("card_no").isNotNull()
    )
    daily = sel.groupBy("card_no", "trans_date").agg(F.sum("total").alias("net"))
    w = Window.partitionBy("card_no").orderBy("trans_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "card_no", "trans_date", F.col("net").cast("decimal(22,2)").alias("net"),
        F.sum("net").over(w).cast("decimal(22,2)").alias("balance"),
    )


def equity_history(lines: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Owner equity per card: total paid in, first and last purchase dates, payments."""
    sel = valid_lines(lines, "sales", rules).filter(
        (F.col("department") == rules.equity_department) & F.col("card_no").isNotNull()
    )
    return sel.groupBy("card_no").agg(
        F.sum("total").cast("decimal(22,2)").alias("total"),
        F.min("trans_date").alias("first_date"),
        F.max("trans_date").alias("last_date"),
        F.count(F.lit(1)).alias("payments"),
    )


# Reference SQL (DuckDB) over views named like the tables.
_SALES_SCREEN_SQL = (
    "trans_status IS NOT NULL AND upper(trim(trans_status)) NOT IN ('D', 'X', 'Z') "
    "AND emp_no <> 9999 AND register_no <> 99"
)

RETENTION_TIERS_SQL = f"""
WITH a AS (SELECT max(trans_date) AS d FROM trans_log),
k AS (SELECT t.* FROM trans_log t, a WHERE {_SALES_SCREEN_SQL} AND t.trans_date <= a.d),
s AS (SELECT DISTINCT store_id FROM trans_log),
tiers AS (SELECT * FROM (VALUES ('today', 0), ('d15', 14), ('d92', 91), ('all', 100000)) AS x(tier, back))
SELECT tiers.tier, s.store_id, count(k.store_id) AS rows, count(DISTINCT k.trans_date) AS days,
  CAST(coalesce(sum(k.total), 0) AS DECIMAL(22,2)) AS total
FROM s CROSS JOIN tiers CROSS JOIN a
LEFT JOIN k ON k.store_id = s.store_id AND k.trans_date >= a.d - tiers.back
GROUP BY tiers.tier, s.store_id
"""

LAST_SOLD_SQL = f"""
SELECT p.upc, s.last_sold FROM products p LEFT JOIN (
  SELECT upc, max(datetime) AS last_sold FROM trans_log WHERE trans_type = 'I' AND {_SALES_SCREEN_SQL}
  GROUP BY upc) s USING (upc)
"""

PRODUCT_QUARTER_SUMMARY_SQL = f"""
WITH b AS (SELECT date_trunc('quarter', max(trans_date) + 1) AS q_end FROM trans_log),
m AS (
  SELECT CASE WHEN regexp_matches(upc, '^-?[0-9.]+DP+[0-9]+$') THEN '9999999999' || CAST(department AS VARCHAR)
              ELSE upc END AS item_key,
    CAST(date_trunc('week', trans_date) AS DATE) AS week, quantity, total
  FROM trans_log, b
  WHERE {_SALES_SCREEN_SQL}
    AND ((regexp_matches(upc, '^[0-9]+$') AND regexp_matches(upc, '[1-9]') AND department > 0)
         OR regexp_matches(upc, '^-?[0-9.]+DP+[0-9]+$'))
    AND trans_date >= b.q_end - INTERVAL 3 MONTH AND trans_date < b.q_end)
SELECT item_key, week, CAST(sum(quantity) AS DECIMAL(22,3)) AS quantity,
  CAST(sum(total) AS DECIMAL(22,2)) AS gross
FROM m GROUP BY GROUPING SETS ((item_key, week), (item_key))
"""

CASHIER_PERFORMANCE_SQL = f"""
WITH b AS (
  SELECT store_id, trans_date, register_no, emp_no, trans_no,
    sum(quantity) FILTER (WHERE trans_type IN ('I', 'D', 'M')) AS items,
    sum(total) FILTER (WHERE trans_type IN ('I', 'D', 'M')) AS sales,
    (epoch_us(max(datetime)) - epoch_us(min(datetime))) // 1000000 AS seconds
  FROM trans_log WHERE {_SALES_SCREEN_SQL} GROUP BY ALL),
p AS (
  SELECT store_id, trans_date, emp_no, count(*) AS baskets,
    CAST(coalesce(sum(items), 0) AS DECIMAL(22,3)) AS items,
    CAST(coalesce(sum(sales), 0) AS DECIMAL(22,2)) AS sales, CAST(sum(seconds) AS BIGINT) AS seconds
  FROM b GROUP BY ALL)
SELECT *, CAST(sign(sales) * ((2 * abs(CAST(sales * 100 AS HUGEINT)) + baskets) // (2 * baskets))
  / 100 AS DECIMAL(22,2)) AS avg_basket FROM p
"""

ACCOUNT_HISTORY_SQL = f"""
WITH d AS (
  SELECT card_no, trans_date, sum(total) AS net FROM trans_log
  WHERE {_SALES_SCREEN_SQL} AND department = 126 AND card_no IS NOT NULL GROUP BY ALL)
SELECT card_no, trans_date, CAST(net AS DECIMAL(22,2)) AS net,
  CAST(sum(net) OVER (PARTITION BY card_no ORDER BY trans_date) AS DECIMAL(22,2)) AS balance
FROM d
"""

EQUITY_HISTORY_SQL = f"""
SELECT card_no, CAST(sum(total) AS DECIMAL(22,2)) AS total, min(trans_date) AS first_date,
  max(trans_date) AS last_date, count(*) AS payments
FROM trans_log WHERE {_SALES_SCREEN_SQL} AND department = 121 AND card_no IS NOT NULL GROUP BY card_no
"""
