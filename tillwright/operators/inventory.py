"""Inventory movements: what left the shelf per transaction, the sale that just
closed on each lane, and stock on hand from the latest shelf count.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.codes import positive_digits, strip_zeros
from tillwright.functions.screens import screen, valid_lines
from tillwright.rules import DEFAULT_RULES, StoreRules

TXN_KEY = ["store_id", "trans_date", "register_no", "emp_no", "trans_no"]
LANE_KEY = ["store_id", "register_no"]


def stock_lines(lines: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Lines that move stock: the inventory screen, item lines with a positive code."""
    stock = (F.col("trans_type") == rules.stock_type) & positive_digits(F.col("upc"))
    return valid_lines(lines, "inventory", rules).filter(stock).withColumn(
        "code", strip_zeros(F.col("upc"))
    )


def inventory_deltas(lines: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Net quantity and a description per transaction and code; zero and negative sums kept."""
    return stock_lines(lines, rules).groupBy(*TXN_KEY, "code").agg(
        F.sum("quantity").cast("decimal(22,3)").alias("quantity"),
        F.min("description").alias("description"),
    )


def latest_line(lines: DataFrame, by=LANE_KEY) -> DataFrame:
    """Each lane's newest row: latest datetime, then higher trans_no, then higher emp_no.

    A single hash aggregation of ``max(struct)``, combined map-side, so a busy
    lane costs no more than a quiet one.
    """
    newest = F.max(F.struct("datetime", "trans_no", "emp_no", "trans_date")).alias("n")
    return lines.groupBy(*by).agg(newest).select(
        *by, "n.datetime", "n.trans_date", "n.emp_no", "n.trans_no"
    )


def latest_transaction(lines: DataFrame) -> DataFrame:
    """All lines of the transaction that owns each lane's newest row (picked before screening)."""
    newest = latest_line(lines).select(*TXN_KEY)
    # One row per lane. AQE measures it after the aggregation and broadcasts it
    # when it is under the threshold; a chain with very many lanes shuffles.
    return lines.join(newest, TXN_KEY, "left_semi")


def latest_sale_deltas(lines: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Inventory deltas of the sale that just closed on each lane."""
    deltas = inventory_deltas(latest_transaction(lines), rules)
    return deltas.select(
        "store_id", "register_no", "trans_date", "emp_no", "trans_no", "code", "quantity",
        "description",
    )


def inventory_on_hand(
    counts: DataFrame, lines: DataFrame, rules: StoreRules = DEFAULT_RULES
) -> DataFrame:
    """Latest shelf count per store and item less the quantity sold since it.

    Sales become daily sums before they meet the counts; only on the day of an item's count are
    its single lines compared with the time of the count. Lines are dealt by store, item and day,
    so a best seller's sales lie in many tasks, and where the counts are small enough for the
    planner to broadcast, the log shrinks to daily sums before any shuffle.

    The log is read from the day before the earliest count on, as a sale after midnight may be
    booked to the day before; on a log partitioned by trans_date that prunes every older day.
    """
    latest = counts.groupBy("store_id", "upc").agg(
        F.max(F.struct("counted_at", "on_hand")).alias("c")
    ).select("store_id", "upc", F.col("c.counted_at").alias("counted_at"),
             F.col("c.on_hand").alias("counted"))
    earliest = latest.select(F.min("counted_at")).scalar()
    lines_sold = lines.filter(
        (F.col("trans_date") >= F.date_sub(F.to_date(earliest), 1))
        & (F.col("datetime") > earliest)
        & screen("inventory", rules)
        & (F.col("trans_type") == rules.stock_type)
    ).select("store_id", "upc", F.to_date("datetime").alias("day"), "datetime", "quantity")
    counted_that_day = latest.select("store_id", "upc", F.to_date("counted_at").alias("day"), F.col("counted_at").alias("after"))
    days = (
        lines_sold.join(counted_that_day, ["store_id", "upc", "day"], "left")
        .filter(F.col("after").isNull() | (F.col("datetime") > F.col("after")))
        .groupBy("store_id", "upc", "day").agg(F.sum("quantity").alias("sold"))
    )
    # What is left of the day of the count came after it.
    sold = (
        days.join(latest.select("store_id", "upc", "counted_at"), ["store_id", "upc"])
        .filter(F.col("day") >= F.to_date("counted_at"))
        .groupBy("store_id", "upc")
        .agg(F.sum("sold").alias("sold"))
    )
    out = latest.join(sold, ["store_id", "upc"], "left")
    sold_since = F.coalesce("sold", F.lit(Decimal("0.000"))).cast("decimal(22,3)")
    return out.select(
        "store_id", "upc", "counted_at", "counted", sold_since.alias("sold_since"),
        (F.col("counted") - sold_since).cast("decimal(23,3)").alias("on_hand"),
    )


# Reference SQL (DuckDB) over views named like the tables.
def _stock_sql(table: str) -> str:
    return f"""
  SELECT *, regexp_replace(upc, '^0+', '') AS code FROM {table}
  WHERE trans_status IS NOT NULL AND upper(trim(trans_status)) <> 'X' AND emp_no <> 9999
    AND trans_type = 'I' AND regexp_matches(upc, '^[0-9]+$') AND regexp_matches(upc, '[1-9]')"""


INVENTORY_DELTAS_SQL = f"""
WITH s AS ({_stock_sql('lane_log')})
SELECT store_id, trans_date, register_no, emp_no, trans_no, code,
  CAST(sum(quantity) AS DECIMAL(22,3)) AS quantity, min(description) AS description
FROM s GROUP BY ALL
"""

LATEST_LANE_LINE_SQL = """
SELECT store_id, register_no, datetime, trans_date, emp_no, trans_no FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id, register_no
                               ORDER BY datetime DESC, trans_no DESC, emp_no DESC) AS rn
  FROM lane_log) WHERE rn = 1
"""

LATEST_SALE_DELTAS_SQL = f"""
WITH n AS ({LATEST_LANE_LINE_SQL}),
t AS (SELECT l.* FROM lane_log l JOIN n USING (store_id, register_no, trans_date, emp_no, trans_no)),
s AS ({_stock_sql('t')})
SELECT store_id, register_no, trans_date, emp_no, trans_no, code,
  CAST(sum(quantity) AS DECIMAL(22,3)) AS quantity, min(description) AS description
FROM s GROUP BY ALL
"""

INVENTORY_ON_HAND_SQL = """
WITH c AS (
  SELECT store_id, upc, counted_at, on_hand AS counted FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, upc ORDER BY counted_at DESC, on_hand DESC) AS rn
    FROM stock_counts) WHERE rn = 1),
s AS (
  SELECT c.store_id, c.upc, sum(t.quantity) AS sold
  FROM c JOIN trans_log t ON t.store_id = c.store_id AND t.upc = c.upc AND t.datetime > c.counted_at
  WHERE t.trans_type = 'I' AND t.trans_status IS NOT NULL AND upper(trim(t.trans_status)) <> 'X'
    AND t.emp_no <> 9999
  GROUP BY ALL)
SELECT c.store_id, c.upc, c.counted_at, c.counted,
  CAST(coalesce(s.sold, 0) AS DECIMAL(22,3)) AS sold_since,
  CAST(c.counted - coalesce(s.sold, 0) AS DECIMAL(23,3)) AS on_hand
FROM c LEFT JOIN s USING (store_id, upc)
"""
