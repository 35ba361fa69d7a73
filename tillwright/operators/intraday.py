"""Intraday sales: money rung per quarter hour of each store-day, with a day total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.clock import clock_label, quarter_hour
from tillwright.functions.screens import is_sale
from tillwright.rules import DEFAULT_RULES, StoreRules


def sale_buckets(lines: DataFrame, minutes: int = 15, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Sale lines (no exclusions) tagged with the start of their bucket."""
    return lines.filter(is_sale(rules)).select(
        "store_id", "trans_date", quarter_hour(F.col("datetime"), minutes).alias("bucket_start"),
        "total",
    )


def label_buckets(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "label",
        F.when(F.col("bucket_start").isNull(), F.lit("Total")).otherwise(
            clock_label(F.col("bucket_start"))
        ),
    ).select("store_id", "trans_date", "bucket_start", "label", "total")


def intraday_sales(lines: DataFrame, minutes: int = 15, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Per store-day and non-empty bucket, the sum of sale totals, plus a ``Total`` row per day.

    One rollup: the bucket rows and the day rows come from the same shuffle.
    """
    rolled = (
        sale_buckets(lines, minutes, rules)
        .rollup("store_id", "trans_date", "bucket_start")
        .agg(F.sum("total").cast("decimal(22,2)").alias("total"), F.grouping_id().alias("_g"))
        .filter(F.col("_g") <= 1)
    )
    return label_buckets(rolled)


INTRADAY_SALES_SQL = """
WITH s AS (
  SELECT store_id, trans_date,
    date_trunc('hour', datetime) + to_minutes(CAST(floor(minute(datetime) / 15) * 15 AS BIGINT)) AS b, total
  FROM trans_log WHERE trans_type IN ('I', 'D', 'M')),
g AS (SELECT store_id, trans_date, b AS bucket_start, sum(total) AS total FROM s
      GROUP BY GROUPING SETS ((store_id, trans_date, b), (store_id, trans_date)))
SELECT store_id, trans_date, bucket_start,
  CASE WHEN bucket_start IS NULL THEN 'Total'
       ELSE lpad(CAST(CASE WHEN hour(bucket_start) % 12 = 0 THEN 12 ELSE hour(bucket_start) % 12 END AS VARCHAR), 2, ' ')
            || ':' || strftime(bucket_start, '%M') || CASE WHEN hour(bucket_start) < 12 THEN 'AM' ELSE 'PM' END
  END AS label,
  CAST(total AS DECIMAL(22,2)) AS total
FROM g
"""

INTRADAY_SALES_STREAM_SQL = f"SELECT * FROM ({INTRADAY_SALES_SQL}) WHERE bucket_start IS NOT NULL"
