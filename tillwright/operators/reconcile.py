"""Archive reconciliation: compare each lane-day of the lanes' own copy with the
office archive by a compact fingerprint, decide which lane-days may be purged,
and purge exactly those.

Fingerprints are aggregated on each side before they meet, so the join moves
one row per lane-day instead of the log rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.screens import is_sale
from tillwright.rules import DEFAULT_RULES, StoreRules

DAY_KEY = ["store_id", "register_no", "trans_date"]
LANE = ["store_id", "register_no"]
FINGERPRINT = ["first_time", "last_time", "quantity", "total", "rows"]


def day_fingerprints(lines: DataFrame) -> DataFrame:
    """Per lane and day, unscreened: first and last time, rounded sums and the row count."""
    return lines.groupBy(*DAY_KEY).agg(
        F.min("datetime").alias("first_time"),
        F.max("datetime").alias("last_time"),
        F.round(F.sum("quantity"), 2).cast("decimal(22,2)").alias("quantity"),
        F.round(F.sum("total"), 2).cast("decimal(22,2)").alias("total"),
        F.count(F.lit(1)).alias("rows"),
    )


def both_fingerprints(lane: DataFrame, archive: DataFrame) -> DataFrame:
    """Fingerprints of both sides stacked, with ``side`` lane or archive."""
    cols = ["side", "store_id", "register_no", "trans_date"] + FINGERPRINT
    return (
        day_fingerprints(lane).withColumn("side", F.lit("lane")).select(*cols)
        .unionByName(day_fingerprints(archive).withColumn("side", F.lit("archive")).select(*cols))
    )


def purge_range(lane: DataFrame, days: int | None = None, end=None) -> DataFrame:
    """Per lane: its earliest day and the last day a purge run covers.

    ``days`` counts from the first day (default 1); ``end`` is a last date. Giving
    both is an error and yields no rows.
    """
    firsts = lane.groupBy(*LANE).agg(F.min("trans_date").alias("first_day"))
    if days is not None and end is not None:
        return firsts.limit(0).select(
            *LANE, "first_day", F.lit(None).cast("date").alias("last_day"),
            F.lit(0).alias("days_covered"),
        )
    if end is not None:
        last = F.lit(end).cast("date")
    else:
        last = F.date_add("first_day", (days if days is not None else 1) - 1)
    out = firsts.withColumn("last_day", last)
    covered = F.greatest(F.datediff("last_day", "first_day") + 1, F.lit(0)).cast("int")
    return out.withColumn("days_covered", covered)


def reconcile(lane: DataFrame, archive: DataFrame, end=None) -> DataFrame:
    """A verdict for every lane and every day from its first lane day through ``end``.

    MATCH when the archive's fingerprint equals the lane's in all five fields,
    MISMATCH when it differs or the archive has nothing, NO_LOCAL_DATA when the
    lane has nothing that day. ``end`` defaults to the lane copy's last day.
    """
    lane_fp = day_fingerprints(lane)
    if end is None:
        end_col = lane.select(F.max("trans_date")).scalar()
    else:
        end_col = F.lit(end).cast("date")
    first = lane_fp.groupBy(*LANE).agg(F.min("trans_date").alias("first_day"))
    days = F.when(
        F.col("first_day") <= end_col, F.sequence(F.col("first_day"), end_col)
    ).otherwise(F.array().cast("array<date>"))
    spine = first.select(*LANE, F.explode(days).alias("trans_date"))
    # Only the archive days that can meet a lane-day are fingerprinted.
    lane_first = lane.select(F.min("trans_date")).scalar()
    arch = archive.filter((F.col("trans_date") >= lane_first) & (F.col("trans_date") <= end_col))
    arch_fp = day_fingerprints(arch)
    l = lane_fp.select(*DAY_KEY, *[F.col(c).alias(f"l_{c}") for c in FINGERPRINT])
    a = arch_fp.select(*DAY_KEY, *[F.col(c).alias(f"a_{c}") for c in FINGERPRINT])
    joined = spine.join(l, DAY_KEY, "left").join(a, DAY_KEY, "left")
    same = F.lit(True)
    for c in FINGERPRINT:
        same = same & F.col(f"l_{c}").eqNullSafe(F.col(f"a_{c}"))
    verdict = (
        F.when(F.col("l_rows").isNull(), F.lit("NO_LOCAL_DATA"))
        .when(F.col("a_rows").isNotNull() & same, F.lit("MATCH"))
        .otherwise(F.lit("MISMATCH"))
    )
    return joined.select(
        *DAY_KEY,
        verdict.alias("verdict"),
        F.coalesce("l_rows", F.lit(0)).cast("bigint").alias("lane_rows"),
        F.coalesce("a_rows", F.lit(0)).cast("bigint").alias("archive_rows"),
    )


def reconcile_summary(verdicts: DataFrame) -> DataFrame:
    """Per store: lane-days found, matched, mismatched, and the rows a purge removes."""
    v = F.col("verdict")
    return verdicts.groupBy("store_id").agg(
        F.count_if(v != "NO_LOCAL_DATA").alias("lane_days"),
        F.count_if(v == "MATCH").alias("matched_days"),
        F.count_if(v == "MISMATCH").alias("mismatched_days"),
        F.count_if(v == "NO_LOCAL_DATA").alias("no_local_days"),
        F.coalesce(F.sum(F.when(v == "MATCH", F.col("lane_rows"))), F.lit(0)).cast("bigint").alias(
            "matched_rows"
        ),
        F.coalesce(F.sum(F.when(v == "MISMATCH", F.col("lane_rows"))), F.lit(0)).cast("bigint").alias(
            "mismatched_lane_rows"
        ),
        F.coalesce(F.sum(F.when(v == "MISMATCH", F.col("archive_rows"))), F.lit(0)).cast(
            "bigint"
        ).alias("mismatched_archive_rows"),
    )


def purge_verified(lane: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The lane copy without its MATCH lane-days; every other row kept as often as it occurs.

    The verdicts are one row per lane-day; the anti join is left to the
    planner, which broadcasts them when they are small and shuffles otherwise.
    """
    matched = verdicts.filter(F.col("verdict") == "MATCH").select(*DAY_KEY)
    return lane.join(matched, DAY_KEY, "left_anti").select(*lane.columns)


LINE_KEY = ["store_id", "trans_date", "register_no", "emp_no", "trans_no", "trans_id"]


def lost_lines(lane: DataFrame, archive: DataFrame) -> DataFrame:
    """The lane copy's lines that the archive lacks, as often as the lane holds them, nothing screened out.

    A null in a line's key equals another null. Archive days that no lane row is from aren't read.
    """
    first, last = (lane.select(f("trans_date")).scalar() for f in (F.min, F.max))
    known = archive.filter(F.col("trans_date").between(first, last)).select(*[F.col(c).alias(f"_had_{c}") for c in LINE_KEY])
    return lane.join(known, [F.col(c).eqNullSafe(F.col(f"_had_{c}")) for c in LINE_KEY], "left_anti")


def double_synced_baskets(lines: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Baskets that a log holds more than once, line by line: they inflate sales, yet balance.

    A basket of which only some lines repeat isn't one: an item may be scanned twice.
    """
    basket, sold = LINE_KEY[:-1], F.when(is_sale(rules), F.col("total"))
    copies = lines.groupBy(*LINE_KEY).agg(F.count("*").alias("copies"), F.sum(sold).alias("sales"))
    return copies.groupBy(*basket).agg(
        F.min("copies").alias("copies"), F.count("*").alias("lines"), F.sum("copies").alias("rows"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(22,2)").alias("sales"),
    ).filter(F.col("copies") > 1)


# Reference SQL (DuckDB) over views named like the tables.
def _fingerprint_sql(table: str) -> str:
    return f"""
  SELECT store_id, register_no, trans_date, min(datetime) AS first_time, max(datetime) AS last_time,
    CAST(round(sum(quantity), 2) AS DECIMAL(22,2)) AS quantity,
    CAST(round(sum(total), 2) AS DECIMAL(22,2)) AS total, count(*) AS rows
  FROM {table} GROUP BY ALL"""


DAY_FINGERPRINTS_SQL = f"""
SELECT 'lane' AS side, * FROM ({_fingerprint_sql('lane_log')})
UNION ALL SELECT 'archive' AS side, * FROM ({_fingerprint_sql('trans_log')})
"""

PURGE_RANGE_SQL = """
SELECT store_id, register_no, min(trans_date) AS first_day, min(trans_date) AS last_day, 1 AS days_covered
FROM lane_log GROUP BY ALL
"""

ARCHIVE_RECONCILE_SQL = f"""
WITH l AS ({_fingerprint_sql('lane_log')}),
a AS ({_fingerprint_sql('trans_log')}),
f AS (SELECT store_id, register_no, min(trans_date) AS first_day FROM lane_log GROUP BY ALL),
spine AS (
  SELECT store_id, register_no, CAST(d.day AS DATE) AS trans_date
  FROM f, generate_series(f.first_day::TIMESTAMP, (SELECT max(trans_date) FROM lane_log)::TIMESTAMP,
                          INTERVAL 1 DAY) AS d(day))
SELECT s.store_id, s.register_no, s.trans_date,
  CASE WHEN l.rows IS NULL THEN 'NO_LOCAL_DATA'
       WHEN a.rows IS NOT NULL AND l.first_time = a.first_time AND l.last_time = a.last_time
        AND l.quantity = a.quantity AND l.total = a.total AND l.rows = a.rows THEN 'MATCH'
       ELSE 'MISMATCH' END AS verdict,
  coalesce(l.rows, 0) AS lane_rows, coalesce(a.rows, 0) AS archive_rows
FROM spine s LEFT JOIN l USING (store_id, register_no, trans_date)
  LEFT JOIN a USING (store_id, register_no, trans_date)
"""

RECONCILE_SUMMARY_SQL = f"""
WITH v AS ({ARCHIVE_RECONCILE_SQL})
SELECT store_id, count(*) FILTER (WHERE verdict <> 'NO_LOCAL_DATA') AS lane_days,
  count(*) FILTER (WHERE verdict = 'MATCH') AS matched_days,
  count(*) FILTER (WHERE verdict = 'MISMATCH') AS mismatched_days,
  count(*) FILTER (WHERE verdict = 'NO_LOCAL_DATA') AS no_local_days,
  CAST(coalesce(sum(lane_rows) FILTER (WHERE verdict = 'MATCH'), 0) AS BIGINT) AS matched_rows,
  CAST(coalesce(sum(lane_rows) FILTER (WHERE verdict = 'MISMATCH'), 0) AS BIGINT) AS mismatched_lane_rows,
  CAST(coalesce(sum(archive_rows) FILTER (WHERE verdict = 'MISMATCH'), 0) AS BIGINT) AS mismatched_archive_rows
FROM v GROUP BY store_id
"""

ARCHIVE_PURGE_SQL = f"""
WITH v AS ({ARCHIVE_RECONCILE_SQL})
SELECT store_id, datetime, register_no, emp_no, trans_no, trans_id, trans_type, trans_subtype,
  trans_status, upc, description, department, scale, quantity, total, discountable, percentDiscount,
  memType, card_no, trans_date
FROM lane_log l
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.verdict = 'MATCH' AND v.store_id = l.store_id
                  AND v.register_no = l.register_no AND v.trans_date = l.trans_date)
"""

LANE_LOG_SQL = """
SELECT store_id, datetime, register_no, emp_no, trans_no, trans_id, trans_type, trans_subtype, trans_status,
  upc, description, department, scale, quantity, total, discountable, percentDiscount, memType, card_no,
  trans_date
FROM lane_log
"""

ARCHIVE_REPAIR_SQL = """
SELECT * FROM lane_log l WHERE NOT EXISTS (
  SELECT 1 FROM trans_log a WHERE a.store_id = l.store_id AND a.trans_date = l.trans_date AND a.register_no = l.register_no
    AND a.emp_no = l.emp_no AND a.trans_no = l.trans_no AND a.trans_id IS NOT DISTINCT FROM l.trans_id)
"""

DOUBLE_SYNCED_BASKETS_SQL = """
WITH l AS (SELECT store_id, trans_date, register_no, emp_no, trans_no, trans_id, count(*) AS n,
    sum(CASE WHEN trans_type IN ('I', 'D', 'M') THEN total END) AS sales FROM trans_log GROUP BY ALL)
SELECT store_id, trans_date, register_no, emp_no, trans_no, min(n) AS copies, count(*) AS lines,
  CAST(sum(n) AS BIGINT) AS rows, CAST(coalesce(sum(sales), 0) AS DECIMAL(22,2)) AS sales
FROM l GROUP BY ALL HAVING min(n) > 1
"""
