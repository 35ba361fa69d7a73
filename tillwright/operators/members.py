"""What members bought: the basis of patronage refunds and of letters to members who left or lapsed.

Purchases are the lines that the nightly item sales count. They are summed per basket first and
then per card, so that baskets are counted without gathering them. House accounts, which hold a
large share of all lines, leave before the first shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.operators.inventory import TXN_KEY
from tillwright.operators.sales import SALES_LINES_SQL, sales_lines
from tillwright.rules import DEFAULT_RULES, StoreRules

RENEWAL_DEPARTMENT = 122


def _by_card(purchases: DataFrame, **sums: Column | str) -> DataFrame:
    """Per card the number of baskets, the day of the last one, and sums."""
    baskets = purchases.groupBy("card_no", *TXN_KEY).agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    return baskets.groupBy("card_no").agg(
        F.count("*").alias("baskets"), *[F.sum(name).alias(name) for name in sums], F.max("trans_date").alias("last_date")
    )


def _amount(column: str, kind: str) -> Column:
    return F.coalesce(column, F.lit(Decimal(0))).cast(kind).alias(column)


def member_patronage(custdata: DataFrame, lines: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Per member, but for house accounts: baskets, purchases in the reported departments, and discounts.

    Members without purchases have zeros and no last date.
    """
    house = [card for card, *_ in rules.house_accounts] + [rules.marker_card_no]
    bought = sales_lines(lines, rules=rules).filter(
        F.col("department").isin(*rules.reported_departments) & F.col("card_no").isNotNull() & ~F.col("card_no").isin(*house)
    )
    sums = _by_card(bought, gross="total", member_discount="member_share", senior_discount="senior_share")
    members = custdata.select(F.col("CardNo").alias("card_no")).filter(~F.col("card_no").isin(*house))
    amounts = members.join(sums, "card_no", "left").select(
        "card_no", F.coalesce("baskets", F.lit(0)).cast("bigint").alias("baskets"), _amount("gross", "decimal(22,2)"),
        _amount("member_discount", "decimal(24,4)"), _amount("senior_discount", "decimal(24,4)"), "last_date",
    )
    net = (F.col("gross") - F.col("member_discount") - F.col("senior_discount")).cast("decimal(24,4)")
    return amounts.select("card_no", "baskets", "gross", "member_discount", "senior_discount", net.alias("net"), "last_date")


def expired_member_discounts(
    memdates: DataFrame, lines: DataFrame, meminfo: DataFrame, rules: StoreRules = DEFAULT_RULES
) -> DataFrame:
    """Members who shopped after their membership ended: what they bought, the member discounts they
    still got and the renewal fees they have paid since, with their name and e-mail."""
    ended = memdates.filter("end_date is not null").select("card_no", "end_date")
    after = sales_lines(lines, rules=rules).join(ended, "card_no").filter("trans_date > end_date")
    fee = F.when(F.col("department") == RENEWAL_DEPARTMENT, F.col("total"))
    sums = _by_card(after, gross="total", discounts="member_share", renewal_fees=fee)
    contact = meminfo.select("card_no", "last_name", "email_1", "ads_OK")
    return sums.join(ended, "card_no").join(contact, "card_no", "left").select(
        "card_no", "last_name", "email_1", "ads_OK", "end_date", "baskets", _amount("gross", "decimal(22,2)"),
        _amount("discounts", "decimal(24,4)"), _amount("renewal_fees", "decimal(22,2)"), "last_date",
    )


# Reference SQL (DuckDB) over views named like the tables.
_BASKETS = "count(DISTINCT (store_id, trans_date, register_no, emp_no, trans_no))"

MEMBER_PATRONAGE_SQL = f"""
WITH s AS ({SALES_LINES_SQL}),
a AS (SELECT card_no, {_BASKETS} AS baskets, sum(total) AS gross, sum(member_share) AS m, sum(senior_share) AS s, max(trans_date) AS last_date
  FROM s WHERE department IN (101, 102, 103, 105, 106, 108, 112, 113, 114) GROUP BY card_no)
SELECT c.CardNo AS card_no, coalesce(baskets, 0) AS baskets, CAST(coalesce(gross, 0) AS DECIMAL(22,2)) AS gross,
  CAST(coalesce(m, 0) AS DECIMAL(24,4)) AS member_discount, CAST(coalesce(s, 0) AS DECIMAL(24,4)) AS senior_discount,
  CAST(coalesce(gross, 0) - coalesce(m, 0) - coalesce(s, 0) AS DECIMAL(24,4)) AS net, last_date
FROM custdata c LEFT JOIN a ON c.CardNo = a.card_no
WHERE c.CardNo NOT IN (33, 62, 111, 555, 888, 999, 1766, 91111)
"""

EXPIRED_MEMBER_DISCOUNTS_SQL = f"""
WITH s AS ({SALES_LINES_SQL}),
a AS (SELECT card_no, end_date, {_BASKETS} AS baskets, sum(total) AS gross, sum(member_share) AS m,
    sum(CASE WHEN department = 122 THEN total END) AS fees, max(trans_date) AS last_date
  FROM s JOIN memdates USING (card_no) WHERE trans_date > end_date GROUP BY ALL)
SELECT card_no, last_name, email_1, ads_OK, end_date, baskets, CAST(coalesce(gross, 0) AS DECIMAL(22,2)) AS gross,
  CAST(coalesce(m, 0) AS DECIMAL(24,4)) AS discounts, CAST(coalesce(fees, 0) AS DECIMAL(22,2)) AS renewal_fees, last_date
FROM a LEFT JOIN meminfo USING (card_no)
"""
