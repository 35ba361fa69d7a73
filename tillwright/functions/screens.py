"""Row screens (exclusion profiles), date ranges and line kinds of the log.

The profiles differ between pipelines and must stay separate:

* ``sales``: drops statuses D, X, Z, the training cashier and the training lane;
* ``close``: drops status X, the training cashier and the training lane;
* ``inventory``: drops status X and the training cashier, keeps the training lane;
* ``none``: drops nothing.

A null status is dropped by every profile except ``none``. Statuses are
compared trimmed and upper-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.rules import DEFAULT_RULES, StoreRules

PROFILES = ("sales", "close", "inventory", "none")


def status_code() -> Column:
    return F.upper(F.trim(F.col("trans_status")))


def screen(profile: str, rules: StoreRules = DEFAULT_RULES) -> Column:
    """Condition for a row to pass the ``profile`` screen, for use in ``filter``.

    Null where a tested column is null, which a filter drops like false. Kept as
    a plain conjunction so its simple parts (status not null, cashier and lane
    tests) are pushed down to the Parquet scan.
    """
    if profile == "none":
        return F.lit(True)
    if profile == "sales":
        statuses = rules.sales_dropped_statuses
    elif profile in ("close", "inventory"):
        statuses = rules.close_dropped_statuses
    else:
        raise ValueError(f"unknown profile {profile!r}")
    cond = (
        F.col("trans_status").isNotNull()
        & (F.col("emp_no") != rules.training_emp_no)
        & ~status_code().isin(*statuses)
    )
    if profile != "inventory":
        cond = cond & (F.col("register_no") != rules.training_register_no)
    return cond


def keep(profile: str, rules: StoreRules = DEFAULT_RULES) -> Column:
    """Boolean column: does a row pass the ``profile`` screen? Never null."""
    return F.coalesce(screen(profile, rules), F.lit(False))


def valid_lines(lines: DataFrame, profile: str, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Keep the rows that pass one exclusion profile."""
    if profile == "none":
        return lines
    return lines.filter(screen(profile, rules))


def between_dates(lines: DataFrame, start=None, end=None) -> DataFrame:
    """Keep whole calendar days from ``start`` through ``end`` (either may be open)."""
    if start is not None:
        lines = lines.filter(F.col("trans_date") >= F.lit(start).cast("date"))
    if end is not None:
        lines = lines.filter(F.col("trans_date") <= F.lit(end).cast("date"))
    return lines


def is_sale(rules: StoreRules = DEFAULT_RULES) -> Column:
    return F.col("trans_type").isin(*rules.sale_types)


def is_tax(rules: StoreRules = DEFAULT_RULES) -> Column:
    return (F.col("trans_type") == rules.tax_type) & (F.col("upc") == rules.tax_upc)


def is_discount(rules: StoreRules = DEFAULT_RULES) -> Column:
    return (F.col("trans_type") == rules.discount_type) & (F.col("upc") == rules.discount_upc)


def is_tender(rules: StoreRules = DEFAULT_RULES) -> Column:
    return F.col("trans_type") == rules.tender_type


def is_department_line() -> Column:
    return F.col("department") != 0
