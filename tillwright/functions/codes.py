"""Item codes: merchandise tests, item keys and the outside check-digit form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.rules import DEFAULT_RULES, StoreRules

# 13-digit code weights, from the left: 3, 1, 3, 1, ...
_CHECK_WEIGHTS = "3131313131313"


def all_digits(col: Column) -> Column:
    return col.rlike("^[0-9]+$")


def positive_digits(col: Column) -> Column:
    """All digits with an integer value above zero (tested without casting)."""
    return all_digits(col) & col.rlike("[1-9]")


def is_open_ring(rules: StoreRules = DEFAULT_RULES) -> Column:
    return F.coalesce(F.col("upc").rlike(rules.open_ring_pattern), F.lit(False))


def is_merchandise(rules: StoreRules = DEFAULT_RULES) -> Column:
    """A positive all-digit code in a positive department, or an open ring."""
    plain = positive_digits(F.col("upc")) & (F.col("department") > 0)
    return F.coalesce(plain, F.lit(False)) | is_open_ring(rules)


def item_key(rules: StoreRules = DEFAULT_RULES) -> Column:
    """The code itself, or ten 9s plus the department for an open ring."""
    return F.when(
        is_open_ring(rules),
        F.concat(F.lit(rules.open_ring_key_prefix), F.col("department").cast("string")),
    ).otherwise(F.col("upc"))


def is_stock(rules: StoreRules = DEFAULT_RULES) -> Column:
    """An item line whose code is all digits above zero."""
    return F.coalesce(
        (F.col("trans_type") == rules.stock_type) & positive_digits(F.col("upc")), F.lit(False)
    )


def strip_zeros(col: Column) -> Column:
    return F.ltrim(col, F.lit("0"))


def with_outside_upc(
    df: DataFrame, source: str, name: str, rules: StoreRules = DEFAULT_RULES
) -> DataFrame:
    """Add column ``name``: code column ``source`` in the check-digit form outside
    catalogs join on.

    Non-digit codes pass through. A code starting with nine 9s, or whose value
    is at most the short-code limit, gets no check digit; any other is padded to
    13 digits and gets one (weights 3, 1, 3, ... from the left). Then leading
    zeros go, and a value above 99,999,999 is padded back to 12 digits. Nothing
    is ever truncated.

    The steps are separate projections: each intermediate is referenced many
    times by the next step, so Catalyst keeps them apart and whole-stage codegen
    computes each once per row instead of inlining a deeply nested expression.
    """
    c = F.col(source)
    short_len = len(str(rules.short_code_max))
    # Step 1: digits flag, 13-character form, value without leading zeros.
    # lpad would truncate a longer code, so only a shorter one is padded.
    staged = df.withColumns(
        {
            "_upc_digits": F.coalesce(all_digits(c), F.lit(False)),
            "_upc_13": F.when(F.length(c) < 13, F.lpad(c, 13, "0")).otherwise(c),
            "_upc_value": strip_zeros(c),
        }
    )
    # Step 2: the check digit, from the digit characters' code points (no casts).
    weighted = sum(
        (F.ascii(F.substring("_upc_13", i + 1, 1)) - 48) * int(w)
        for i, w in enumerate(_CHECK_WEIGHTS)
    )
    # The digits of a longer code are weighed to its end.
    more = F.aggregate(
        F.split(F.substr("_upc_13", F.lit(14)), ""),
        F.struct(F.lit(0).alias("total"), F.lit(1).alias("weight")),
        lambda s, d: F.struct(
            (s.total + F.coalesce(d.try_cast("int"), F.lit(0)) * s.weight).alias("total"), (4 - s.weight).alias("weight")
        ),
        lambda s: s.total,
    )
    weighted += F.when(F.length("_upc_13") > 13, more).otherwise(0)
    no_check = c.startswith("9" * 9) | (F.length("_upc_value") <= short_len)
    staged = staged.withColumn(
        "_upc_checked",
        F.when(~F.col("_upc_digits") | no_check, c).otherwise(
            F.concat(
                F.col("_upc_13"),
                F.pmod(F.lit(10) - F.pmod(weighted, F.lit(10)), F.lit(10)).cast("string"),
            )
        ),
    )
    # Step 3: strip zeros; pad 9- to 11-digit values back to 12 digits.
    staged = staged.withColumn("_upc_trimmed", strip_zeros("_upc_checked"))
    t = F.col("_upc_trimmed")
    out = F.when(~F.col("_upc_digits"), c).when(
        F.length(t).between(9, 11), F.lpad(t, 12, "0")
    ).otherwise(t)
    return staged.withColumn(name, out).drop(
        "_upc_digits", "_upc_13", "_upc_value", "_upc_checked", "_upc_trimmed"
    )
