"""tillwright: point-of-sale analytics for a grocery chain, written as Spark jobs.

The library turns the raw receipt-line log, the lane copies of that log, the
scanner-scale frame log and the member and catalog feeds into the nightly
sales export, the end-of-day close, intraday sales, inventory movements,
master-data syncs, archive reconciliation and device telemetry.

Every operator is a function from DataFrames to a DataFrame; reading and
writing stay at the edges (``tillwright.sources`` and ``tillwright.plans``).
"""

from tillwright.rules import StoreRules, DEFAULT_RULES

__all__ = ["StoreRules", "DEFAULT_RULES"]
