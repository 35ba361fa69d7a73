"""Time buckets and report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quarter_hour(col: Column, minutes: int = 15) -> Column:
    """Start of the ``minutes``-wide bucket holding a wall-clock timestamp, aligned to the hour."""
    m = F.floor(F.minute(col) / minutes) * minutes
    return F.make_timestamp_ntz(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), m.cast("int"), F.lit(0)
    )


def clock_label(col: Column) -> Column:
    """12-hour clock label right-aligned to two hour digits: `` 9:15AM``, ``12:00PM``."""
    return F.concat(
        F.lpad(F.date_format(col, "h"), 2, " "), F.lit(":"), F.date_format(col, "mm"),
        F.date_format(col, "a"),
    )


def as_of_label(col: Column) -> Column:
    """``as of Mar 31 2026 9:05pm``: the sync-marker text for a timestamp."""
    return F.concat(
        F.lit("as of "), F.date_format(col, "MMM d yyyy h:mm"), F.lower(F.date_format(col, "a"))
    )
