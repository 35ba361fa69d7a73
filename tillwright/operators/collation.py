"""Recollation: put a table's string columns on one case- and accent-insensitive
collation so that joins and groups on names agree (``Cafe`` = ``café``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DEFAULT_COLLATION = "UNICODE_CI_AI"


def recollate(df: DataFrame, to: str = DEFAULT_COLLATION, only_from=None) -> DataFrame:
    """Re-type every string column to collation ``to``.

    Non-strings are untouched, as are columns already on ``to``; with
    ``only_from`` (collation names) only columns currently on one of those move.
    """
    cols = []
    for field in df.schema.fields:
        dtype = field.dataType
        if isinstance(dtype, StringType):
            current = getattr(dtype, "collation", "UTF8_BINARY")
            if current != to and (only_from is None or current in only_from):
                cols.append(F.collate(F.col(field.name), to).alias(field.name))
                continue
        cols.append(F.col(field.name))
    return df.select(*cols)


def collation_report(name: str, df: DataFrame, to: str = DEFAULT_COLLATION) -> DataFrame:
    """Per string column: distinct values byte by byte and under collation ``to``.

    Fewer collated values mean keys that differ only by case or accents and
    would not have met in a join or a group before recollation.
    """
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    both = df.select(
        *[F.collate(F.col(c), "UTF8_BINARY").alias(f"b_{c}") for c in strings],
        *[F.collate(F.col(c), to).alias(f"c_{c}") for c in strings],
    )
    counts = both.agg(
        *[F.count_distinct(F.col(f"{k}_{c}")).alias(f"{k}_{c}") for k in ("b", "c") for c in strings]
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit(to).alias("collation"),
                F.col(f"b_{c}").alias("distinct_values"),
                F.col(f"c_{c}").alias("distinct_collated"),
            )
            for c in strings
        ]
    )
    return counts.select(F.inline(entries))
