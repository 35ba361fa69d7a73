"""Reading a register or office log from a database over JDBC, one day per partition.

A plain JDBC read is one query in one task. Giving Spark one predicate per day
of the range makes each day its own partition, read in parallel by as many
tasks as there are days; the day column should be indexed in the database.
The result has the declared log schema, like the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.sources.tables import schema_of


def day_predicates(column: str, start: dt.date, end: dt.date) -> list[str]:
    """One SQL predicate per calendar day from ``start`` through ``end`` on a date column."""
    if end < start:
        raise ValueError(f"empty day range {start} .. {end}")
    days = (end - start).days + 1
    return [f"{column} = '{(start + dt.timedelta(days=i)).isoformat()}'" for i in range(days)]


def read_jdbc_log(
    spark: SparkSession,
    url: str,
    table: str,
    start: dt.date,
    end: dt.date,
    properties: dict[str, str] | None = None,
    name: str = "trans_log",
    day_column: str = "trans_date",
) -> DataFrame:
    """The rows of log ``table`` for ``start`` through ``end``, one partition per day.

    Columns are cast to the declared schema of ``name`` (``trans_log`` or
    ``lane_log``); a column the database lacks fails the read at plan time.
    """
    df = spark.read.jdbc(
        url, table, predicates=day_predicates(day_column, start, end), properties=properties or {}
    )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(name).fields])
