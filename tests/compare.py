"""Order-insensitive comparison of Spark and DuckDB results."""

import datetime
from decimal import Decimal


def _cell(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, int, float)):
        return format(Decimal(str(v)).normalize(), "f")
    if isinstance(v, (datetime.datetime, datetime.date)):
        return datetime.datetime.fromisoformat(str(v)).isoformat() if isinstance(v, datetime.datetime) \
            else datetime.datetime(v.year, v.month, v.day).isoformat()
    return str(v)


def rows_of(values):
    return sorted((tuple(_cell(c) for c in r) for r in values), key=repr)


def spark_rows(df):
    return df.columns, rows_of(df.collect())


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, rows_of(rel.fetchall())
