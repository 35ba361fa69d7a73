"""Declared schemas of the point-of-sale tables and a scan that fails early.

Tables are read with an explicit schema so that a missing or renamed column is
caught at plan time, and so that Parquet scans never infer types. Column
pruning and filter pushdown reach the scan because every operator is a
declarative DataFrame plan on top of it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_LOG = (
    "store_id int, datetime timestamp_ntz, register_no int, emp_no int, trans_no bigint, "
    "trans_id int, trans_type string, trans_subtype string, trans_status string, upc string, "
    "description string, department int, scale int, quantity decimal(12,3), total decimal(12,2), "
    "discountable int, percentDiscount int, memType int, card_no bigint, trans_date date"
)

SCHEMAS: dict[str, str] = {
    "trans_log": _LOG,
    "lane_log": _LOG,
    "device_frames": "device_id int, ts timestamp_ntz, seq bigint, frame string",
    "products": (
        "upc string, description string, brand string, normal_price decimal(12,2), "
        "cost decimal(12,2), deposit decimal(12,2), department int, tax int, foodstamp int, "
        "scale int, wicable int, qttyEnforced int, inUse int, default_vendor_id int, "
        "discount int, id bigint"
    ),
    "product_feed": "doc_id bigint, fetched_at timestamp_ntz, body string",
    "member_feed": "doc_id bigint, fetched_at timestamp_ntz, body string",
    "custdata": (
        "CardNo bigint, personNum int, LastName string, FirstName string, "
        "CashBack decimal(12,2), Balance decimal(12,2), Discount int, "
        "MemDiscountLimit decimal(12,2), ChargeLimit decimal(12,2), ChargeOk int, "
        "WriteChecks int, StoreCoupons int, Type string, memType int, staff int, SSI int, "
        "Purchases decimal(12,2), NumberOfChecks int, memCoupons int, blueLine string, "
        "Shown int, LastChange timestamp_ntz, id bigint"
    ),
    "meminfo": (
        "card_no bigint, last_name string, first_name string, street string, city string, "
        "state string, zip string, phone string, email_1 string, ads_OK int, "
        "modified timestamp_ntz"
    ),
    "memdates": "card_no bigint, start_date date, end_date date",
    "stock_counts": (
        "store_id int, upc string, counted_at timestamp_ntz, on_hand decimal(12,3), "
        "counted_by int"
    ),
    "departments": "dept_no int, dept_name string",
    "tenders": "TenderCode string, TenderName string",
}


def schema_of(name: str) -> StructType:
    """The declared schema of a table, as a StructType."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(source: str, name: str) -> str:
    """Where table ``name`` lives under folder ``source`` (``name.parquet``)."""
    return os.path.join(source, f"{name}.parquet")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Scan table ``name`` from folder ``source`` with its declared schema.

    Fails early, at plan time, when the table is missing.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(schema_of(name)).parquet(table_path(source, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).trans_log``."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.source, name)
