"""Physical plans: scans read only the needed columns with filters pushed down, small
lookups are broadcast by size, and no batch job runs Python on executors."""

import inspect
import os
import re

import pytest

from tillwright.plans import batch

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _batch_jobs():
    return sorted(
        name for name, fn in inspect.getmembers(batch, inspect.isfunction)
        if fn.__module__ == batch.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "source"]
    )


def test_flagship_prunes_columns_and_pushes_filters(spark, data_root):
    df = batch.daily_item_sales(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    cols = set(re.findall(r"(\w+):", read))
    assert cols == {
        "store_id", "register_no", "emp_no", "trans_status", "upc", "department", "quantity", "total",
        "discountable", "percentDiscount", "memType", "trans_date",
    }
    assert "PushedFilters: [IsNotNull(" in plan or "PushedFilters: [Not(" in plan


def test_lookups_are_broadcast_by_size(spark, data_root):
    df = batch.tender_report(spark, os.path.join(data_root, "sf0.001"))
    assert "BroadcastHashJoin" in _plan(df)


@pytest.mark.parametrize("name", _batch_jobs())
def test_batch_jobs_stay_on_the_jvm(spark, data_root, name):
    df = getattr(batch, name)(spark, os.path.join(data_root, "sf0.001"))
    assert not PYTHON_NODES.search(_plan(df))


def test_derived_date_bounds_prune_partitions(spark, data_root):
    # The log written partitioned by day, as the library expects at scale.
    import tempfile

    src = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="partitioned-")
    for name in ("trans_log", "lane_log", "stock_counts"):
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        writer = df.write.partitionBy("trans_date") if name.endswith("_log") else df.write
        writer.parquet(os.path.join(folder, f"{name}.parquet"))
    for job in (batch.product_quarter_summary, batch.archive_reconcile, batch.inventory_on_hand):
        filters = [
            line for line in _plan(job(spark, folder)).splitlines() if "PartitionFilters" in line
        ]
        assert any("trans_date" in f and "Subquery" in f for f in filters), job.__name__
