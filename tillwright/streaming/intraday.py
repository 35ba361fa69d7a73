"""Intraday sales kept current while log rows stream in.

Each batch adds its sums to the buckets of the open days, which are a small table beside the
stream's progress. A day that is long over leaves it for the table of closed days. A row that
arrives for a closed day, however late, is added there as a correction. So a batch reads and writes
the open days only, and the stream keeps no state of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.intraday import label_buckets, sale_buckets
from tillwright.plans.storage import new_folder
from tillwright.rules import DEFAULT_RULES, StoreRules
from tillwright.streaming.common import read_stream, run_available

KEY = ["store_id", "trans_date", "bucket_start"]


def bucket_sums(rows: DataFrame) -> DataFrame:
    """One row per store, day and bucket with the sum of ``total``."""
    return rows.groupBy(*KEY).agg(F.sum("total").cast("decimal(22,2)").alias("total"))


def current_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The total of every bucket so far, labelled: the open days as the last batch left them, and all closed ones."""
    batches = spark.read.parquet(f"{path}/open").select("batch_id", *KEY, "total")
    last = spark.read.parquet(f"{path}/newest").agg(F.max("batch_id")).first()[0]
    closed = spark.read.parquet(f"{path}/closed").filter(F.col("batch_id") <= last).select(*KEY, "total")
    return label_buckets(bucket_sums(batches.filter(F.col("batch_id") == last).drop("batch_id").union(closed)))


def intraday_sales_stream(
    spark: SparkSession, source: str, path: str | None = None, max_files: int | None = None,
    open_days: int = 2, minutes: int = 15, rules: StoreRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the stream over what is available, then return the current buckets.

    The log's last ``open_days`` days are open. A batch reads what the batch before it left, and writes
    folders of its own number, so a replayed batch counts once.
    """
    path = path or new_folder(spark, "intraday")

    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        newest = batch.agg(F.max("trans_date").alias("day"))
        sums = bucket_sums(sale_buckets(batch, minutes, rules))
        if batch_id:
            newest = newest.union(session.read.parquet(f"{path}/newest/batch_id={batch_id - 1}")).agg(F.max("day").alias("day"))
            sums = bucket_sums(sums.union(session.read.parquet(f"{path}/open/batch_id={batch_id - 1}")))
        newest.write.mode("overwrite").parquet(f"{path}/newest/batch_id={batch_id}")
        day = session.read.parquet(f"{path}/newest/batch_id={batch_id}").scalar()
        over = F.coalesce(F.col("trans_date") <= F.date_sub(day, open_days), F.lit(False))
        sums.filter(over).write.mode("overwrite").parquet(f"{path}/closed/batch_id={batch_id}")
        sums.filter(~over).write.mode("overwrite").parquet(f"{path}/open/batch_id={batch_id}")

    run_available(read_stream(spark, source, "trans_log", max_files).writeStream.foreachBatch(add), f"{path}/progress")
    return current_buckets(spark, path)
