"""Move lane rows into the office archive by day as they arrive, exactly once.

The file sink records committed files in its own log and the checkpoint
records consumed source files, so a restart neither repeats nor skips rows.
Rows are never de-duplicated: identical lines are legitimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright.plans.storage import new_folder
from tillwright.sources.tables import schema_of
from tillwright.streaming.common import read_stream, run_available


def archive_append(lines: DataFrame, archive: str, checkpoint: str):
    """Append a lane-log stream to ``archive`` partitioned by trans_date."""
    writer = lines.writeStream.format("parquet").partitionBy("trans_date").option("path", archive)
    return run_available(writer.outputMode("append"), checkpoint)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    schema = schema_of("lane_log")
    return spark.read.schema(schema).parquet(archive).select(*schema.fieldNames())


def archive_append_stream(
    spark: SparkSession, source: str, path: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Stream lane_log into an archive folder and return the archive's content."""
    path = path or new_folder(spark, "archive")
    archive_append(read_stream(spark, source, "lane_log", max_files), f"{path}/data", f"{path}/progress")
    return read_archive(spark, f"{path}/data")
