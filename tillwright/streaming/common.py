"""Shared pieces of the streaming jobs: file sources, event time and batch sinks."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.sources.tables import schema_of, table_path

_EPOCH = _dt.datetime(1970, 1, 1)


def read_stream(spark: SparkSession, source: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``source`` with its declared schema.

    The table may be a folder of Parquet files (new files are picked up as they
    land) or a single file, which is streamed from its folder by name.
    """
    schema = schema_of(name)
    path = table_path(source, name)
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + os.path.basename(path)):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def wall_micros(col: Column) -> Column:
    """Microseconds of a wall-clock (zone-less) timestamp since 1970-01-01.

    Built from its calendar fields, so no session time zone or daylight-saving
    rule takes part.
    """
    return (
        F.unix_date(F.to_date(col)).cast("bigint") * 86_400_000_000
        + F.hour(col).cast("bigint") * 3_600_000_000
        + F.minute(col).cast("bigint") * 60_000_000
        + (F.date_part(F.lit("SECOND"), col) * 1_000_000).cast("bigint")
    )


def event_time(col: Column) -> Column:
    """A wall-clock timestamp as a TIMESTAMP for watermarks, read as if it were UTC.

    The mapping is monotone and ignores the session time zone, so daylight-saving
    changes cannot reorder or merge events.
    """
    return F.timestamp_micros(wall_micros(col))


def from_wall_micros(col: Column) -> Column:
    """Inverse of :func:`wall_micros`."""
    return F.timestamp_add("MICROSECOND", col, F.lit(_EPOCH).cast("timestamp_ntz"))


def keep_with_clock(stream: DataFrame, event_col: str, cond: Column) -> DataFrame:
    """Filter a watermarked stream without hiding rows from its event-time clock.

    The optimizer moves filters below the watermark unless they mention the
    event-time column; tying the condition to it keeps every log row (tenders,
    junk frames, anything) advancing event time, which is what "no new rows for
    a while" means.
    """
    return stream.filter(F.when(F.col(event_col).isNotNull(), cond).otherwise(F.lit(False)))


def folder_sink(path: str):
    """A batch sink writing each micro-batch to ``path/batch_id=N``; a replay overwrites it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def run_available(writer, checkpoint: str):
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def sink_batches(spark: SparkSession, paths: list[str], schema: str | None = None) -> DataFrame:
    """Union of the batch folders that exist among ``paths`` (written by :func:`folder_sink`).

    Where none exists, the result is an empty table of the given ``schema``.
    """
    from pyspark.errors import AnalysisException

    frames = []
    for p in paths:
        try:
            frames.append(spark.read.parquet(p))
        except AnalysisException:
            continue
    if not frames and schema:
        return spark.createDataFrame([], schema)
    if not frames:
        raise FileNotFoundError(f"no delivered batches under {paths}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
