"""Live scanner-scale state from the frame stream, in any order of arrival.

Frames are held until the newest frame of the whole stream is ``delay`` later, then applied in
(ts, seq) order. What a device did on a day is one row of a small table beside the stream's
progress: the state it began with, what changed, and the state it left. A frame that arrives
later than the delay, by seconds or weeks, rewinds its device to that day. The day is replayed
from its kept frames, and so is each later day that now begins differently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators import devices
from tillwright.plans.storage import new_folder
from tillwright.rules import DEFAULT_RULES, StoreRules
from tillwright.streaming.common import read_stream, run_available

SLICE = ["device_id", "slice"]
_ENTRY = ["prev_last_ts", "mode_in", "weight_in"]
_RESULT = ["mode", "last_weight", "last_seen", "outages", "scans"]
_FRAMES = "device_id int, ts timestamp_ntz, seq bigint, frame string, batch_id bigint, slice date"


def day_results(frames: DataFrame) -> DataFrame:
    """What each device-day slice of annotated frames comes to, alone and as the state it leaves."""
    order = F.struct("ts", "seq")
    return devices.with_weight_value(frames).groupBy(*SLICE).agg(
        F.max_by("mode_after", order).alias("mode"),
        F.coalesce(
            F.max_by("value", F.when(F.col("value").isNotNull(), order)), F.first("weight_in")
        ).cast("int").alias("last_weight"),
        F.max("ts").alias("last_seen"),
        F.count_if("silence").alias("outages"),
        F.count_if(devices.is_scan()).alias("scans"),
    )


def apply_frames(
    days: DataFrame | None, touched: DataFrame, frames: DataFrame, stored: Callable[[DataFrame, str], DataFrame],
    rules: StoreRules = DEFAULT_RULES,
) -> DataFrame:
    """The table of device-days after frames were added to the ``touched`` ones.

    ``frames`` holds every frame applied so far. Only the touched days are read again, and the days
    that now begin in another state. ``stored`` writes a step's rows and reads them back.
    """
    summary = devices.slice_summary(devices.slice_frames(frames.join(touched, SLICE, "left_semi"), rules))
    if days is not None:
        summary = days.select(*summary.columns).join(touched, SLICE, "left_anti").union(summary)
    summary = stored(summary, "summary")
    replayed = devices.entry_states(summary, rules)
    if days is not None:
        begun = days.select(*SLICE, F.struct(*_ENTRY).alias("begun")).join(touched, SLICE, "left_anti")
        replayed = replayed.join(begun, SLICE, "left").filter(~F.struct(*_ENTRY).eqNullSafe(F.col("begun"))).drop("begun")
    replayed = stored(replayed, "replayed")
    local = devices.slice_frames(frames.join(replayed.select(*SLICE), SLICE, "left_semi"), rules)
    changed = summary.join(replayed, SLICE).join(day_results(devices.with_entry_states(local, replayed, rules)), SLICE)
    if days is None:
        return changed
    return days.join(replayed.select(*SLICE), SLICE, "left_anti").unionByName(changed)


def device_states(days: DataFrame) -> DataFrame:
    """Each device's state after its last day, with its outages and scans over all days."""
    last = F.max_by(F.struct("mode", "last_weight", "last_seen"), "slice").alias("last")
    return days.groupBy("device_id").agg(last, F.sum("outages").alias("outages"), F.sum("scans").alias("scans")).select(
        "device_id", "last.mode", "last.last_weight", "last.last_seen", "outages", "scans"
    )


def device_state_stream(
    spark: SparkSession, source: str, delay: str = "10 seconds", path: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Run the device stream over what is available; return each device's latest state."""
    return track_devices(spark, read_stream(spark, source, "device_frames", max_files), delay, path)


def track_devices(
    spark: SparkSession, frames: DataFrame, delay: str = "10 seconds", path: str | None = None,
    rules: StoreRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply a frame stream to the per-device state over what is available now.

    Under ``path`` are the stream's progress, the frames by batch and day, and the table of
    device-days and the clock as each batch left them. A batch reads only what the batch before
    it left, so a replayed batch gives the same, and a rerun resumes where the last one stopped.
    Returns each device's state after the frames that the delay has let through.
    """
    path = path or new_folder(spark, "devices")

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before, now = (f"{path}/state/batch_id={n}" for n in (batch_id - 1, batch_id))

        def stored(rows: DataFrame, name: str) -> DataFrame:
            rows.write.mode("overwrite").parquet(f"{now}/{name}")
            return session.read.schema(rows.schema).parquet(f"{now}/{name}")

        live = batch.filter("frame is not null").withColumn("slice", F.to_date("ts"))
        live.write.mode("overwrite").partitionBy("slice").parquet(f"{path}/frames/batch_id={batch_id}")
        newest, days = batch.select(F.max("ts").alias("newest")), None
        if batch_id:
            newest = newest.union(session.read.parquet(f"{before}/clock").select("newest")).agg(F.max("newest").alias("newest"))
            days = session.read.parquet(f"{before}/days")
        clock = stored(newest.withColumn("applied_to", F.col("newest") - F.expr(f"INTERVAL {delay}")), "clock")
        frames = session.read.schema(_FRAMES).parquet(f"{path}/frames").filter(
            (F.col("batch_id") <= batch_id) & (F.col("ts") <= clock.select("applied_to").scalar())
        )
        # New are this batch's frames and those held back until now; the filters on both folder columns prune.
        added = F.col("batch_id") == batch_id
        if batch_id:
            earlier = session.read.parquet(f"{before}/clock").select("applied_to").scalar()
            added |= (F.col("slice") >= F.to_date(earlier)) & (F.col("ts") > earlier)
        touched = stored(frames.filter(added).select(*SLICE).distinct(), "touched")
        stored(apply_frames(days, touched, frames, stored, rules), "days")

    run_available(frames.writeStream.foreachBatch(update), f"{path}/progress")
    return device_states(latest_days(spark, path))


def latest_days(spark: SparkSession, path: str) -> DataFrame:
    """The table of device-days as the last batch left it."""
    batches = spark.read.parquet(f"{path}/state/*/clock").select(F.input_file_name().alias("file")).distinct()
    number = F.regexp_extract("file", r"/batch_id=(\d+)/clock", 1).cast("long")
    last = batches.agg(F.max(number)).first()[0]
    return spark.read.parquet(f"{path}/state/batch_id={last}/days")
