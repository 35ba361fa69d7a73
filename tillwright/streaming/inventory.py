"""Inventory deltas streamed once per finished transaction, with a backup sink.

The log has no close event, so a transaction is finished once the newest row of the whole
stream is ``gap`` later than the transaction's own. Lines of open transactions wait in a small
table beside the stream's progress. Rows that arrive later, whatever their age, go out as a
further piece, so the deltas add up in any order of files. Each batch is netted per item code
and delivered: to the primary sink, or to the backup only when the primary fails or is unset.
When both fail the batch fails and is replayed from saved progress. Empty batches send nothing.

A ledger ties each batch to one sink at a time. If the job stops while a sink has the batch, only
that sink gets it again, until it takes or refuses it; so no batch reaches both.
"""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.codes import is_stock, strip_zeros
from tillwright.functions.screens import keep
from tillwright.operators.inventory import TXN_KEY
from tillwright.plans.storage import new_folder
from tillwright.rules import DEFAULT_RULES, StoreRules
from tillwright.streaming.common import folder_sink, read_stream, run_available, sink_batches

Sink = Callable[[DataFrame, int], None]
DELTAS = (
    "store_id int, register_no int, trans_date date, emp_no int, trans_no bigint, code string, "
    "quantity decimal(22,3), description string"
)


def split_finished(lines: DataFrame, clock: Column, gap: str) -> DataFrame:
    """Stock lines with ``finished``: whether their transaction ended ``gap`` before the clock."""
    ended = F.max("datetime") + F.expr(f"INTERVAL {gap}") < clock
    return lines.join(lines.groupBy(*TXN_KEY).agg(ended.alias("finished")), TXN_KEY)


class Refused(RuntimeError):
    """Raised by a sink that has surely not taken a batch, and won't take it now."""


def deliver(batch: DataFrame, batch_id: int, primary: Sink | None, backup: Sink | None, ledger: str) -> str | None:
    """Send a batch to the primary sink, or to the backup if the primary fails; skip empty batches.

    Returns which sink took the batch, and doesn't send a batch again that one took. The folder
    ``ledger`` remembers each step. A sink that had the batch when the job stopped may have taken it:
    if it fails again, other than by :class:`Refused`, the error is raised, so that the stream replays
    the batch to it later. It is raised as well when no sink is left.
    """
    if batch.isEmpty():
        return None
    spark, notes, failure = batch.sparkSession, f"{ledger}/batch_id={batch_id}", None

    def note(sink: str, state: str) -> None:
        nonlocal step
        step += 1
        spark.createDataFrame([(step, sink, state)], "step int, sink string, state string").coalesce(1).write.mode("append").parquet(notes)

    try:
        step, held_by, state = spark.read.parquet(notes).agg(F.max(F.struct("step", "sink", "state")).alias("last")).first().last
    except AnalysisException:  # the batch is new
        step, held_by, state = 0, None, None
    if state == "taken":
        return held_by
    sinks = {name: sink for name, sink in (("primary", primary), ("backup", backup)) if sink is not None}
    if state == "sent":
        if held_by not in sinks:
            raise RuntimeError(f"batch {batch_id} may be with the {held_by} sink, which is unset now")
        sinks = {held_by: sinks.pop(held_by), **sinks}
    for name, sink in sinks.items():
        unsure = state == "sent" and name == held_by
        note(name, "sent")
        try:
            sink(batch, batch_id)
        except Exception as exc:
            if unsure and not isinstance(exc, Refused):
                raise
            note(name, "refused")
            failure = exc
        else:
            note(name, "taken")
            return name
    raise RuntimeError(f"batch {batch_id} was not delivered") from failure


def inventory_update_stream(
    spark: SparkSession,
    source: str,
    gap: str = "5 minutes",
    path: str | None = None,
    primary: Sink | None = None,
    backup: Sink | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stream lane_log's inventory deltas to the sinks; see :func:`deliver_inventory`."""
    lines = read_stream(spark, source, "lane_log", max_files)
    return deliver_inventory(spark, lines, gap, path, primary, backup)


def deliver_inventory(
    spark: SparkSession,
    lines: DataFrame,
    gap: str = "5 minutes",
    path: str | None = None,
    primary: Sink | None = None,
    backup: Sink | None = None,
    rules: StoreRules = DEFAULT_RULES,
) -> DataFrame:
    """Run a lane-log stream's inventory deltas to the sinks over what is available now.

    Progress is kept under ``path``, so a rerun resumes where the last one stopped. Without any
    sink given, primary and backup are folders under ``path``, and the result is what they
    received, summed per transaction and code; a caller's own sinks leave it empty. A sink may
    get a batch again after a stop, with the same batch id, and must take it once.
    """
    path = path or new_folder(spark, "inventory")
    if primary is None and backup is None:
        primary, backup = folder_sink(f"{path}/primary"), folder_sink(f"{path}/backup")

    def send(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before, now = (f"{path}/open/batch_id={n}" for n in (batch_id - 1, batch_id))
        stock = batch.filter(keep("inventory", rules) & is_stock(rules)).select(
            *TXN_KEY, "datetime", strip_zeros(F.col("upc")).alias("code"), "quantity", "description"
        )
        clock = batch.agg(F.max("datetime").alias("clock"))
        if batch_id:
            stock = stock.unionByName(session.read.parquet(f"{before}/lines").drop("finished"))
            clock = clock.union(session.read.parquet(f"{before}/clock")).agg(F.max("clock").alias("clock"))
        clock.write.mode("overwrite").parquet(f"{now}/clock")
        split = split_finished(stock, session.read.parquet(f"{now}/clock").scalar(), gap).persist()
        try:
            split.filter("not finished").write.mode("overwrite").parquet(f"{now}/lines")
            deliver(net_per_code(split.filter("finished")), batch_id, primary, backup, f"{path}/ledger")
        finally:
            split.unpersist()

    run_available(lines.writeStream.foreachBatch(send), f"{path}/progress")
    return delivered(spark, path)


def delivered(spark: SparkSession, path: str) -> DataFrame:
    """Everything the folder sinks under ``path`` received, summed per transaction and code."""
    parts = sink_batches(spark, [f"{path}/primary", f"{path}/backup"], DELTAS)
    return net_per_code(parts)


def net_per_code(lines: DataFrame) -> DataFrame:
    """One delta row per transaction and code."""
    return lines.groupBy(*TXN_KEY, "code").agg(
        F.sum("quantity").cast("decimal(22,3)").alias("quantity"),
        F.min("description").alias("description"),
    )
