"""Streams equal their batch queries, also when stopped and restarted midway."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.compare import rows_of
from tillwright.operators import devices, intraday, inventory
from tillwright.streaming.archive import archive_append_stream
from tillwright.streaming.devices import device_state_stream
from tillwright.streaming.intraday import intraday_sales_stream
from tillwright.streaming.inventory import Refused, deliver, inventory_update_stream


def _split(src_file, name, parts, sentinel=None):
    """A folder holding ``name.parquet/`` as ``parts`` files (the last rows of the table go first,
    so later files hold earlier events), plus an optional one-row sentinel file."""
    table = pq.read_table(src_file)
    root = tempfile.mkdtemp(prefix="stream-src-")
    out = os.path.join(root, f"{name}.parquet")
    os.makedirs(out)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)][::-1]
    return root, out, chunks, sentinel


def _write(out, i, chunk):
    pq.write_table(chunk, os.path.join(out, f"part-{i:03d}.parquet"))


def _sentinel_row(table, time_col, values):
    last = max(v for v in table.column(time_col).to_pylist())
    row = {}
    for f in table.schema:
        if f.name == time_col:
            row[f.name] = [last + dt.timedelta(days=1)]
        else:
            row[f.name] = [values.get(f.name)]
    return pa.table(row, schema=table.schema)


def test_intraday_stream_restart(spark, data_root):
    src = os.path.join(data_root, "sf0.001", "trans_log.parquet")
    root, out, chunks, _ = _split(src, "trans_log", 3)
    path = tempfile.mkdtemp(prefix="intraday-")
    _write(out, 0, chunks[0])
    intraday_sales_stream(spark, root, path=path, max_files=1)
    for i, c in enumerate(chunks[1:], start=1):
        _write(out, i, c)
    got = intraday_sales_stream(spark, root, path=path, max_files=1)
    want = intraday.intraday_sales(spark.read.parquet(src)).filter("bucket_start IS NOT NULL")
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_archive_append_restart(spark, data_root):
    src = os.path.join(data_root, "odd", "lane_log.parquet")
    root, out, chunks, _ = _split(src, "lane_log", 3)
    path = tempfile.mkdtemp(prefix="archive-")
    _write(out, 0, chunks[0])
    archive_append_stream(spark, root, path=path)
    _write(out, 1, chunks[1])
    _write(out, 2, chunks[2])
    archive_append_stream(spark, root, path=path)
    got = archive_append_stream(spark, root, path=path)
    assert rows_of(got.collect()) == rows_of(spark.read.parquet(src).select(*got.columns).collect())


def test_inventory_stream_restart(spark, data_root):
    src = os.path.join(data_root, "sf0.001", "lane_log.parquet")
    table = pq.read_table(src)
    root, out, chunks, _ = _split(src, "lane_log", 2)
    chunks = chunks[::-1]  # in event order, so no row falls behind the watermark
    sentinel = _sentinel_row(table, "datetime", {"store_id": -1, "register_no": -1, "emp_no": -1,
                                                 "trans_no": -1, "trans_type": "T", "trans_status": ""})
    path = tempfile.mkdtemp(prefix="inventory-")
    _write(out, 0, chunks[0])
    inventory_update_stream(spark, root, gap="5 minutes", path=path, max_files=1)
    _write(out, 1, chunks[1])
    _write(out, 2, sentinel)
    got = inventory_update_stream(spark, root, gap="5 minutes", path=path, max_files=1)
    want = inventory.inventory_deltas(spark.read.parquet(src))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_inventory_stream_keeps_lanes_that_arrive_late(spark, data_root):
    src = os.path.join(data_root, "sf0.001", "lane_log.parquet")
    table = pq.read_table(src)
    root, out, _, _ = _split(src, "lane_log", 1)
    path = tempfile.mkdtemp(prefix="inventory-")
    for n, lane in enumerate(sorted(set(table.column("register_no").to_pylist()), reverse=True)):
        _write(out, n, table.filter(pc.equal(table.column("register_no"), lane)))
        inventory_update_stream(spark, root, path=path, max_files=1)
    _write(out, 99, _sentinel_row(table, "datetime", {"store_id": -1, "register_no": -1, "emp_no": -1,
                                                      "trans_no": -1, "trans_type": "T", "trans_status": ""}))
    got = inventory_update_stream(spark, root, path=path, max_files=1)
    want = inventory.inventory_deltas(spark.read.parquet(src))
    assert rows_of(got.collect()) == rows_of(want.select(*got.columns).collect())


class Stopped(BaseException):
    """The job ends while a sink is at work."""


def test_no_batch_reaches_both_sinks(spark, tmp_path):
    sent, batch = [], spark.range(3)

    def sink(name, then=None):
        def take(rows, number):
            if not isinstance(then, Exception):
                sent.append((name, number))
            if then:
                raise then

        return take

    def send(number, primary, backup=sink("backup")):
        return deliver(batch, number, primary, backup, str(tmp_path))

    down = sink("primary", OSError("down"))
    # The primary takes the batch, the job stops, and the primary is down at the replay.
    with pytest.raises(Stopped):
        send(1, sink("primary", Stopped()))
    for _ in range(2):
        with pytest.raises(OSError):
            send(1, down)
    with pytest.raises(RuntimeError):
        send(1, None)
    assert send(1, sink("primary")) == send(1, down) == "primary"
    assert sent == [("primary", 1)] * 2
    # The same, but the primary knows that it hasn't got the batch.
    with pytest.raises(Stopped):
        send(2, sink("primary", Stopped()))
    assert send(2, sink("primary", Refused("not here"))) == "backup"
    # The backup took a batch; the primary is up again at the replay.
    assert send(3, down) == send(3, sink("primary")) == "backup"
    # Both fail, and the next try starts anew.
    with pytest.raises(RuntimeError):
        send(4, down, sink("backup", OSError("down")))
    assert send(4, sink("primary")) == "primary"
    assert sent[3:] == [("backup", 2), ("backup", 3), ("primary", 4)]
    assert deliver(spark.range(0), 5, sink("primary"), None, str(tmp_path)) is None


def test_device_stream_takes_files_in_any_order(spark, data_root):
    # The last days come first, then each device by itself, one file per batch and restart.
    src = os.path.join(data_root, "sf0.001", "device_frames.parquet")
    table = pq.read_table(src)
    root, out, chunks, _ = _split(src, "device_frames", 3)
    path = tempfile.mkdtemp(prefix="devices-")
    ids = sorted(set(table.column("device_id").to_pylist()))
    odd = pc.is_in(chunks[1].column("device_id"), pa.array(ids[::2], table.schema.field("device_id").type))
    for i, part in enumerate([chunks[0], chunks[1].filter(odd), chunks[1].filter(pc.invert(odd)), chunks[2]]):
        _write(out, i, part)
        device_state_stream(spark, root, path=path, max_files=1)
    _write(out, 9, _sentinel_row(table, "ts", {"device_id": -1, "seq": 0}))
    got = device_state_stream(spark, root, path=path, max_files=1)
    want = devices.device_state(spark.read.parquet(src))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_a_late_frame_changes_the_days_after_it(spark, tmp_path):
    # Made-up frames: a device goes quiet before midnight in READY; a late frame puts it in STARTUP.
    def at(day, h, m, s):
        return dt.datetime(2026, 1, day, h, m, s)

    rows = [(1, at(5, 23, 59, 50), 1, "S143"), (1, at(6, 0, 0, 0), 3, "S143"), (1, at(7, 0, 0, 0), 4, "S1440123"), (2, at(9, 0, 0, 0), 1, "S1")]
    late = [(1, at(5, 23, 59, 55), 2, "S140"), (2, at(9, 0, 0, 20), 2, "S1")]
    folder = tmp_path / "device_frames.parquet"
    for part in (rows, late):
        frames = spark.createDataFrame(part, "device_id int, ts timestamp_ntz, seq bigint, frame string")
        frames.coalesce(1).write.mode("append").parquet(str(folder))
        got = device_state_stream(spark, str(tmp_path), path=str(tmp_path / "state"))
        held = spark.read.parquet(str(folder)).filter("ts < timestamp_ntz'2026-01-09 00:00:10'" if part is late else "device_id = 1")
        assert rows_of(got.collect()) == rows_of(devices.device_state(held).collect())
