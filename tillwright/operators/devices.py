"""Scanner-scale telemetry: decode raw frames, find offline silences and emit
stable-weight changes, from a log of ``(device_id, ts, seq, frame)``.

Device modes: STARTUP (initially, and after a not-ready frame), WEIGHING
(after a weight or weighing-status frame) and READY (after a stable zero). A
silence is a gap between consecutive frames longer than 3 s, or 6 s while in
STARTUP; the frame after a silence finds the device READY.

The sequential mode logic is expressed with window functions in ``(ts, seq)``
order. The mode after a frame depends only on the last mode-setting frame and
on whether a silence occurred since, which running sums answer without a
loop. Windows are per device-day slice, never per whole device, so a device
that sends a large share of all frames is still spread over many tasks; the
state crossing a slice boundary is carried over one row per device and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.rules import DEFAULT_RULES, StoreRules

STARTUP, WEIGHING, READY = "STARTUP", "WEIGHING", "READY"

# Frame prefixes, longest first, and the event each one decodes to.
_STATUS_EVENTS = (
    ("S140", "not_ready"),
    ("S141", "unstable"),
    ("S142", "over_capacity"),
    ("S143", "stable_zero"),
    ("S145", "under_zero"),
)


def _digits_after(frame: Column, start: int) -> Column:
    rest = F.substr(frame, F.lit(start))
    return F.when(rest.rlike("^[0-9]+$"), rest.try_cast("int"))


def device_events(frames: DataFrame) -> DataFrame:
    """One decoded event per non-null frame, repeats included."""
    f = F.col("frame")
    barcode = F.substr(f, F.lit(5))
    req_weight = _digits_after(f, 4)
    mon_weight = _digits_after(f, 5)

    def ch(i: int) -> Column:
        return F.substring(f, i, 1)

    event = F.when(f.startswith("S144"), F.when(mon_weight.isNotNull(), F.lit("weight")))
    for prefix, name in _STATUS_EVENTS:
        event = event.when(f.startswith(prefix), F.lit(name))
    event = (
        event.when(f.startswith("S08"), F.when(barcode.rlike("[0-9]"), F.lit("scan")))
        .when(f.startswith("S03") & (F.length(f) == 7), F.lit("scanner_status"))
        .when(f.startswith("S03") & (F.length(f) == 12), F.lit("switch"))
        .when(f.startswith("S11"), F.when(req_weight.isNotNull(), F.lit("weight")))
        .when(f.startswith("S13"), F.lit("scale_status"))
    )
    event = F.coalesce(event, F.lit("unknown"))

    def is_(name: str) -> Column:
        return event == name

    weight_monitored = f.startswith("S144")
    return frames.filter(f.isNotNull()).select(
        "device_id", "ts", "seq",
        event.alias("event"),
        F.when(is_("scan"), barcode).alias("barcode"),
        F.when(is_("weight"), F.when(weight_monitored, mon_weight).otherwise(req_weight)).alias("weight"),
        F.when(is_("weight"), weight_monitored).alias("monitored"),
        F.when(is_("scanner_status"), ch(6) != "0")
        .when(is_("scale_status"), ch(5) == "0").alias("enabled"),
        F.when(is_("scale_status"), F.when(ch(4) == "0", "lb").otherwise("kg")).alias("unit"),
        F.when(is_("scale_status"), ch(8) == "4").alias("stable"),
        F.when(is_("scale_status"), ch(8) == "3").alias("zero"),
    )


def mode_set_by(frame: Column) -> Column:
    """The mode a frame sets, or null when it leaves the mode alone."""
    weighing = F.lit(False)
    for p in ("S11", "S144", "S141", "S142", "S145"):
        weighing = weighing | frame.startswith(p)
    return (
        F.when(frame.startswith("S140"), F.lit(STARTUP))
        .when(weighing, F.lit(WEIGHING))
        .when(frame.startswith("S143"), F.lit(READY))
    )


def _seconds(earlier: Column, later: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(1e6)


def _threshold(mode: Column, rules: StoreRules) -> Column:
    """Seconds of quiet that count as a silence after a frame that left ``mode``."""
    return F.when(mode == STARTUP, rules.device_startup_offline_seconds).otherwise(
        rules.device_offline_seconds
    )


def _weight_value(frame: Column) -> Column:
    """The weight of a requested (S11) or monitored (S144) stable-weight frame, else null."""
    return F.when(frame.startswith("S144"), _digits_after(frame, 5)).when(
        frame.startswith("S11"), _digits_after(frame, 4)
    )


def slice_window() -> Window:
    """Frames of one device-day slice in (ts, seq) order."""
    return Window.partitionBy("device_id", "slice").orderBy("ts", "seq")


def _running(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _modes(seg_mode: Column, gap: Column, order: Window, rules: StoreRules):
    """Running mode columns over ``order`` for rows with a ``setter`` column.

    ``seg_mode`` is the mode of the last setter so far (or the mode entering
    the run); a non-setter row whose gap exceeds the threshold of that mode is
    a silence, and after one the mode is READY until the next setter. Returns
    (flags, flags_at_setter, mode_after) columns to add in that order.
    """
    run = _running(order)
    flag = (F.col("setter").isNull() & (gap > _threshold(seg_mode, rules))).cast("int")
    flags = F.sum(F.coalesce(flag, F.lit(0))).over(run)
    at_setter = F.coalesce(
        F.last(F.when(F.col("setter").isNotNull(), F.col("flags")), ignorenulls=True).over(run),
        F.lit(0),
    )
    mode_after = (
        F.when(F.col("setter").isNotNull(), F.col("setter"))
        .when(F.col("flags") > F.col("flags_at_setter"), F.lit(READY))
        .otherwise(seg_mode)
    )
    return flags, at_setter, mode_after


def slice_summary(local: DataFrame) -> DataFrame:
    """One row per device-day slice with all that later slices need to know of it."""
    return local.groupBy("device_id", "slice").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max_by("local_after", F.struct("ts", "seq")).alias("setter"),
        F.max(F.when(F.col("setters_before") == 0, F.col("local_gap"))).alias("gap_head"),
        F.max_by(
            "local_cand", F.when(F.col("local_cand").isNotNull(), F.struct("ts", "seq"))
        ).alias("last_cand"),
        F.bool_or("first_setter_zero").alias("first_setter_zero"),
    )


def entry_states(summary: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Per device-day slice: the mode, last frame time and last weight entering it.

    A slice that holds a mode-setting frame leaves a mode that does not depend
    on how it was entered (its last ``local_after``). A slice without one keeps
    its entry mode unless its largest gap, the first frame's gap from the
    previous slice included, is a silence for that mode. That is the frame
    rule again, one level up, so the same running columns solve it over each
    device's slices: one row per device and day, however many frames it sent.

    The weight a slice leaves is its last weight candidate whose status is
    known inside the slice; only a stable zero that is the slice's first
    setter depends on the entry mode (it emits 0 unless it meets READY).
    """
    wd = Window.partitionBy("device_id").orderBy("slice")
    run = _running(wd)
    s = summary.withColumn("prev_last_ts", F.lag("last_ts").over(wd))
    gap = F.greatest(_seconds(F.col("prev_last_ts"), F.col("first_ts")), F.col("gap_head"))
    seg = F.coalesce(F.last("setter", ignorenulls=True).over(run), F.lit(STARTUP))
    s = s.withColumn("seg_mode", seg).withColumn("gap", gap)
    flags, at_setter, mode_after = _modes(F.col("seg_mode"), F.col("gap"), wd, rules)
    s = s.withColumn("flags", flags).withColumn("flags_at_setter", at_setter)
    s = s.withColumn("exit_mode", mode_after)
    s = s.withColumn("mode_in", F.coalesce(F.lag("exit_mode").over(wd), F.lit(STARTUP)))
    met_ready = (F.col("mode_in") == READY) | F.coalesce(
        F.col("gap") > _threshold(F.col("mode_in"), rules), F.lit(False)
    )
    zero_first = F.coalesce(F.col("first_setter_zero"), F.lit(False)) & ~met_ready
    s = s.withColumn("exit_weight", F.coalesce(F.col("last_cand"), F.when(zero_first, F.lit(0))))
    before = wd.rowsBetween(Window.unboundedPreceding, -1)
    weight_in = F.coalesce(F.last("exit_weight", ignorenulls=True).over(before), F.lit(0))
    return s.select("device_id", "slice", "prev_last_ts", "mode_in", weight_in.alias("weight_in"))


def annotate(frames: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Each distinct non-null frame with its gap, the mode it meets and the mode after it.

    Adds: slice (the device-day), prev_ts, gap (seconds), silence (the gap
    counts as an outage), mode_met (READY after a silence), mode_after and
    weight_in (the last emitted weight when the slice begins).

    The rules are sequential per device, but a device's history is never
    sorted in one task: frames are windowed per device-day slice, a first
    pass summarises each slice, a pass over the per-slice rows (one per
    device and day) carries the mode and the last frame time into the next
    slice, and a second pass over each slice applies them.
    """
    local = slice_frames(frames, rules)
    return with_entry_states(local, entry_states(slice_summary(local), rules), rules)


def slice_frames(frames: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Each distinct non-null frame with what its device-day slice alone tells of modes and weights."""
    w = slice_window()
    run = _running(w)
    # Copies of a frame share device_id, seq and so ts and slice: one shuffle by
    # slice serves both the de-duplication and every slice window after it.
    base = (
        frames.filter(F.col("frame").isNotNull())
        .select("device_id", "ts", "seq", "frame", F.to_date("ts").alias("slice"))
        .repartition("device_id", "slice")
        .dropDuplicates(["device_id", "slice", "seq"])
        .withColumn("setter", mode_set_by(F.col("frame")))
    )
    # Slice-local pass: what can be known without the slices before.
    local = (
        base.withColumn("lag_ts", F.lag("ts").over(w))
        .withColumn("local_gap", _seconds(F.col("lag_ts"), F.col("ts")))
        .withColumn("local_seg", F.last("setter", ignorenulls=True).over(run))
    )
    flags, at_setter, local_after = _modes(F.col("local_seg"), F.col("local_gap"), w, rules)
    local = (
        local.withColumn("flags", flags)
        .withColumn("flags_at_setter", at_setter)
        # Unknown (null) before the slice's first setter: that depends on the entry mode.
        .withColumn("local_after", F.when(F.col("local_seg").isNotNull(), local_after))
        .drop("flags", "flags_at_setter")
    )
    # Weight candidates whose status the slice alone decides: weight frames, and
    # stable zeros after the first setter (the mode they meet is known there).
    is_setter = F.col("setter").isNotNull().cast("int")
    local = local.withColumn("setters_before", F.sum(is_setter).over(run) - is_setter)
    prev_after = F.lag("local_after").over(w)
    local_met = F.when(
        prev_after.isNotNull(),
        F.when(F.col("local_gap") > _threshold(prev_after, rules), F.lit(READY)).otherwise(prev_after),
    )
    zero = F.col("frame").startswith("S143")
    return local.withColumn("local_met", local_met).withColumns(
        {
            "local_cand": F.coalesce(
                _weight_value(F.col("frame")),
                F.when(zero & (F.col("local_met") != READY), F.lit(0)),
            ),
            "first_setter_zero": zero & (F.col("setters_before") == 0),
        }
    )


def with_entry_states(local: DataFrame, states: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Sliced frames with their modes and gaps, given the state that each slice begins with."""
    w = slice_window()
    run = _running(w)
    df = local.join(states, ["device_id", "slice"], "left")
    df = df.withColumn("prev_ts", F.coalesce(F.col("lag_ts"), F.col("prev_last_ts")))
    df = df.withColumn("gap", _seconds(F.col("prev_ts"), F.col("ts")))
    df = df.withColumn("seg_mode", F.coalesce(F.col("local_seg"), F.col("mode_in")))
    flags, at_setter, mode_after = _modes(F.col("seg_mode"), F.col("gap"), w, rules)
    df = (
        df.withColumn("flags", flags)
        .withColumn("flags_at_setter", at_setter)
        .withColumn("mode_after", mode_after)
    )
    df = df.withColumn("prev_mode", F.coalesce(F.lag("mode_after").over(w), F.col("mode_in")))
    silence = F.col("prev_ts").isNotNull() & (F.col("gap") > _threshold(F.col("prev_mode"), rules))
    df = df.withColumn("silence", F.coalesce(silence, F.lit(False)))
    mode_met = F.when(F.col("silence"), F.lit(READY)).otherwise(F.col("prev_mode"))
    return df.withColumn("mode_met", mode_met).select(
        "device_id", "ts", "seq", "frame", "slice", "setter", "prev_ts", "gap", "seg_mode",
        "mode_after", "prev_mode", "silence", "mode_met", "weight_in",
    )


def device_outages(frames: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """One row per silence: device, the frame times around it and its length in seconds."""
    return annotate(frames, rules).filter("silence").select(
        "device_id", F.col("prev_ts").alias("started"), F.col("ts").alias("ended"),
        F.col("gap").cast("double").alias("seconds"),
    )


def with_weight_value(annotated: DataFrame) -> DataFrame:
    """Add ``value`` (the weight a frame would emit, else null) and its ``kind``.

    Weight frames always carry a value; a stable zero carries 0 when it meets
    a mode other than READY. After any frame with a value, the last emitted
    weight equals that value.
    """
    f = F.col("frame")
    value = F.coalesce(
        _weight_value(f), F.when(f.startswith("S143") & (F.col("mode_met") != READY), F.lit(0))
    )
    kind = F.when(f.startswith("S143"), "zero").when(f.startswith("S144"), "monitored").otherwise("requested")
    return annotated.withColumn("value", value).withColumn("kind", kind)


def weight_candidates(annotated: DataFrame) -> DataFrame:
    """Frames that may emit a weight: weight frames and stable zeros met outside READY."""
    return with_weight_value(annotated).filter(F.col("value").isNotNull())


def weight_changes(frames: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Stable weights emitted only when they change, with monitor jumps flagged.

    The weight to compare with is the previous candidate's value in the
    device-day slice, or for its first candidate the weight the slice began
    with (carried over the per-slice rows by :func:`annotate`).
    """
    c = weight_candidates(annotate(frames, rules)).withColumn(
        "last", F.coalesce(F.lag("value").over(slice_window()), F.col("weight_in"))
    )
    emit = (F.col("kind") == "zero") | (F.col("value") != F.col("last"))
    flagged = (F.col("kind") == "monitored") & (
        F.abs(F.col("value") - F.col("last")) > rules.weight_jump_units
    )
    return c.filter(emit).select(
        "device_id", "ts", "seq", F.col("value").cast("int").alias("weight"), flagged.alias("flagged")
    )


def is_scan() -> Column:
    return F.col("frame").startswith("S08") & F.substr("frame", F.lit(5)).rlike("[0-9]")


def device_state(frames: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Per device after all its frames: mode, last weight, last sign of life, outages, scans.

    One pass over the annotated frames; every aggregate is combinable, so a
    device with a large share of the frames is reduced map-side.
    """
    a = with_weight_value(annotate(frames, rules))
    order = F.struct("ts", "seq")
    per = a.groupBy("device_id").agg(
        F.max_by("mode_after", order).alias("mode"),
        F.max_by("value", F.when(F.col("value").isNotNull(), order)).alias("last_weight"),
        F.max("ts").alias("last_seen"),
        F.count_if("silence").alias("outages"),
        F.count_if(is_scan()).alias("scans"),
    )
    return per.select(
        "device_id", "mode", F.coalesce("last_weight", F.lit(0)).cast("int").alias("last_weight"),
        "last_seen", "outages", "scans",
    )


def device_day_health(frames: DataFrame, rules: StoreRules = DEFAULT_RULES) -> DataFrame:
    """Per device and day: frames received, scans, outages ending that day and their
    seconds offline, first and last sign of life, and the mode at the day's end.

    A maintenance view: a device whose outages or offline time climb, or whose
    frames drop, is failing. It aggregates the annotated frames on the
    device-day slices they are already partitioned by, so it adds no shuffle.
    """
    a = annotate(frames, rules)
    return a.groupBy("device_id", F.col("slice").alias("day")).agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(is_scan()).alias("scans"),
        F.count_if("silence").alias("outages"),
        F.coalesce(F.sum(F.when(F.col("silence"), F.col("gap"))), F.lit(0.0)).cast("double").alias(
            "offline_seconds"
        ),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.max_by("mode_after", F.struct("ts", "seq")).alias("end_mode"),
    )


# Reference SQL (DuckDB) over views named like the tables.
def _digits_sql(start: int) -> str:
    rest = f"substr(frame, {start})"
    return f"(CASE WHEN regexp_matches({rest}, '^[0-9]+$') THEN TRY_CAST({rest} AS INTEGER) END)"


DEVICE_EVENTS_SQL = f"""
WITH e AS (
  SELECT device_id, ts, seq, frame, CASE
    WHEN starts_with(frame, 'S144') THEN CASE WHEN {_digits_sql(5)} IS NOT NULL THEN 'weight' END
    WHEN starts_with(frame, 'S140') THEN 'not_ready'
    WHEN starts_with(frame, 'S141') THEN 'unstable'
    WHEN starts_with(frame, 'S142') THEN 'over_capacity'
    WHEN starts_with(frame, 'S143') THEN 'stable_zero'
    WHEN starts_with(frame, 'S145') THEN 'under_zero'
    WHEN starts_with(frame, 'S08') THEN CASE WHEN regexp_matches(substr(frame, 5), '[0-9]') THEN 'scan' END
    WHEN starts_with(frame, 'S03') AND length(frame) = 7 THEN 'scanner_status'
    WHEN starts_with(frame, 'S03') AND length(frame) = 12 THEN 'switch'
    WHEN starts_with(frame, 'S11') THEN CASE WHEN {_digits_sql(4)} IS NOT NULL THEN 'weight' END
    WHEN starts_with(frame, 'S13') THEN 'scale_status' END AS ev
  FROM device_frames WHERE frame IS NOT NULL)
SELECT device_id, ts, seq, coalesce(ev, 'unknown') AS event,
  CASE WHEN ev = 'scan' THEN substr(frame, 5) END AS barcode,
  CASE WHEN ev = 'weight' THEN CASE WHEN starts_with(frame, 'S144') THEN {_digits_sql(5)} ELSE {_digits_sql(4)} END END AS weight,
  CASE WHEN ev = 'weight' THEN starts_with(frame, 'S144') END AS monitored,
  CASE WHEN ev = 'scanner_status' THEN substr(frame, 6, 1) <> '0'
       WHEN ev = 'scale_status' THEN substr(frame, 5, 1) = '0' END AS enabled,
  CASE WHEN ev = 'scale_status' THEN CASE WHEN substr(frame, 4, 1) = '0' THEN 'lb' ELSE 'kg' END END AS unit,
  CASE WHEN ev = 'scale_status' THEN substr(frame, 8, 1) = '4' END AS stable,
  CASE WHEN ev = 'scale_status' THEN substr(frame, 8, 1) = '3' END AS zero
FROM e
"""

_RUN = "OVER (PARTITION BY device_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_W = "OVER (PARTITION BY device_id ORDER BY ts, seq)"

_ANNOTATED_SQL = f"""
a0 AS (SELECT DISTINCT ON (device_id, seq) device_id, ts, seq, frame
       FROM device_frames WHERE frame IS NOT NULL ORDER BY device_id, seq),
a1 AS (SELECT *,
         CASE WHEN starts_with(frame, 'S140') THEN 'STARTUP'
              WHEN starts_with(frame, 'S11') OR starts_with(frame, 'S144') OR starts_with(frame, 'S141')
                OR starts_with(frame, 'S142') OR starts_with(frame, 'S145') THEN 'WEIGHING'
              WHEN starts_with(frame, 'S143') THEN 'READY' END AS setter,
         lag(ts) {_W} AS prev_ts,
         (epoch_us(ts) - epoch_us(lag(ts) {_W})) / 1e6 AS gap
       FROM a0),
a2 AS (SELECT *, coalesce(last_value(setter IGNORE NULLS) {_RUN}, 'STARTUP') AS seg_mode FROM a1),
a3 AS (SELECT *, sum(CASE WHEN setter IS NULL AND gap > CASE WHEN seg_mode = 'STARTUP' THEN 6 ELSE 3 END
                          THEN 1 ELSE 0 END) {_RUN} AS flags FROM a2),
a4 AS (SELECT *, coalesce(last_value(CASE WHEN setter IS NOT NULL THEN flags END IGNORE NULLS) {_RUN}, 0)
         AS flags_at_setter FROM a3),
a5 AS (SELECT *, CASE WHEN setter IS NOT NULL THEN setter WHEN flags > flags_at_setter THEN 'READY'
                      ELSE seg_mode END AS mode_after FROM a4),
a6 AS (SELECT *, lag(mode_after) {_W} AS prev_mode FROM a5),
a7 AS (SELECT *, coalesce(prev_ts IS NOT NULL AND gap > CASE WHEN prev_mode = 'STARTUP' THEN 6 ELSE 3 END, false)
         AS silence FROM a6),
a AS (SELECT *, CASE WHEN silence THEN 'READY' ELSE coalesce(prev_mode, 'STARTUP') END AS mode_met FROM a7),
c AS (SELECT *, CASE WHEN starts_with(frame, 'S144') THEN {_digits_sql(5)}
                     WHEN starts_with(frame, 'S11') THEN {_digits_sql(4)}
                     WHEN starts_with(frame, 'S143') AND mode_met <> 'READY' THEN 0 END AS value,
         CASE WHEN starts_with(frame, 'S143') THEN 'zero' WHEN starts_with(frame, 'S144') THEN 'monitored'
              ELSE 'requested' END AS kind
       FROM a)
"""

DEVICE_OUTAGES_SQL = f"""
WITH {_ANNOTATED_SQL}
SELECT device_id, prev_ts AS started, ts AS ended, CAST(gap AS DOUBLE) AS seconds FROM a WHERE silence
"""

WEIGHT_CHANGES_SQL = f"""
WITH {_ANNOTATED_SQL},
d AS (SELECT *, lag(value, 1, 0) {_W} AS last FROM c WHERE value IS NOT NULL)
SELECT device_id, ts, seq, value AS weight, kind = 'monitored' AND abs(value - last) > 2 AS flagged
FROM d WHERE kind = 'zero' OR value <> last
"""

DEVICE_STATE_SQL = f"""
WITH {_ANNOTATED_SQL},
w AS (SELECT device_id, last(value ORDER BY ts, seq) AS last_weight FROM c WHERE value IS NOT NULL GROUP BY device_id),
s AS (SELECT device_id, last(mode_after ORDER BY ts, seq) AS mode, max(ts) AS last_seen,
        count(*) FILTER (WHERE silence) AS outages,
        count(*) FILTER (WHERE starts_with(frame, 'S08') AND regexp_matches(substr(frame, 5), '[0-9]')) AS scans
      FROM a GROUP BY device_id)
SELECT s.device_id, s.mode, CAST(coalesce(w.last_weight, 0) AS INTEGER) AS last_weight, s.last_seen,
  s.outages, s.scans
FROM s LEFT JOIN w USING (device_id)
"""

DEVICE_DAY_HEALTH_SQL = f"""
WITH {_ANNOTATED_SQL}
SELECT device_id, CAST(ts AS DATE) AS day, count(*) AS frames,
  count(*) FILTER (WHERE starts_with(frame, 'S08') AND regexp_matches(substr(frame, 5), '[0-9]')) AS scans,
  count(*) FILTER (WHERE silence) AS outages,
  CAST(coalesce(sum(gap) FILTER (WHERE silence), 0) AS DOUBLE) AS offline_seconds,
  min(ts) AS first_seen, max(ts) AS last_seen, last(mode_after ORDER BY ts, seq) AS end_mode
FROM a GROUP BY device_id, CAST(ts AS DATE)
"""
