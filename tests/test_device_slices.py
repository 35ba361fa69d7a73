"""Device rules and daily health against a brute-force sequential replay, on made-up frames that cross
midnight with short gaps, so mode, last frame time and last weight must carry
from one device-day slice into the next."""

import datetime as dt
import random

from tillwright.operators import devices

STARTUP, WEIGHING, READY = devices.STARTUP, devices.WEIGHING, devices.READY
FRAMES = [
    "S140", "S141", "S142", "S143", "S145", "S1440123", "S1440125", "S1440300", "S1100200",
    "S110", "S144", "S08A0123456789", "S08A", "S13000040", "S0310100", "S1", "", None,
]
GAPS = [0.5, 2.0, 3.0, 3.5, 5.0, 6.0, 6.5, 10.0, 3600.0]


def made_up_frames(seed: int, device_id: int):
    rnd = random.Random(seed)
    ts = dt.datetime(2026, 1, 5, 23, 59, 0) + dt.timedelta(seconds=rnd.choice([0, 30, 55]))
    rows = []
    for seq in range(1, 160):
        ts += dt.timedelta(seconds=rnd.choice(GAPS))
        if rnd.random() < 0.02:  # jump to just before the next midnight
            ts = dt.datetime.combine(ts.date() + dt.timedelta(days=1), dt.time(23, 59, 57))
        rows.append((device_id, ts, seq, rnd.choice(FRAMES)))
        if rnd.random() < 0.05:  # a copy of the same frame
            rows.append(rows[-1])
    rnd.shuffle(rows)
    return rows


def _digits(text):
    return int(text) if text.isdigit() else None


def replay(rows):
    """Outages, weight emissions and final state per device, one frame at a time."""
    seen, by_dev = set(), {}
    for d, ts, seq, frame in rows:
        if frame is None or (d, seq) in seen:
            continue
        seen.add((d, seq))
        by_dev.setdefault(d, []).append((ts, seq, frame))
    outages, weights, state, days = set(), set(), set(), {}
    for d, frames in by_dev.items():
        mode, last_ts, last_w, n_out, scans = STARTUP, None, 0, 0, 0
        for ts, seq, f in sorted(frames):
            day = days.setdefault((d, ts.date()), dict(frames=0, scans=0, outages=0, offline=0.0, first=ts))
            day["frames"] += 1
            if last_ts is not None:
                gap = (ts - last_ts).total_seconds()
                if gap > (6 if mode == STARTUP else 3):
                    outages.add((d, last_ts, ts, gap))
                    n_out += 1
                    day["outages"] += 1
                    day["offline"] += gap
                    mode = READY
            last_ts = ts
            if f.startswith("S08") and any(c.isdigit() for c in f[4:]):
                scans += 1
                day["scans"] += 1
            if f.startswith("S140"):
                mode = STARTUP
            elif f.startswith("S143"):
                if mode != READY:
                    weights.add((d, ts, seq, 0, False))
                    last_w = 0
                mode = READY
            elif f.startswith(("S11", "S144", "S141", "S142", "S145")):
                w = _digits(f[4:]) if f.startswith("S144") else _digits(f[3:]) if f.startswith("S11") else None
                if w is not None and w != last_w:
                    weights.add((d, ts, seq, w, f.startswith("S144") and abs(w - last_w) > 2))
                if w is not None:
                    last_w = w
                mode = WEIGHING
            day["last"], day["mode"] = ts, mode
        state.add((d, mode, last_w, last_ts, n_out, scans))
    health = {
        (d, day, v["frames"], v["scans"], v["outages"], v["offline"], v["first"], v["last"], v["mode"])
        for (d, day), v in days.items()
    }
    return outages, weights, state, health


def test_slices_match_sequential_replay(spark):
    rows = [r for seed in range(6) for r in made_up_frames(seed, 10 + seed)]
    df = spark.createDataFrame(rows, "device_id int, ts timestamp_ntz, seq bigint, frame string")
    want_out, want_w, want_state, want_health = replay(rows)
    got_out = {tuple(r) for r in devices.device_outages(df).collect()}
    got_w = {tuple(r) for r in devices.weight_changes(df).collect()}
    got_state = {tuple(r) for r in devices.device_state(df).collect()}
    assert got_out == want_out
    assert got_w == want_w
    assert got_state == want_state
    assert {tuple(r) for r in devices.device_day_health(df).collect()} == want_health
    # The made-up frames do cross midnight without a silence.
    crossings = 0
    for d in {r[0] for r in rows}:
        times = sorted({(r[1], r[2]) for r in rows if r[0] == d and r[3] is not None})
        crossings += sum(
            a[0].date() != b[0].date() and (b[0] - a[0]).total_seconds() <= 3
            for a, b in zip(times, times[1:])
        )
    assert crossings > 0
