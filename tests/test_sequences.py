"""Per-sensor sequences across day boundaries against a brute-force walk."""

import datetime as dt
import random

from roadlake.operators import sequences as S


def _readings(spark):
    # Made-up readings over several days, with a hot sensor and NULL occupancies.
    rnd = random.Random(3)
    rows = []
    start = dt.datetime(2026, 3, 1)
    for sensor, n in (("hot", 400), ("s2", 60), ("s3", 1)):
        t = start
        for _ in range(n):
            t += dt.timedelta(minutes=rnd.choice([1, 5, 14, 16, 90, 600]))
            occ = rnd.choice([None, 10.0, 80.0, 80.01, 95.0, 99.0])
            rows.append((sensor, t, occ))
    return rows, spark.createDataFrame(rows, "sensor_id string, event_ts timestamp_ntz, occupancy_rate double")


def test_gaps_and_episodes(spark):
    rows, df = _readings(spark)
    gaps = {(r.sensor_id, r.gap_start) for r in S.sensor_reading_gaps(df).collect()}
    episodes = {(r.sensor_id, r.start_ts, r.end_ts, r.readings) for r in S.congestion_episodes(df).collect()}
    want_gaps, want_eps = set(), set()
    by_sensor = {}
    for s, t, o in rows:
        by_sensor.setdefault(s, []).append((t, o))
    for s, seq in by_sensor.items():
        seq.sort()
        run = []
        for (t0, _), (t1, _) in zip(seq, seq[1:]):
            if (t1 - t0) > dt.timedelta(minutes=15):
                want_gaps.add((s, t0))
        for t, o in seq + [(None, None)]:
            if o is not None and o > 80:
                run.append(t)
            else:
                if run:
                    want_eps.add((s, run[0], run[-1], len(run)))
                run = []
    assert gaps == want_gaps
    assert episodes == want_eps


def test_transitions(spark):
    rows, df = _readings(spark)
    got = {(r.from_status, r.to_status): r.transitions for r in S.status_transitions(df).collect()}

    def label(o):
        return None if o is None else "Congestion" if o > 80 else "Dense" if o > 50 else "Fluide"

    want = {}
    by_sensor = {}
    for s, t, o in rows:
        by_sensor.setdefault(s, []).append((t, label(o)))
    for seq in by_sensor.values():
        seq.sort()
        for (_, a), (_, b) in zip(seq, seq[1:]):
            if a and b:
                want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want
