"""Section counts joined with the road's own sensors, against a plain search through all readings."""

import datetime as dt
import json
import os
from collections import Counter

import pytest

from roadlake.operators import readings as R
from roadlake.sources.topic import message_stream
from roadlake.streaming import aggregations as G
from tests.test_live_lake import MESSAGE

QUARTER, HOUR = dt.timedelta(minutes=15), dt.timedelta(hours=1)


def on_time(rows):
    """The messages that count: on a road, at most an hour late, identical ones once."""
    return {bytes(r.value): r for r in rows if r.road_id is not None and r.broker_ts - r.event_ts <= HOUR}.values()


def mean(values):
    values = [v for v in values if v is not None]
    return round(sum(values) / len(values), 6) if values else None


def searched(counters, sensors):
    found = Counter()
    by_road = {}
    for s in on_time(sensors):
        by_road.setdefault(s.road_id, []).append(s)
    for c in on_time(counters):
        seen = [s for s in by_road.get(c.road_id, []) if dt.timedelta(0) <= c.event_ts - s.event_ts < QUARTER]
        speed, occupancy = mean(s.average_speed for s in seen), mean(s.occupancy_rate for s in seen)
        found[(c.road_id, c.sensor_id, c.event_ts, c.vehicle_count, len(seen), speed, occupancy)] += 1
    return found


def rounded(rows):
    return Counter((*tuple(r)[:5], mean([r.sensor_speed]), mean([r.sensor_occupancy])) for r in rows)


def test_restarted_streams_emit_each_row_once(spark, scratch):
    # Made-up readings of one road; minutes count from 8:00, late ones come a batch after their time.
    def message(event, broker, count=None, speed=None):
        start = dt.datetime(2026, 3, 2, 8)
        value = {"zone": "A", "road_id": "R1", "sensor_id": "c" if count else "s", "vehicle_count": count, "average_speed": speed}
        value["event_time"] = (start + dt.timedelta(minutes=event)).isoformat()
        return 0, 0, start + dt.timedelta(minutes=broker), json.dumps(value).encode()

    counts = [[(20, 20, 7), (20, 20, 7)], [(20, 60, 7), (31, 50, 8)], [(2000, 2000, 9)], [(2001, 2001, 9)]]
    speeds = [[(5, 5, None, 99), (6, 6, None, 10), (20, 20, None, 20)], [(19, 79, None, 60), (18, 79, None, 99)], [(2000, 2000, None, 1)], [(2001, 2001, None, 1)]]
    for batch in zip(counts, speeds, strict=True):
        live = []
        for topic, rows in zip(("counts", "speeds"), batch, strict=True):
            spark.createDataFrame([message(*r) for r in rows], MESSAGE).coalesce(1).write.mode("append").parquet(f"{scratch}/{topic}")
            live.append(R.accepted_readings(R.decode_messages(message_stream(spark, f"{scratch}/{topic}"))))
        query = (
            G.road_state(*live).writeStream.format("parquet").option("path", f"{scratch}/out")
            .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()
    rows = spark.read.parquet(f"{scratch}/out").collect()
    assert sorted((r.vehicle_count, r.sensor_readings, r.sensor_speed) for r in rows) == [(7, 3, 30.0), (8, 2, 40.0)]
