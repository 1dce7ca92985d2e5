"""Jobs on data that keeps arriving: several files, several micro-batches, retried runs."""

import datetime as dt
import json
from collections import Counter

import pytest

from roadlake.operators import aggregates as A
from roadlake.plans import jobs
from roadlake.sources import files
from roadlake.sources.topic import message_stream
from roadlake.streaming import aggregations as G
from tests.conftest import data_dir

START = dt.datetime(2026, 3, 2, 8, 0)
MESSAGE = "kafka_partition int, kafka_offset bigint, broker_ts timestamp, value binary"


def message(offset, broker_minute, event_minute, zone="A", occupancy=50):
    """A made-up reading that reaches the broker some minutes after the start."""
    event = START + dt.timedelta(minutes=event_minute)
    value = {"zone": zone, "occupancy_rate": occupancy, "event_time": event.isoformat(), "sensor_id": f"{offset:08x}"}
    value |= {"road_id": "R1", "average_speed": 60}
    return (0, offset, START + dt.timedelta(minutes=broker_minute), json.dumps(value).encode())


def land(spark, rows, folder):
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def topic_folder(spark, scratch):
    table = spark.read.parquet(f"{data_dir('sf0.001')}/sensor_messages.parquet")
    table.repartition(4).write.parquet(f"{scratch}/sensor_messages.parquet")
    return scratch


def run_batches(spark, build, batches, scratch):
    """Feed one micro-batch per element and return all that the stream emits."""
    from roadlake.operators import readings as R

    for rows in batches:
        land(spark, rows, f"{scratch}/topic")
        stream = build(R.accepted_readings(R.decode_messages(message_stream(spark, f"{scratch}/topic"))))
        query = (
            stream.writeStream.format("parquet").option("path", f"{scratch}/out")
            .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()
    return spark.read.parquet(f"{scratch}/out").collect()


def test_sliding_windows_keep_readings_in_broker_order(spark, scratch):
    batches = [[message(i, m, m - 55) for i, m in enumerate(range(k * 40, k * 40 + 40, 10), 10 * k)] for k in range(3)]
    batches.append([message(90, 3000, 3000)])  # time moves on and closes all windows before
    batches.append([message(91, 3001, 3001)])
    rows = [r for r in run_batches(spark, G.sliding_road_speed, batches, scratch) if r.window_start < START + dt.timedelta(days=1)]
    events = [m - 55 for m in range(0, 120, 10)]
    counts = Counter(START + dt.timedelta(minutes=15 * (e // 15 - back)) for e in events for back in range(4))
    assert {r.window_start: r.readings for r in rows} == counts


def test_dedup_keeps_unique_messages_that_arrive_late(spark, scratch):
    first = [message(1, 100, 0), message(2, 200, 1)]
    late = [message(3, 20, 2), message(4, 201, 1)]
    copy = [(0, 5, START + dt.timedelta(minutes=230), first[1][3]), (0, 6, START + dt.timedelta(minutes=400), first[1][3])]
    rows = run_batches(spark, G.deduplicate_resends, [first, late, copy], scratch)
    assert sorted(r.kafka_offset for r in rows) == [1, 2, 3, 4, 6]


def lines_of(frame):
    return Counter((r.zone, r.line) for r in frame.collect())


def test_small_runs_are_written_by_several_tasks(spark):
    runs = spark.range(400).selectExpr("id % 40 AS run_id").repartition(4)
    placed = jobs.gathered_by_run(runs).selectExpr("run_id", "spark_partition_id() AS task").distinct().collect()
    assert len(placed) == 40 and len({r.task for r in placed}) > 1


def test_an_empty_served_table_fails_the_run():
    with pytest.raises(RuntimeError):
        jobs.require_rows(0, "mobility_summary")
