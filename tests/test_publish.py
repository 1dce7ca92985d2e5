"""Published messages decode back to the typed lake readings."""

import datetime as dt

import pytest
from roadlake.plans import inputs
from roadlake.sources import files
from roadlake.sources.topic import publish_to_files, read_messages
from tests.conftest import data_dir

FIELDS = ("sensor_id", "road_id", "road_type", "vehicle_count", "average_speed", "occupancy_rate", "event_time")


def test_offsets_have_no_gaps_and_a_retry_adds_none(spark, scratch, monkeypatch):
    readings = inputs.lake_readings(spark, data_dir("sf0.001")).limit(500).repartition(7)
    topic, at = f"{scratch}/topic", dt.datetime(2026, 4, 1)

    def offsets():
        found = {}
        for row in read_messages(spark, topic).select("kafka_partition", "kafka_offset").collect():
            found.setdefault(row.kafka_partition, []).append(row.kafka_offset)
        assert all(sorted(own) == list(range(len(own))) for own in found.values())
        return sum(map(len, found.values())), len(found)

    assert publish_to_files(spark, readings, topic, "a", at) and offsets() == (500, 3)
    with monkeypatch.context() as stopped:
        stopped.setattr(files, "rename", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish_to_files(spark, readings, topic, "b", at)
    assert offsets() == (500, 3)
    assert publish_to_files(spark, readings, topic, "b", at) and not publish_to_files(spark, readings, topic, "b", at)
    assert offsets() == (1000, 3)
