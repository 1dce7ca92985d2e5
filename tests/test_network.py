"""Road-network indicators on made-up readings small enough to work out by hand."""

import datetime as dt

import pytest

from roadlake.operators import network as N
from roadlake.operators import readings as R
from roadlake.plans import network
from tests.conftest import data_dir

DAY = dt.date(2026, 3, 2)
READING = (
    "sensor_id string, zone string, road_id string, road_type string, vehicle_count bigint, average_speed double, "
    "occupancy_rate double, event_ts timestamp_ntz, broker_ts timestamp, date date, file_name string"
)
CLASSES = [("Rue", 30, 10), ("Avenue", 50, 20)]


def at(hour, minute=0, day=2):
    return dt.datetime(2026, 3, day, hour, minute)


def reading(**given):
    row = {"sensor_id": "s1", "zone": "A", "road_id": "R1", "road_type": "Rue", "vehicle_count": 5, "average_speed": 25.0}
    row |= {"occupancy_rate": 50.0, "event_ts": at(8), "date": DAY, "file_name": "events_20260302_090000_1.jsonl"}
    row |= given
    row.setdefault("broker_ts", row["event_ts"])
    return tuple(row[name.split()[0]] for name in READING.split(", "))


@pytest.fixture
def classes(spark):
    return spark.createDataFrame(CLASSES, "road_type string, max_speed bigint, capacity bigint")


def frame(spark, *rows):
    return spark.createDataFrame([reading(**row) for row in rows], READING)


def test_delay_counts_only_time_below_the_limit(spark, classes):
    rows = [{"average_speed": 15.0, "vehicle_count": 4}, {"average_speed": 60.0}, {"average_speed": 1.0}]
    rows += [{"vehicle_count": -1}, {"road_id": "none"}, {"road_type": "rue"}, {"road_id": "R2", "vehicle_count": 0}]
    roads = spark.createDataFrame([("R1", 3.0), ("R2", 1.0)], "road_id string, length_km double")
    found = {r.road_id: r for r in N.road_delay_daily(frame(spark, *rows), roads, classes).collect()}
    assert (found["R1"].readings, found["R1"].vehicles) == (2, 9)
    assert found["R1"].delay_vehicle_hours == pytest.approx(4 * (3 / 15 - 3 / 30))
    assert found["R1"].avg_delay_minutes == pytest.approx(60 * 0.4 / 9)
    assert found["R2"].avg_delay_minutes is None


def test_late_readings_restate_a_day(spark):
    rows = [{"occupancy_rate": 10.0}, {"occupancy_rate": 95.0, "broker_ts": at(1, day=3)}, {"occupancy_rate": 95.0, "broker_ts": at(0, day=3)}]
    rows += [{"zone": "B C", "broker_ts": at(5, day=4)}, {"zone": "D", "occupancy_rate": None}]
    found = {r.zone: r for r in N.daily_kpi_restatements(frame(spark, *rows)).collect()}
    assert (found["A"].readings, found["A"].on_time_readings, found["A"].restated) == (3, 1, True)
    assert found["A"].final_occupancy == pytest.approx(200 / 3)
    assert (found["B_C"].first_status, found["B_C"].first_occupancy, found["B_C"].restated) == (None, None, True)
    assert found["D"].restated is False


def test_breaches_are_runs_of_moments(spark, classes):
    counts = [(8, 0, 12), (8, 0, 5), (8, 5, 11), (8, 10, 3), (23, 0, 15), (8, 5, 11)]
    rows = [{"event_ts": at(h, m), "vehicle_count": n} for h, m, n in counts]
    rows += [{"event_ts": at(9, 0, 3), "vehicle_count": 30}, {"event_ts": at(7), "vehicle_count": None}]
    rows += [{"road_id": "R2", "road_type": "Pont", "vehicle_count": 999}, {"road_id": None, "vehicle_count": 99}]
    found = sorted(map(tuple, N.road_capacity_breaches(frame(spark, *rows), classes).collect()))
    assert found == [("R1", at(8), at(8, 5), 5.0, 2, 12), ("R1", at(23), at(9, 0, 3), 600.0, 2, 30)]


def test_health_of_sound_broken_and_silent_sensors(spark, classes):
    rows = [{}, {"event_ts": at(8, 1), "vehicle_count": 99, "zone": "B"}, {"sensor_id": "s9", "occupancy_rate": None}]
    registry = [("s1", "R1", "Rue", "A", at(0, day=1), None), ("s2", "R1", "Rue", "A", at(23), at(23)), ("s3", "R1", "Rue", "A", at(0, day=3), None)]
    schema = "sensor_id string, road_id string, road_type string, zone string, installed_at timestamp, removed_at timestamp"
    scores = N.sensor_health_score(frame(spark, *rows), spark.createDataFrame(registry, schema), classes)
    found = {r.sensor_id: tuple(r)[2:] for r in scores.collect()}
    coverage = 2 / 1440
    assert found["s1"] == pytest.approx((2, coverage, 0.5, 1.0, 0.5, 25 * (coverage + 2.0)))
    assert found["s9"] == (1, 1 / 1440, 0.0, None, 0.0, pytest.approx(100 / 3 / 1440))
    assert found["s2"] == (0, 0.0, None, None, None, 0.0)
    assert "s3" not in found


def test_freshness_follows_the_last_successful_export(spark):
    exports = [(1, "t", at(9), at(10), None), (2, "t", at(8), at(11), None), (3, "t", at(12), at(12), "down"), (4, "u", at(9), at(9), "down")]
    schema = "export_id bigint, table_name string, run_ts timestamp, export_ts timestamp, error string"
    files = [("events_20260302_075959_1.jsonl", at(7)), ("events_20260302_080001_2.jsonl", at(9)), ("events_20261399_000000_1.jsonl", at(20))]
    rows = frame(spark, *({"file_name": name, "event_ts": ts} for name, ts in files))
    found = sorted(map(tuple, N.serving_freshness(spark.createDataFrame(exports, schema), rows).collect()))
    assert found == [("t", at(11), at(8), at(7), 120.0), ("u", None, None, None, None)]


def test_travel_time_against_the_night(spark):
    rows = [{"event_ts": at(2, i), "average_speed": 10.0 + i, "zone": zone} for i in range(40) for zone in ("A", None)]
    rows += [{"average_speed": 24.0}, {"average_speed": 500.0}, {"zone": "day only"}]
    found = {(r.zone, r.hour_start.hour): r for r in N.zone_travel_time_index(frame(spark, *rows)).collect()}
    assert found["A", 8].free_flow_speed == found[None, 2].free_flow_speed == 47.0  # the 38th of 40
    assert found["A", 8].travel_time_index == pytest.approx(47 / 24) and found["A", 8].readings == 1
    assert found["day only", 8].free_flow_speed is None


def test_clean_readings_keep_one_row_and_one_spelling(spark):
    line = '{"sensor_id": "%s", "event_time": "2026-03-02T0%d:00", "vehicle_count": %d}'
    rows = [("A_B", "f2", line % ("s", 1, 2)), ("a_b", "f1", line % ("s", 1, 1)), ("A_B", "f3", line % ("s", 2, 3))]
    rows += [("_", "f1", line % ("s", 3, 1)), ("A_B", "f1", "{"), ("A_B", "f1", "{}"), ("A_B", "f1", '{"sensor_id": "s"}')]
    lines = spark.createDataFrame([(DAY, *row) for row in rows], "date date, zone string, file_name string, line string")
    unique, refused = R.clean_readings(lines)
    assert sorted((r.zone, r.event_ts, r.vehicle_count) for r in unique.collect()) == [("A_B", at(1), 1), ("A_B", at(2), 3)]
    reasons = ["bad_event_time", "missing_sensor", "missing_zone", "not_json"]
    assert sorted(r.reason for r in refused.collect()) == reasons


@pytest.mark.parametrize("name", ["road_delay_daily", "road_capacity_breaches", "sensor_health_score", "serving_freshness"])
def test_reports_run_over_a_folder(spark, name):
    assert getattr(network, name)(spark, data_dir("sf0.001")).count() > 0
