"""Decoding of odd messages: every input gives one row, never an error."""

import datetime as dt

from roadlake.operators import readings as R

# Payloads below are made up for the test, including deliberately broken ones.
GOOD = b'{"sensor_id":"0000abcd","road_id":"A1","road_type":"Autoroute","zone":"Centre Ville","vehicle_count":12,"average_speed":90,"occupancy_rate":45.5,"event_time":"2026-03-02T08:00:00.5"}'
CASES = [
    (1, GOOD, "accepted"),
    (2, None, "not_json"),
    (3, b"", "not_json"),
    (4, b"{}", "missing_zone"),
    (5, b"[1]", "not_json"),
    (6, b"42", "not_json"),
    (7, b'{"zone": "A", "event_time": "2026-03-02', "not_json"),
    (8, b'{"zone": "\xff\xfe", "event_time": "2026-03-02"}', "not_json"),
    (9, b'{"zone": "  \\t", "event_time": "2026-03-02T08:00"}', "missing_zone"),
    (18, b'{"zone": "A\tB", "event_time": "2026-03-02T08:00"}', "not_json"),
    (10, b'{"zone": null, "event_time": "2026-03-02T08:00"}', "missing_zone"),
    (11, b'{"zone": "A", "event_time": "junk"}', "bad_event_time"),
    (12, b'{"zone": "A", "event_time": "2026"}', "bad_event_time"),
    (13, b'{"zone": "A", "event_time": "20260302T080000"}', "bad_event_time"),
    (14, b'{"zone": "A", "event_time": "2026-02-30T08:00:00"}', "bad_event_time"),
    (15, b'{"zone": "A", "event_time": "2026-03-10T23:30:00-05:00", "vehicle_count": "12"}', "accepted"),
    (16, b'{\n "zone": "Zone Sud",\n "event_time": "2026-03-02 08:00:00Z",\n "vehicle_count": 12.5\n}', "accepted"),
    (19, b'{"zone": "A", "event_time": "2026-03-02"} xyz', "not_json"),
    (20, b'{"zone": "A", "event_time": "2026-03-02"}{"a": 1}', "not_json"),
    (21, b'{"zone": "A", "event_time": "2026-03-02"}, 1', "not_json"),
    (17, b'{"zone": 7, "event_time": "2026-03-02"}', "missing_zone"),
]


def test_decode_reasons_and_fields(spark):
    df = spark.createDataFrame(
        [(0, off, dt.datetime(2026, 3, 2, 8, 0, 1), v) for off, v, _ in CASES],
        "kafka_partition int, kafka_offset bigint, broker_ts timestamp, value binary",
    )
    rows = {r.kafka_offset: r for r in R.decode_messages(df).collect()}
    assert len(rows) == len(CASES)
    for off, _, expected in CASES:
        reason = rows[off].reason or "accepted"
        assert reason == expected, (off, reason)
    good = rows[1]
    assert (good.vehicle_count, good.average_speed, good.occupancy_rate) == (12, 90.0, 45.5)
    assert good.event_ts == dt.datetime(2026, 3, 2, 8, 0, 0, 500000)
    assert rows[15].event_ts == dt.datetime(2026, 3, 10, 23, 30)
    assert rows[15].vehicle_count is None
    assert rows[16].vehicle_count is None and rows[16].zone == "Zone Sud"


def test_raw_lake_line_keeps_payload_on_one_line(spark):
    payload = b'{\r\n "zone": "Zone Sud", "event_time": "2026-03-01T23:59:59", "firmware": "x"\n}'
    df = spark.createDataFrame(
        [(0, 1, dt.datetime(2026, 3, 3), payload)],
        "kafka_partition int, kafka_offset bigint, broker_ts timestamp, value binary",
    )
    row = R.raw_lake_line(R.decode_messages(df)).first()
    assert row.date == "2026-03-01" and row.zone == "Zone_Sud"
    assert "\n" not in row.line and "\r" not in row.line and '"firmware"' in row.line
