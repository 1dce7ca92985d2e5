"""A small hand-computed case through the raw-to-analytics path."""

import datetime as dt
import json

from pyspark.sql import functions as F

from roadlake.operators import readings as R
from roadlake.plans import jobs

# Readings made up for the test; they sit on the rule boundaries.
READINGS = [
    ("00000001", "A1", "Autoroute", "Centre Ville", 80, 70.0, 80.0, "2026-01-10T07:00:00"),
    ("00000001", "A1", "Autoroute", "Centre Ville", 80, 90.0, 80.01, "2026-01-10T09:59:59.999999"),
    ("00000002", "Bd de la Resistance", "Avenue", "Centre Ville", 40, 30.0, 80.0, "2026-01-10T10:00:00"),
    ("00000003", "Av. des Champs", "Avenue", "Zone Industrielle", 15, 40.0, 30.0, "2026-01-10T16:59:59"),
    ("00000003", "Av. des Champs", "Avenue", "Zone Industrielle", 35, 60.0, 70.0, "2026-01-10T17:00:00"),
    ("00000004", "Rue de la Republique", "Rue", "Quartier Residentiel", 2, 28.0, 10.0, "2026-01-10T20:00:00"),
    ("00000004", "Rue de la Republique", "Rue", "Quartier Residentiel", 6, 22.0, 30.0, "2026-01-10T23:59:59.999999"),
    ("00000005", "A86", "Autoroute", "Aeroport", 0, 135.5, 0, "2026-01-11T00:00:00"),
    ("00000005", "A86", "Autoroute", "Aeroport", 10, 120.0, 10.0, "2026-01-11T06:59:59"),
    ("00000006", "Bd de la Resistance", "Avenue", "Zone Nord", None, None, None, "2026-01-11T12:00:00"),
    ("00000007", "Bd de la Resistance", "Avenue", "Zone Sud", 45, 30.0, 90.0, "2026-01-09T19:59:59"),
]
FIELDS = ("sensor_id", "road_id", "road_type", "zone", "vehicle_count", "average_speed", "occupancy_rate", "event_time")

EXPECTED = {
    # zone: measurements_count, vehicle_count_avg, congestion_rate_pct, traffic_level, status, priority, alert
    "Aeroport": (2, 5.0, 5.0, "LOW", "LOW", "LOW", "ALERT"),
    "Centre_Ville": (3, 66.67, 80.0, "CRITICAL", "CRITICAL", "HIGH", "ALERT"),
    "Quartier_Residentiel": (2, 4.0, 20.0, "MODERATE", "LOW", "LOW", "ALERT"),
    "Zone_Industrielle": (2, 25.0, 50.0, "HIGH", "MODERATE", "MODERATE", "ALERT"),
    "Zone_Nord": (1, None, None, "CRITICAL", "LOW", "LOW", "NORMAL"),
    "Zone_Sud": (1, 45.0, 90.0, "CRITICAL", "CRITICAL", "URGENT", "ALERT"),
}
EXPECTED_SPEED = {
    "A1": (80.0, "NORMAL"),
    "A86": (127.75, "FAST"),
    "Av. des Champs": (50.0, "SLOW"),
    "Bd de la Resistance": (30.0, "VERY_SLOW"),
    "Rue de la Republique": (25.0, "VERY_SLOW"),
}


def _messages(spark):
    rows = []
    for i, r in enumerate(READINGS):
        rows.append((0, i, dt.datetime(2026, 1, 11, 8), json.dumps(dict(zip(FIELDS, r))).encode()))
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, broker_ts timestamp, value binary")


def test_retry_replaces_only_its_run(spark, scratch):
    lake = R.raw_lake_line(R.decode_messages(_messages(spark))).select(
        F.col("date").cast("date"), "zone", F.lit("f").alias("file_name"), "line"
    )
    first, second = dt.datetime(2026, 1, 11, 9, 0), dt.datetime(2026, 1, 11, 9, 10)
    for ts in (first, first, second):
        jobs.raw_to_processed(lake, f"{scratch}/p", ts)
    rows = jobs.processed_zone_rows(spark, f"{scratch}/p").groupBy("run_id").count().collect()
    assert sorted((r.run_id, r["count"]) for r in rows) == [(20260111090000, 6), (20260111091000, 6)]
