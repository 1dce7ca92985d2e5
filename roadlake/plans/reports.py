"""Reports over the topic, the raw lake, the registry and the snapshot store.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame; nothing is computed until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions import decode
from roadlake.operators import aggregates as A
from roadlake.operators import kpis as K
from roadlake.operators import quality as Q
from roadlake.operators import readings as R
from roadlake.operators import snapshots as S
from roadlake.plans import inputs as I


# ---- decoded topic messages -------------------------------------------------

def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic message decoded into typed fields, with the accept decision."""
    return I.decoded(spark, folder).select(*R.DECODED_COLUMNS)


def reading_event_status(spark: SparkSession, folder: str) -> DataFrame:
    """Congestion / Dense / Fluide label of each accepted reading."""
    return R.with_event_status(I.accepted(spark, folder)).select(
        "kafka_partition", "kafka_offset", "sensor_id", "zone", "occupancy_rate", "event_status"
    )


def reading_period_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """peak / day / night tag of each accepted reading from its wall-clock hour."""
    return R.with_period_of_day(I.accepted(spark, folder)).select(
        "kafka_partition", "kafka_offset", "event_ts", "hour", "period_of_day"
    )


def speed_band_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted reading's speed against its expected band."""
    return R.with_speed_band(I.accepted(spark, folder)).select(
        "kafka_partition",
        "kafka_offset",
        "road_type",
        "occupancy_rate",
        "average_speed",
        "speed_lo",
        "speed_hi",
        "in_band",
    )


def readings_with_road_class(spark: SparkSession, folder: str) -> DataFrame:
    """Speed limit and capacity of each accepted reading's road class."""
    return R.with_road_class(I.accepted(spark, folder), I.road_classes(spark, folder)).select(
        "kafka_partition", "kafka_offset", "road_type", "max_speed", "capacity"
    )


def deduplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per (sensor_id, event_ts), the first to reach the broker."""
    return R.deduplicate_readings(I.accepted(spark, folder))


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings delivered more than once with identical bytes."""
    return R.duplicate_readings(I.accepted(spark, folder))


def reading_range_checks(spark: SparkSession, folder: str) -> DataFrame:
    """How many accepted readings fail each null and range check."""
    with_class = R.with_road_class(I.accepted(spark, folder), I.road_classes(spark, folder))
    return Q.reading_range_checks(with_class).select("check_name", "failing", "total")


def ingest_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily received / accepted / rejected-by-reason / repeated counts."""
    return Q.ingest_quality_report(I.decoded(spark, folder))


def zone_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Zone names that differ only in case, spacing or Unicode form."""
    return Q.zone_name_variants(I.accepted(spark, folder)).select("zone_key", "spellings", "readings")


def sensor_registry_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose zone, road or road type disagree with the sensor registry."""
    return Q.sensor_registry_mismatch(I.accepted(spark, folder), I.sensors(spark, folder))


def unknown_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor ids sending readings without a registry entry."""
    return Q.unknown_sensors(I.accepted(spark, folder), I.sensors(spark, folder))


def stale_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Active sensors silent for over a day before the newest reading."""
    return Q.stale_sensors(I.accepted(spark, folder), I.sensors(spark, folder))


def sensor_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: readings, first and last event, active days, zones seen."""
    return Q.sensor_activity(I.accepted(spark, folder))


def sensor_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and day: distinct minutes with a reading, over 1440."""
    return Q.sensor_daily_coverage(I.accepted(spark, folder)).select(
        "sensor_id", "date", "readings", "distinct_minutes", "coverage"
    )


def speed_band_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily in-band share per zone and road type."""
    return A.speed_band_compliance(R.with_speed_band(I.accepted(spark, folder))).select(
        "zone", "road_type", "date", "checked", "in_band", "in_band_share"
    )


def road_utilisation_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly vehicle counts of each road relative to its class capacity."""
    with_class = R.with_road_class(I.accepted(spark, folder), I.road_classes(spark, folder))
    return A.road_utilisation_hourly(with_class).select(
        "road_id", "hour_start", "readings", "avg_vehicle_count", "utilisation"
    )


def topic_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and bytes per topic partition and broker minute."""
    return Q.topic_throughput(I.messages(spark, folder))


# ---- raw lake -----------------------------------------------------------------

def raw_zone_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The whole raw lake as typed readings with directory date and zone."""
    return I.lake_readings(spark, folder)


def speed_by_road(spark: SparkSession, folder: str) -> DataFrame:
    """Mean speed per (road_id, road_type) over all raw lake readings."""
    return A.speed_by_road(I.lake_readings(spark, folder, "road_id", "road_type", "average_speed"))


def zone_kpis_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lake straight to labelled per-zone traffic and congestion KPIs."""
    return K.zone_kpis_one_pass(A.zone_aggregate(I.lake_readings(spark, folder, "vehicle_count", "occupancy_rate")))


def zone_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone and day: readings, means, status and priority."""
    return A.zone_daily_kpis(I.lake_readings(spark, folder, "vehicle_count", "occupancy_rate")).select(
        "zone", "date", "readings", "avg_vehicle_count", "avg_occupancy_rate", "status", "congestion_priority"
    )


def zone_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly traffic series per zone."""
    return A.zone_hourly_traffic(I.lake_readings(spark, folder))


def road_hourly_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean, minimum and maximum speed per road."""
    return A.road_hourly_speed(I.lake_readings(spark, folder))


def hourly_profile_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Mean occupancy by hour of day, weekdays and weekends apart."""
    return A.hourly_profile_by_zone(I.lake_readings(spark, folder))


def peak_hour_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Hour of day with the highest mean occupancy, per zone."""
    return A.peak_hour_by_zone(I.lake_readings(spark, folder))


def period_congestion_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Congestion per zone split into peak, day and night."""
    return A.period_congestion_by_zone(I.lake_readings(spark, folder))


def event_status_share(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of Congestion, Dense and Fluide readings per zone."""
    return A.event_status_share(I.lake_readings(spark, folder))


def speed_category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of each road type's readings over the speed categories."""
    return A.speed_category_distribution(I.lake_readings(spark, folder))


def traffic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per zone and road type, per zone and city-wide."""
    return A.traffic_rollup(I.lake_readings(spark, folder))


def road_period_speed_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per road with peak, day and night mean speeds."""
    return A.road_period_speed_pivot(I.lake_readings(spark, folder))


def top_congested_roads_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most congested roads of each day."""
    return A.top_congested_roads_daily(I.lake_readings(spark, folder))


def zone_congestion_rank_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily dense rank of zones by mean occupancy."""
    return A.zone_congestion_rank_daily(I.lake_readings(spark, folder)).select(
        "date", "zone", "avg_occupancy_rate", "dense_rank"
    )


def over_limit_share_by_road(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each road's readings above its class speed limit."""
    return A.over_limit_share_by_road(I.lake_readings(spark, folder), I.road_classes(spark, folder))


def occupancy_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Occupancy histogram per zone in ten-point buckets."""
    return A.occupancy_histogram(I.lake_readings(spark, folder))


def occupancy_speed_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of occupancy and speed per road type."""
    return A.occupancy_speed_correlation(I.lake_readings(spark, folder))


def raw_partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Files, lines, blank and unreadable lines and bytes per raw directory."""
    return Q.raw_partition_stats(I.raw_lines(spark, folder))


def raw_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level field names seen in raw lines, with counts and JSON types."""
    return Q.raw_field_inventory(I.raw_lines(spark, folder))


# ---- registry -------------------------------------------------------------------

def road_zone_placements(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors, active sensors, zones and current zone per road."""
    return Q.road_zone_placements(I.sensors(spark, folder))


# ---- snapshot store ----------------------------------------------------------------

def latest_complete_run(spark: SparkSession, folder: str) -> DataFrame:
    """Newest run present in all three snapshot tables."""
    return S.latest_complete_run(
        I.zone_traffic_runs(spark, folder), I.zone_congestion_runs(spark, folder), I.road_speed_runs(spark, folder)
    )


def snapshot_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct keys and repeated rows per snapshot table and run."""
    return S.snapshot_table_counts(
        {
            "zone_traffic_runs": I.zone_traffic_runs(spark, folder),
            "zone_congestion_runs": I.zone_congestion_runs(spark, folder),
            "road_speed_runs": I.road_speed_runs(spark, folder),
        }
    )


def zone_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs where a zone's congestion status changed."""
    return S.zone_status_changes(I.zone_congestion_runs(spark, folder))


def zone_congestion_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily runs, mean and peak rate and last status per zone."""
    return S.zone_congestion_trend(I.zone_congestion_runs(spark, folder))
