"""Road-network indicators over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.operators import network as N
from roadlake.operators import readings as R
from roadlake.plans import inputs as I
from roadlake.sources.tables import load


def road_delay_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle hours lost per road and day against driving at the speed limit."""
    return N.road_delay_daily(I.lake_readings(spark, folder), load(spark, folder, "roads"), I.road_classes(spark, folder))


def daily_kpi_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How late readings change each zone's daily congestion status."""
    return N.daily_kpi_restatements(I.accepted(spark, folder))


def road_capacity_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """When and for how long section counters saw more vehicles than the road's class can hold."""
    counters = load(spark, folder, "counter_messages").selectExpr(
        "0 as kafka_partition", "message_id as kafka_offset", "broker_ts", "value"
    )
    return N.road_capacity_breaches(R.accepted_readings(R.decode_messages(counters)), I.road_classes(spark, folder))


def sensor_health_score(spark: SparkSession, folder: str) -> DataFrame:
    """One health score per sensor and day, silent days of registered sensors included."""
    return N.sensor_health_score(I.accepted(spark, folder), I.sensors(spark, folder), I.road_classes(spark, folder))


def serving_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per serving table, its last export and how far its newest event lies behind the lake's."""
    return N.serving_freshness(load(spark, folder, "serving_exports"), I.lake_readings(spark, folder))


def served_runs_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which run each dashboard table showed at any time, and when the tables disagreed."""
    return N.served_runs_history(load(spark, folder, "serving_exports"))


def zone_travel_time_index(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean speed of each zone against its free-flow speed."""
    return N.zone_travel_time_index(I.lake_readings(spark, folder))
