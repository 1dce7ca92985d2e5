"""Typed access to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.operators import readings as R
from roadlake.schema import (
    RAW_LINE_SCHEMA,
    ROAD_CLASS_SCHEMA,
    ROAD_SPEED_SCHEMA,
    SENSOR_SCHEMA,
    ZONE_CONGESTION_SCHEMA,
    ZONE_TRAFFIC_SCHEMA,
)
from roadlake.sources.tables import table_path
from roadlake.sources.topic import read_messages


def messages(spark: SparkSession, folder: str, table: str = "sensor_messages") -> DataFrame:
    """A topic's messages. Columns that its table lacks, such as offsets, are NULL."""
    return read_messages(spark, table_path(folder, table))


def decoded(spark: SparkSession, folder: str, table: str = "sensor_messages") -> DataFrame:
    return R.decode_messages(messages(spark, folder, table))


def accepted(spark: SparkSession, folder: str, table: str = "sensor_messages") -> DataFrame:
    return R.accepted_readings(decoded(spark, folder, table))


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(RAW_LINE_SCHEMA).parquet(table_path(folder, "raw_lines"))


def lake_readings(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """Readings of the raw lake, with only the payload ``fields`` if any are named."""
    return R.raw_zone_readings(raw_lines(spark, folder), fields or R.LAKE_FIELDS)


def road_classes(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ROAD_CLASS_SCHEMA).parquet(table_path(folder, "road_classes"))


def sensors(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SENSOR_SCHEMA).parquet(table_path(folder, "sensors"))


def zone_traffic_runs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ZONE_TRAFFIC_SCHEMA).parquet(table_path(folder, "zone_traffic_runs"))


def zone_congestion_runs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ZONE_CONGESTION_SCHEMA).parquet(table_path(folder, "zone_congestion_runs"))


def road_speed_runs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ROAD_SPEED_SCHEMA).parquet(table_path(folder, "road_speed_runs"))
