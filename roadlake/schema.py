"""Schemas of the records and stores the library reads and writes."""

from pyspark.sql import types as T

# Fields of one sensor reading, in the order devices usually send them.
READING_FIELDS = (
    "sensor_id",
    "road_id",
    "road_type",
    "zone",
    "vehicle_count",
    "average_speed",
    "occupancy_rate",
    "event_time",
)

READING_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("road_id", T.StringType()),
        T.StructField("road_type", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("vehicle_count", T.LongType()),
        T.StructField("average_speed", T.DoubleType()),
        T.StructField("occupancy_rate", T.DoubleType()),
        T.StructField("event_time", T.StringType()),
    ]
)

# A topic message as a Kafka source delivers it (the columns we use).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# One line of a landed raw-lake file, with its directory values.
RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("zone", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

ROAD_CLASS_SCHEMA = T.StructType(
    [
        T.StructField("road_type", T.StringType()),
        T.StructField("max_speed", T.LongType()),
        T.StructField("capacity", T.LongType()),
    ]
)

SENSOR_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("road_id", T.StringType()),
        T.StructField("road_type", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("installed_at", T.TimestampType()),
        T.StructField("removed_at", T.TimestampType()),
    ]
)

# Processed store: one snapshot of all-time means per run.
ZONE_TRAFFIC_SCHEMA = T.StructType(
    [
        T.StructField("zone", T.StringType()),
        T.StructField("avg_vehicle_count", T.DoubleType()),
        T.StructField("avg_occupancy_rate", T.DoubleType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("run_id", T.LongType()),
    ]
)

ZONE_CONGESTION_SCHEMA = T.StructType(
    [
        T.StructField("zone", T.StringType()),
        T.StructField("global_congestion_rate", T.DoubleType()),
        T.StructField("measurements_count", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("run_id", T.LongType()),
    ]
)

ROAD_SPEED_SCHEMA = T.StructType(
    [
        T.StructField("road_id", T.StringType()),
        T.StructField("road_type", T.StringType()),
        T.StructField("avg_speed", T.DoubleType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("run_id", T.LongType()),
    ]
)
