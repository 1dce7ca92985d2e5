"""The reading topic: batch and streaming access, and publishing.

A Kafka source is the production transport. Files with the same columns
(kafka_partition, kafka_offset, broker_ts, value) serve replays and tests;
both give the same message frame, so everything downstream is shared.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.schema import MESSAGE_SCHEMA, READING_FIELDS
from roadlake.sources import files
from roadlake.workspace import new_folder

MESSAGE_COLUMNS = ("kafka_partition", "kafka_offset", "broker_ts", "value")


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of message files (Parquet) with the declared message schema."""
    return spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the message table at ``path``, one file or a folder in which files land."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A file stream takes a plain path for a folder; a pattern that only this path matches fits a file, too.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def kafka_message_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic; ``starting_offsets="earliest"`` replays it."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        "value",
    )


def reading_message(readings: DataFrame) -> Column:
    """UTF-8 JSON text of one reading object with exactly the eight fields.

    NULL fields are written as JSON null; event_time stays the original text.
    """
    return F.to_json(F.struct(*[F.col(f) for f in READING_FIELDS]), {"ignoreNullFields": "false"})


def publish_frame(readings: DataFrame) -> DataFrame:
    """Kafka producer frame: NULL key and the JSON reading as value."""
    return readings.select(F.lit(None).cast("binary").alias("key"), reading_message(readings).alias("value"))


def publish_to_kafka(readings: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send each reading as one unkeyed UTF-8 JSON message."""
    (
        publish_frame(readings)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


PLACES = (1 << 33) - 1  # low bits of monotonically_increasing_id: a row's place in its task


def publish_to_files(
    spark: SparkSession, readings: DataFrame, root: str, publication: str, at: dt.datetime, partitions: int = 3
) -> bool:
    """Add each reading as one unkeyed message to the file topic at ``root``; False if ``publication`` is there already.

    Each task's messages go to one topic partition, so offsets follow from the
    tasks' sizes and run on without gaps. They are fixed before anything shows:
    the publication appears as a whole under its own name, and one that failed
    midway can be repeated. One publisher writes to a topic at a time.
    """
    target = f"{root}/{publication}"
    if files.exists(spark, target):
        return False
    staged = new_folder(spark, "publication")
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(PLACES))
    publish_frame(readings).select("value", F.spark_partition_id().alias("task"), place.alias("place")).write.parquet(staged)
    messages = spark.read.parquet(staged).withColumn("kafka_partition", F.col("task") % partitions)
    earlier = Window.partitionBy("kafka_partition").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = messages.groupBy("kafka_partition", "task").count()
    first = sizes.select("kafka_partition", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    if any(not name.startswith("_") for name in files.list_names(spark, root)):
        held = read_messages(spark, root).groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("held"))
        first = first.join(held, "kafka_partition", "left").withColumn("first", F.col("first") + F.coalesce("held", F.lit(0)))
    numbered = messages.join(first.drop("kafka_partition"), "task").select(
        F.col("kafka_partition").cast("int").alias("kafka_partition"),
        (F.col("first") + F.col("place")).alias("kafka_offset"),
        F.lit(at.replace(tzinfo=at.tzinfo or dt.timezone.utc)).cast("timestamp").alias("broker_ts"),
        F.encode("value", "UTF-8").alias("value"),
    )
    numbered.write.mode("overwrite").parquet(f"{root}/_{publication}")
    files.rename(spark, f"{root}/_{publication}", target)
    return True
