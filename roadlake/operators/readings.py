"""Reading-level operators: decode, validate, label and enrich readings.

All are narrow (per-row) transformations except the de-duplications, so
they run unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions import decode, rules, timefn
from roadlake.functions.zones import zone_key_udf
from roadlake.schema import READING_FIELDS

NOT_JSON = "not_json"
MISSING_ZONE = "missing_zone"
BAD_EVENT_TIME = "bad_event_time"
REJECT_REASONS = (NOT_JSON, MISSING_ZONE, BAD_EVENT_TIME)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode topic messages into typed reading fields and an accept decision.

    Keeps the message columns (kafka_partition, kafka_offset, broker_ts,
    value) and adds the eight reading fields, ``text`` (the payload as
    UTF-8), ``event_ts``, ``reason`` (first reject reason, NULL when
    accepted) and ``accepted``.
    """
    text = decode.utf8_text(F.col("value"))
    with_text = messages.select("*", text.alias("text"))
    parsed = decode.with_json(with_text, "text")
    fields = F.struct(*decode.reading_fields(F.col("_parsed")), decode.is_object(F.col("_parsed")).alias("_is_object"))
    typed = decode.evaluate_once(parsed, fields, "_f").select(
        "kafka_partition", "kafka_offset", "broker_ts", "value", "text", "_f.*"
    )
    timed = decode.evaluate_once(typed, decode.parse_event_time(F.col("event_time")), "event_ts")
    reason = (
        F.when(~F.col("_is_object"), F.lit(NOT_JSON))
        .when(F.col("zone").isNull() | decode.is_blank(F.col("zone")), F.lit(MISSING_ZONE))
        .when(F.col("event_ts").isNull(), F.lit(BAD_EVENT_TIME))
    )
    return (
        timed.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .drop("_is_object")
    )


DECODED_COLUMNS = (
    "kafka_partition",
    "kafka_offset",
    *READING_FIELDS,
    "event_ts",
    "accepted",
)


def accepted_readings(decoded: DataFrame) -> DataFrame:
    """Messages that ingest accepts, with their decoded fields."""
    return decoded.filter(F.col("accepted"))


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Quarantine rows: coordinates, first failing reason and the raw bytes."""
    return decoded.filter(~F.col("accepted")).select(
        "kafka_partition", "kafka_offset", "reason", "value"
    )


def raw_lake_line(decoded: DataFrame, *keep: str) -> DataFrame:
    """Raw-lake form of accepted messages: (date, zone, line), and the columns to ``keep``.

    date is the calendar date of the event's wall clock as yyyy-MM-dd text
    (the directory value; readers declare it DATE), zone the payload zone in
    directory form, line the payload text on one line.
    """
    return accepted_readings(decoded).select(
        F.date_format("event_ts", "yyyy-MM-dd").alias("date"),
        decode.zone_directory(F.col("zone")).alias("zone"),
        F.regexp_replace("text", "[\\r\\n]", " ").alias("line"),
        *keep,
    )


LAKE_FIELDS = (
    "sensor_id",
    "road_id",
    "road_type",
    "vehicle_count",
    "average_speed",
    "occupancy_rate",
    "event_time",
    "event_ts",
)


def raw_zone_readings(
    lines: DataFrame, fields: tuple[str, ...] = LAKE_FIELDS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Typed readings of the raw lake, permissively.

    ``lines`` has date, zone, file_name, line. Blank lines are skipped; any
    other line gives one row, all payload fields NULL when it is not a JSON
    object, so it still counts in its directory's zone. zone and date come
    from the directory, never from the payload. Only the payload ``fields``
    asked for are taken out of the JSON, and event times are parsed only for
    ``event_ts``. ``keep`` may name "line" and "_is_object" (whether the line is
    a JSON object).
    """
    lines = lines.filter(~decode.is_blank(F.col("line")))
    parsed = decode.with_json(lines, "line")
    wanted = {"event_time" if name == "event_ts" else name for name in fields}
    taken = decode.reading_fields(F.col("_parsed"), wanted)
    if "_is_object" in keep:
        taken.append(decode.is_object(F.col("_parsed")).alias("_is_object"))
    columns = ["date", "zone", "file_name", *(name for name in keep if name != "_is_object")]
    typed = parsed.select(*columns)
    if taken:
        typed = decode.evaluate_once(parsed, F.struct(*taken), "_f").select(*columns, "_f.*")
    if "event_ts" in fields:
        typed = decode.evaluate_once(typed, decode.parse_event_time(F.col("event_time")), "event_ts")
    return typed.select("date", "zone", "file_name", *fields, *keep)


def with_event_status(readings: DataFrame) -> DataFrame:
    return readings.withColumn("event_status", rules.event_status(F.col("occupancy_rate")))


def with_period_of_day(readings: DataFrame) -> DataFrame:
    hour = F.hour("event_ts")
    return readings.withColumn("hour", hour).withColumn("period_of_day", rules.period_of_day(hour))


def with_speed_band(readings: DataFrame) -> DataFrame:
    lo, hi = rules.speed_band(F.col("road_type"), F.col("occupancy_rate"))
    return (
        readings.withColumn("speed_lo", lo)
        .withColumn("speed_hi", hi)
        .withColumn("in_band", F.col("average_speed").between(F.col("speed_lo"), F.col("speed_hi")))
    )


def with_road_class(readings: DataFrame, road_classes: DataFrame) -> DataFrame:
    """Attach max_speed and capacity by exact road_type; unknown types keep NULLs."""
    classes = road_classes.select(
        F.col("road_type").alias("_class_type"), "max_speed", "capacity"
    )
    return readings.join(
        classes,
        readings["road_type"] == classes["_class_type"],
        "left",
    ).drop("_class_type")


def with_out_of_service(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add ``out_of_service``: whether a registered sensor sent the reading before its installation or after its removal."""
    wall_clock = timefn.utc_wall_clock
    served = sensors.select(
        F.col("sensor_id").alias("_id"), wall_clock(F.col("installed_at")).alias("_from"), wall_clock(F.col("removed_at")).alias("_to")
    )
    outside = (F.col("event_ts") < F.col("_from")) | (F.col("event_ts") > F.col("_to"))
    joined = readings.join(served, F.col("sensor_id") == F.col("_id"), "left")
    return joined.select(*readings.columns, F.coalesce(outside, F.lit(False)).alias("out_of_service"))


_ARRIVAL_ORDER = ("broker_ts", "kafka_partition", "kafka_offset")


def deduplicate_readings(accepted: DataFrame) -> DataFrame:
    """One reading per (sensor_id, event_ts): the first to arrive.

    A plain grouped min over a struct that leads with the arrival order, so
    Spark aggregates partially before the shuffle and no group is gathered
    in one place.
    """
    first = F.min(
        F.struct(
            *_ARRIVAL_ORDER,
            "road_id",
            "road_type",
            "zone",
            "vehicle_count",
            "average_speed",
            "occupancy_rate",
        )
    ).alias("first")
    return accepted.groupBy("sensor_id", "event_ts").agg(first).select(
        "sensor_id",
        "event_ts",
        "first.kafka_partition",
        "first.kafka_offset",
        "first.road_id",
        "first.road_type",
        "first.zone",
        "first.vehicle_count",
        "first.average_speed",
        "first.occupancy_rate",
    )


def duplicate_readings(accepted: DataFrame) -> DataFrame:
    """Groups of accepted messages with identical bytes, two or more copies."""
    first = F.min(F.struct(*_ARRIVAL_ORDER, "sensor_id", "event_ts")).alias("first")
    return (
        accepted.groupBy("value")
        .agg(first, F.count(F.lit(1)).alias("copies"), F.max("broker_ts").alias("last_broker_ts"))
        .filter(F.col("copies") >= 2)
        .select(
            F.col("first.kafka_partition").alias("first_partition"),
            F.col("first.kafka_offset").alias("first_offset"),
            "first.sensor_id",
            "first.event_ts",
            "copies",
            "last_broker_ts",
        )
    )


MISSING_SENSOR = "missing_sensor"


READING_COLUMNS = (
    "sensor_id", "event_ts", "date", "zone", "road_id", "road_type", "vehicle_count", "average_speed", "occupancy_rate"
)


def judged_lines(lines: DataFrame) -> DataFrame:
    """Typed readings of raw lake lines with ``line`` and, for those refused, the first ``reason`` that applies."""
    reason = (
        F.when(~F.col("_is_object"), NOT_JSON)
        .when(F.col("sensor_id").isNull(), MISSING_SENSOR)
        .when(F.col("zone").isNull() | decode.is_blank(F.replace("zone", F.lit("_"), F.lit(" "))), MISSING_ZONE)
        .when(F.col("event_ts").isNull(), BAD_EVENT_TIME)
    )
    return raw_zone_readings(lines, keep=("line", "_is_object")).withColumn("reason", reason).drop("_is_object")


def refused_lines(judged: DataFrame) -> DataFrame:
    return judged.where("reason is not null").select("date", "zone", "file_name", "line", "reason")


def first_readings(kept: DataFrame, *order: str) -> DataFrame:
    """Per sensor and event time the reading that comes first by ``order``, with its file."""
    measures = ("road_id", "road_type", "vehicle_count", "average_speed", "occupancy_rate")
    first = F.min(F.struct("file_name", "date", "zone", *order, *measures)).alias("r")
    return kept.groupBy("sensor_id", "event_ts").agg(first).select("sensor_id", "event_ts", "r.*").drop(*order)


def zone_spellings(votes: DataFrame) -> DataFrame:
    """For every ``zone`` spelling of ``votes`` (zone, count) the ``name`` that its zone goes by: the most frequent one."""
    keyed = votes.withColumn("zone_key", zone_key_udf()(F.replace("zone", F.lit("_"), F.lit(" "))))
    best = keyed.groupBy("zone_key").agg(F.min(F.struct(-F.col("count"), F.col("zone").alias("name"))).alias("best"))
    return keyed.join(best, "zone_key").select("zone", "best.name")


def with_zone_names(readings: DataFrame, spellings: DataFrame) -> DataFrame:
    return readings.join(spellings, "zone").withColumn("zone", F.col("name")).select(*READING_COLUMNS)


def clean_readings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unique typed readings of the raw lake with one spelling per zone, and the refused lines.

    ``lines`` has date, zone, file_name, line. Of the lines of one sensor and
    event time the first by (file_name, date, zone, line) stays. Spellings that
    fold to the same zone key all become the one that most accepted lines have.
    Refused lines carry the first ``reason`` that applies.
    """
    judged = judged_lines(lines)
    kept = judged.where("reason is null")
    # Counting comes first, so that folding and the vote see one row per spelling.
    votes = kept.groupBy("zone").count()
    return with_zone_names(first_readings(kept, "line"), zone_spellings(votes)), refused_lines(judged)
