"""Decoding of reading payloads, on JVM-side built-ins only.

A payload is parsed once into a Variant. Each field is then taken only when
its JSON type fits: text fields must be JSON strings, vehicle_count a JSON
integer, speed and occupancy any JSON number. Anything else reads as NULL,
so a quoted "12" or a 12.5 vehicle count never turns into a number.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlake.schema import READING_FIELDS

_STRING_FIELDS = ("sensor_id", "road_id", "road_type", "zone", "event_time")
_INTEGER_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

# Local date-time as devices write it: a date, an optional time with
# optional seconds and up to 6 fraction digits, and an optional offset that
# is ignored so the wall clock is kept.
EVENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?"
    r"(?:Z|[+-]\d{2}:\d{2})?\z"
)

# White space only, Unicode-aware.
BLANK_PATTERN = r"(?U)^\s*\z"


def utf8_text(payload: Column) -> Column:
    """Binary payload as text, NULL when the bytes are not valid UTF-8."""
    text = payload.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_whole(text: Column) -> Column:
    """Variant array of the value in ``text`` and the text's length.

    The parser stops after the first value it finds. With the text inside an
    array that must go on to its length, anything after the value shows.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.length(text).cast("string"), F.lit("]")))


def sole_value(parsed: Column, text: Column) -> Column:
    """The value of :func:`parse_whole`, NULL unless ``text`` holds just this one."""
    alone = (F.try_variant_get(parsed, "$[1]", "bigint") == F.length(text)) & F.try_variant_get(
        parsed, "$[2]", "variant"
    ).isNull()
    return F.when(alone, F.try_variant_get(parsed, "$[0]", "variant"))


def with_json(df, text: str):
    """Add ``_parsed``: the one JSON value that column ``text`` holds, parsed once per row."""
    wrapped = evaluate_once(df, parse_whole(F.col(text)), "_wrapped")
    return evaluate_once(wrapped, sole_value(F.col("_wrapped"), F.col(text)), "_parsed").drop("_wrapped")


def _field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def _typed(obj: Column, name: str) -> Column:
    raw = _field(obj, name)
    kind = F.schema_of_variant(raw)
    if name in _STRING_FIELDS:
        return F.when(kind == F.lit("STRING"), F.try_variant_get(raw, "$", "string"))
    if name == "vehicle_count":
        return F.when(kind.rlike(_INTEGER_TYPES), F.try_variant_get(raw, "$", "bigint"))
    return F.when(kind.rlike(_NUMBER_TYPES), F.try_variant_get(raw, "$", "double"))


def is_object(parsed: Column) -> Column:
    """True when a parsed Variant is a JSON object."""
    return F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))


def evaluate_once(df, value: Column, name: str):
    """Add ``value`` as column ``name``, computed once per row.

    The value is produced by a one-element ``explode``: later filters on
    columns derived from it stay above that step instead of being pushed
    below with the (expensive) expression copied into the predicate.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def reading_fields(obj: Column, names: Collection[str] = READING_FIELDS) -> list[Column]:
    """The reading fields ``names`` of a parsed object, by default all eight, each aliased by name."""
    return [_typed(obj, name).alias(name) for name in READING_FIELDS if name in names]


def parse_event_time(text: Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ of an event_time text, NULL if unusable.

    One regular expression validates the shape; the parts then sit at fixed
    positions (date 1-10, hour and minute 12-16, seconds 18-19, fraction
    from 21), so they are cut with substrings instead of more regex passes.
    The cast rejects impossible dates and times.
    """
    sep = F.substring(text, 11, 1)
    has_time = sep.isin("T", " ")
    has_seconds = has_time & (F.substring(text, 17, 1) == F.lit(":"))
    has_fraction = has_seconds & (F.substring(text, 20, 1) == F.lit("."))
    fraction = F.regexp_extract(F.substring(text, 21, 6), r"^\d*", 0)
    normalised = F.concat(
        F.substring(text, 1, 10),
        F.lit(" "),
        F.when(has_time, F.substring(text, 12, 5)).otherwise(F.lit("00:00")),
        F.lit(":"),
        F.when(has_seconds, F.substring(text, 18, 2)).otherwise(F.lit("00")),
        F.lit("."),
        F.rpad(F.when(has_fraction, fraction).otherwise(F.lit("")), 6, "0"),
    )
    return F.when(text.rlike(EVENT_TIME_PATTERN), normalised.try_cast("timestamp_ntz"))


def is_blank(text: Column) -> Column:
    """True for an empty or white-space-only string."""
    return text.rlike(BLANK_PATTERN)


def zone_directory(zone: Column) -> Column:
    """Directory form of a zone: every space replaced by an underscore."""
    return F.replace(zone, F.lit(" "), F.lit("_"))
