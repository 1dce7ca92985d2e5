"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_wall_clock(instant: Column) -> Column:
    """TIMESTAMP_NTZ holding the UTC wall-clock time of a TIMESTAMP instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ))


def ntz_micros(local: Column) -> Column:
    """Microseconds of a TIMESTAMP_NTZ since 1970-01-01 00:00 on the same clock."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), local)


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_wall_clock(instant))


def utc_minute_start(instant: Column) -> Column:
    """Instant truncated to the start of its UTC minute, as TIMESTAMP."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(60_000_000)))


_MICROS = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def start_of(unit: str, local: Column) -> Column:
    """TIMESTAMP_NTZ truncated to the minute, hour or day of its own clock."""
    past = F.pmod(ntz_micros(local), F.lit(_MICROS[unit.lower()]))
    return F.timestamp_add("MICROSECOND", -past, local)


def hour_start(local: Column) -> Column:
    """TIMESTAMP_NTZ truncated to the hour."""
    return start_of("hour", local)


def digits_time(digits: Column) -> Column:
    """TIMESTAMP_NTZ of a time written as yyyyMMddHHmmss, NULL if it is none."""
    parts = F.regexp_replace(digits, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z", "$1-$2-$3 $4:$5:$6")
    return F.when(digits.rlike(r"^\d{14}\z"), parts.try_cast("timestamp_ntz"))


def flush_time(file_name: Column) -> Column:
    """The UTC time at which a lake file was flushed, as its name tells, or NULL."""
    return digits_time(F.replace(F.regexp_extract(file_name, r"^events_(\d{8}_\d{6})_\d+\.jsonl\z", 1), F.lit("_"), F.lit("")))
