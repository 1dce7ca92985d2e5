"""Per-sensor sequence analysis that never gathers one sensor in one task.

A sensor may send a large share of all readings, so windows are never
partitioned by sensor alone. Rows are windowed within (sensor, time
bucket); what crosses a bucket boundary (the previous bucket's last row, or
a running count) comes from a per-bucket aggregate, which has one row per
sensor and bucket and is windowed by sensor on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions import rules, timefn

DEFAULT_BUCKET = "day"


def with_previous(df: DataFrame, key: str, ts: str, cols: list[str], bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Add ``prev_<c>`` for ``ts`` and ``cols``: the values of the row before, per key.

    Rows are ordered by ``ts``, which must be unique per key.
    """
    carried = [ts, *cols]
    rows = df.withColumn("_bucket", timefn.start_of(bucket, F.col(ts)))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts)
    lagged = rows.select(
        "*",
        F.row_number().over(in_bucket).alias("_pos"),
        *[F.lag(c).over(in_bucket).alias(f"_lag_{c}") for c in carried],
    )
    last = rows.groupBy(key, "_bucket").agg(F.max(F.struct(*carried)).alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    carry = last.select(
        F.col(key).alias("_ck"), F.col("_bucket").alias("_cb"), F.lag("_last").over(by_bucket).alias("_carry")
    )
    joined = lagged.join(
        carry, (F.col(key) == F.col("_ck")) & (F.col("_bucket") == F.col("_cb")), "left"
    )
    first = F.col("_pos") == 1
    return joined.select(
        *df.columns,
        *[F.when(first, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in carried],
    )


def with_last_known(rows: DataFrame, at: str, names: list[str]) -> DataFrame:
    """Add ``known_<name>`` for each of ``names``: its last value in earlier rows that is not NULL.

    Rows are ordered by ``at``, microseconds that no two rows share. They are put in
    order day by day; only one row a day passes through a single task.
    """
    with_day = rows.withColumn("_day", F.floor(F.col(at) / F.lit(86_400_000_000)))
    last = [F.max(F.when(F.col(n).isNotNull(), F.struct(at, n)))[n].alias(n) for n in names]
    days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = with_day.groupBy("_day").agg(*last).select("_day", *[F.last(n, True).over(days).alias(f"_carried_{n}") for n in names])
    earlier = Window.partitionBy("_day").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    local = with_day.select("*", *[F.last(n, True).over(earlier).alias(f"_local_{n}") for n in names])
    known = [F.coalesce(f"_local_{n}", f"_carried_{n}").alias(f"known_{n}") for n in names]
    return local.join(carried, "_day").select(*rows.columns, *known)


def sensor_reading_gaps(accepted: DataFrame, min_gap_minutes: float = 15.0) -> DataFrame:
    """Silences longer than ``min_gap_minutes`` between a sensor's distinct event times."""
    instants = accepted.filter(F.col("sensor_id").isNotNull()).select("sensor_id", "event_ts").distinct()
    paired = with_previous(instants, "sensor_id", "event_ts", [])
    minutes = (timefn.ntz_micros(F.col("event_ts")) - timefn.ntz_micros(F.col("prev_event_ts"))) / F.lit(6e7)
    return (
        paired.filter(F.col("prev_event_ts").isNotNull())
        .select(
            "sensor_id",
            F.col("prev_event_ts").alias("gap_start"),
            F.col("event_ts").alias("gap_end"),
            minutes.cast("double").alias("gap_minutes"),
        )
        .filter(F.col("gap_minutes") > min_gap_minutes)
    )


def status_transitions(deduplicated: DataFrame) -> DataFrame:
    """Counts of (earlier label, later label) over consecutive readings of a sensor."""
    labelled = deduplicated.filter(F.col("sensor_id").isNotNull()).select(
        "sensor_id", "event_ts", rules.event_status(F.col("occupancy_rate")).alias("status")
    )
    paired = with_previous(labelled, "sensor_id", "event_ts", ["status"])
    return (
        paired.filter(F.col("prev_status").isNotNull() & F.col("status").isNotNull())
        .groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def run_numbers(rows: DataFrame, key: str, kept: Column, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """The ``kept`` rows of each key with ``run``, a number that consecutive ones share.

    Rows are ordered by ``event_ts``; every other row ends a run. A row's number
    is the count of such rows before it, built from a running count inside each
    (key, bucket) plus those of all earlier buckets, so no task holds a key's
    whole history.
    """
    rows = (
        rows.withColumn("_kept", F.coalesce(kept, F.lit(False)))
        .withColumn("_break", F.when(F.col("_kept"), 0).otherwise(1))
        .withColumn("_bucket", timefn.start_of(bucket, F.col("event_ts")))
    )
    in_bucket = Window.partitionBy(key, "_bucket").orderBy("event_ts").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = rows.withColumn("_local", F.sum("_break").over(in_bucket))
    per_bucket = rows.groupBy(key, "_bucket").agg(F.sum("_break").alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(key, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = running.where("_kept").join(offsets, [key, "_bucket"])
    return numbered.withColumn("run", F.col("_offset") + F.col("_local")).drop(
        "_kept", "_break", "_bucket", "_local", "_offset"
    )


def congestion_episodes(deduplicated: DataFrame, threshold: float = 80.0, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Maximal runs of consecutive readings of a sensor with occupancy above ``threshold``.

    Every reading that is not congested (80 or below, or NULL) breaks a run.
    """
    rows = deduplicated.filter(F.col("sensor_id").isNotNull()).select("sensor_id", "event_ts", "occupancy_rate")
    return (
        run_numbers(rows, "sensor_id", F.col("occupancy_rate") > threshold, bucket)
        .groupBy("sensor_id", "run")
        .agg(
            F.min("event_ts").alias("start_ts"),
            F.max("event_ts").alias("end_ts"),
            F.count(F.lit(1)).alias("readings"),
            F.max("occupancy_rate").alias("max_occupancy"),
        )
        .select("sensor_id", "start_ts", "end_ts", "readings", "max_occupancy")
    )
