"""Windowed and running aggregations over the reading stream.

Lateness is judged by arrival: a reading counts in a window only if the
broker stored it no later than the window's end plus the allowed lateness.
That rule is a per-row filter on broker time, so the result does not
depend on how the stream is cut into micro-batches. Each window is keyed by
its close time (window end plus lateness), which carries the watermark;
with append output a window is emitted once, after the watermark passes
its close time, and its state is then dropped.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from roadlake.functions import decode, timefn

# How far a device clock may run ahead of the broker, or a message arrive out
# of broker order, before windows risk closing early.
DEFAULT_CLOCK_SKEW = dt.timedelta(hours=1)


def _windowed(
    readings: DataFrame,
    window: str,
    slide: str | None,
    lateness_minutes: int,
    skew: dt.timedelta,
) -> DataFrame:
    """Readings with their windows ``w``; a window's state is kept until no reading can count in it."""
    w = F.window("event_ts", window, slide) if slide else F.window("event_ts", window)
    with_w = readings.select("*", w.alias("w"))
    # The newest reading may close as late as its clock's lead, a window and the lateness
    # after the broker's time, while readings that close right now still arrive.
    length, unit = window.split()
    delay = dt.timedelta(**{unit: int(length)}) + dt.timedelta(minutes=lateness_minutes) + skew
    # Close time as an instant: the window end (a UTC wall clock) plus the
    # allowed lateness, comparable with broker time and usable as watermark.
    close_micros = timefn.ntz_micros(F.col("w.end")) + F.lit(lateness_minutes * 60_000_000)
    return (
        with_w.withColumn("close_ts", F.timestamp_micros(close_micros))
        .filter(F.col("broker_ts") <= F.col("close_ts"))
        .withWatermark("close_ts", f"{int(delay.total_seconds())} seconds")
    )


def windowed_zone_occupancy(
    accepted: DataFrame, window: str = "15 minutes", lateness_minutes: int = 30, skew: dt.timedelta = DEFAULT_CLOCK_SKEW
) -> DataFrame:
    """Per zone (directory form) and event-time window: readings and mean occupancy."""
    rows = accepted.withColumn("zone", decode.zone_directory(F.col("zone")))
    return (
        _windowed(rows, window, None, lateness_minutes, skew)
        .groupBy("zone", "close_ts", "w")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("occupancy_rate").alias("avg_occupancy_rate"))
        .select(
            "zone",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "readings",
            "avg_occupancy_rate",
            "close_ts",
        )
    )


def sliding_road_speed(
    accepted: DataFrame,
    window: str = "60 minutes",
    slide: str = "15 minutes",
    lateness_minutes: int = 60,
    skew: dt.timedelta = DEFAULT_CLOCK_SKEW,
) -> DataFrame:
    """Per road and sliding window: readings and mean speed."""
    rows = accepted.filter(F.col("road_id").isNotNull() & F.col("average_speed").isNotNull())
    return (
        _windowed(rows, window, slide, lateness_minutes, skew)
        .groupBy("road_id", "close_ts", "w")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("average_speed").alias("avg_speed"))
        .select(
            "road_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "readings",
            "avg_speed",
            "close_ts",
        )
    )


def congestion_alerts(
    accepted: DataFrame,
    window: str = "5 minutes",
    lateness_minutes: int = 10,
    min_readings: int = 3,
    threshold: float = 80.0,
    skew: dt.timedelta = DEFAULT_CLOCK_SKEW,
) -> DataFrame:
    """Windows where a zone's mean occupancy exceeds the threshold on enough readings."""
    rows = accepted.filter(F.col("occupancy_rate").isNotNull()).withColumn(
        "zone", decode.zone_directory(F.col("zone"))
    )
    return (
        _windowed(rows, window, None, lateness_minutes, skew)
        .groupBy("zone", "close_ts", "w")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("occupancy_rate").alias("avg_occupancy_rate"))
        .filter((F.col("readings") >= min_readings) & (F.col("avg_occupancy_rate") > threshold))
        .select(
            "zone",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "readings",
            "avg_occupancy_rate",
            "close_ts",
        )
    )


def road_state(
    counters: DataFrame,
    sensors: DataFrame,
    span_minutes: int = 15,
    lateness_minutes: int = 60,
    skew: dt.timedelta = DEFAULT_CLOCK_SKEW,
) -> DataFrame:
    """Each section count with the speed and occupancy that the road's own sensors reported up to ``span_minutes`` before.

    Joins two topics of accepted readings. A message counts if the broker had it at
    most ``lateness_minutes`` after its event time, and identical payloads of one topic
    count once. Time is cut into spans: a count needs the sensor readings of its own
    span and the one before, so each reading goes to two spans of its road. A span's
    rows come out together at ``close_ts``, when nothing more can count in it, and its
    state is dropped; a key never holds more than one road's readings of two spans.
    """
    span, lateness = span_minutes * 60_000_000, lateness_minutes * 60_000_000
    delay = dt.timedelta(minutes=2 * span_minutes + lateness_minutes) + skew
    at = timefn.ntz_micros(F.col("event_ts"))
    count = F.struct(F.sha2("value", 256).alias("digest"), at.alias("at"), "event_ts", "sensor_id", "vehicle_count")
    reading = F.struct(F.sha2("value", 256).alias("digest"), at.alias("at"), "average_speed", "occupancy_rate")

    def in_spans(accepted: DataFrame, spans: int, columns: list) -> DataFrame:
        counted = accepted.where(F.col("road_id").isNotNull() & (F.unix_micros("broker_ts") <= at + F.lit(lateness)))
        start = at - F.pmod(at, F.lit(span))
        closes = F.array(*[F.timestamp_micros(start + F.lit(n * span + lateness)) for n in range(1, spans + 1)])
        placed = counted.select("road_id", *columns, F.explode(closes).alias("close_ts"))
        return placed.withWatermark("close_ts", f"{int(delay.total_seconds())} seconds")

    counts = in_spans(counters, 1, [count.alias("count"), F.lit(None).alias("reading")])
    readings = in_spans(sensors, 2, [F.lit(None).alias("count"), reading.alias("reading")])
    spans = counts.union(readings).groupBy("road_id", "close_ts").agg(
        F.collect_set("count").alias("counts"), F.collect_set("reading").alias("readings")
    )
    each = spans.select("road_id", "close_ts", "readings", F.explode("counts").alias("c"))
    before = F.filter("readings", lambda r: (r["at"] <= F.col("c.at")) & (r["at"] > F.col("c.at") - F.lit(span)))

    def mean(field: str):
        values = F.array_compact(F.transform("seen", lambda r: r[field]))
        return F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / F.nullif(F.size(values), F.lit(0))

    return each.select("road_id", "close_ts", "c", before.alias("seen")).select(
        "road_id",
        F.col("c.sensor_id").alias("counter_id"),
        "c.event_ts",
        "c.vehicle_count",
        F.size("seen").cast("long").alias("sensor_readings"),
        mean("average_speed").alias("sensor_speed"),
        mean("occupancy_rate").alias("sensor_occupancy"),
        "close_ts",
    )


def running_zone_kpis(accepted: DataFrame) -> DataFrame:
    """Running per-zone means and counts, as the raw-lake batch job computes them.

    Zones take their directory form, as lines landed by ingest do; no
    reading is dropped for lateness, so after the stream catches up the
    state equals the batch aggregate.
    """
    return accepted.groupBy(decode.zone_directory(F.col("zone")).alias("zone")).agg(
        F.avg("vehicle_count").alias("avg_vehicle_count"),
        F.avg("occupancy_rate").alias("avg_occupancy_rate"),
        F.count(F.lit(1)).alias("measurements_count"),
    )


LATEST_READING_ORDER = ("event_ts", "broker_ts", "kafka_partition", "kafka_offset")
LATEST_READING_FIELDS = ("zone", "road_id", "vehicle_count", "average_speed", "occupancy_rate")


def latest_reading_state(accepted: DataFrame) -> DataFrame:
    """Per sensor, the reading with the greatest (event_ts, broker_ts, partition, offset).

    A grouped max over a struct: the state holds one struct per sensor, and
    a late reading older than the stored one can never replace it.
    """
    best = F.max(F.struct(*LATEST_READING_ORDER, *LATEST_READING_FIELDS)).alias("b")
    return (
        accepted.filter(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(best)
        .select("sensor_id", *[F.col(f"b.{c}").alias(c) for c in (*LATEST_READING_ORDER, *LATEST_READING_FIELDS)])
    )


DEDUP_OUTPUT = "kafka_partition int, kafka_offset bigint, sensor_id string, event_ts timestamp_ntz"
DEDUP_STATE = "digests array<binary>, last_seen_us array<bigint>"
DEDUP_BUCKETS = 1024
DISORDER = dt.timedelta(hours=1)


def _dedup_function(horizon: dt.timedelta, disorder: dt.timedelta):
    """State function over one hash bucket of payloads.

    The state maps payload digest to the last arrival time (epoch
    microseconds). Within a micro-batch rows are ordered by arrival; a row
    is dropped when the previous copy of its payload (kept or not) arrived
    at most ``horizon`` earlier. Entries that are older than the bucket's
    newest arrival by more than ``horizon`` and ``disorder`` are forgotten; a
    message is never dropped for arriving late. Built in a function so workers
    receive it by value.
    """
    horizon_us = int(horizon.total_seconds() * 1_000_000)
    kept_us = horizon_us + int(disorder.total_seconds() * 1_000_000)

    def dedup(key, batches, state):
        import numpy as np

        known = {}
        if state.exists:
            digests, seen = state.get
            known = dict(zip((bytes(d) for d in digests), seen))
        pdf = pd.concat(list(batches), ignore_index=True)
        t = pd.to_datetime(pdf["broker_ts"]).astype("datetime64[us]").astype("int64").to_numpy()
        pdf = pdf.assign(_t=t, _d=pdf["digest"].map(bytes))
        pdf = pdf.sort_values(["_d", "_t", "kafka_partition", "kafka_offset"], kind="mergesort")
        same = pdf["_d"].eq(pdf["_d"].shift(1)).to_numpy()
        previous = pdf["_t"].shift(1).to_numpy(dtype="float64")
        first_prev = pdf["_d"].map(known).to_numpy(dtype="float64")
        previous = np.where(same, previous, first_prev)
        gap = pdf["_t"].to_numpy(dtype="float64") - previous
        keep = np.isnan(previous) | (gap > horizon_us)
        latest = pdf.groupby("_d")["_t"].max()
        for digest, last in latest.items():
            known[digest] = max(int(last), known.get(digest, int(last)))
        floor = max(known.values()) - kept_us
        known = {d: s for d, s in known.items() if s >= floor}
        state.update((list(known.keys()), list(known.values())))
        yield pdf.loc[keep, ["kafka_partition", "kafka_offset", "sensor_id", "event_ts"]]

    return dedup


def deduplicate_resends(
    accepted: DataFrame,
    horizon: dt.timedelta = dt.timedelta(hours=1),
    disorder: dt.timedelta = DISORDER,
    buckets: int = DEDUP_BUCKETS,
) -> DataFrame:
    """Drop messages whose exact bytes arrived at most ``horizon`` after a previous copy.

    Payloads are identified by their SHA-256 digest and spread over
    ``buckets`` state keys, so each micro-batch makes one vectorised call
    per bucket instead of one per payload; a payload repeated very often
    stays one digest in one bucket. ``disorder`` is how far out of broker order
    copies are still recognised.
    """
    digest = F.unhex(F.sha2(F.col("value"), 256))
    return (
        accepted.select(
            digest.alias("digest"),
            F.pmod(F.xxhash64("value"), F.lit(buckets)).alias("bucket"),
            "broker_ts",
            "kafka_partition",
            "kafka_offset",
            "sensor_id",
            "event_ts",
        )
        .groupBy("bucket")
        .applyInPandasWithState(
            _dedup_function(horizon, disorder),
            DEDUP_OUTPUT,
            DEDUP_STATE,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
