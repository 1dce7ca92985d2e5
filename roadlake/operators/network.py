"""Road-network indicators: lost time, capacity breaches, restated days, sensor health, serving freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions import decode, rules, timefn
from roadlake.operators.order_stats import double_order_key_udf, kth_values
from roadlake.operators.quality import sensor_daily_coverage
from roadlake.operators.sequences import run_numbers, with_last_known
from roadlake.workspace import ensure_checkpoint_dir

# Speeds in km/h that a moving vehicle can have.
PLAUSIBLE_SPEED = (2, 140)
FLOW_PERCENT = 95


def road_delay_daily(readings: DataFrame, roads: DataFrame, road_classes: DataFrame) -> DataFrame:
    """Per road and day, the vehicle hours lost against driving at the speed limit.

    Counts readings with a plausible speed and a vehicle count, on registered
    roads and known road classes. ``readings`` come from the raw lake.
    """
    counted = readings.where(F.col("average_speed").between(*PLAUSIBLE_SPEED) & (F.col("vehicle_count") >= 0))
    on_road = counted.join(roads.select("road_id", "length_km"), "road_id").join(road_classes, "road_type")
    delay = F.greatest(F.lit(0.0), F.col("length_km") / F.col("average_speed") - F.col("length_km") / F.col("max_speed"))
    return (
        on_road.groupBy("road_id", "date")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum("vehicle_count").alias("vehicles"),
            F.sum(F.col("vehicle_count") * delay).alias("delay_vehicle_hours"),
        )
        .withColumn("avg_delay_minutes", 60 * F.col("delay_vehicle_hours") / F.nullif("vehicles", F.lit(0)))
    )


def daily_kpi_restatements(accepted: DataFrame) -> DataFrame:
    """Per zone and day, the congestion status at the day's end and with all late readings."""
    day = F.to_date("event_ts")
    on_time = timefn.utc_date(F.col("broker_ts")) <= day
    means = accepted.groupBy(decode.zone_directory(F.col("zone")).alias("zone"), day.alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(on_time).alias("on_time_readings"),
        F.avg(F.when(on_time, F.col("occupancy_rate"))).alias("first_occupancy"),
        F.avg("occupancy_rate").alias("final_occupancy"),
    )
    first = F.when(F.col("on_time_readings") > 0, rules.congestion_status(F.col("first_occupancy")))
    return (
        means.withColumn("first_status", first)
        .withColumn("final_status", rules.congestion_status(F.col("final_occupancy")))
        .withColumn("restated", ~F.col("first_status").eqNullSafe(F.col("final_status")))
    )


def road_capacity_breaches(accepted: DataFrame, road_classes: DataFrame) -> DataFrame:
    """Maximal runs of a road's moments at which a counter shows more vehicles than the road's class can hold."""
    classes = road_classes.select("road_type", "capacity")
    counted = accepted.where("road_id is not null").join(classes, "road_type", "left")
    excess = F.when(F.col("vehicle_count") > F.col("capacity"), F.col("vehicle_count"))
    moments = counted.groupBy("road_id", "event_ts").agg(F.max(excess).alias("peak"))
    runs = run_numbers(moments, "road_id", F.col("peak").isNotNull())
    micros = timefn.ntz_micros(F.col("end_ts")) - timefn.ntz_micros(F.col("start_ts"))
    return (
        runs.groupBy("road_id", "run")
        .agg(
            F.min("event_ts").alias("start_ts"),
            F.max("event_ts").alias("end_ts"),
            F.count(F.lit(1)).alias("moments"),
            F.max("peak").alias("peak_vehicle_count"),
        )
        .select("road_id", "start_ts", "end_ts", (micros / 60e6).alias("duration_minutes"), "moments", "peak_vehicle_count")
    )


def sensor_health_score(accepted: DataFrame, sensors: DataFrame, road_classes: DataFrame) -> DataFrame:
    """Per sensor and day, a score from 0 to 100: the mean of coverage and three shares of sound readings.

    A registered sensor that is silent on a day on which others send scores 0.
    """
    known = accepted.where("sensor_id is not null")
    low, high = rules.speed_band(F.col("road_type"), F.col("occupancy_rate"))
    registry = sensors.select(
        "sensor_id", F.struct("zone", "road_id", "road_type").alias("place"),
        timefn.utc_date(F.col("installed_at")).alias("first"), timefn.utc_date(F.col("removed_at")).alias("last"),
    )
    rows = known.join(road_classes, "road_type", "left").join(registry.select("sensor_id", "place"), "sensor_id", "left")
    count, speed, occupancy = F.col("vehicle_count"), F.col("average_speed"), F.col("occupancy_rate")
    in_range = (
        (count >= 0) & (F.col("capacity").isNull() | (count <= F.col("capacity")))
        & speed.between(*PLAUSIBLE_SPEED) & occupancy.between(0, 100) & F.col("max_speed").isNotNull()
    )
    same = (
        (F.col("place.zone") == F.col("zone")) & (F.col("place.road_id") == F.col("road_id"))
        & (F.col("place.road_type") == F.col("road_type"))
    )
    share = lambda condition: F.avg(F.when(condition, 1.0).otherwise(0.0))
    shares = rows.groupBy("sensor_id", F.to_date("event_ts").alias("date")).agg(
        share(in_range).alias("range_ok"),
        F.avg(speed.between(low, high).cast("int")).alias("band_ok"),
        share(same).alias("registry_ok"),
    )
    sent = sensor_daily_coverage(known).select("sensor_id", "date", "readings", "coverage").join(shares, ["sensor_id", "date"])
    # One row per calendar day, so this join adds at most the registry's sensors for each day.
    days = known.select(F.to_date("event_ts").alias("date")).distinct()
    due = registry.join(days, (F.col("date") >= F.col("first")) & (F.col("last").isNull() | (F.col("date") <= F.col("last"))))
    silent = due.select("sensor_id", "date").join(sent, ["sensor_id", "date"], "left_anti")
    silent = silent.withColumns({"readings": F.lit(0).cast("long"), "coverage": F.lit(0.0)})
    parts = F.array_compact(F.array("coverage", "range_ok", "band_ok", "registry_ok"))
    mean = F.aggregate(parts, F.lit(0.0), lambda total, x: total + x) / F.size(parts)
    return sent.unionByName(silent, allowMissingColumns=True).select(
        "sensor_id", "date", "readings", "coverage", "range_ok", "band_ok", "registry_ok", (100 * mean).alias("health_score")
    )


def serving_freshness(exports: DataFrame, readings: DataFrame) -> DataFrame:
    """Per serving table, its last successful export and the newest event time that export could show."""
    order = F.struct("export_ts", "export_id", "run_ts")
    last = exports.groupBy("table_name").agg(F.max(F.when(F.col("error").isNull(), order)).alias("last"))
    files = readings.groupBy("file_name").agg(F.max("event_ts").alias("newest")).withColumn("flushed", timefn.flush_time(F.col("file_name")))
    files = files.where("flushed is not null")
    runs = last.select("table_name", "last.export_ts", "last.run_ts")
    asked = runs.select("run_ts").distinct().where("run_ts is not null")  # one row per serving table at most
    seen = files.join(asked, F.col("flushed") <= timefn.utc_wall_clock(F.col("run_ts")))
    seen = seen.groupBy("run_ts").agg(F.max("newest").alias("newest_event_ts"))
    latest = files.agg(F.max("newest").alias("latest"))
    behind = (timefn.ntz_micros(F.col("latest")) - timefn.ntz_micros(F.col("newest_event_ts"))) / 60e6
    return runs.join(seen, "run_ts", "left").join(latest, how="left").select(
        "table_name", "export_ts", "run_ts", "newest_event_ts", behind.alias("minutes_behind")
    )


SERVED_RUNS = {
    "traffic_by_zone": "traffic_run_ts",
    "speed_by_road": "speed_run_ts",
    "congestion_alerts": "congestion_run_ts",
    "mobility_summary": "summary_run_ts",
}


def served_runs_history(exports: DataFrame) -> DataFrame:
    """Periods in which no serving table changed the run that it shows, and whether all four showed the same one.

    A successful export counts from its own time on, also one of an older run.
    The last period is open.
    """
    good = exports.where("error is null")
    newest = [
        F.max(F.when(F.col("table_name") == table, F.struct("export_id", "run_ts"))).run_ts.alias(shown)
        for table, shown in SERVED_RUNS.items()
    ]
    moments = good.where(F.col("table_name").isin(*SERVED_RUNS)).groupBy(F.col("export_ts").alias("start_ts")).agg(*newest)
    seen = with_last_known(moments.withColumn("at", F.unix_micros("start_ts")), "at", [*SERVED_RUNS.values()])
    changes = [F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in SERVED_RUNS.values()]
    shown = [F.coalesce(c, f"known_{c}").alias(c) for c in SERVED_RUNS.values()]
    starts = seen.where(F.greatest(*changes)).select("start_ts", *shown, (-F.col("at")).alias("back"))
    periods = with_last_known(starts, "back", ["start_ts"])
    first, *others = SERVED_RUNS.values()
    same = F.least(*[F.coalesce(F.col(first) == F.col(c), F.lit(False)) for c in others])
    return periods.select("start_ts", F.col("known_start_ts").alias("end_ts"), *SERVED_RUNS.values(), same.alias("consistent"))


def zone_travel_time_index(readings: DataFrame) -> DataFrame:
    """Per zone and hour, the mean speed against the zone's free-flow speed, the 95th percentile at night."""
    counted = readings.where(F.col("event_ts").isNotNull() & F.col("average_speed").between(*PLAUSIBLE_SPEED))
    hourly = counted.groupBy("zone", timefn.hour_start(F.col("event_ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("average_speed").alias("avg_speed")
    )
    night = counted.where(rules.period_of_day(F.hour("event_ts")) == "night").select(
        F.struct("zone").alias("group"), F.col("average_speed").alias("value")
    )
    ensure_checkpoint_dir(readings.sparkSession)
    night = night.withColumn("key", double_order_key_udf()(F.col("value"))).checkpoint()
    rank = F.floor((F.count(F.lit(1)) * FLOW_PERCENT + 99) / 100).alias("k")
    targets = night.groupBy("group").agg(rank).withColumn("target", F.lit("free_flow"))
    free = kth_values(night, ["group"], targets).select(F.col("group.zone").alias("of"), F.col("value").alias("free_flow_speed"))
    joined = hourly.join(free, F.col("zone").eqNullSafe(F.col("of")), "left").drop("of")
    return joined.withColumn("relative_speed", F.col("avg_speed") / F.col("free_flow_speed")).withColumn(
        "travel_time_index", F.col("free_flow_speed") / F.col("avg_speed")
    )
