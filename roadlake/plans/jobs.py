"""Batch jobs of the refresh: raw lake to processed, processed to analytics,
analytics to serving, and the final check.

Jobs take DataFrames for their inputs and folders for their outputs, use
one run time for every table they stamp, and let every read or write error
propagate so a scheduler's retry can fire.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.functions import timefn
from roadlake.operators import aggregates as A
from roadlake.operators import kpis as K
from roadlake.operators import lake_maintenance as M
from roadlake.operators import readings as R
from roadlake.operators import snapshots as S
from roadlake.sources import stores
from roadlake.workspace import new_folder

log = logging.getLogger(__name__)

ANALYTICS_LAYOUT = {
    "traffic_by_zone": ("zone",),
    "speed_by_road": ("road_type",),
    "congestion_alerts": (),
    "mobility_summary": ("zone",),
}


def raw_to_processed(lines: DataFrame, processed_root: str, run_ts: dt.datetime) -> None:
    """Aggregate every raw-lake reading into the three processed tables of one run.

    The lake is read once, into sums per zone and road that are small enough to
    keep; all three tables follow from them.
    """
    sums = A.place_sums(R.raw_zone_readings(lines, M.SUM_FIELDS)).persist()
    try:
        write_processed(sums, processed_root, run_ts)
    finally:
        sums.unpersist()


def processed_tables(zone_sums: DataFrame, road_sums: DataFrame, *also: str) -> dict[str, DataFrame]:
    """The three processed tables from sums by zone and by road, for each value of ``also``."""
    zones = A.zone_aggregate_of(zone_sums, *also)
    rate = F.col("avg_occupancy_rate").alias("global_congestion_rate")
    return {
        "traffic_by_zone": zones.select("zone", "avg_vehicle_count", "avg_occupancy_rate", *also),
        "congestion_alerts": zones.select("zone", rate, "measurements_count", "status", *also),
        "speed_by_road": A.speed_by_road_of(road_sums, *also),
    }


def write_processed(sums: DataFrame, processed_root: str, run_ts: dt.datetime) -> None:
    """Write the three processed tables of one run from sums per zone and road."""
    for name, df in processed_tables(sums, sums).items():
        stores.write_run(df, f"{processed_root}/{name}", run_ts)
    stores.complete_run(sums.sparkSession, processed_root, stores.run_id_of(run_ts))


def gathered_by_run(rows: DataFrame) -> DataFrame:
    """Rows with each run in one task, for one file per folder.

    The number of tasks is given, as Spark would otherwise join small partitions
    into one task, which then writes the many small folders one after another.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "run_id")


def backfill_processed(lines: DataFrame, run_ids: DataFrame, processed_root: str) -> None:
    """Write what every run of ``run_ids`` would have found in the lake of its time, replacing all that the store held.

    A run sees the files flushed at or before it, by the time in their names; other
    files count for none. Each line is read once, into sums per flush and place.
    Adding these up in order of time gives every run its own.
    """
    spark = lines.sparkSession
    run_time = timefn.digits_time(F.col("run_id").cast("string"))
    runs = run_ids.select("run_id").distinct().withColumn("event_ts", run_time).where("event_ts is not null")
    readings = R.raw_zone_readings(lines, M.SUM_FIELDS).withColumn("event_ts", timefn.flush_time(F.col("file_name")))
    landed = new_folder(spark, "flushed-sums")
    A.place_sums(readings.where("event_ts is not null"), "event_ts").write.parquet(landed)
    sums = spark.read.parquet(landed)
    numbers = S.next_run_numbers(runs, sums)
    runs = runs.join(numbers, "event_ts").select("run", F.to_date("event_ts").alias("run_date"), "run_id")
    count = runs.count()
    added = sums.join(numbers, "event_ts").where(F.col("run") <= count)
    by_zone, by_road = (A.sums_up_to(added, keys, count) for keys in (("zone",), ("road_id", "road_type")))
    for name, df in processed_tables(by_zone, by_road, "run").items():
        stamped = gathered_by_run(df.join(runs, "run").drop("run"))
        writer = stamped.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("run_date", "run_id").parquet(f"{processed_root}/{name}")
    newest = runs.agg(F.max("run_id")).first()[0]
    if newest:
        stores.complete_run(spark, processed_root, newest)


def processed_zone_rows(spark: SparkSession, processed_root: str, run_id: int | None = None) -> DataFrame:
    """Processed zone rows (traffic and congestion side by side) of one or all runs."""
    traffic = stores.read_processed(spark, processed_root, "traffic_by_zone")
    congestion = stores.read_processed(spark, processed_root, "congestion_alerts")
    if run_id is not None:
        traffic, congestion = stores.rows_of_run(traffic, run_id), stores.rows_of_run(congestion, run_id)
    t = traffic.alias("t")
    c = congestion.alias("c")
    joined = t.join(
        c,
        (F.col("t.run_id") == F.col("c.run_id")) & F.col("t.zone").eqNullSafe(F.col("c.zone")),
        "full_outer",
    )
    return joined.select(
        F.coalesce("t.run_id", "c.run_id").alias("run_id"),
        F.coalesce("t.zone", "c.zone").alias("zone"),
        "t.avg_vehicle_count",
        "t.avg_occupancy_rate",
        "c.measurements_count",
        "c.status",
    )


def latest_run_inputs(
    zone_traffic: DataFrame, zone_congestion: DataFrame, road_speed: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Distinct rows of the newest run common to the three snapshot tables.

    The run is looked up once, so each table is read with a plain filter on it.
    """
    run = S.latest_complete_run(zone_traffic, zone_congestion, road_speed).first()
    chosen = F.col("run_id") == F.lit(run.run_id if run else None)
    return tuple(table.where(chosen).distinct() for table in (zone_traffic, zone_congestion, road_speed))


def analytics_tables(
    zone_traffic: DataFrame,
    zone_congestion: DataFrame,
    road_speed: DataFrame,
    history: str = "latest",
) -> dict[str, DataFrame]:
    """The four labelled analytics tables (without run stamps).

    ``history="latest"`` labels the newest complete run, each repeated row
    once. ``history="all"`` labels every stored row of every run and joins
    them on zone alone, as an append-only layout does; a zone then has as
    many summary rows as traffic rows times congestion rows.
    """
    if history == "latest":
        zone_traffic, zone_congestion, road_speed = latest_run_inputs(zone_traffic, zone_congestion, road_speed)
    elif history != "all":
        raise ValueError(f"history must be 'latest' or 'all', not {history!r}")
    traffic = K.traffic_kpis(zone_traffic)
    congestion = K.congestion_kpis(zone_congestion)
    return {
        "traffic_by_zone": traffic,
        "speed_by_road": K.speed_kpis(road_speed),
        "congestion_alerts": congestion,
        "mobility_summary": K.mobility_summary(traffic, congestion),
    }


def write_analytics(tables: dict[str, DataFrame], analytics_root: str, run_ts: dt.datetime) -> None:
    """Stamp processed_date and the run, then write the four Snappy tables."""
    for name, df in tables.items():
        stamped = df.withColumn("processed_date", stores.instant(run_ts))
        stores.write_run(stamped, f"{analytics_root}/{name}", run_ts, ANALYTICS_LAYOUT[name])
    stores.complete_run(df.sparkSession, analytics_root, stores.run_id_of(run_ts))


ANALYTICS_SCHEMAS = {
    "traffic_by_zone": "zone string, vehicle_count_avg double, occupancy_rate_avg double, traffic_level string, processed_date timestamp, run_date date, run_id bigint",
    "speed_by_road": "road_id string, road_type string, speed_avg_kmh double, speed_category string, processed_date timestamp, run_date date, run_id bigint",
    "congestion_alerts": "zone string, congestion_rate_pct double, measurements_count bigint, status string, congestion_priority string, processed_date timestamp, run_date date, run_id bigint",
    "mobility_summary": "zone string, vehicle_count_avg double, occupancy_rate_avg double, traffic_level string, congestion_rate_pct double, congestion_priority string, alert_status string, processed_date timestamp, run_date date, run_id bigint",
}


def read_analytics(spark: SparkSession, analytics_root: str, table: str, run_id: int | None = None) -> DataFrame:
    """An analytics table with its declared schema and column order."""
    schema = T.StructType.fromDDL(ANALYTICS_SCHEMAS[table])
    df = stores.read_table(spark, f"{analytics_root}/{table}", schema)
    return df if run_id is None else stores.rows_of_run(df, run_id)


def processed_to_analytics(
    zone_traffic: DataFrame,
    zone_congestion: DataFrame,
    road_speed: DataFrame,
    analytics_root: str,
    run_ts: dt.datetime,
    history: str = "latest",
) -> int:
    """Label the processed run(s), write the analytics store, verify it.

    Returns the number of distinct zones in the written mobility summary
    (NULL counting once), read back from storage.
    """
    tables = analytics_tables(zone_traffic, zone_congestion, road_speed, history)
    write_analytics(tables, analytics_root, run_ts)
    spark = zone_traffic.sparkSession
    written = read_analytics(spark, analytics_root, "mobility_summary", stores.run_id_of(run_ts))
    zones = written.select("zone").distinct().count()
    log.info("mobility_summary written with %d distinct zones", zones)
    return zones


def backfill_analytics(
    zone_traffic: DataFrame, zone_congestion: DataFrame, road_speed: DataFrame, analytics_root: str, run_ts: dt.datetime
) -> None:
    """Rebuild all four analytics tables for every complete run, replacing what they held."""
    stamps = ("run_date", "run_id")
    traffic, congestion, speed = S.rows_of_complete_runs(zone_traffic, zone_congestion, road_speed)
    traffic, congestion = K.traffic_kpis(traffic, stamps), K.congestion_kpis(congestion, stamps)
    tables = {
        "traffic_by_zone": traffic,
        "speed_by_road": K.speed_kpis(speed, stamps),
        "congestion_alerts": congestion,
        "mobility_summary": K.mobility_summary_by_run(traffic, congestion),
    }
    for name, df in tables.items():
        stamped = gathered_by_run(df.withColumn("processed_date", stores.instant(run_ts)))
        writer = stamped.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*stamps, *ANALYTICS_LAYOUT[name]).parquet(f"{analytics_root}/{name}")
    newest = S.latest_complete_run(zone_traffic, zone_congestion, road_speed).first()
    if newest:
        stores.complete_run(traffic.sparkSession, analytics_root, newest.run_id)


SERVING_COLUMNS = {
    "traffic_by_zone": ["zone", "vehicle_count_avg", "occupancy_rate_avg", "traffic_level"],
    "speed_by_road": ["road_id", "road_type", "speed_avg_kmh", "speed_category"],
    "congestion_alerts": ["zone", "congestion_rate_pct", "measurements_count", "status", "congestion_priority"],
    "mobility_summary": list(K.SUMMARY_COLUMNS),
}


def serving_table(analytics: DataFrame, name: str, export_ts: dt.datetime) -> DataFrame:
    """Serving form: analytics columns without run stamps, plus ``timestamp``."""
    return analytics.select(*SERVING_COLUMNS[name], stores.instant(export_ts).alias("timestamp"))


def analytics_to_serving(
    spark: SparkSession,
    analytics_root: str,
    url: str,
    properties: dict[str, str],
    export_ts: dt.datetime,
    run_id: int | None = None,
) -> None:
    """Replace the rows of the four serving tables with the analytics rows of one run, by default the latest.

    Uses overwrite with truncate, so an existing table keeps its definition
    and grants and a missing one is created. The four tables are replaced one
    after another; dashboards may briefly see a mix of two exports.
    """
    from roadlake.sources import serving

    if run_id is None:
        run_id = stores.latest_run(spark, analytics_root)
    for name in SERVING_COLUMNS:
        rows = serving_table(read_analytics(spark, analytics_root, name, run_id), name, export_ts)
        serving.replace_table(rows, url, name, properties)


def require_rows(count: int, name: str) -> None:
    """Fail the run when a served table is empty."""
    if count == 0:
        raise RuntimeError(f"served table {name} is empty")
