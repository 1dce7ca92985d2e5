"""Operators over the processed store's run snapshots.

Snapshots are small per run (one row per zone or road) but accumulate one
run every ten minutes, so these work on per-run aggregates and never on
whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.operators.sequences import run_numbers


def latest_complete_run(zone_traffic: DataFrame, zone_congestion: DataFrame, road_speed: DataFrame) -> DataFrame:
    """The newest run_id present in all three snapshot tables, with row counts."""

    def per_run(df: DataFrame, rows: str, date: str) -> DataFrame:
        return df.groupBy("run_id").agg(F.count(F.lit(1)).alias(rows), F.max("run_date").alias(date))

    t = per_run(zone_traffic, "zone_traffic_rows", "_d1")
    c = per_run(zone_congestion, "zone_congestion_rows", "_d2")
    s = per_run(road_speed, "road_speed_rows", "_d3")
    common = t.join(c, "run_id").join(s, "run_id")
    return (
        common.select(
            "run_id",
            F.greatest("_d1", "_d2", "_d3").alias("run_date"),
            "zone_traffic_rows",
            "zone_congestion_rows",
            "road_speed_rows",
        )
        .orderBy(F.desc("run_id"))
        .limit(1)
    )


def rows_of_complete_runs(*snapshots: DataFrame) -> list[DataFrame]:
    """Each table's distinct rows of the runs that all tables hold."""
    runs = snapshots[0].select("run_id").distinct()
    for other in snapshots[1:]:
        runs = runs.join(other.select("run_id"), "run_id", "left_semi")
    return [table.join(runs, "run_id", "left_semi").distinct() for table in snapshots]


def next_run_numbers(runs: DataFrame, moments: DataFrame) -> DataFrame:
    """For each ``event_ts`` of ``runs`` and ``moments``, the number of the first run at or after it, as ``run``.

    Runs are numbered from 1 by time. Moments after the last run get the number that follows.
    """
    asked = runs.select("event_ts").union(moments.select("event_ts")).distinct()
    past = runs.select(F.timestamp_add("MICROSECOND", F.lit(1), F.col("event_ts")).alias("event_ts"))
    marks = asked.withColumn("asked", F.lit(True)).union(past.withColumn("asked", F.lit(False)))
    counted = run_numbers(marks.withColumn("all", F.lit(0)), "all", F.col("asked"))
    return counted.select("event_ts", (F.col("run") + 1).alias("run"))


SNAPSHOT_KEYS = {
    "zone_traffic_runs": "zone",
    "zone_congestion_runs": "zone",
    "road_speed_runs": "road_id",
}


def snapshot_table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct keys (NULL counting once) and repeated rows per table and run."""
    parts = []
    for name, df in tables.items():
        key = SNAPSHOT_KEYS[name]
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            distinct_rows.groupBy("run_id").agg(
                F.lit(name).alias("table_name"),
                F.sum("_n").cast("long").alias("row_count"),
                (
                    F.count_distinct(key)
                    + F.max(F.when(F.col(key).isNull(), 1).otherwise(0))
                ).cast("long").alias("distinct_keys"),
                F.count(F.lit(1)).alias("_distinct_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        "run_id",
        "row_count",
        "distinct_keys",
        (F.col("row_count") - F.col("_distinct_rows")).alias("repeated_rows"),
    )


def _zone_run_status(zone_congestion: DataFrame) -> DataFrame:
    rate = F.col("global_congestion_rate")
    best = F.max(F.struct(rate.isNotNull().alias("has_rate"), rate.alias("rate"), F.col("status"))).alias("b")
    return (
        zone_congestion.filter(F.col("zone").isNotNull())
        .groupBy("zone", "run_id")
        .agg(best)
        .select("zone", "run_id", F.col("b.status").alias("status"))
    )


def zone_status_changes(zone_congestion: DataFrame) -> DataFrame:
    """Each run where a zone's status differs from its previous run's."""
    per_run = _zone_run_status(zone_congestion)
    w = Window.partitionBy("zone").orderBy("run_id")
    return (
        per_run.withColumn("previous_run_id", F.lag("run_id").over(w))
        .withColumn("previous_status", F.lag("status").over(w))
        .filter(F.col("previous_run_id").isNotNull() & (F.col("status") != F.col("previous_status")))
        .select("zone", "run_id", "previous_run_id", "previous_status", "status")
    )


def zone_congestion_trend(zone_congestion: DataFrame) -> DataFrame:
    rate = F.col("global_congestion_rate")
    last = F.max(
        F.struct("run_id", rate.isNotNull().alias("has_rate"), rate.alias("rate"), F.col("status"))
    ).alias("last")
    return (
        zone_congestion.filter(F.col("zone").isNotNull())
        .distinct()
        .groupBy("zone", "run_date")
        .agg(
            F.count_distinct("run_id").alias("runs"),
            F.avg(rate).alias("avg_rate"),
            F.max(rate).alias("max_rate"),
            last,
        )
        .select("zone", "run_date", "runs", "avg_rate", "max_rate", F.col("last.status").alias("last_status"))
    )
