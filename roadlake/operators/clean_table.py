"""The clean readings table, kept current as files land, with a feed of its changes.

Below the table's root, ``rows/version=N/day=D/zone=Z`` holds the readings of the
days that batch N touched; ``days/v=N`` says which version is current for every
day. ``votes/v=N`` counts the spellings of zones, ``refused/v=N`` holds the lines
that batch N could not use. ``changes/v=N`` comes last and commits the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.operators import readings as R
from roadlake.sources import files

ROWS = (
    "sensor_id string, event_ts timestamp_ntz, file_name string, date date, road_id string, road_type string, "
    "vehicle_count bigint, average_speed double, occupancy_rate double, version int, day date, zone string"
)
KEY = ["sensor_id", "event_ts"]


def _rows(spark: SparkSession, root: str, version: int) -> DataFrame:
    """All readings as of a version, zones spelt as in their folder."""
    current = spark.read.parquet(f"{root}/days/v={version}")
    rows = spark.read.schema(ROWS).option("basePath", f"{root}/rows").parquet(f"{root}/rows")
    return rows.join(current, ["version", "day"], "left_semi")


def _spellings(spark: SparkSession, root: str, version: int) -> DataFrame:
    return R.zone_spellings(spark.read.parquet(f"{root}/votes/v={version}"))


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The table after its last committed batch."""
    last = files.committed_versions(spark, f"{root}/changes")[-1]
    return R.with_zone_names(_rows(spark, root, last), _spellings(spark, root, last))


def _differs(new: str, old: str) -> F.Column:
    same = F.lit(True)
    for name in R.READING_COLUMNS:
        same = same & F.col(f"{new}.{name}").eqNullSafe(F.col(f"{old}.{name}"))
    return ~same


def apply_batch(spark: SparkSession, root: str, batch: int, lines: DataFrame) -> DataFrame:
    """Take in a batch of newly landed files; return the rows that it added or altered, with their ``change``.

    Batches number upwards from 1, and a file's lines arrive in one batch. Only
    ``lines`` are parsed, and only days with new readings are rewritten. When a
    zone's most frequent spelling changes, its rows on other days count as updated,
    too. A batch that is committed already gives its changes again and alters nothing.
    """
    done = files.committed_versions(spark, f"{root}/changes")
    changes = files.version_path(f"{root}/changes", batch)
    if batch in done:
        return spark.read.parquet(changes)
    last = done[-1] if done else None
    judged = R.judged_lines(lines).persist()
    try:
        R.refused_lines(judged).write.mode("overwrite").parquet(f"{root}/refused/v={batch}")
        kept = judged.where("reason is null")
        votes = kept.groupBy("zone").count()
        if last:
            votes = votes.union(spark.read.parquet(f"{root}/votes/v={last}")).groupBy("zone").agg(F.sum("count").alias("count"))
        votes.write.mode("overwrite").parquet(f"{root}/votes/v={batch}")
        days = kept.select(F.to_date("event_ts").alias("day")).distinct().withColumn("version", F.lit(batch))
        known = spark.read.parquet(f"{root}/days/v={last}") if last else spark.createDataFrame([], "day date, version int")
        known.join(days, "day", "left_anti").unionByName(days).coalesce(1).write.mode("overwrite").parquet(f"{root}/days/v={batch}")
        days = spark.read.parquet(f"{root}/days/v={batch}").where(F.col("version") == batch).select("day")
        before = _rows(spark, root, last) if last else spark.createDataFrame([], ROWS)
        # Lines decide between readings of one file only, and those arrive together.
        earlier = before.join(days, "day", "left_semi").withColumn("line", F.lit(None).cast("string"))
        both = kept.drop("event_time", "reason")
        both = both.unionByName(earlier.select(both.columns))
        merged = R.first_readings(both, "line").withColumn("day", F.to_date("event_ts"))
        merged.hint("rebalance", "day", "zone").write.mode("overwrite").partitionBy("day", "zone").parquet(
            f"{root}/rows/version={batch}"
        )
    finally:
        judged.unpersist()
    names = _spellings(spark, root, batch)
    old_names = _spellings(spark, root, last) if last else names
    renamed = names.alias("n").join(old_names.alias("o"), "zone").where("n.name != o.name").select("zone")
    after = _rows(spark, root, batch)
    if renamed.isEmpty():  # rows of other days are as they were
        after = after.join(days, "day", "left_semi")
        before = before.join(days, "day", "left_semi")
    new, old = R.with_zone_names(after, names).alias("n"), R.with_zone_names(before, old_names).alias("o")
    joined = new.join(old, [F.col(f"n.{k}") == F.col(f"o.{k}") for k in KEY], "left").where(_differs("n", "o"))
    change = F.when(F.col("o.sensor_id").isNull(), "insert").otherwise("update").alias("change")
    joined.select(change, "n.*").write.mode("overwrite").parquet(changes)
    return spark.read.parquet(changes)
