"""Versioned Parquet tables updated from streaming micro-batches.

A table is a folder of versions ``v=<n>``; version n is written from
version n-1 plus the micro-batch rows and commits with ``_SUCCESS``.
Readers take the newest committed version. Re-running micro-batch n (after
a restart from the checkpoint) rewrites version n from the same inputs, so
updates are applied exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.sources import files


def read_current(spark: SparkSession, root: str, schema) -> DataFrame:
    versions = files.committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(files.version_path(root, versions[-1]))


def upsert(batch: DataFrame, batch_id: int, root: str, keys: list[str], order: list[str]) -> None:
    """Merge ``batch`` into the table at ``root``: per key, keep the greatest ``order``.

    The merge is a union and a grouped max over a struct; the table holds one
    row per key, so its size follows the number of keys, not the traffic.
    """
    spark = batch.sparkSession
    previous = [v for v in files.committed_versions(spark, root) if v < batch_id]
    merged = batch
    if previous:
        current = spark.read.schema(batch.schema).parquet(files.version_path(root, previous[-1]))
        merged = current.unionByName(batch)
    others = [c for c in batch.columns if c not in keys]
    best = merged.groupBy(*keys).agg(F.max(F.struct(*order, *[c for c in others if c not in order])).alias("_b"))
    out = best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in others])
    out.write.mode("overwrite").parquet(files.version_path(root, batch_id))
