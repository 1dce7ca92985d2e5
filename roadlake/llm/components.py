"""Connected components of a large edge table, by turning trees into stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.workspace import new_folder


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each pass links larger neighbours, then smaller ones, to the smallest
    neighbour, until every component is a star. Passes are few even for long
    chains. The edges of each pass are written to the shared folder, so a lost
    executor costs no earlier pass. No edges give an empty result.
    """
    folder = new_folder(spark, "components")
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    size = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003))
    before, step = None, 0
    while True:
        pairs.write.parquet(f"{folder}/{step}")
        pairs = spark.read.parquet(f"{folder}/{step}")
        now = pairs.agg(size).first()[0]
        if now == before or not now[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct()
            )
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("m", F.explode(F.array("a", "b")).alias("n"))
        pairs = small.select(F.col("n").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        before, step = now, step + 1
