"""Sharded binary files: key ranges, temporary names, and a commit that survives lost executors.

Tasks write files under names of their own attempt and report them. A second
job renames what the successful attempts reported and writes the manifest;
files of failed or repeated attempts are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE = 100_000


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or a URI."""
    return fs.FileSystem.from_uri(uri)


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer: those whose ``key`` has a low hash.

    The same rows always give the same sample, and each task picks its own.
    """
    steps = 1 << 40
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(key), F.lit(steps)) < int(share * steps)) if share < 1 else df


def key_bounds(df: DataFrame, key: str, shards: int) -> np.ndarray:
    """``shards - 1`` ascending keys that cut ``df`` into ranges of nearly equal row counts.

    The cuts come from a hashed sample of at most about ``SAMPLE`` keys, so the
    same rows always give the same ranges.
    """
    if shards < 2:
        return np.empty(0, np.int64)
    hashed = hashed_sample(df.select(key).where(F.col(key).isNotNull()), key, min(SAMPLE, 200 * shards))
    keys = np.sort(hashed.toArrow()[key].to_numpy())
    return keys[np.linspace(0, len(keys), shards + 1)[1:-1].astype(int)] if len(keys) else np.empty(0, np.int64)


def shard_column(key: str, bounds: np.ndarray):
    """Number of the range that holds ``key``; null keys go to the first."""
    cuts = F.lit([int(x) for x in bounds]) if len(bounds) else F.array().cast("array<bigint>")
    return F.coalesce(F.size(F.filter(cuts, lambda cut: cut <= F.col(key))), F.lit(0))


def commit(spark: SparkSession, staged: DataFrame, folder: str) -> DataFrame:
    """Write the staged rows as ``folder/staged``, rename their files, and return the manifest.

    ``staged`` has ``temporary`` and ``file``, names within ``folder``. Renaming
    can be repeated: a file that already has its final name is left alone.
    """
    staged.write.parquet(f"{folder}/staged")
    listed = spark.read.parquet(f"{folder}/staged")

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            for old, new in zip(batch["temporary"].to_pylist(), batch["file"].to_pylist(), strict=True):
                if store.get_file_info(f"{root}/{old}").type != fs.FileType.NotFound:
                    store.move(f"{root}/{old}", f"{root}/{new}")
                elif store.get_file_info(f"{root}/{new}").type == fs.FileType.NotFound:
                    raise FileNotFoundError(f"{folder}/{new}")
            yield batch

    listed.mapInArrow(rename, listed.schema).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")
