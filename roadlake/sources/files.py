"""Small file-system operations through Hadoop's FileSystem API.

They work the same on local disks, HDFS and object stores, which is what
atomic pointer files and versioned tables need.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def create(spark: SparkSession, path: str, replace: bool = False) -> None:
    """Create an empty file; unless it may ``replace`` one, fail if it exists, so that only one of two writers succeeds."""
    fs, p = _fs(spark, path)
    fs.create(p, replace).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Give a file or folder a name that nothing has yet."""
    fs, p = _fs(spark, source)
    if fs.exists(_fs(spark, target)[1]) or not fs.rename(p, _fs(spark, target)[1]):
        raise FileExistsError(target)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers ``n`` of the ``v=n`` folders under ``root`` whose write completed.

    A write marks completion with a ``_SUCCESS`` file, so a version is
    either whole or ignored: readers never see a half-written version.
    """
    out = []
    for name in list_names(spark, root):
        if name.startswith("v=") and exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version}"
