"""Scratch folders for jobs that write stores, lakes or checkpoints.

Jobs that need room for intermediate tables write under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never a machine-local
temporary folder, so any executor can read what another wrote and a lost
executor does not lose the data.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Scratch folders chosen for local-mode sessions that name none, per context.
_LOCAL_ROOTS: dict[int, str] = {}


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a single-machine (local master) session without the setting, a new
    temporary folder is created and registered as the checkpoint folder;
    on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(id(spark.sparkContext))
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="roadlake-")
        _LOCAL_ROOTS[id(spark.sparkContext)] = root
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
        return root
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the scratch root for one run."""
    return f"{scratch_root(spark)}/roadlake/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the context a reliable checkpoint folder under the scratch root if it has none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{scratch_root(spark)}/roadlake/checkpoints")
