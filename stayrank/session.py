"""Where the build keeps intermediate and output tables.

Lineage is cut by reliable checkpoints and by tables written to the shared
folder named by ``spark.checkpoint.dir``.  The library never falls back to a
machine-local temporary folder: on a cluster that folder would not be
visible to the other executors and would not survive the loss of one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


class MissingSharedFolder(RuntimeError):
    pass


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; required."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        raise MissingSharedFolder(
            f"set {CHECKPOINT_CONF} to a folder every executor can read and write")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/stayrank/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpointing(spark: SparkSession) -> None:
    shared_root(spark)
