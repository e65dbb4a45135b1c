"""Reading the Parquet tables a job works on, and choosing folders for its output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder: the session's checkpoint directory.

    A folder every executor can reach is needed for staged output, checkpoints and written
    tables. It is the SparkContext's checkpoint directory, or else the ``spark.checkpoint.dir``
    setting, which is then registered as the checkpoint directory. When neither is there and
    Spark runs in local mode, a fresh folder under the system temporary directory is used; on
    a cluster the setting is required, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tally-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under :func:`shared_root` for one run's output."""
    return os.path.join(shared_root(spark), f"{label}-{uuid.uuid4().hex}")
