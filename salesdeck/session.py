"""Session-level helpers: the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a single-machine (``local``) master with no such setting a fresh local folder
    is used; on a cluster the setting is required, since a machine-local folder would
    not be visible to the other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="salesdeck-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path under the shared checkpoint folder that no earlier run used."""
    return f"{checkpoint_root(spark)}/salesdeck/{name}-{uuid.uuid4().hex}"
