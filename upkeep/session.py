"""Session helpers: the shared working folder and the settings the jobs rely on.

Intermediate tables, stream checkpoints and job outputs live under the folder
the cluster names in ``spark.checkpoint.dir``, which every executor can reach.
Only a local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up only in local mode when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        current = tempfile.mkdtemp(prefix="upkeep-ckpt-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one run's output."""
    return f"{checkpoint_dir(spark)}/upkeep-{name}-{uuid.uuid4().hex[:12]}"
