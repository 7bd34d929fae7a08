"""Where jobs write: a shared folder named by the session.

Stored layers and stream checkpoints live under the folder the cluster names
in ``spark.checkpoint.dir``, so every executor (and a restarted job) sees the
same files.  Only a local-mode session without that setting gets a private
folder of its own, which is the case of tests on one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="millwatch-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name``."""
    return f"{work_root(spark)}/millwatch/{name}-{uuid.uuid4().hex[:12]}"
