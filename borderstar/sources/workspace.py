"""Work folders for jobs that write tables or keep stream checkpoints.

A job that writes intermediate or output tables must put them where every executor can reach them. The session
names that shared place in ``spark.checkpoint.dir``; jobs create a fresh sub-folder there for each run, so runs
never overwrite each other. Only in local mode, when the setting is missing, a folder under the system's temp
directory is set as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a local temp folder only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="borderstar-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
