"""Work folders come from the session's checkpoint folder and are never reused."""

from __future__ import annotations

from borderstar.sources import work_dir
from borderstar.sources.workspace import checkpoint_root


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    assert a.startswith(root + "/job-") and b.startswith(root + "/job-")


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.set_to = None

    def getCheckpointDir(self):
        return None

    def setCheckpointDir(self, path):
        self.set_to = path


class _Session:
    """A stand-in session without a checkpoint folder (a real one cannot start with an empty setting)."""

    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_unset_checkpoint_folder_falls_back_only_in_local_mode():
    import os

    import pytest

    local = _Session("local[2]")
    root = checkpoint_root(local)
    assert os.path.isdir(root) and local.sparkContext.set_to == root
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("spark://cluster:7077"))
