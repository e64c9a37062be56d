"""Where jobs write: the shared folder from the session, never a machine's temp folder on a cluster.

The sessions and storage paths below are made up for the tests.
"""

from __future__ import annotations

import pytest

from loanbook import session


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master):
        self.master = master
        self.dirs = []

    def setCheckpointDir(self, path):
        self.dirs.append(path)


class _Session:
    def __init__(self, master, values=()):
        self.conf = _Conf(values)
        self.sparkContext = _Context(master)


def test_cluster_without_shared_folder_fails_fast():
    with pytest.raises(RuntimeError):
        session.work_dir(_Session("yarn"))


def test_cluster_uses_the_configured_checkpoint_folder():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt"})
    assert session.work_dir(s) == "hdfs://nn/shared/ckpt/loanbook"
    assert s.sparkContext.dirs == ["hdfs://nn/shared/ckpt"]


def test_work_dir_setting_wins():
    s = _Session("yarn", {"loanbook.work.dir": "s3a://bucket/work/", "spark.checkpoint.dir": "hdfs://x"})
    assert session.work_dir(s) == "s3a://bucket/work"


def test_local_master_falls_back_to_a_fresh_folder():
    s = _Session("local[2]")
    path = session.checkpoint_dir(s)
    assert s.conf.get("spark.checkpoint.dir") == path
    assert session.run_dir(s, "job") != session.run_dir(s, "job")
