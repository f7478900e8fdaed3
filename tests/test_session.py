"""Where jobs put their intermediate tables: the shared checkpoint folder, or a private one only locally."""

from __future__ import annotations

import pytest

from wardline.session import checkpoint_dir, work_dir


class _Context:
    def __init__(self, master, current=None):
        self.master, self.current, self.set_to = master, current, None

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.set_to = self.current = path

    def getConf(self):
        return _Conf({})


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    def __init__(self, master, current=None, configured=None):
        self.sparkContext = _Context(master, current)
        self.conf = _Conf({"spark.checkpoint.dir": configured} if configured else {})


def test_uses_the_session_folder():
    assert checkpoint_dir(_Session("yarn", current="hdfs://nn/ckpt/abc")) == "hdfs://nn/ckpt/abc"


def test_configured_folder_is_applied():
    session = _Session("yarn", configured="hdfs://nn/shared")
    assert checkpoint_dir(session) == "hdfs://nn/shared"
    assert session.sparkContext.set_to == "hdfs://nn/shared"


def test_local_session_gets_a_private_folder():
    session = _Session("local[2]")
    path = checkpoint_dir(session)
    assert path and session.sparkContext.set_to == path


def test_cluster_without_shared_folder_fails():
    with pytest.raises(RuntimeError):
        checkpoint_dir(_Session("spark://host:7077"))


def test_work_dirs_are_new_each_time():
    session = _Session("yarn", current="hdfs://nn/ckpt")
    a, b = work_dir(session, "job"), work_dir(session, "job")
    assert a != b and a.startswith("hdfs://nn/ckpt/wardline-runs/job-")
