"""Where the shared work folder comes from."""

import pytest

from vetload.session import work_dir


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self._dir = checkpoint_dir
        self.set_to = None

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self.set_to = path


class _Conf:
    def __init__(self, values):
        self._values = values

    def get(self, key, default=None):
        return self._values.get(key, default)


class _Session:
    def __init__(self, master, checkpoint_dir=None, conf=None):
        self.sparkContext = _Context(master, checkpoint_dir)
        self.conf = _Conf(conf or {})


def test_uses_the_sessions_checkpoint_folder():
    # made-up cluster paths; nothing is written
    assert work_dir(_Session("yarn", "hdfs://nn/ckpt/abc/")) == "hdfs://nn/ckpt/abc"
    s = _Session("yarn", conf={"spark.checkpoint.dir": "s3a://bucket/work/"})
    assert work_dir(s) == "s3a://bucket/work"
    assert s.sparkContext.set_to == "s3a://bucket/work/"


def test_cluster_without_a_shared_folder_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_dir(_Session("yarn"))


def test_local_session_gets_a_fresh_folder():
    s = _Session("local[2]")
    path = work_dir(s)
    assert path and s.sparkContext.set_to == path
