"""Where jobs keep checkpoints and outputs when the session names no shared folder."""

import pytest

from gridcover import session


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def getConf(self):
        return _Conf()

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    def __init__(self, master):
        self.sparkContext = _Context(master)
        self.conf = _Conf()


def test_local_session_gets_a_private_folder():
    spark = _Session("local[4]")
    root = session.shared_root(spark)
    assert root and spark.sparkContext.getCheckpointDir() == root
    assert session.shared_root(spark) == root


def test_cluster_session_must_name_a_shared_folder():
    with pytest.raises(ValueError):
        session.shared_root(_Session("yarn"))
