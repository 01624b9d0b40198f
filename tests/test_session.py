import os

import pytest

from pitchpulse import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, values):
        self.master, self.applicationId = master, f"app-{master}-{len(values)}"
        self._conf, self.checkpoint = _Conf(values), None

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """A stand-in session exposing only what the helper reads."""

    def __init__(self, master, values):
        self.sparkContext = _Context(master, values)
        self.conf = _Conf({})


def test_configured_folder_is_used():
    s = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "/shared/ck/"})
    assert session.checkpoint_root(s) == "/shared/ck"
    assert s.sparkContext.checkpoint == "/shared/ck/rdd"


def test_unset_on_cluster_is_refused():
    with pytest.raises(RuntimeError):
        session.checkpoint_root(_Session("yarn", {}))


def test_unset_locally_takes_one_fresh_folder():
    s = _Session("local[2]", {})
    first = session.checkpoint_root(s)
    assert first == session.checkpoint_root(s)
    assert session.run_dir(s, "job") != session.run_dir(s, "job")


def test_working_files_are_deleted_alone(spark):
    kept = session.run_dir(spark, "kept")
    spark.range(3).write.parquet(kept)
    files = session.WorkingFiles()
    with files:
        used = session.run_dir(spark, "used")
        spark.range(3).write.parquet(used)
        session.run_dir(spark, "never_written")
    later = session.run_dir(spark, "later")
    spark.range(3).write.parquet(later)
    files.delete(spark)
    assert os.path.exists(kept) and os.path.exists(later) and not os.path.exists(used)
