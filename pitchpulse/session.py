"""Spark session settings and per-run working folders."""

from __future__ import annotations

import datetime as _dt
import gc
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# handling, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "pitchpulse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


# Local folders taken for applications that name no checkpoint folder.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be given.  Only when it is unset on a
    local master is a fresh temporary folder taken, once per application.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or \
        spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = _LOCAL_ROOTS.get(sc.applicationId)
        if root is None:
            root = _LOCAL_ROOTS.setdefault(sc.applicationId,
                                           tempfile.mkdtemp(prefix="pitchpulse-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def run_id() -> str:
    """A time-sortable, unique id: UTC ``yyyyMMdd_HHmmss_ffffff`` plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S_%f")
    return f"{now}_{uuid.uuid4().hex[:8]}"


class WorkingFiles:
    """The run folders taken inside its ``with`` blocks, which ``delete`` removes.

    For steps whose result is written elsewhere before the next step starts.
    """

    _open: list[WorkingFiles] = []

    def __init__(self) -> None:
        self.folders: list[str] = []

    def __enter__(self) -> WorkingFiles:
        self._open.append(self)
        return self

    def __exit__(self, *error) -> None:
        self._open.pop()

    @classmethod
    def note(cls, folder: str) -> None:
        if cls._open:
            cls._open[-1].folders.append(folder)

    def delete(self, spark: SparkSession) -> None:
        """Delete the folders, and let Spark free the shuffle files of plans no longer in use."""
        jvm = spark.sparkContext._jvm
        for path in self.folders:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()) \
                .delete(folder, True)
        if self.folders:
            gc.collect()
            jvm.System.gc()
        self.folders = []


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    path = f"{checkpoint_root(spark)}/pitchpulse/{job}/{run_id()}"
    WorkingFiles.note(path)
    return path
