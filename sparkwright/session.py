"""Session helpers: building a session and finding the shared work folder.

Jobs that must cut lineage, keep streaming checkpoints or save models write under the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so work written there survives the loss of any one of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = "local[*]", app: str = "sparkwright",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on, UTC session time and the web UI off.

    Streaming state goes to the RocksDB state store, which keeps large state (running
    counts over unbounded keys) off the executor heap and checkpoints it incrementally.
    ``master=None`` leaves the master to the launcher (e.g. ``spark-submit --master``).
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (builder.appName(app)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; raises if the session names none."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach")
    return base.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder, e.g. for a model or a named checkpoint.

    The sub-folder is ``sparkwright`` unless the session sets ``sparkwright.workspace``,
    which separates the work (saved models, runs) of different users or environments.
    """
    workspace = spark.conf.get("sparkwright.workspace", None) or "sparkwright"
    return "/".join([shared_dir(spark), workspace, *parts])


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one run of a job."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def size_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files in a folder."""
    fs, hpath = _file_system(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def fingerprint(spark: SparkSession, path: str) -> str:
    """Total size and modification time of a file or folder."""
    fs, hpath = _file_system(spark, path)
    return f"{fs.getContentSummary(hpath).getLength()}:{fs.getFileStatus(hpath).getModificationTime()}"
