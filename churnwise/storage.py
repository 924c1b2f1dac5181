"""Where jobs write their tables, checkpoints and model artifacts.

Everything goes under the shared folder that the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
fresh private folder (as in tests); on a cluster the setting is required,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_LOCAL_FALLBACK_CONF = "churnwise.local.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a private one only for local sessions."""
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    fallback = spark.conf.get(_LOCAL_FALLBACK_CONF, None)
    if fallback:
        return fallback
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints and job output"
        )
    folder = tempfile.mkdtemp(prefix="churnwise-")
    spark.conf.set(_LOCAL_FALLBACK_CONF, folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point RDD checkpoints (used by iterative ML fits) at the shared folder."""
    folder = shared_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(folder, "rdd"))
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "runs", job, uuid.uuid4().hex)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory on its file system (local, HDFS or object store)."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def child_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the files and folders in the folder at ``path``; none if it does not exist."""
    fs, p = _hadoop_path(spark, path)
    return {f.getPath().getName() for f in fs.listStatus(p)} if fs.exists(p) else set()


def content_key(spark: SparkSession, path: str) -> str:
    """Names, sizes and modification times of the file or the folder's files at ``path``; changes when they do."""
    fs, p = _hadoop_path(spark, path)
    files = fs.listStatus(p) if fs.exists(p) else []
    return repr(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))


def discard(spark: SparkSession, made: str) -> None:
    """Removes the folder ``made``, which the caller wrote itself under its own ``run_dir``."""
    fs, p = _hadoop_path(spark, made)
    if not made.startswith(os.path.join(shared_dir(spark), "runs") + os.sep):
        raise ValueError(f"{made} is not the folder of a run")
    fs.delete(p, True)
