"""Session helpers: the shared working folder and the settings jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a warehouse session runs with: adaptive execution re-plans joins
# and shuffle sizes at run time, and splits skewed join partitions. A task's hash
# tables take many times the compressed size of its rows, so scans and shuffles are
# cut into small shares; there are enough of them that larger tables mean more
# tasks, not larger ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running context first, then from ``spark.checkpoint.dir``.
    Only a local-mode session without one (a developer machine or a test) gets
    a fresh folder of its own; a cluster without a shared folder is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="starwright-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


# Folders that this application has made and may therefore remove.
_MADE: set[str] = set()


def made_folder(path: str) -> str:
    """Note that this application is about to make the new folder ``path``."""
    _MADE.add(path)
    return path


def _hadoop_path(spark: SparkSession, path: str):
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(context._jsc.hadoopConfiguration()), target


def make_folder(spark: SparkSession, path: str) -> str:
    """Make an empty folder, which Spark reads as a table without rows."""
    files, target = _hadoop_path(spark, made_folder(path))
    files.mkdirs(target)
    return path


def remove_folder(spark: SparkSession, path: str) -> bool:
    """Remove a folder made by this application; any other path is left alone."""
    if path not in _MADE:
        return False
    _MADE.discard(path)
    files, target = _hadoop_path(spark, path)
    return files.delete(target, True)
