"""Session-level helpers: where jobs keep their durable working state."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep checkpoints, stream state and written tables under it, so every executor and
    a restarted driver see the same files.  Only a local-mode session without the setting
    (a test or a laptop run) gets a private temporary folder.
    """
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running strata jobs")
    root = tempfile.mkdtemp(prefix="strata-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_root(spark: SparkSession, name: str) -> str:
    """Path of a new folder for one run of a named job under the shared work root."""
    return f"{work_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the path as its object."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


_intermediate: list[tuple] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage, survives lost executors, lets later steps read single columns, and
    gives Spark the table's true size, from which it decides whether a join may broadcast it.
    The files are deleted when the application ends.
    """
    spark = df.sparkSession
    path = new_run_root(spark, name)
    _intermediate.append(file_system(spark, path))
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@atexit.register
def _delete_intermediate() -> None:
    for system, folder in _intermediate:
        try:
            system.delete(folder, True)
        except (Py4JError, OSError):  # the JVM has gone
            return
