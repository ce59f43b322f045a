"""Where jobs keep their intermediate and output tables.

Jobs that cut lineage or write side tables use the shared folder named by
``spark.checkpoint.dir``.  On a cluster that folder must be set and shared
by all executors.  Only a local session without one gets a fresh folder of
its own, so that tests and notebooks run unconfigured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one for local sessions only.

    The configured ``spark.checkpoint.dir`` itself is returned (not the
    per-application subfolder Spark adds), so tables and models kept there
    outlive one session.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskflow-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of ``job``."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")


_scratch: list[str] = []


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for an intermediate table, which :func:`clear_scratch` removes."""
    folder = run_folder(spark, name)
    _scratch.append(folder)
    return folder


def clear_scratch(spark: SparkSession) -> None:
    """Remove the intermediate tables that this process has written.

    Results are read lazily and may need them, so call it once the results have
    been written or collected.
    """
    while _scratch:
        remove_folder(spark, _scratch.pop())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run.

    Goes through Hadoop's file system API, so it works on HDFS and object
    stores as well as local disks.  Never call it on a path that came from
    a caller, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)
