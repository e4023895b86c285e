"""Session settings and the shared work folder.

Jobs that persist intermediate state (streaming progress, written tables,
saved models) put it under the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir``.  Only a local session without that setting gets a
private temporary folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every session of this package should carry.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "stationlens",
                  extra: dict | None = None) -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "16g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A cluster must name it in ``spark.checkpoint.dir``; a local session
    without it gets one fresh temporary folder, registered as its checkpoint
    folder so that ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor shares")
    if sc.applicationId not in _LOCAL_ROOTS:
        folder = tempfile.mkdtemp(prefix="stationlens-")
        sc.setCheckpointDir(folder)
        _LOCAL_ROOTS[sc.applicationId] = sc.getCheckpointDir() or folder
    return _LOCAL_ROOTS[sc.applicationId].rstrip("/")


@contextmanager
def setting(spark: SparkSession, name: str, value):
    """Sets an option of the session for the jobs that start within."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/stationlens/{job}/{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Path of a delivered table in an archive folder."""
    return os.path.join(root, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
