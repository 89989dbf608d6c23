"""Session helpers: a configured local session and the shared working folder.

Jobs that write zones, models or streaming checkpoints put them under the
folder named by ``spark.checkpoint.dir``. On a cluster that setting points at
shared storage and is read as it is; only when it is unset (a laptop or a test
run) do we create a private folder and set it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "shelfprice",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, AQE, no UI.

    Spark's own number of shuffle partitions holds unless one is given.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.files.maxPartitionBytes", "128m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. When unset on a local
    master a private folder is created and recorded in the session; on a
    cluster an unset value is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if not current:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs that write state")
        current = tempfile.mkdtemp(prefix="shelfprice-")
        spark.conf.set(CHECKPOINT_KEY, current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the file system that Spark uses for the path."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def file_status(spark: SparkSession, path: str):
    """Kind, size and modification time of a file or folder, from the file system that Spark uses for it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target)


def folder_digest(folder: str) -> str:
    """A short stable name for an input folder; local paths count from the root, URIs as they are."""
    whole = folder if "://" in folder or folder.startswith("file:") else os.path.abspath(folder)
    return hashlib.sha1(whole.encode("utf-8")).hexdigest()[:16]


def job_home(spark: SparkSession, job: str, folder: str) -> str:
    """The lasting folder of a job over one input folder: a rerun replaces what an earlier run wrote."""
    return os.path.join(shared_dir(spark), job, folder_digest(folder))


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")
