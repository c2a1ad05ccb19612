"""Session helpers: the shared working folder and a sensible session builder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Jobs write intermediate tables, checkpoints and shards under this folder, never under a
    machine-local temporary directory, so that any executor can read them after a failure.
    In local mode, where every task runs on this machine, an unset folder is replaced by a
    fresh temporary one; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skewkit-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/skewkit/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on any storage that Spark can read."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def build_session(app: str = "skewkit", master: str | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and Arrow enabled.

    ``spark.checkpoint.dir`` is left to the cluster configuration.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
