"""Session helpers: a configured SparkSession and a shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "churnscope") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster the master, shuffle partitions and checkpoint folder come
    from the cluster's own configuration; this builder is for local runs.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses the cluster's ``spark.checkpoint.dir``. A local session, as in tests,
    may leave it unset and gets a fresh temporary folder; on a cluster that
    fails, as executors don't share such a folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="churnscope-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the scratch root for one run of a job."""
    root = scratch_root(spark).rstrip("/")
    return f"{root}/{name}/{uuid.uuid4().hex}"


def lasting_output_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder that a later session finds again, for jobs that resume.

    It lies directly in the configured ``spark.checkpoint.dir``; Spark's own
    checkpoint folder below that changes with every session.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or scratch_root(spark)
    return f"{root.rstrip('/')}/{name}"


def path_bytes(spark: SparkSession, path: str) -> int | None:
    """Bytes under a path of any file system that Spark reads; None if there is no such path."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getContentSummary(target).getLength() if files.exists(target) else None


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for local filesystem checks."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
