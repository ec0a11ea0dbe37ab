"""Session helpers: the shared work folder and a session builder for local runs."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_SUBFOLDER = "tankline"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder named by `spark.checkpoint.dir`.

    Only a local session without the setting gets a fresh temporary folder (which is
    then also made its checkpoint folder); on a cluster the setting is required,
    because executors must be able to read what any other executor wrote.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = posixpath.dirname(current.rstrip("/"))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tankline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared work root, `<root>/tankline/<parts...>`."""
    return posixpath.join(checkpoint_root(spark), WORK_SUBFOLDER, *parts)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return work_folder(spark, "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tankline") -> SparkSession:
    """A local session configured as the jobs expect: UTC, AQE on, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
