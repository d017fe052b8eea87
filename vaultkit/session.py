"""Session helpers: a local session for tests and tools, and the shared folder.

Jobs that store tables or cut lineage need a folder every executor can reach.
On a cluster that folder is the one named by ``spark.checkpoint.dir``; it is
read from the session and never invented. Only a local session without that
setting gets a fresh private folder, as tests need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", app: str = "vaultkit", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution, UTC time and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by driver and executors for checkpoints and tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a new private folder; a cluster session
    without one is an error, since a machine-local folder would be wrong there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    folder = tempfile.mkdtemp(prefix="vaultkit-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    return f"{base}/vaultkit-runs/{purpose}-{uuid.uuid4().hex[:12]}"


def join_path(root: str, *parts: str) -> str:
    """Join path parts with exactly one slash, for local paths and URIs alike."""
    out = root.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out if "://" in out or not out.startswith("/") else os.path.normpath(out)


def fixed(df: DataFrame, purpose: str = "step") -> DataFrame:
    """Write a frame as a table in the shared folder and read it back, which cuts its lineage.

    The table survives lost executors. Unlike a checkpoint, whose size estimate
    comes from the plan that it replaces and grows with every join of a loop, it
    has a known size, so Spark can plan what follows.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
