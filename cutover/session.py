"""Session helpers: the shared work folder and a session builder for local runs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder jobs may use for intermediate tables and stream state.

    The folder is read from ``spark.checkpoint.dir`` (a launch setting) or from
    the checkpoint folder registered with the SparkContext. When neither is set
    and Spark runs in local mode, a fresh folder is created and registered,
    because the local machine is then the only one that needs to see it. On a
    cluster an unset setting is an error: a machine-local folder would not be
    shared.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    registered = spark.sparkContext.getCheckpointDir()
    if root:
        if not registered:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if registered:
        return registered.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="cutover-work-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("cutover")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("CUTOVER_DRIVER_MEMORY", "8g"))
    )
    return builder.getOrCreate()
