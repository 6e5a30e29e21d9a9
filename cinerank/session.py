"""Session settings and shared-storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and partition counts at
# run time, skew-join splitting handles hot movies and heavy users, and all timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cinerank", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables, models and stream state below it, so they survive the loss
    of any executor. It must be set by whoever starts the session.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A single-machine session has no shared storage to name: its own disk is the shared
        # folder, so a fresh directory there serves as the checkpoint root.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinerank-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def enable_checkpointing(spark: SparkSession) -> None:
    """Let RDD-level checkpoints (used inside ALS) go to the session's checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def scratch_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/cinerank/{name}-{uuid.uuid4().hex[:12]}"


def stable_location(spark: SparkSession, name: str) -> str:
    """A folder below the checkpoint root that keeps its name between runs (e.g. a model store)."""
    return f"{checkpoint_root(spark)}/cinerank/{name}"
