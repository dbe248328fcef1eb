"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, memory: str = "4g") -> SparkSession:
    """A local session tuned like the cluster profile: AQE on, UI off, Arrow on.

    ``memory`` is the JVM's heap; Python workers need room beside it.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("riskgrid")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", memory)
        # Let Spark remove the lineage checkpoints of this run once unused.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, saved tables and stream state.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder (local mode runs on one
    machine, so a local folder is shared by every task); a cluster session
    without it is an error, because a machine-local folder would lose data.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if configured.startswith("file:"):
            configured = configured[len("file:"):]
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; riskgrid needs a shared folder on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="riskgrid-")
    spark.sparkContext.setCheckpointDir(folder)
    return shared_dir(spark)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for tables a job writes.

    The library version is part of the path, so saved bundles and stream state
    written by another version are never picked up.
    """
    from riskgrid import __version__

    return os.path.join(shared_dir(spark), "riskgrid", __version__, *parts)
