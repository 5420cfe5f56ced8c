"""Spark session helpers shared by jobs, benches and tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "payrisk") -> SparkSession:
    """A session with the settings the operators assume.

    UTC session time (times are stored without zone), AQE with skew-join
    splitting, no web UI, Arrow for the few Python stages, and removal of
    checkpoint files once nothing refers to them.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    A cluster names a shared folder in ``spark.checkpoint.dir``; it is used as
    given. Only when the setting is absent (a local run) is a fresh local
    folder taken.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="payrisk-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the cluster's shared checkpoint location.

    ``spark.checkpoint.dir`` names the base; Spark itself checkpoints into a
    per-application subfolder of it, so jobs that must be rerun idempotently
    across applications place their outputs beside that, under ``parts``.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        app_dir = ensure_checkpoint_dir(spark)
        base = app_dir.rstrip("/").rsplit("/", 1)[0]
    return "/".join([base.rstrip("/"), *parts])
