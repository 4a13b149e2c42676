"""Session helpers: a local session for tools and tests, and the shared
checkpoint folder a cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "weekcast",
                  scratch: str | None = None) -> SparkSession:
    """Build (or reuse) a local session configured the way the jobs expect.

    UTC session time zone, AQE on, Spark UI off.  ``scratch`` is a folder for
    the checkpoint directory; a fresh temporary one is made when omitted.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, scratch)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, scratch: str | None = None) -> str:
    """Return the session's checkpoint folder, setting one only when unset.

    On a cluster the folder comes from ``spark.checkpoint.dir`` and is shared
    by all executors; only local runs fall back to a fresh temporary folder.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        base = scratch or tempfile.mkdtemp(prefix="weekcast-ckpt-")
        current = os.path.join(base, "checkpoints")
        spark.conf.set(CHECKPOINT_CONF, current)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; raises when the session names none."""
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not current:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current
