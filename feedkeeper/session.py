"""Spark session settings and the shared working folder for jobs that write.

Every job in this package is a plain DataFrame program. ``build_session``
gives a local session the settings a cluster session should have (UTC clock,
adaptive execution, Arrow transfer); on a cluster, set them in the cluster's
configuration instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "feedkeeper",
                  shuffle_partitions: int | None = None,
                  settings: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Times in ledgers and stamps are UTC, so the session clock is pinned to UTC.
    ``settings`` adds or overrides any other Spark setting.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (settings or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every executor must be able to reach it, so there is no default: set it when
    the session starts.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/feedkeeper/{job}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` written once to the shared folder, and read from there: later steps agree on its rows."""
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(frame.sparkSession))
    return frame.checkpoint()
