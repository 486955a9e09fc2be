"""Spark session helpers and the job work area."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session zone so TIMESTAMP_NTZ arithmetic
# is never shifted, adaptive execution for runtime join choice, partition
# coalescing and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "citaflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g"))
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on to an existing session.

    Timestamps are wall-clock TIMESTAMP_NTZ values; pinning the session zone
    to UTC keeps casts between zoned and unzoned timestamps exact.  Request
    bodies are parsed the way a Python JSON decoder does, where a repeated
    key keeps its last value.
    """
    for key in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys"):
        if spark.conf.get(key, None) != DEFAULT_CONF[key]:
            spark.conf.set(key, DEFAULT_CONF[key])
    return spark


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's intermediate tables and stream checkpoints.

    It lives under the shared folder named by ``spark.checkpoint.dir``.  When
    the session has none (local runs and tests) one is created under the
    system temporary folder and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="citaflow-")
        spark.sparkContext.setCheckpointDir(root)
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            # Some deployments refuse runtime changes of core settings; the
            # context's checkpoint folder set above is then what later calls find.
            pass
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def parallelism(spark: SparkSession) -> int:
    """Partition count for CPU-heavy stages: the session's shuffle partitions.

    Adaptive execution merges small shuffle partitions by bytes; rows that
    are few bytes but costly to process (JSON payloads, slot generation)
    would then run in a handful of tasks.  A repartition with an explicit
    count is kept as is.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
