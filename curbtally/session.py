"""Spark session settings and the shared folder for state and outputs.

Jobs that keep state (streaming checkpoints, the incremental count table)
or write tables put them under the cluster's shared checkpoint folder, read
from ``spark.checkpoint.dir``. Only a local session without that setting gets
a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution for runtime re-planning,
# split of skewed join partitions and coalescing of small shuffle outputs.
JOB_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Checkpointed lookup tables are removed once no plan refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "curbtally", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the job settings; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master).config("spark.ui.enabled", "false")
    for key, value in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a fresh folder; a cluster session must
    name one, because executors cannot see a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="curbtally-")
    sc.setCheckpointDir(configured)
    # Spark adds a folder of its own below the configured one.
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"
