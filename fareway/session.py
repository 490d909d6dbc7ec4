"""Session settings and the shared work folder.

Jobs that materialise intermediate results (stream outputs, checkpoints,
staged topics) write them under the folder the cluster names in
`spark.checkpoint.dir`, which must be shared storage on a cluster.  Only a
local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "fareway", master: str | None = None, partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution and a UTC clock, as the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if partitions:  # otherwise the cluster's own setting holds
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for materialised intermediate data."""
    base = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if base:
        return str(base).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job on a cluster")
    base = tempfile.mkdtemp(prefix="fareway-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work folder, one per run."""
    return f"{work_dir(spark)}/fareway/{name}-{uuid.uuid4().hex[:12]}"
