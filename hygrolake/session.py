"""Session settings the jobs rely on, and where they may write.

All timestamps are naive UTC ``timestamp_ntz`` values, but a few built-ins
(casts between zoned and naive timestamps, ``date_trunc``) read the session
time zone, so jobs pin it to UTC.  Shared output folders come from the
session: ``hygrolake.work.dir`` when set, else ``spark.checkpoint.dir`` (the
shared folder a cluster names for reliable checkpoints).  Only a local
session without either gets a fresh folder of its own under the system
temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "hygrolake.work.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Set the session options every job depends on and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, creating one only for local runs."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder of the cluster"
        )
    path = tempfile.mkdtemp(prefix="hygrolake-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs without an explicit output place their files."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    ckpt = checkpoint_dir(spark).rstrip("/")
    return f"{ckpt}/hygrolake-work"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one job run (never reused, never cleaned)."""
    root = work_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the session's checkpoint folder (set up first for local runs).

    Used to compute a result once and cut the lineage behind it, so that a
    lost executor recomputes from the checkpoint rather than from the sources.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
