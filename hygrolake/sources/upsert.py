"""Upsert into a partitioned Parquet table without a row-level merge format.

Rows of ``updates`` replace stored rows with the same key; other rows stay.
Only the partitions that receive updates are rewritten (dynamic partition
overwrite): each becomes its stored rows minus the updated keys, plus the
updates.  The merged partitions are checkpointed (reliably, in the
session's checkpoint folder) before the overwrite, because they are read
from the files being replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hygrolake.session import reliable_checkpoint
from hygrolake.sources.stored import read_if_exists


def upsert_partitions(spark: SparkSession, updates: DataFrame, path: str, keys: list[str], partition_col: str) -> None:
    """Merge ``updates`` (which carry ``partition_col``) into the table at ``path`` by ``keys``."""
    stored = read_if_exists(spark, path)
    if stored is not None:
        touched = updates.select(partition_col).distinct()
        kept = stored.join(touched, [partition_col], "left_semi").join(updates.select(*keys), keys, "left_anti")
        merged = kept.unionByName(updates.select(*stored.columns))
    else:
        merged = updates
    merged = reliable_checkpoint(merged)
    (
        merged.repartitionByRange(partition_col, *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_partitioned(df: DataFrame, path: str, partition_col: str, keys: list[str]) -> None:
    """Replace the whole table at ``path`` with ``df``, one folder per ``partition_col`` value; ``keys`` spread a large one over tasks."""
    df.repartitionByRange(partition_col, *keys).write.mode("overwrite").partitionBy(partition_col).parquet(path)
