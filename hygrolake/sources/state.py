"""Job cursors: one row per job in a small state table (job, cursor_value, saved_at).

The export cursor is the ISO-8601 time of the last exported reading; the
silver cursor is the last bronze key processed.  A missing row means the job
never ran.  A job saves its cursor only after its output is written, so a
crash in between repeats work instead of losing it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrolake.sources.stored import read_if_exists
from hygrolake.sources.tables import JOB_STATE_SCHEMA

EXPORT_JOB = "export_readings"
SILVER_JOB = "silver_readings"
EXPORT_START = "1970-01-01T00:00:00"


def read_cursor(state: DataFrame, job: str):
    """(cursor_value, saved_at) of ``job``, or (None, None) when it never ran."""
    row = state.where(F.col("job") == job).select("cursor_value", "saved_at").first()
    if row is None:
        return None, None
    return row["cursor_value"], row["saved_at"]


def with_cursor(spark: SparkSession, state: DataFrame, job: str, value: str, saved_at: dt.datetime) -> DataFrame:
    """The state table with ``job``'s row replaced by the new cursor.

    The state holds one row per job, so it is materialized here; the result no
    longer depends on the files it was read from and can replace them.
    """
    rows = [tuple(r) for r in state.where(F.col("job") != job).collect()]
    return spark.createDataFrame(rows + [(job, value, saved_at)], JOB_STATE_SCHEMA)


def load_state(spark: SparkSession, path: str, seed: DataFrame | None = None) -> DataFrame:
    """The newest row of each job in the table at ``path``, else ``seed``, else an empty table."""
    stored = read_if_exists(spark, path, JOB_STATE_SCHEMA)
    if stored is None:
        return seed if seed is not None else spark.createDataFrame([], JOB_STATE_SCHEMA)
    newest = F.max(F.struct("saved_at", "cursor_value")).alias("newest")
    return stored.groupBy("job").agg(newest).select("job", "newest.cursor_value", "newest.saved_at")


def save_state(state: DataFrame, path: str) -> None:
    """Add the state table (a handful of rows) as one file; older rows stay, so a crash never loses a cursor."""
    state.coalesce(1).write.mode("append").parquet(path)
