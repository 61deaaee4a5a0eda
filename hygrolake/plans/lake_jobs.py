"""Lake jobs: incremental bronze export, silver refresh and backfills.

Bronze is gzipped CSV written by the export; silver is deduplicated Parquet
rebuilt month by month.  Both jobs keep a cursor in a state table and save it
only after their files are written, so a failed run is repeated rather than
lost (at-least-once; the silver dedup removes repeated lines).

The ``*_job`` wrappers run a job over a folder of stored tables, where the
bronze files are given as their listing (``bronze_objects``) and their lines
(``bronze_lines``), and write under a fresh folder of the session's work area.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hygrolake import session
from hygrolake.functions import parse_number
from hygrolake.functions.clock import ntz
from hygrolake.operators import lake
from hygrolake.sources import bronze, silver, state, tables
from hygrolake.session import reliable_checkpoint

CURSOR_FORMAT = "%Y-%m-%dT%H:%M:%S.%f"
# Run id of the one-off bronze write: the export run time, yyyyMMdd_HHmmss.
WRITE_BRONZE_RUN_ID = "20250401_000000"


def _run_id(now: dt.datetime) -> str:
    return now.strftime("%Y%m%d_%H%M%S")


def _format_cursor(value: dt.datetime) -> str:
    return value.strftime(CURSOR_FORMAT)


# --- export ------------------------------------------------------------------------------


def export_incremental(
    spark: SparkSession,
    raw: DataFrame,
    current_state: DataFrame,
    bronze_root: str,
    state_path: str,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Export readings timed after the export cursor to bronze, then advance the cursor.

    The batch's upper bound is fixed first (one aggregate), so rows that land
    while the job runs wait for the next run instead of being half exported.
    An empty batch writes nothing and keeps the cursor.  Returns the exported
    rows with their year and month.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    cursor, _ = state.read_cursor(current_state, state.EXPORT_JOB)
    lower = cursor or state.EXPORT_START
    candidates = raw.where(F.col("timestamp") > ntz(lower))
    upper = candidates.agg(F.max("timestamp")).first()[0]
    if upper is None:
        return lake.assign_partitions(raw.limit(0))
    batch = lake.assign_partitions(candidates.where(F.col("timestamp") <= ntz(upper)), "received_at")
    bronze.write_bronze(batch, bronze_root, _run_id(now))
    state.save_state(state.with_cursor(spark, current_state, state.EXPORT_JOB, _format_cursor(upper), now), state_path)
    return batch.drop("received_at")


def export_late(
    spark: SparkSession, raw: DataFrame, current_state: DataFrame, bronze_root: str, now: dt.datetime | None = None
) -> DataFrame:
    """Backfill bronze with readings received after the cursor was saved but timed at or before it.

    The cursor is not moved.  Returns the written rows with year and month.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    cursor, saved_at = state.read_cursor(current_state, state.EXPORT_JOB)
    if cursor is None:
        return lake.assign_partitions(raw.limit(0))
    late = raw.where(
        F.col("timestamp").isNotNull()
        & (F.col("timestamp") <= ntz(cursor))
        & (F.col("received_at") > ntz(saved_at))
    )
    batch = lake.assign_partitions(late)
    bronze.write_bronze(batch, bronze_root, _run_id(now) + "_late")
    return batch


# --- silver ------------------------------------------------------------------------------


def rebuild_months(
    spark: SparkSession,
    lines: DataFrame,
    months: DataFrame,
    silver_root: str,
    quarantine_path: str | None = None,
    number: Callable[[str], Column] = parse_number,
) -> DataFrame:
    """Rebuild silver for the given (year, month) partitions from all of their bronze lines.

    Lines with invalid timestamp text go to the quarantine table; the rest are
    deduplicated and replace exactly those months.  ``number`` reads the
    measures' text.  Returns the rebuilt rows.
    """
    typed = lake.read_bronze_months(lines, months, number)
    parsed = lake.parsed_lines(typed)
    if quarantine_path:
        bad = parsed.where(F.col("timestamp").isNull()).drop("timestamp")
        # By month, so that a second rebuild replaces what the first one put aside.
        bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(quarantine_path)
    # The write itself tells which months had valid lines, so that the lines need not be parsed again for it.
    seen = Observation()
    kept = lake.dedup_readings(parsed).select(*lake.SILVER_COLUMNS)
    silver.write_silver(kept.observe(seen, F.collect_set(F.concat_ws("-", "year", "month")).alias("months")), silver_root)
    empty = ~F.concat_ws("-", "year", "month").isin(seen.get["months"])
    silver.clear_months(months.select("year", "month").distinct().where(empty), silver_root)
    return silver.months_filter(silver.read_silver(spark, silver_root), months)


def refresh_silver(
    spark: SparkSession,
    listing: DataFrame,
    lines: DataFrame,
    current_state: DataFrame,
    silver_root: str,
    state_path: str,
    quarantine_path: str | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild every month that received bronze files after the silver cursor, then save the newest key.

    Only the list of months and the newest key reach the driver.  No new files:
    nothing is written and the cursor stays.  Returns the rebuilt months' rows.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    cursor, _ = state.read_cursor(current_state, state.SILVER_JOB)
    new_files = lake.discover_bronze_files(listing, cursor or "")
    newest = new_files.agg(F.max("key")).first()[0]
    if newest is None:
        return _empty_silver(spark)
    months = reliable_checkpoint(lake.affected_partitions(new_files))
    rebuilt = rebuild_months(spark, lines, months, silver_root, quarantine_path)
    state.save_state(state.with_cursor(spark, current_state, state.SILVER_JOB, newest, now), state_path)
    return rebuilt


def exported_files(spark: SparkSession, bronze_root: str) -> DataFrame:
    """The data files that the export wrote, each with a ``position`` that rises from run to run.

    Keys begin with their month, so files are newer by their run, whichever month they belong to.
    """
    files = lake.discover_bronze_files(bronze.list_objects(spark, bronze_root), "")
    return files.withColumn("position", F.concat_ws("/", F.regexp_extract("key", "/run=([^/]*)/", 1), "key"))


def refresh_silver_from_files(
    spark: SparkSession, bronze_root: str, silver_root: str, state_path: str, quarantine_path: str | None = None, now: dt.datetime | None = None
) -> DataFrame:
    """:func:`refresh_silver` over the files that the export wrote, reading only the months that received new ones.

    The cursors are those saved at ``state_path``.  Returns the rebuilt months' rows.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    current_state = state.load_state(spark, state_path)
    cursor, _ = state.read_cursor(current_state, state.SILVER_JOB)
    new_files = exported_files(spark, bronze_root).where(F.col("position") > F.lit(cursor or ""))
    newest = new_files.agg(F.max("position")).first()[0]
    if newest is None:
        return _empty_silver(spark)
    months = reliable_checkpoint(lake.affected_partitions(new_files))
    lines = bronze.read_bronze_lines(spark, bronze_root, [tuple(month) for month in months.collect()])
    rebuilt = rebuild_months(spark, lines, months, silver_root, quarantine_path, bronze.exported_number)
    state.save_state(state.with_cursor(spark, current_state, state.SILVER_JOB, newest, now), state_path)
    return rebuilt


def load_lake(spark: SparkSession, raw: DataFrame, lake_root: str, now: dt.datetime | None = None) -> DataFrame:
    """Bring the lake under ``lake_root`` up to date: export new readings, then build silver from the files alone.

    On an empty lake this is the first load, with all readings timed after
    1970-01-01.  Without new readings nothing is written.  Returns all of silver.
    """
    bronze_root, silver_root, state_path = f"{lake_root}/raw/readings", f"{lake_root}/silver/readings", f"{lake_root}/_state/job_state"
    exported = export_incremental(spark, raw, state.load_state(spark, state_path), bronze_root, state_path, now)
    known = state.load_state(spark, state_path)
    if state.read_cursor(known, state.EXPORT_JOB)[0] is None:
        return exported.select(*lake.SILVER_COLUMNS)  # nothing was ever exported
    refresh_silver_from_files(spark, bronze_root, silver_root, state_path, f"{lake_root}/quarantine/bronze_lines", now)
    return silver.read_silver(spark, silver_root)


def _empty_silver(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], silver.SILVER_SCHEMA).select(*lake.SILVER_COLUMNS)


def load_lake_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return load_lake(spark, tables.readings(spark, tables_dir), session.new_run_dir(spark, "lake"))


def quarantine_parse_errors(spark: SparkSession, lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Append every bronze line with an unparseable field to the quarantine table."""
    errors = lake.bronze_parse_errors(lines)
    errors.write.mode("append").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


# --- runs over a folder of stored tables ----------------------------------------------------


def _job_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.job_state(spark, tables_dir)


def export_bronze_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    out = session.new_run_dir(spark, "export")
    batch = export_incremental(
        spark,
        tables.readings(spark, tables_dir),
        _job_state(spark, tables_dir),
        f"{out}/raw/readings",
        f"{out}/_state/job_state",
    )
    return batch


def export_late_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    out = session.new_run_dir(spark, "export-late")
    return export_late(spark, tables.readings(spark, tables_dir), _job_state(spark, tables_dir), f"{out}/raw/readings")


def write_bronze_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all timed readings as one bronze run and return the files read back."""
    session.configure(spark)
    out = session.new_run_dir(spark, "bronze")
    root = f"{out}/raw/readings"
    rows = lake.assign_partitions(tables.readings(spark, tables_dir).where(F.col("timestamp").isNotNull()))
    bronze.write_bronze(rows, root, WRITE_BRONZE_RUN_ID)
    return bronze.read_bronze_files(spark, root)


def refresh_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    session.checkpoint_dir(spark)
    out = session.new_run_dir(spark, "silver")
    return refresh_silver(
        spark,
        tables.bronze_objects(spark, tables_dir),
        tables.bronze_lines(spark, tables_dir),
        _job_state(spark, tables_dir),
        f"{out}/silver/readings",
        f"{out}/_state/job_state",
        f"{out}/quarantine/bronze_lines",
    )


def all_data_months(listing: DataFrame) -> DataFrame:
    """Every (year, month) of a data-file key in the listing."""
    return lake.affected_partitions(listing.where(lake.is_data_key("key")))


def rebuild_silver_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    out = session.new_run_dir(spark, "silver-rebuild")
    months = all_data_months(tables.bronze_objects(spark, tables_dir))
    return rebuild_months(
        spark, tables.bronze_lines(spark, tables_dir), months, f"{out}/silver/readings", f"{out}/quarantine/bronze_lines"
    )


def write_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate every month present in bronze, write silver and return it read back."""
    session.configure(spark)
    out = session.new_run_dir(spark, "silver-write")
    root = f"{out}/silver/readings"
    typed = lake.typed_lines(tables.bronze_lines(spark, tables_dir))
    kept = lake.dedup_readings(lake.parsed_lines(typed))
    silver.write_silver(kept.select(*lake.SILVER_COLUMNS), root)
    return silver.read_silver(spark, root)


def bronze_parse_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    out = session.new_run_dir(spark, "quarantine")
    return quarantine_parse_errors(spark, tables.bronze_lines(spark, tables_dir), f"{out}/bronze_parse_errors")


