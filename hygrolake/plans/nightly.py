"""Jobs that run the whole lake: the nightly update, and recovery from the bronze files alone.

In both, all stored silver rows take the place of the readings table: the
summary tables are built from them by the same staging rules.  Bronze files of
earlier gateways come as their listing and their lines; files that this
library exported are read from the lake itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrolake import session
from hygrolake.functions import parse_number
from hygrolake.operators import lake, staging
from hygrolake.plans import lake_jobs, marts, reports
from hygrolake.session import reliable_checkpoint
from hygrolake.sources import bronze, silver, state, tables

BRONZE, SILVER, STATE = "raw/readings", "silver/readings", "_state/job_state"
QUARANTINE, MARTS = "quarantine/bronze_lines", "marts"
EXPORTED_JOB = "silver_exported_readings"  # how far silver has taken in the files that the nightly export writes


def marts_from_silver(spark: SparkSession, lake_root: str, as_of) -> DataFrame:
    """Replace the five summary tables by those of all stored silver rows; returns the staged rows."""
    staged = staging.stg_readings(silver.read_silver(spark, f"{lake_root}/{SILVER}"))
    marts.write_marts(staged, f"{lake_root}/{MARTS}", as_of)
    return staged


def recover_from_bronze(spark: SparkSession, listing: DataFrame, lines: DataFrame, lake_root: str, as_of) -> DataFrame:
    """Rebuild every silver month found in bronze, then the summary tables from silver; returns the stored daily table.

    No cursor is read, so the result depends on the files alone.  Days and
    months of the summaries come from the readings' times, whichever folder a
    file was in.
    """
    months = lake_jobs.all_data_months(listing)
    lake_jobs.rebuild_months(spark, lines, months, f"{lake_root}/{SILVER}", f"{lake_root}/{QUARANTINE}")
    marts_from_silver(spark, lake_root, as_of)
    return spark.read.parquet(f"{lake_root}/{MARTS}/daily_summary")


def nightly_update(
    spark: SparkSession,
    raw: DataFrame,
    listing: DataFrame,
    lines: DataFrame,
    first_state: DataFrame,
    lake_root: str,
    as_of,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Export new readings, merge them into silver, rebuild the summary tables and test them; returns the stored daily table.

    ``listing`` and ``lines`` are the bronze files that came from elsewhere,
    ``first_state`` the cursors to start from when the lake has none yet.  Each
    cursor is saved after its files, so a run that fails is made up for by the
    next one, and a run without new readings or files leaves bronze and silver
    as they are.  The test results, failed ones included, are stored as the
    table ``data_tests`` beside the summaries.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    state_path = f"{lake_root}/{STATE}"
    known = state.load_state(spark, state_path, first_state)
    lake_jobs.export_incremental(spark, raw, known, f"{lake_root}/{BRONZE}", state_path, now)
    merge_new_files(spark, listing, lines, state.load_state(spark, state_path, first_state), lake_root, now)
    staged = marts_from_silver(spark, lake_root, as_of)
    daily, monthly = (spark.read.parquet(f"{lake_root}/{MARTS}/{name}") for name in ("daily_summary", "monthly_summary"))
    marts.run_data_tests(staged, daily, monthly, as_of).write.mode("overwrite").parquet(f"{lake_root}/{MARTS}/data_tests")
    return daily


def merge_new_files(spark: SparkSession, listing: DataFrame, lines: DataFrame, known: DataFrame, lake_root: str, now: dt.datetime) -> None:
    """Rebuild the silver months that have files after their cursors, from all of those months' lines."""
    exported = _exported_files(spark, lake_root)
    cursors = {job: state.read_cursor(known, job)[0] or "" for job in (state.SILVER_JOB, EXPORTED_JOB)}
    new = {
        state.SILVER_JOB: lake.discover_bronze_files(listing, cursors[state.SILVER_JOB]).select("key", F.col("key").alias("position")),
        EXPORTED_JOB: exported.where(F.col("position") > F.lit(cursors[EXPORTED_JOB])).select("key", "position"),
    }
    newest = {job: files.agg(F.max("position")).first()[0] for job, files in new.items()}
    if not any(newest.values()):
        return
    months = reliable_checkpoint(lake.affected_partitions(new[state.SILVER_JOB].unionByName(new[EXPORTED_JOB])))
    own_months = lake.affected_partitions(exported).join(months, ["year", "month"], "left_semi").collect()
    lines = lines.withColumn("_exported", F.lit(False))
    if own_months:
        own = bronze.read_bronze_lines(spark, f"{lake_root}/{BRONZE}", [tuple(month) for month in own_months])
        # Under their full keys, exported files follow the earlier ones of their month.
        own = own.withColumn("file_key", F.concat(F.lit(f"{BRONZE}/"), "file_key")).withColumn("_exported", F.lit(True))
        lines = lines.select(*own.columns).unionByName(own)

    def number(c: str):
        return F.when(F.col("_exported"), bronze.exported_number(c)).otherwise(parse_number(c))

    lake_jobs.rebuild_months(spark, lines, months, f"{lake_root}/{SILVER}", f"{lake_root}/{QUARANTINE}", number)
    for job, position in newest.items():
        if position:
            known = state.with_cursor(spark, known, job, position, now)
    state.save_state(known, f"{lake_root}/{STATE}")


def _exported_files(spark: SparkSession, lake_root: str) -> DataFrame:
    """The lake's own bronze files; none before the first export."""
    try:
        return lake_jobs.exported_files(spark, f"{lake_root}/{BRONZE}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], "key string, size_bytes long, position string")
        raise


def recover_from_bronze_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    listing, lines = tables.bronze_objects(spark, tables_dir), tables.bronze_lines(spark, tables_dir)
    return recover_from_bronze(spark, listing, lines, session.new_run_dir(spark, "recovery"), reports.AS_OF)
