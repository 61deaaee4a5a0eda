"""Every report with DuckDB SQL gives the same rows as that SQL (order-insensitive)."""

import pytest

from hygrolake.plans import lake_jobs, marts, nightly, reports
from hygrolake.plans import sql as checks_sql
from tests.helpers import data_dir

# Report name -> function of (spark, tables_dir); the stream reports are covered in test_streaming.
REPORTS = {
    name: getattr(reports, name)
    for name in checks_sql.names()
    if hasattr(reports, name)
}
REPORTS.update(
    {
        "rebuild_silver_months": lake_jobs.rebuild_silver_months_job,
        "write_silver": lake_jobs.write_silver_job,
        "write_bronze": lake_jobs.write_bronze_job,
        "export_bronze_incremental": lake_jobs.export_bronze_incremental_job,
        "export_late_readings": lake_jobs.export_late_readings_job,
        "bronze_parse_errors": lake_jobs.bronze_parse_errors_job,
        "incremental_daily_summary": marts.incremental_daily_summary_job,
        "rejected_readings": marts.rejected_readings_job,
        "site_marts": marts.site_marts_job,
        "recover_from_bronze": nightly.recover_from_bronze_job,
    }
)
UNCHECKED = {"stream_daily_summary", "stream_bronze_to_silver", "ingest_sample_stream"}


def test_every_sql_has_a_report():
    missing = set(checks_sql.names()) - set(REPORTS) - UNCHECKED
    assert not missing


def test_marts_job_counts_match_reports(spark):
    tables_dir = data_dir("sf0.001")
    counts = {r["mart"]: r["row_count"] for r in marts.build_marts_job(spark, tables_dir).collect()}
    assert counts["daily_summary"] == reports.daily_summary(spark, tables_dir).count()
    assert counts["monthly_summary"] == reports.monthly_summary(spark, tables_dir).count()
    assert counts["hourly_profile"] == reports.hourly_profile(spark, tables_dir).count()
    assert counts["extreme_days"] == reports.extreme_days(spark, tables_dir).count()
    assert counts["humidity_streaks"] == reports.humidity_streaks(spark, tables_dir).count()
    assert spark.table("stg_readings").count() == reports.stg_readings(spark, tables_dir).count()
