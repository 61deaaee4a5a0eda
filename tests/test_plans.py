"""Plan shapes: predicates and column pruning reach the scan, history windows are bucketed,
and Python runs only where a sequential rule needs it."""

import contextlib
import io
import re

import pytest

from hygrolake.plans import reports
from tests.helpers import data_dir


def plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_validity_and_range_predicates_reach_the_scan(spark):
    text = plan(reports.time_range(spark, data_dir("sf0.001")))
    pushed = re.search(r"PushedFilters: \[(.*)\]", text).group(1)
    for needle in ("IsNotNull(timestamp)", "GreaterThanOrEqual(temperature_c,-20.0)", "LessThanOrEqual(humidity_percent,100.0)",
                   "GreaterThanOrEqual(timestamp,2025-01-01T00:00)"):
        assert needle in pushed, needle


def test_scans_read_only_needed_columns(spark):
    text = plan(reports.total_readings(spark, data_dir("sf0.001")))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", text).group(1)
    assert "received_at" not in schema
    text = plan(reports.ingest_failures(spark, data_dir("sf0.001")))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", text).group(1)
    assert "temperature_c" not in schema


@pytest.mark.parametrize("name", ["threshold_runs", "rolling_reading_means", "threshold_breaches", "recent_gaps"])
def test_history_windows_are_partitioned_by_time_bucket(spark, name):
    text = optimized(getattr(reports, name)(spark, data_dir("sf0.001")))
    windows = [ln for ln in text.splitlines() if "Window [" in ln]
    assert windows
    # Windows ordered by a reading's time or position run over rows; the others run over
    # one row per (sensor, bucket) and may span a sensor.
    row_level = []
    for w in windows:
        partition, order = w.rsplit("], [", 2)[-2:]
        if any(key in order for key in ("read_at_", "_pos#", "_t#", "_time#")):
            row_level.append((partition, w))
    assert row_level
    for partition, w in row_level:
        assert "_bucket" in partition or "_c#" in partition, w


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
ALLOWED = {"cooldown_alerts", "alert_messages"}


@pytest.mark.parametrize(
    "name",
    ["daily_summary", "monthly_summary", "hourly_profile", "extreme_days", "threshold_runs", "humidity_streaks",
     "rolling_reading_means", "threshold_breaches", "recent_gaps", "current_status", "dedup_readings",
     "normalize_timestamps", "duplicate_readings", "source_freshness"],
)
def test_no_python_in_the_plan(spark, name):
    text = plan(getattr(reports, name)(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["humidity_streaks", "extreme_days", "longest_streaks"])
def test_top_k_is_limited_before_the_shuffle(spark, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = getattr(reports, name)(spark, data_dir("sf0.001"))
        buffer = io.StringIO()
        with contextlib.redirect_stdout(buffer):
            df.explain()
        text = buffer.getvalue()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text and "Partial" in text
