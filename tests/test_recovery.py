"""Stored rows survive failed reads, repeated runs and months without valid lines."""

import pytest
from pyspark.errors import AnalysisException

from hygrolake.functions.text import parse_iso_utc
from hygrolake.plans import lake_jobs, marts
from hygrolake.sources import state, stored, upsert
from tests.rows import ts

LINE = "file_key string, line_no int, sensor_id string, timestamp string, temperature_c string, temperature_f string, humidity_percent string"
JAN, FEB = (f"raw/readings/year=2024/month={m}/readings_2024{m}01_000000_a.csv.gz" for m in ("01", "02"))


def table(spark, rows):
    return spark.createDataFrame(rows, "id long, day string, value long")


def test_upsert_keeps_other_rows(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    upsert.upsert_partitions(spark, table(spark, [(1, "a", 1), (2, "a", 2), (3, "b", 3)]), path, ["id"], "day")
    upsert.upsert_partitions(spark, table(spark, [(2, "a", 20)]), path, ["id"], "day")
    assert sorted((r.id, r.value) for r in spark.read.parquet(path).collect()) == [(1, 1), (2, 20), (3, 3)]


def test_a_failed_read_never_replaces_stored_rows(spark, scratch_dir):
    """A folder whose files cannot be read as a table stops the job."""
    path = f"{scratch_dir}/broken"
    spark.range(3).selectExpr("cast(id as string) value").write.text(path)
    with pytest.raises(Exception):
        upsert.upsert_partitions(spark, table(spark, [(1, "a", 1)]), path, ["id"], "day")
    assert spark.read.text(path).count() == 3


def test_only_a_missing_path_counts_as_missing(spark, scratch_dir, monkeypatch):
    assert stored.read_if_exists(spark, f"{scratch_dir}/none") is None

    def fail(*_):
        raise AnalysisException("storage is away", errorClass=None)

    monkeypatch.setattr(type(spark.read), "parquet", fail)
    with pytest.raises(AnalysisException):
        stored.read_if_exists(spark, f"{scratch_dir}/none")


def test_state_keeps_the_newest_cursor(spark, scratch_dir):
    path = f"{scratch_dir}/state"
    for day in ("01", "02"):
        now = state.load_state(spark, path)
        state.save_state(state.with_cursor(spark, now, state.EXPORT_JOB, f"2024-01-{day}T00:00:00", ts(f"2024-01-{day} 10:00:00")), path)
    assert state.load_state(spark, path).count() == 1
    assert state.read_cursor(state.load_state(spark, path), state.EXPORT_JOB)[0] == "2024-01-02T00:00:00"


def test_a_month_without_valid_lines_becomes_empty(spark, scratch_dir):
    root, quarantine = f"{scratch_dir}/silver", f"{scratch_dir}/q"
    months = spark.createDataFrame([("2024", "01"), ("2024", "02")], "year string, month string")
    good = [(JAN, 1, "s", "2024-01-05T00:00:00", "1", "2", "3"), (FEB, 1, "s", "2024-02-05T00:00:00", "1", "2", "3")]
    assert lake_jobs.rebuild_months(spark, spark.createDataFrame(good, LINE), months, root, quarantine).count() == 2
    bad = spark.createDataFrame([(JAN, 1, "s", "no time", "1", "2", "3"), good[1]], LINE)
    for _ in range(2):
        rebuilt = lake_jobs.rebuild_months(spark, bad, months, root, quarantine).collect()
        assert [(r.year, r.month) for r in rebuilt] == [("2024", "02")]
        assert spark.read.parquet(quarantine).count() == 1


def test_an_alert_is_stored_once(spark, scratch_dir):
    rows = [("s", ts("2024-01-01 00:00:00"), "subject", "body")]
    messages = spark.createDataFrame(rows, "sensor_id string, alert_at timestamp_ntz, subject string, body string")
    for _ in range(2):
        assert marts.append_messages(spark, messages, f"{scratch_dir}/outbox").count() == 1


def test_a_line_break_after_a_time_is_invalid(spark):
    times = spark.createDataFrame([("2024-01-01T00:00:00\n",), ("2024-01-01T00:00:00",)], "t string")
    assert [r[0] is None for r in times.select(parse_iso_utc("t")).collect()] == [True, False]
