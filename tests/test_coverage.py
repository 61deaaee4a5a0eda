"""Daily coverage and arrival lag reports."""

import datetime as dt
import math

import duckdb

from hygrolake.operators import quality, staging
from hygrolake.plans import reports
from tests.helpers import data_dir
from tests.rows import readings, ts


def test_clock_change_days_have_23_and_25_hours(spark):
    rows = [("s", ts(t), 20.0, 68.0, 50.0) for t in
            ("2024-03-10 12:00:00", "2024-03-10 18:30:00", "2024-11-03 12:00:00", "2025-06-01 12:00:00")]
    out = {r.day: r for r in quality.daily_coverage(staging.stg_readings(readings(spark, rows))).collect()}
    assert out[dt.date(2024, 3, 10)].hours_in_day == 23
    assert out[dt.date(2024, 11, 3)].hours_in_day == 25
    assert out[dt.date(2025, 6, 1)].hours_in_day == 24
    # The day's last reading waits until the next one, on 3 November.
    wait = (ts("2024-11-03 12:00:00") - ts("2024-03-10 18:30:00")) // dt.timedelta(minutes=1)
    assert out[dt.date(2024, 3, 10)].longest_gap_minutes == wait
    assert out[dt.date(2024, 3, 10)].hours_with_data == 2
    assert out[dt.date(2025, 6, 1)].longest_gap_minutes is None


def test_arrival_lag_quantiles_are_within_the_rank_bound(spark):
    tables_dir = data_dir("sf0.01")
    got = {r.sensor_id: r for r in reports.arrival_lag(spark, tables_dir).collect()}
    lags = duckdb.sql(
        f"""SELECT sensor_id, list(epoch(received_at) - epoch("timestamp") ORDER BY 1) AS lags
            FROM '{tables_dir}/readings.parquet' WHERE "timestamp" IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert len(got) == len(lags)
    for sensor, values in lags:
        values = sorted(int(math.floor(v)) if v >= 0 else -int(math.floor(-v)) for v in values)
        n = len(values)
        row = got[sensor]
        assert row.rows == n and row.max_lag_seconds == values[-1]
        assert row.late_rows == sum(1 for v in values if v > 3600)
        for q, value in ((0.5, row.median_lag_seconds), (0.99, row.p99_lag_seconds)):
            target = math.ceil(q * n)
            tolerance = math.ceil(0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions and min(abs(p - target) for p in positions) <= tolerance


def test_monthly_quartiles_are_within_the_rank_bound(spark):
    tables_dir = data_dir("sf0.01")
    got = {(r.sensor_id, r.month): r for r in reports.monthly_summary(spark, tables_dir).collect()}
    stg = reports.stg_readings(spark, tables_dir)
    values = {}
    for r in stg.select("sensor_id", "read_at_local", "temperature_f", "humidity_percent").collect():
        key = (r.sensor_id, r.read_at_local.date().replace(day=1))
        values.setdefault(key, ([], []))
        if r.temperature_f is not None:
            values[key][0].append(r.temperature_f)
        values[key][1].append(r.humidity_percent)
    assert set(values) == set(got)
    for key, (temps, hums) in values.items():
        row = got[key]
        for series, prefix in ((temps, "temp_f"), (hums, "humidity")):
            ordered = sorted(series)
            n = len(ordered)
            for q, name in ((0.25, "p25"), (0.5, "median"), (0.75, "p75")):
                value = getattr(row, f"{prefix}_{name}")
                positions = [i + 1 for i, v in enumerate(ordered) if v == value]
                assert positions, (key, prefix, name)
                assert min(abs(p - math.ceil(q * n)) for p in positions) <= math.ceil(0.01 * n)
