"""The dashboard job's panels equal the standalone reports they show."""

from pyspark.sql import functions as F

from hygrolake.plans import marts, reports
from hygrolake.sources import tables
from tests.helpers import data_dir


def _panel(rows, panel, series):
    return sorted(
        (r.sensor_id, r.time, None if r.value is None else round(r.value, 9))
        for r in rows
        if r.panel == panel and r.series == series
    )


def _report(df, value_col, time_col="time"):
    return sorted(
        (r["sensor_id"], r[time_col], None if r[value_col] is None else round(float(r[value_col]), 9))
        for r in df.collect()
    )


def test_panels_equal_reports(spark):
    tables_dir = data_dir("sf0.001")
    raw = tables.readings(spark, tables_dir)
    rows = marts.refresh_dashboard(raw, reports.AS_OF, reports.RANGE_START, reports.RANGE_END).collect()
    assert len({r.panel for r in rows}) == 13
    status = reports.current_status(spark, tables_dir)
    assert _panel(rows, "current_temperature", "temperature_f") == _report(status, "temperature_f")
    assert _panel(rows, "current_humidity", "humidity_percent") == _report(status, "humidity_percent")
    assert _panel(rows, "total_readings", "total_readings") == _report(reports.total_readings(spark, tables_dir), "total_readings")
    series = reports.adaptive_series(spark, tables_dir)
    assert _panel(rows, "series_over_time", "humidity_percent") == _report(series, "humidity_percent")
    rolling = reports.adaptive_rolling_means(spark, tables_dir)
    assert _panel(rows, "rolling_averages", "temp_f_30d") == _report(rolling, "temp_f_30d")
    temp_range = reports.daily_temperature_range(spark, tables_dir)
    assert _panel(rows, "daily_temperature_range", "temp_f_max") == _report(temp_range, "temp_f_max")
    heat = reports.heatmap_humidity(spark, tables_dir)
    assert _panel(rows, "heatmap_humidity", "humidity_avg") == _report(heat, "value")
    longest = reports.longest_streaks(spark, tables_dir)
    assert _panel(rows, "humidity_streaks", "duration_hours") == _report(longest, "duration_hours", "streak_start")
    coldest = reports.coldest_days_list(spark, tables_dir).withColumn("time", F.col("day").cast("timestamp_ntz"))
    assert _panel(rows, "coldest_days", "temp_f_min") == _report(coldest, "temp_f_extreme")
