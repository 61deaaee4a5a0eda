"""Boundary cases of the staging, time, summary, ranking, streak, quality and serving rules.

All inputs are small made-up rows for one or two sensors; times are UTC.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hygrolake.operators import quality, ranking, serving, staging, streaks, summaries
from tests.rows import hours, readings, ts

D = Decimal


def test_staging_bounds_and_rounding(spark):
    t = ts("2024-01-01 00:00:00")
    raw = readings(
        spark,
        [
            ("s", t, -20.0, -4.0, 0.0),
            ("s", t, 60.0, 140.0, 100.0),
            ("s", t, 60.004, 140.0072, 50.0),  # dropped: the filter precedes rounding
            ("s", t, 20.0, 68.0, 100.01),  # dropped
            ("s", t, None, 68.0, 50.0),  # dropped
            ("s", t, float("nan"), 68.0, 50.0),  # dropped
            ("s", None, 20.0, 68.0, 50.0),  # dropped: no time
            ("s", t, 20.0, None, 50.0),  # kept with a null °F
            ("s", t, 20.0, 68.0, 59.996),  # kept as 60.00
            ("s", t, 1.005, float("nan"), 50.0),  # 1.005 -> 1.01, NaN °F -> null
        ],
    )
    stg = staging.stg_readings(raw).collect()
    assert len(stg) == 5
    assert sorted(r.humidity_percent for r in stg) == [D("0.00"), D("50.00"), D("50.00"), D("60.00"), D("100.00")]
    assert sum(1 for r in stg if r.temperature_f is None) == 2
    assert any(r.temperature_c == D("1.01") for r in stg)
    rejected = {r.reason for r in staging.rejected_readings(raw).collect()}
    assert rejected == {"temperature_c_invalid", "humidity_invalid", "missing_timestamp"}
    assert staging.valid_readings(raw).count() + staging.rejected_readings(raw).count() == raw.count()


def test_staging_overflowing_fahrenheit_fails(spark):
    raw = readings(spark, [("s", ts("2024-01-01 00:00:00"), 20.0, 1000.0, 50.0)])
    with pytest.raises(Exception):
        staging.stg_readings(raw).collect()


@pytest.mark.parametrize(
    "utc, local",
    [
        ("2024-02-01 04:59:59", "2024-01-31 23:59:59"),
        ("2024-03-10 06:30:00", "2024-03-10 01:30:00"),
        ("2024-03-10 07:00:00", "2024-03-10 03:00:00"),
        ("2024-11-03 05:30:00", "2024-11-03 01:30:00"),
        ("2024-11-03 06:30:00", "2024-11-03 01:30:00"),
    ],
)
def test_local_time(spark, utc, local):
    raw = readings(spark, [("s", ts(utc), 20.0, 68.0, 50.0)])
    row = staging.localize_time(raw).first()
    assert row.read_at_local == ts(local)


def test_daily_means_round_half_away_from_zero(spark):
    t = ts("2024-06-01 12:00:00")
    raw = readings(
        spark,
        [("a", t, 1.0, 1.0, 1.0), ("a", t, 1.01, 1.01, 1.01), ("b", t, -1.0, -1.0, 1.0), ("b", t, -1.01, -1.01, 1.0)],
    )
    out = {r.sensor_id: r for r in summaries.daily_summary(staging.stg_readings(raw)).collect()}
    assert out["a"].temp_c_avg == D("1.01")
    assert out["b"].temp_c_avg == D("-1.01")


def test_daily_mean_of_many_small_values_is_exact(spark):
    # 10,000 values of 0.01 and 10,001 zeros: the exact mean 0.004999... rounds to 0.00.
    t = ts("2024-06-01 12:00:00")
    rows = [("a", t, 0.01, 50.0, 50.0)] * 10000 + [("a", t, 0.0, 50.0, 50.0)] * 10001
    out = summaries.daily_summary(staging.stg_readings(readings(spark, rows))).first()
    assert out.temp_c_avg == D("0.00")


def test_monthly_quartiles(spark):
    t = ts("2024-06-10 12:00:00")
    raw = readings(spark, [("a", t, 20.0, v, v) for v in (10.0, 20.0, 30.0, 40.0)])
    row = summaries.monthly_summary(staging.stg_readings(raw)).first()
    assert (row.temp_f_p25, row.temp_f_median, row.temp_f_p75) == (D("10.00"), D("20.00"), D("30.00"))
    assert row.month_label == "2024-06" and row.month == dt.date(2024, 6, 1)


def test_hourly_profile_names(spark):
    raw = readings(spark, [("a", ts("2024-03-01 12:00:00"), 20.0, 68.0, 50.0)])
    row = summaries.hourly_profile(staging.stg_readings(raw)).first()
    assert (row.month_num, row.month_name, row.hour_of_day) == (3, "Mar", 7)


def test_streak_example(spark):
    start = ts("2024-01-10 00:00:00")
    values = [59.99, 60.0, 62.0, 50.0, 70.0, 50.0, 61.0, 63.0]
    rows = [("s", start + dt.timedelta(minutes=30 * i), 20.0, 68.0, v) for i, v in enumerate(values)]
    rows.append(("s", start + dt.timedelta(minutes=30 * 7) + hours(6), 20.0, 68.0, 65.0))
    stg = staging.stg_readings(readings(spark, rows))
    got = [
        (r.reading_count, r.duration_minutes, r.duration_hours, r.avg_humidity, r.peak_humidity)
        for r in streaks.humidity_streaks(stg).orderBy("rank").collect()
    ]
    assert got == [(3, 90, D("1.5"), D("63.00"), D("65.00")), (2, 60, D("1.0"), D("61.00"), D("62.00"))]


def test_runs_do_not_depend_on_bucket_width(spark):
    start = ts("2024-01-01 00:00:00")
    rows = []
    for i in range(600):
        v = 70.0 if (i // 7) % 3 else 40.0
        if i % 50 == 0:
            v = 59.996
        rows.append(("s", start + dt.timedelta(minutes=37 * i), 20.0, 68.0, v))
        if i % 97 == 0:
            rows.append(("s", start + dt.timedelta(minutes=37 * i), 20.0, 68.0, v))
    stg = staging.stg_readings(readings(spark, rows))
    expected = sorted(streaks.threshold_runs(stg, bucket_hours=24 * 365, target_rows=None).collect())
    for width in (1, 3, 24):
        assert sorted(streaks.threshold_runs(stg, bucket_hours=width).collect()) == expected
    # Crowded buckets split into finer time ranges give the same runs.
    assert sorted(streaks.threshold_runs(stg, bucket_hours=24 * 365, target_rows=7).collect()) == expected
    streaks_ref = streaks.humidity_streaks(stg, bucket_hours=24 * 365, target_rows=None).collect()
    assert sorted(streaks.humidity_streaks(stg, bucket_hours=2).collect()) == sorted(streaks_ref)
    assert sorted(streaks.humidity_streaks(stg, bucket_hours=48, target_rows=5).collect()) == sorted(streaks_ref)


def test_rolling_means_do_not_depend_on_bucket_width(spark):
    start = ts("2024-01-01 00:00:00")
    rows = [
        ("s", start + dt.timedelta(minutes=13 * i), 20.0, None if i % 11 == 0 else 50.0 + i % 40, 30.0 + i % 60)
        for i in range(3500)
    ]
    stg = staging.stg_readings(readings(spark, rows))
    one = sorted(serving.rolling_reading_means(stg, bucket_hours=24 * 3650, target_rows=None).collect())
    assert sorted(serving.rolling_reading_means(stg, bucket_hours=5).collect()) == one
    assert sorted(serving.rolling_reading_means(stg, bucket_hours=24 * 3650, target_rows=50).collect()) == one
    small = sorted(serving.rolling_reading_means(stg, rows=(3, 10), bucket_hours=1).collect())
    assert small == sorted(serving.rolling_reading_means(stg, rows=(3, 10), bucket_hours=24 * 3650).collect())


def test_rolling_daily_means_stretch_over_missing_days(spark):
    daily = spark.createDataFrame(
        [("s", dt.date(2024, 1, 1), D("10.00"), D("10.00")), ("s", dt.date(2024, 1, 2), D("20.00"), D("20.00")),
         ("s", dt.date(2024, 1, 10), D("60.00"), D("60.00"))],
        "sensor_id string, day date, temp_f_avg decimal(5,2), humidity_avg decimal(5,2)",
    )
    got = [r.temp_f_7d for r in serving.rolling_daily_means(daily).orderBy("time").collect()]
    assert got == [10.0, 15.0, 30.0]


def test_recent_gaps_example(spark):
    rows = [("s", ts(t), 20.0, 68.0, 50.0) for t in
            ("2024-01-02 20:00:00", "2024-01-03 01:00:00", "2024-01-03 03:00:00", "2024-01-03 05:00:01")]
    stg = staging.stg_readings(readings(spark, rows))
    gaps = quality.recent_gaps(stg, "2024-01-10 00:00:00").collect()
    assert [(g.gap_start, g.gap_end) for g in gaps] == [(ts("2024-01-03 03:00:00"), ts("2024-01-03 05:00:01"))]
    # The pair straddling two time buckets is found too, also when buckets are split.
    for width, target in ((1, None), (24 * 30, 1)):
        found = quality.recent_gaps(stg, "2024-01-10 00:00:00", bucket_hours=width, target_rows=target).collect()
        assert [(g.gap_start, g.gap_end) for g in found] == [(ts("2024-01-03 03:00:00"), ts("2024-01-03 05:00:01"))]


def test_source_freshness_grades(spark):
    now = ts("2024-01-10 00:00:00")
    ages = {"a": hours(2), "b": hours(2) + dt.timedelta(seconds=1), "c": hours(6), "d": hours(6) + dt.timedelta(seconds=1)}
    rows = [(s, now - age, 20.0, 68.0, 50.0) for s, age in ages.items()] + [("e", None, 20.0, 68.0, 50.0)]
    got = {r.sensor_id: r.status for r in quality.source_freshness(readings(spark, rows), now).collect()}
    assert got == {"a": "pass", "b": "warn", "c": "warn", "d": "error", "e": "error"}


def test_minutes_since_last_truncates(spark):
    stg = staging.stg_readings(readings(spark, [("s", ts("2024-01-01 00:00:59"), 20.0, 68.0, 50.0)]))
    assert serving.minutes_since_last(stg, "2024-01-01 00:02:00").first().value == 1


def test_extreme_days_leap_year_cutoff(spark):
    daily = spark.createDataFrame(
        [("s", dt.date(2023, 2, 27)), ("s", dt.date(2023, 2, 28)), ("s", dt.date(2023, 3, 1))], "sensor_id string, day date"
    ).select(
        "sensor_id", "day", *[F.lit(D("50.00")).cast("decimal(5,2)").alias(c) for c in
                               ("temp_f_avg", "temp_f_min", "temp_f_max", "humidity_avg")]
    )
    out = ranking.extreme_days(daily, "2024-02-29 00:00:00").collect()
    assert len(out) == 6
    assert {(r.category, r.rank, r.day) for r in out if r.rank == 1} == {
        (c, 1, dt.date(2023, 2, 28)) for c in ("coldest", "hottest", "most_humid")
    }


def test_threshold_bands(spark):
    raw = readings(spark, [("s", ts("2024-01-01 00:00:00"), 20.0, f, h) for f, h in
                           ((84.996, 49.99), (49.99, 50.0), (95.0, 75.0), (None, 65.0))])
    got = {(r.temp_band, r.humidity_band) for r in serving.threshold_bands(staging.stg_readings(raw)).collect()}
    assert got == {("orange", "green"), ("blue", "yellow"), ("red", "red"), (None, "orange")}


def test_adaptive_series_switches_at_thirty_days(spark):
    stg = staging.stg_readings(readings(spark, [("s", ts("2024-01-05 12:00:00"), 20.0, 68.0, 50.0)]))
    daily = summaries.daily_summary(stg)
    start = ts("2024-01-01 00:00:00")
    short = serving.adaptive_series(stg, daily, start, start + dt.timedelta(days=30)).first()
    long = serving.adaptive_series(stg, daily, start, start + dt.timedelta(days=30, milliseconds=1)).first()
    assert short.time == ts("2024-01-05 12:00:00")
    assert long.time == ts("2024-01-05 00:00:00")


def test_latest_reading_tie_break(spark):
    t = ts("2024-01-01 00:00:00")
    raw = readings(spark, [("s", t, 20.0, 70.0, 40.0), ("s", t, 20.0, 71.0, 30.0), ("s", t, 20.0, None, 90.0)])
    row = serving.latest_reading(staging.stg_readings(raw)).first()
    assert (row.temperature_f, row.humidity_percent) == (71.0, 30.0)


def test_check_unique_and_not_null_on_planted_faults(spark):
    daily = spark.createDataFrame(
        [("s", dt.date(2024, 1, 1)), ("s", dt.date(2024, 1, 1)), ("s", None)], "sensor_id string, day date"
    )
    monthly = spark.createDataFrame([("s", dt.date(2024, 1, 1))], "sensor_id string, month date")
    repeated = quality.check_unique(daily, monthly).collect()
    assert [(r.model, r.value, r.n_records) for r in repeated] == [("daily_summary", dt.date(2024, 1, 1), 2)]
    stg = staging.stg_readings(readings(spark, [("s", ts("2024-01-01 00:00:00"), 20.0, None, 50.0)]))
    counts = {r.column_name: r.failures for r in quality.check_not_null(stg, daily, monthly).collect()}
    assert counts["stg_readings.temperature_f"] == 1 and counts["daily_summary.day"] == 1
    assert counts["monthly_summary.month"] == 0 and len(counts) == 7


def test_duplicate_versions(spark):
    t = ts("2024-01-01 00:00:00")
    nan = float("nan")
    raw = readings(spark, [("s", t, nan, None, 50.0), ("s", t, nan, None, 50.0), ("s", t, 1.0, None, 50.0),
                           ("s", ts("2024-01-02 00:00:00"), 1.0, 1.0, 1.0)])
    rows = quality.duplicate_readings(raw).collect()
    assert [(r.n_rows, r.n_versions) for r in rows] == [(3, 2)]


def test_roll_ups_from_hourly_cells_equal_direct_summaries(spark):
    import os

    from hygrolake.sources import tables

    stg = staging.stg_readings(tables.readings(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")))
    cells = summaries.hourly_cells(stg)
    assert sorted(summaries.daily_from_cells(cells).collect()) == sorted(summaries.daily_summary(stg).collect())
    assert sorted(summaries.profile_from_cells(cells).collect()) == sorted(summaries.hourly_profile(stg).collect())
    assert sorted(serving.latest_from_cells(cells).collect()) == sorted(serving.latest_reading(stg).collect())
    assert sorted(serving.totals_from_cells(cells, "2025-04-01").collect()) == sorted(
        serving.total_readings(stg, "2025-04-01").collect()
    )


def test_copies_count_in_runs_and_streaks(spark):
    start = ts("2024-02-01 00:00:00")
    rows = [("s", start, 20.0, 68.0, 40.0)]
    rows += [("s", start + dt.timedelta(minutes=30), 20.0, 68.0, 70.0)] * 500  # one reading stored 500 times
    rows += [("s", start + dt.timedelta(minutes=60), 20.0, 68.0, 65.0), ("s", start + dt.timedelta(minutes=90), 20.0, 68.0, 30.0)]
    stg = staging.stg_readings(readings(spark, rows))
    runs_out = streaks.threshold_runs(stg, target_rows=10).collect()
    assert len(runs_out) == 503
    assert {r.run_rows for r in runs_out if r.is_high} == {501}
    streak = streaks.humidity_streaks(stg, target_rows=10).first()
    assert (streak.reading_count, streak.duration_minutes) == (501, 501 * 30)
    assert streak.avg_humidity == D("69.99")


def test_crowded_buckets_without_broadcast_give_the_same_buckets(spark):
    from hygrolake.operators.buckets import with_time_buckets

    start = ts("2024-01-01 00:00:00")
    df = spark.createDataFrame(
        [("a" if i % 3 else "b", start + dt.timedelta(minutes=7 * i)) for i in range(400)],
        "sensor_id string, read_at_utc timestamp_ntz",
    )
    broadcast = sorted(with_time_buckets(df, "read_at_utc", 24, target_rows=20).collect())
    plain = sorted(with_time_buckets(df, "read_at_utc", 24, target_rows=20, broadcast_rows=0).collect())
    assert broadcast == plain
    # Buckets grow with time within a sensor and none holds more than about the target.
    counts = {}
    for r in broadcast:
        counts[(r.sensor_id, r._bucket)] = counts.get((r.sensor_id, r._bucket), 0) + 1
    assert max(counts.values()) <= 40
