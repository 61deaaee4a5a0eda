"""Read-only reports over the stored tables, one function per report.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns a lazy DataFrame.  Parameters that the reports fix
(the clock ``as_of``, the dashboard range) are module constants; the
operators underneath take them as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hygrolake import session
from hygrolake.operators import alerts, ingest, lake, quality, ranking, serving, staging, streaks, summaries
from hygrolake.sources import state, tables

# The reporting clock: "now" for freshness, rankings, alerts and the dashboard.
AS_OF = dt.datetime(2025, 4, 1, 0, 0, 0)
# The dashboard's default range is the 90 days before AS_OF.
RANGE_START = AS_OF - dt.timedelta(days=90)
RANGE_END = AS_OF
# Start of the window of receipts for the incremental daily upsert.
UPSERT_SINCE = dt.datetime(2025, 3, 25, 0, 0, 0)


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return tables.readings(spark, tables_dir)


def _stg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stg_readings(_readings(spark, tables_dir))


# --- staging -----------------------------------------------------------------


def valid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that have a time and plausible Celsius and humidity, unchanged."""
    return staging.valid_readings(_readings(spark, tables_dir))


def localize_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's UTC time and US Eastern wall-clock time."""
    return staging.localize_time(_readings(spark, tables_dir))


def stg_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned, typed staging rows: valid readings, local time, two-place measures."""
    return _stg(spark, tables_dir)


def half_hour_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged readings as one row per sensor and half hour."""
    return staging.half_hour_readings(_stg(spark, tables_dir))


def time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged readings inside the default dashboard range (the 90 days up to AS_OF)."""
    return staging.time_range(_stg(spark, tables_dir), RANGE_START, RANGE_END)


# --- summaries ---------------------------------------------------------------


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and local day: count and min, max and exact mean of each measure."""
    return summaries.daily_summary(_stg(spark, tables_dir))


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and local month: count, min, approximate quartiles, max and exact mean."""
    return summaries.monthly_summary(_stg(spark, tables_dir))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, month of year and local hour: count and exact means."""
    return summaries.hourly_profile(_stg(spark, tables_dir))


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.daily_summary(_stg(spark, tables_dir))


def _profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.hourly_profile(_stg(spark, tables_dir))


# --- rankings and streaks ----------------------------------------------------------


def extreme_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the 15 coldest, hottest and most humid days of the year before AS_OF."""
    return ranking.extreme_days(_daily(spark, tables_dir), AS_OF)


def coldest_days_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coldest-days table of the dashboard."""
    return ranking.coldest_days_list(extreme_days(spark, tables_dir))


def most_humid_days_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most-humid-days table of the dashboard."""
    return ranking.most_humid_days_list(extreme_days(spark, tables_dir))


def threshold_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged reading with its high-humidity flag and the start and length of its run."""
    return streaks.threshold_runs(_stg(spark, tables_dir))


def humidity_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the 50 longest high-humidity streaks of at least an hour."""
    return streaks.humidity_streaks(_stg(spark, tables_dir))


def longest_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the 20 longest streaks for the dashboard table."""
    return streaks.longest_streaks(humidity_streaks(spark, tables_dir))


# --- dashboard panels ----------------------------------------------------------------


def latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the newest staged reading."""
    return serving.latest_reading(_stg(spark, tables_dir))


def minutes_since_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, whole minutes from its newest staged reading to AS_OF."""
    return serving.minutes_since_last(_stg(spark, tables_dir), AS_OF)


def total_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the number of staged readings."""
    return serving.total_readings(_stg(spark, tables_dir), AS_OF)


def threshold_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged reading's °F and humidity with their colour bands."""
    return serving.threshold_bands(_stg(spark, tables_dir))


def current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the three status tiles with their colour bands."""
    return serving.current_status(_stg(spark, tables_dir), AS_OF)


def daily_temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and day in the dashboard range, the °F band."""
    return serving.daily_temperature_range(_daily(spark, tables_dir), RANGE_START, RANGE_END)


def daily_humidity_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and day in the dashboard range, the humidity band."""
    return serving.daily_humidity_range(_daily(spark, tables_dir), RANGE_START, RANGE_END)


def heatmap_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly-profile cells on a 2024 timeline, valued by mean °F."""
    return serving.heatmap_series(_profile(spark, tables_dir), "temp_f_avg")


def heatmap_humidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly-profile cells on a 2024 timeline, valued by mean humidity."""
    return serving.heatmap_series(_profile(spark, tables_dir), "humidity_avg")


def adaptive_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """°F and humidity over the dashboard range: readings or daily means by span."""
    stg = _stg(spark, tables_dir)
    return serving.adaptive_series(stg, summaries.daily_summary(stg), RANGE_START, RANGE_END)


def series_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legend minimum, maximum and mean of the adaptive series."""
    return serving.series_stats(adaptive_series(spark, tables_dir))


def rolling_reading_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged reading, exact means of the last 336 and 1,440 readings."""
    return serving.rolling_reading_means(_stg(spark, tables_dir))


def rolling_daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, means of the last 7 and 30 daily means."""
    return serving.rolling_daily_means(_daily(spark, tables_dir))


def adaptive_rolling_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rolling-averages panel over the dashboard range."""
    stg = _stg(spark, tables_dir)
    return serving.adaptive_rolling_means(stg, summaries.daily_summary(stg), RANGE_START, RANGE_END)


# --- quality -------------------------------------------------------------------------


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of the staging columns and of the daily and monthly keys."""
    stg = _stg(spark, tables_dir)
    return quality.check_not_null(stg, summaries.daily_summary(stg), summaries.monthly_summary(stg))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated (sensor, day) and (sensor, month) keys of the marts."""
    stg = _stg(spark, tables_dir)
    return quality.check_unique(summaries.daily_summary(stg), summaries.monthly_summary(stg))


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor and time pairs stored more than once, with their value versions."""
    return quality.duplicate_readings(_readings(spark, tables_dir))


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the age of its newest raw reading graded pass, warn or error."""
    return quality.source_freshness(_readings(spark, tables_dir), AS_OF)


def recent_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps over two hours between consecutive staged readings in the week before AS_OF."""
    return quality.recent_gaps(_stg(spark, tables_dir), AS_OF)


def daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and local day, readings, hours with data and the longest wait."""
    return quality.daily_coverage(_stg(spark, tables_dir))


def arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, how long readings take to be stored after they are taken."""
    return quality.arrival_lag(_readings(spark, tables_dir))


def ingest_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, failed live samples: count, first and last time, latest error."""
    session.configure(spark)
    return quality.ingest_failures(tables.sensor_samples(spark, tables_dir))


def missed_by_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, readings stored after the export cursor was saved but timed before it."""
    raw = _readings(spark, tables_dir)
    cursor, saved_at = state.read_cursor(tables.job_state(spark, tables_dir), state.EXPORT_JOB)
    if cursor is None:
        return quality.missed_by_export(raw.limit(0), state.EXPORT_START, AS_OF)
    return quality.missed_by_export(raw, cursor, saved_at)


def sensor_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, its first and last reading, cadence and share of rejected rows."""
    return quality.sensor_inventory(_readings(spark, tables_dir))


# --- alerts --------------------------------------------------------------------------


def trailing_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the mean raw humidity of the 12 hours before AS_OF."""
    return alerts.trailing_mean(_readings(spark, tables_dir), AS_OF)


def alert_check_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the trailing mean at AS_OF and whether it calls for an alert."""
    return alerts.alert_check_now(_readings(spark, tables_dir), AS_OF)


def threshold_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every instant whose trailing 12-hour mean humidity is above 55 %."""
    return alerts.threshold_breaches(_readings(spark, tables_dir))


def cooldown_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The breaches that fire an alert under the 24-hour cooldown."""
    raw = _readings(spark, tables_dir)
    # A sensor has at most as many breaches as stored readings: a cheap, proven bound.
    bound = alerts.largest_group(raw.where(raw["timestamp"].isNotNull()).select("sensor_id"))
    return alerts.cooldown_alerts(alerts.threshold_breaches(raw), group_bound=bound)


def alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outbox message per alert."""
    return alerts.alert_messages(cooldown_alerts(spark, tables_dir))


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each spell of elevated humidity with its recovery, its peak and the alerts sent during it."""
    means = session.reliable_checkpoint(alerts.trailing_means(_readings(spark, tables_dir)))
    return alerts.alert_episodes(means, alerts.cooldown_alerts(means.where("exceeds").drop("exceeds")))


# --- ingestion and lake reads -------------------------------------------------------------


def derive_fahrenheit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fahrenheit of each successful live sample, as the logger computes it."""
    session.configure(spark)
    return ingest.derive_fahrenheit(tables.sensor_samples(spark, tables_dir))


def incremental_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings timed after the export cursor, in time order."""
    raw = _readings(spark, tables_dir)
    cursor, _ = state.read_cursor(tables.job_state(spark, tables_dir), state.EXPORT_JOB)
    return lake.incremental_extract(raw, cursor or state.EXPORT_START)


def assign_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with the year and month folder of its UTC time."""
    return lake.assign_partitions(_readings(spark, tables_dir))


def _silver_cursor(spark: SparkSession, tables_dir: str) -> str:
    cursor, _ = state.read_cursor(tables.job_state(spark, tables_dir), state.SILVER_JOB)
    return cursor or ""


def discover_bronze_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze data files whose keys sort after the silver cursor."""
    session.configure(spark)
    listing = tables.bronze_objects(spark, tables_dir)
    return lake.discover_bronze_files(listing, _silver_cursor(spark, tables_dir))


def affected_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months of the newly discovered bronze files."""
    return lake.affected_partitions(discover_bronze_files(spark, tables_dir))


def read_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines of every bronze file of the affected months."""
    months = affected_partitions(spark, tables_dir)
    return lake.read_bronze_months(tables.bronze_lines(spark, tables_dir), months)


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bronze line's timestamp as naive UTC, with a validity flag."""
    session.configure(spark)
    return lake.normalize_timestamps(tables.bronze_lines(spark, tables_dir))


def dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bronze line per month, sensor and time: the earliest file's, then line's."""
    session.configure(spark)
    typed = lake.typed_lines(tables.bronze_lines(spark, tables_dir))
    return lake.dedup_readings(lake.parsed_lines(typed))


def ignored_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose newest exported version has other values."""
    session.configure(spark)
    typed = lake.typed_lines(tables.bronze_lines(spark, tables_dir))
    return lake.ignored_corrections(lake.parsed_lines(typed))
