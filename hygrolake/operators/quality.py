"""Data-quality checks on raw readings, staging and the marts.

Each check returns the failing rows (or failure counts), so an empty result or
a zero count means the check passes.  All are aggregations or bucketed windows;
none gathers a sensor's history into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hygrolake.functions.clock import MICROS_PER_HOUR, ntz
from hygrolake.operators.buckets import DEFAULT_TARGET_ROWS, with_time_buckets
from hygrolake.operators.staging import is_valid


def null_counts(df: DataFrame, table: str, columns) -> DataFrame:
    """(column_name, failures): nulls per column, in one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column", "failures").select(
        F.concat(F.lit(f"{table}."), F.col("column")).alias("column_name"), "failures"
    )


STG_CHECKED = ["read_at_utc", "read_at_local", "temperature_c", "temperature_f", "humidity_percent"]


def check_not_null(stg: DataFrame, daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Null counts of the five staging columns, the daily ``day`` and the monthly ``month``."""
    return (
        null_counts(stg, "stg_readings", STG_CHECKED)
        .unionByName(null_counts(daily, "daily_summary", ["day"]))
        .unionByName(null_counts(monthly, "monthly_summary", ["month"]))
    )


def repeated_keys(df: DataFrame, model: str, value_col: str) -> DataFrame:
    """(model, sensor_id, value, n_records) for each non-null (sensor_id, value) seen more than once."""
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy("sensor_id", value_col)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
        .select(F.lit(model).alias("model"), "sensor_id", F.col(value_col).alias("value"), "n_records")
    )


def check_unique(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Repeated (sensor, day) of the daily mart and (sensor, month) of the monthly mart."""
    return repeated_keys(daily, "daily_summary", "day").unionByName(
        repeated_keys(monthly, "monthly_summary", "month")
    )


def duplicate_readings(raw: DataFrame) -> DataFrame:
    """(sensor, timestamp) pairs stored more than once, with the number of distinct value versions.

    Versions compare null to null and NaN to NaN; ``received_at`` is ignored.
    The distinct count is planned as an aggregation on (key, version) first, so
    many copies of one reading collapse map-side.
    """
    version = F.struct("temperature_c", "temperature_f", "humidity_percent")
    return (
        raw.where(F.col("timestamp").isNotNull())
        .groupBy("sensor_id", "timestamp")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(version).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


def source_freshness(raw: DataFrame, as_of, warn_hours: float = 2, error_hours: float = 6) -> DataFrame:
    """Per sensor, the age of its newest raw timestamp graded pass / warn / error."""
    now = ntz(as_of)
    newest = raw.groupBy("sensor_id").agg(F.max("timestamp").alias("max_loaded_at"))
    age_micros = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), now)
    age_seconds = F.timestamp_diff("SECOND", F.col("max_loaded_at"), now)
    status = (
        F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
        .when(age_micros > F.lit(int(error_hours * MICROS_PER_HOUR)), F.lit("error"))
        .when(age_micros > F.lit(int(warn_hours * MICROS_PER_HOUR)), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return newest.select("sensor_id", "max_loaded_at", age_seconds.cast("long").alias("age_seconds"), status.alias("status"))


def recent_gaps(
    stg: DataFrame, as_of, days: int = 7, max_gap_hours: float = 2, bucket_hours: float = 24, target_rows=DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Consecutive staged readings more than ``max_gap_hours`` apart, among those since ``as_of - days``.

    Consecutive pairs are found inside UTC time buckets with ``lead``; the pair
    that straddles two buckets is the last row of one non-empty bucket and the
    first row of the next, found from one summary row per bucket.
    """
    cutoff = ntz(as_of) - F.make_dt_interval(F.lit(days))
    recent = stg.where(F.col("read_at_utc") >= cutoff).select("sensor_id", "read_at_utc")
    pairs = consecutive_pairs(recent, "read_at_utc", bucket_hours, target_rows)
    gap = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end"))
    return pairs.withColumn("gap_micros", gap.cast("long")).where(
        F.col("gap_micros") > F.lit(int(max_gap_hours * MICROS_PER_HOUR))
    )


def consecutive_pairs(df: DataFrame, time_col: str, bucket_hours: float = 24, target_rows=DEFAULT_TARGET_ROWS) -> DataFrame:
    """Each row's time with the next time of the same sensor: (sensor_id, gap_start, gap_end).

    Pairs are found with ``lead`` inside (sensor, time bucket) partitions; the
    pair that straddles two buckets joins the last time of one non-empty
    bucket to the first time of the next, from one summary row per bucket.
    """
    bucketed = with_time_buckets(df.select("sensor_id", time_col), time_col, bucket_hours, target_rows)
    w = Window.partitionBy("sensor_id", "_bucket").orderBy(time_col)
    inside = bucketed.select(
        "sensor_id", F.col(time_col).alias("gap_start"), F.lead(time_col).over(w).alias("gap_end")
    ).where(F.col("gap_end").isNotNull())
    edges = bucketed.groupBy("sensor_id", "_bucket").agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
    wb = Window.partitionBy("sensor_id").orderBy("_bucket")
    across = edges.select(
        "sensor_id", F.col("_last").alias("gap_start"), F.lead("_first").over(wb).alias("gap_end")
    ).where(F.col("gap_end").isNotNull())
    return inside.unionByName(across)


def daily_coverage(stg: DataFrame, tz: str = "America/New_York") -> DataFrame:
    """Per sensor and local day: readings, local hours with data out of the day's hours, longest gap.

    ``longest_gap_minutes`` is the longest wait, in whole minutes, from a
    reading of that day to the sensor's next reading (which may fall on a
    later day); null for the sensor's last reading.  Days with 23 or 25 hours
    (clock changes) are measured as such.
    """
    from hygrolake.operators.staging import local_time

    per_day = stg.groupBy("sensor_id", F.to_date("read_at_local").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(F.hour("read_at_local")).alias("hours_with_data"),
    )
    pairs = consecutive_pairs(stg, "read_at_utc").withColumn("day", F.to_date(local_time("gap_start", tz)))
    longest = pairs.groupBy("sensor_id", "day").agg(
        F.max(F.timestamp_diff("MINUTE", F.col("gap_start"), F.col("gap_end"))).alias("longest_gap_minutes")
    )
    midnight = F.col("day").cast("timestamp")
    next_midnight = F.date_add(F.col("day"), 1).cast("timestamp")
    hours_in_day = (
        (F.unix_seconds(F.to_utc_timestamp(next_midnight, tz)) - F.unix_seconds(F.to_utc_timestamp(midnight, tz))) / 3600
    ).cast("int")
    return (
        per_day.join(longest, ["sensor_id", "day"], "left")
        .withColumn("hours_in_day", hours_in_day)
        .select(
            "sensor_id",
            "day",
            F.col("readings").cast("long").alias("readings"),
            F.col("hours_with_data").cast("int").alias("hours_with_data"),
            "hours_in_day",
            F.col("longest_gap_minutes").cast("long").alias("longest_gap_minutes"),
        )
    )


def arrival_lag(raw: DataFrame, late_after_hours: float = 1, accuracy: int = 10000) -> DataFrame:
    """Per sensor: how long rows take to be stored after they are taken.

    Lags are ``received_at - timestamp`` in whole seconds over rows with a
    timestamp; the median and 99th percentile come from a mergeable sketch
    (rank error at most rows / ``accuracy``); ``late_rows`` counts rows stored
    more than ``late_after_hours`` after they were taken, the rows an export
    cursor saved in the meantime can miss.
    """
    lag = F.timestamp_diff("SECOND", F.col("timestamp"), F.col("received_at"))
    timed = raw.where(F.col("timestamp").isNotNull()).select("sensor_id", lag.alias("_lag"))
    quantiles = F.percentile_approx("_lag", [0.5, 0.99], accuracy)
    return timed.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        quantiles.alias("_q"),
        F.max("_lag").alias("max_lag_seconds"),
        F.count_if(F.col("_lag") > F.lit(int(late_after_hours * 3600))).alias("late_rows"),
    ).select(
        "sensor_id",
        "rows",
        F.col("_q").getItem(0).cast("long").alias("median_lag_seconds"),
        F.col("_q").getItem(1).cast("long").alias("p99_lag_seconds"),
        F.col("max_lag_seconds").cast("long").alias("max_lag_seconds"),
        F.col("late_rows").cast("long").alias("late_rows"),
    )


def sensor_inventory(raw: DataFrame) -> DataFrame:
    """Per sensor: first and last valid reading, when it was heard from, its cadence and the share of rows that staging rejects.

    The cadence is the lower median of the waits between distinct valid times,
    in whole seconds.  It is exact: waits are counted by length, so a sensor is
    as many rows as it has different waits, not as many as it has readings.
    """
    valid = is_valid()
    sensors = raw.groupBy("sensor_id").agg(
        F.min(F.when(valid, F.col("timestamp"))).alias("first_reading"),
        F.max(F.when(valid, F.col("timestamp"))).alias("last_reading"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count("*").alias("total_rows"),
        F.count_if(~F.coalesce(valid, F.lit(False))).alias("_rejected"),
    )
    times = raw.where(valid).select("sensor_id", "timestamp").distinct()
    wait = F.timestamp_diff("SECOND", F.col("gap_start"), F.col("gap_end")).alias("_wait")
    lengths = consecutive_pairs(times, "timestamp").select("sensor_id", wait).groupBy("sensor_id", "_wait").agg(F.count("*").alias("_n"))
    of_sensor = Window.partitionBy("sensor_id")
    up_to = of_sensor.orderBy("_wait").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = lengths.select("sensor_id", "_wait", (F.sum("_n").over(up_to) * 2 >= F.sum("_n").over(of_sensor)).alias("_half"))
    cadence = reached.where("_half").groupBy("sensor_id").agg(F.min("_wait").cast("long").alias("cadence_seconds"))
    return sensors.join(cadence, "sensor_id", "left").select(
        "sensor_id",
        "first_reading",
        "last_reading",
        "first_received",
        "last_received",
        "cadence_seconds",
        "total_rows",
        (F.col("_rejected") / F.col("total_rows")).alias("rejected_share"),
    )


def ingest_failures(samples: DataFrame) -> DataFrame:
    """Per sensor with failed samples: how many, first and last failure, and the latest error text."""
    failed = F.col("error").isNotNull()
    agg = samples.groupBy("sensor_id").agg(
        F.count_if(failed).alias("failed_samples"),
        F.count(F.lit(1)).alias("total_samples"),
        F.min(F.when(failed, F.col("sampled_at"))).alias("first_failure"),
        F.max(F.when(failed, F.col("sampled_at"))).alias("last_failure"),
        F.max(F.when(failed, F.struct("sampled_at", "sample_id", "error"))).alias("_last"),
    )
    return agg.where(F.col("failed_samples") > 0).select(
        "sensor_id",
        F.col("failed_samples").cast("long").alias("failed_samples"),
        "total_samples",
        "first_failure",
        "last_failure",
        F.col("_last.error").alias("last_error"),
    )


def missed_by_export(raw: DataFrame, cursor, saved_at) -> DataFrame:
    """Per sensor, readings stored after the export cursor was saved but timed at or before it."""
    missed = raw.where(
        F.col("timestamp").isNotNull() & (F.col("timestamp") <= ntz(cursor)) & (F.col("received_at") > ntz(saved_at))
    )
    return missed.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("missed_rows"),
        F.min("timestamp").alias("earliest"),
        F.max("timestamp").alias("latest"),
    )


