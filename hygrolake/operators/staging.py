"""Cleaning and typing of raw readings.

A reading is valid when it has a timestamp, Celsius in [-20, 60] and humidity
in [0, 100], bounds inclusive, tested on the stored doubles before rounding
(null and NaN fail).  Fahrenheit is not tested.  Staging adds the local
wall-clock time and rounds the three measures to ``decimal(5,2)``.
All of it is row-local: no shuffle, and the timestamp predicate reaches the
Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrolake.functions import to_dec2
from hygrolake.functions.clock import MICROS_PER_SECOND, epoch_micros, from_epoch_micros, ntz
from hygrolake.functions.decimals import cents, mean_from_cents

LOCAL_TZ = "America/New_York"
TEMP_C_BOUNDS = (-20.0, 60.0)
HUMIDITY_BOUNDS = (0.0, 100.0)

STG_COLUMNS = [
    "sensor_id",
    "read_at_utc",
    "read_at_local",
    "temperature_c",
    "temperature_f",
    "humidity_percent",
]


def _in_bounds(c: str, bounds) -> Column:
    x = F.col(c)
    lo, hi = bounds
    return x.isNotNull() & ~F.isnan(x) & (x >= F.lit(lo)) & (x <= F.lit(hi))


def has_time() -> Column:
    return F.col("timestamp").isNotNull()


def temperature_ok(bounds=TEMP_C_BOUNDS) -> Column:
    return _in_bounds("temperature_c", bounds)


def humidity_ok(bounds=HUMIDITY_BOUNDS) -> Column:
    return _in_bounds("humidity_percent", bounds)


def is_valid(temp_bounds=TEMP_C_BOUNDS, humidity_bounds=HUMIDITY_BOUNDS) -> Column:
    return has_time() & temperature_ok(temp_bounds) & humidity_ok(humidity_bounds)


def valid_readings(raw: DataFrame, temp_bounds=TEMP_C_BOUNDS, humidity_bounds=HUMIDITY_BOUNDS) -> DataFrame:
    """Rows of ``raw`` that pass the staging test, unchanged (repeats kept)."""
    return raw.where(is_valid(temp_bounds, humidity_bounds))


def rejected_readings(raw: DataFrame, temp_bounds=TEMP_C_BOUNDS, humidity_bounds=HUMIDITY_BOUNDS) -> DataFrame:
    """Rows that staging drops, each with the first rule it breaks.

    Together with :func:`valid_readings` this splits ``raw`` exactly.
    """
    reason = (
        F.when(~has_time(), F.lit("missing_timestamp"))
        .when(~temperature_ok(temp_bounds), F.lit("temperature_c_invalid"))
        .when(~humidity_ok(humidity_bounds), F.lit("humidity_invalid"))
    )
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Universal", "Zulu"}


def local_time(c, tz: str = LOCAL_TZ) -> Column:
    """Wall-clock time in ``tz`` of a naive UTC timestamp, daylight saving applied.

    In a UTC session (as every job here sets) the conversion goes through
    ``from_utc_timestamp``, about three times cheaper per row than
    ``convert_timezone``; the casts around it are identities only in UTC, so
    any other session zone takes ``convert_timezone``.  Both give the same
    values.
    """
    x = F.col(c) if isinstance(c, str) else c
    active = SparkSession.getActiveSession()
    zone = active.conf.get("spark.sql.session.timeZone") if active is not None else None
    if zone in _UTC_NAMES:
        return F.from_utc_timestamp(x.cast("timestamp"), tz).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), x)


def localize_time(raw: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """One row per reading with its UTC and local wall-clock times."""
    return raw.select(
        "sensor_id",
        F.col("timestamp").alias("read_at_utc"),
        local_time("timestamp", tz).alias("read_at_local"),
    )


def stg_readings(raw: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """The cleaned, typed staging view over raw readings."""
    return valid_readings(raw).select(
        "sensor_id",
        F.col("timestamp").alias("read_at_utc"),
        local_time("timestamp", tz).alias("read_at_local"),
        to_dec2("temperature_c").alias("temperature_c"),
        to_dec2("temperature_f").alias("temperature_f"),
        to_dec2("humidity_percent").alias("humidity_percent"),
    )


def half_hour_readings(stg: DataFrame, minutes: int = 30) -> DataFrame:
    """Staged readings at a fixed cadence: per sensor and slot of ``minutes``, the number of rows and the exact means.

    Slots start at whole multiples of their length in UTC; those without readings are absent.
    """
    slot = minutes * 60 * MICROS_PER_SECOND
    start = F.floor(epoch_micros("read_at_utc") / F.lit(slot)) * F.lit(slot)
    measures = ["temperature_c", "temperature_f", "humidity_percent"]
    sums = [part for m in measures for part in (F.sum(cents(m)).alias(f"_{m}"), F.count(m).alias(f"_n_{m}"))]
    slots = stg.groupBy("sensor_id", start.alias("_start")).agg(F.count("*").alias("reading_count"), *sums)
    means = [mean_from_cents(f"_{m}", f"_n_{m}").alias(m) for m in measures]
    return slots.select("sensor_id", from_epoch_micros("_start").alias("slot_start"), "reading_count", *means)


def site_series(slots: DataFrame, site: str = "site", tz: str = LOCAL_TZ) -> DataFrame:
    """All sensors' :func:`half_hour_readings` as one series in the form of staged readings, named ``site``.

    One row per slot: the exact mean over the sensors that have the measure,
    every sensor weighing the same however often it reports.
    """
    measures = ["temperature_c", "temperature_f", "humidity_percent"]
    sums = [part for m in measures for part in (F.sum(cents(m)).alias(f"_{m}"), F.count(m).alias(f"_n_{m}"))]
    return slots.groupBy("slot_start").agg(*sums).select(
        F.lit(site).alias("sensor_id"),
        F.col("slot_start").alias("read_at_utc"),
        local_time("slot_start", tz).alias("read_at_local"),
        *[mean_from_cents(f"_{m}", f"_n_{m}").alias(m) for m in measures],
    )


def time_range(stg: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Staged rows with ``start <= read_at_utc <= end`` (UTC, both ends inclusive)."""
    return stg.where(F.col("read_at_utc").between(ntz(start), ntz(end)))
