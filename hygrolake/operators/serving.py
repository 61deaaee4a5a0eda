"""Dashboard panel queries: current values, freshness, totals, ranges, heatmaps, rolling means.

Per-sensor "latest" values are ``max`` aggregations over a struct ordered by
time, so Spark combines them map-side instead of sorting a sensor's history.
Rolling means over the last N readings use exact prefix sums in cents
(see :func:`rolling_reading_means`) rather than a per-sensor sliding window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hygrolake.functions import FRESHNESS_STEPS, HUMIDITY_STEPS, TEMPERATURE_F_STEPS, band, cents
from hygrolake.functions.clock import ntz
from hygrolake.operators.buckets import DEFAULT_TARGET_ROWS, with_time_buckets
from hygrolake.functions.decimals import mean_from_cents_double

# Spans up to this long (30 days, in milliseconds) show readings; longer ones show daily means.
MAX_RAW_SPAN_MS = 2_592_000_000


def latest_reading(stg: DataFrame) -> DataFrame:
    """Per sensor, the newest staged reading (ties: greatest °F, then humidity, nulls lowest)."""
    newest = F.max(F.struct("read_at_utc", "temperature_f", "humidity_percent")).alias("_n")
    return stg.groupBy("sensor_id").agg(newest).select(
        "sensor_id",
        F.col("_n.read_at_utc").alias("time"),
        F.col("_n.temperature_f").cast("double").alias("temperature_f"),
        F.col("_n.humidity_percent").cast("double").alias("humidity_percent"),
    )


def latest_from_cells(cells: DataFrame) -> DataFrame:
    """:func:`latest_reading` rolled up from the hourly cells of the summaries module."""
    return cells.groupBy("sensor_id").agg(F.max("_latest").alias("_n")).select(
        "sensor_id",
        F.col("_n.read_at_utc").alias("time"),
        F.col("_n.temperature_f").cast("double").alias("temperature_f"),
        F.col("_n.humidity_percent").cast("double").alias("humidity_percent"),
    )


def totals_from_cells(cells: DataFrame, as_of) -> DataFrame:
    """:func:`total_readings` rolled up from the hourly cells."""
    return cells.groupBy("sensor_id").agg(F.sum("reading_count").alias("total_readings")).select(
        "sensor_id", ntz(as_of).alias("time"), "total_readings"
    )


def whole_minutes_between(earlier, later):
    """Whole minutes elapsed from ``earlier`` to ``later``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", earlier, later)


def minutes_since_last(stg: DataFrame, as_of) -> DataFrame:
    now = ntz(as_of)
    return stg.groupBy("sensor_id").agg(F.max("read_at_utc").alias("_last")).select(
        "sensor_id", now.alias("time"), whole_minutes_between(F.col("_last"), now).cast("long").alias("value")
    )


def total_readings(stg: DataFrame, as_of) -> DataFrame:
    return stg.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("total_readings")).select(
        "sensor_id", ntz(as_of).alias("time"), "total_readings"
    )


def threshold_bands(stg: DataFrame) -> DataFrame:
    """Each staged reading with the colour band of its °F and humidity."""
    return stg.select(
        "sensor_id",
        "read_at_utc",
        "temperature_f",
        band("temperature_f", TEMPERATURE_F_STEPS).alias("temp_band"),
        "humidity_percent",
        band("humidity_percent", HUMIDITY_STEPS).alias("humidity_band"),
    )


def current_status(stg: DataFrame, as_of, latest: DataFrame | None = None) -> DataFrame:
    """The three status tiles per sensor: latest °F, latest humidity and minutes since, with bands.

    ``latest`` may pass precomputed :func:`latest_reading` rows.
    """
    latest = latest if latest is not None else latest_reading(stg)
    minutes = whole_minutes_between(F.col("time"), ntz(as_of)).cast("long")
    return latest.select(
        "sensor_id",
        "time",
        "temperature_f",
        band("temperature_f", TEMPERATURE_F_STEPS).alias("temp_band"),
        "humidity_percent",
        band("humidity_percent", HUMIDITY_STEPS).alias("humidity_band"),
        minutes.alias("minutes_since_last"),
        band(minutes, FRESHNESS_STEPS).alias("freshness_band"),
    )


def day_midnight(c="day"):
    return F.col(c).cast("timestamp_ntz")


def daily_in_range(daily: DataFrame, start, end) -> DataFrame:
    """Daily rows whose local midnight lies in [start, end]."""
    return daily.where(day_midnight().between(ntz(start), ntz(end)))


def daily_temperature_range(daily: DataFrame, start, end) -> DataFrame:
    return daily_in_range(daily, start, end).select(
        "sensor_id",
        day_midnight().alias("time"),
        F.col("temp_f_min").cast("double").alias("temp_f_min"),
        F.col("temp_f_avg").cast("double").alias("temp_f_avg"),
        F.col("temp_f_max").cast("double").alias("temp_f_max"),
    )


def daily_humidity_range(daily: DataFrame, start, end) -> DataFrame:
    return daily_in_range(daily, start, end).select(
        "sensor_id",
        day_midnight().alias("time"),
        F.col("humidity_min").cast("double").alias("humidity_min"),
        F.col("humidity_avg").cast("double").alias("humidity_avg"),
        F.col("humidity_max").cast("double").alias("humidity_max"),
    )


def heatmap_series(profile: DataFrame, measure: str, year: int = 2024) -> DataFrame:
    """Each month-and-hour cell placed at that hour on the 1st of its month in ``year``."""
    time = F.make_timestamp_ntz(
        F.lit(year), F.col("month_num"), F.lit(1), F.col("hour_of_day"), F.lit(0), F.lit(0)
    )
    return profile.select("sensor_id", time.alias("time"), F.col(measure).cast("double").alias("value"))


def span_uses_readings(start, end) -> bool:
    """Whether a dashboard range is short enough to show readings instead of daily means."""
    from hygrolake.functions.clock import as_datetime

    span = as_datetime(end) - as_datetime(start)
    return span <= dt.timedelta(milliseconds=MAX_RAW_SPAN_MS)


def adaptive_series(stg: DataFrame, daily: DataFrame, start, end) -> DataFrame:
    """°F and humidity over a range: readings for spans up to 30 days, else daily means."""
    if span_uses_readings(start, end):
        rows = stg.where(F.col("read_at_utc").between(ntz(start), ntz(end)))
        return rows.select(
            "sensor_id",
            F.col("read_at_utc").alias("time"),
            F.col("temperature_f").cast("double").alias("temperature_f"),
            F.col("humidity_percent").cast("double").alias("humidity_percent"),
        )
    return daily_in_range(daily, start, end).select(
        "sensor_id",
        day_midnight().alias("time"),
        F.col("temp_f_avg").cast("double").alias("temperature_f"),
        F.col("humidity_avg").cast("double").alias("humidity_percent"),
    )


def series_stats(series: DataFrame, metrics=("temperature_f", "humidity_percent")) -> DataFrame:
    """Minimum, maximum and mean of each series column per sensor (the chart legend)."""
    long = series.unpivot("sensor_id", list(metrics), "metric", "value")
    return long.groupBy("sensor_id", "metric").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


ROLLING_COLUMNS = ["sensor_id", "time", "temp_f_7d", "temp_f_30d", "humidity_7d", "humidity_30d"]


def _rows_frame_means(df: DataFrame, order_cols, short: int, long: int, f_col: str, h_col: str) -> DataFrame:
    """Frame means over the last ``short`` and ``long`` rows of a small per-sensor series."""
    w = Window.partitionBy("sensor_id").orderBy(*order_cols)
    out = df
    for name, col in (("temp_f", f_col), ("humidity", h_col)):
        for label, n in (("7d", short), ("30d", long)):
            frame = w.rowsBetween(-(n - 1), Window.currentRow)
            out = out.withColumn(
                f"{name}_{label}",
                mean_from_cents_double(F.sum(cents(col)).over(frame), F.count(col).over(frame)),
            )
    return out


def rolling_daily_means(daily: DataFrame, rows=(7, 30)) -> DataFrame:
    """Per day, unweighted means of the daily means over the last 7 and 30 daily rows."""
    out = _rows_frame_means(daily, ["day"], rows[0], rows[1], "temp_f_avg", "humidity_avg")
    return out.withColumn("time", day_midnight()).select(*ROLLING_COLUMNS)


def rolling_reading_means(
    stg: DataFrame, rows=(336, 1440), bucket_hours: float = 24, target_rows=DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Per staged reading, exact means of °F and humidity over the last 336 and 1,440 readings.

    Rows are ordered per sensor by UTC time, then °F, then humidity (nulls
    first).  Instead of one sliding window per sensor:

    1. rows are numbered inside (sensor, UTC time bucket) partitions and each
       carries running sums of cents and non-null counts;
    2. bucket totals are turned into per-sensor offsets (a small window over
       one row per bucket), giving every row its global position and prefix
       sums;
    3. rows are grouped into chunks of ``max(rows)`` positions; each chunk's
       partition also receives a copy of the previous chunk, so ``lag`` by N
       finds the prefix sums N rows back locally.

    A frame mean is then (prefix now - prefix N rows back) / (count now -
    count N rows back), rounded half away from zero to two places.
    """
    short, long = rows
    order = [
        F.col("read_at_utc").asc(),
        F.col("temperature_f").asc_nulls_first(),
        F.col("humidity_percent").asc_nulls_first(),
    ]
    wb = Window.partitionBy("sensor_id", "_bucket").orderBy(*order)
    running = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bucketed = with_time_buckets(
        stg.select("sensor_id", "read_at_utc", "temperature_f", "humidity_percent"), "read_at_utc", bucket_hours, target_rows
    )
    df = (
        bucketed.withColumn("_rn", F.row_number().over(wb))
        .withColumn("_fs", F.sum(F.coalesce(cents("temperature_f"), F.lit(0))).over(running))
        .withColumn("_fn", F.count("temperature_f").over(running))
        .withColumn("_hs", F.sum(F.coalesce(cents("humidity_percent"), F.lit(0))).over(running))
        .withColumn("_hn", F.count("humidity_percent").over(running))
    )
    # Bucket totals come from a plain aggregate of the bucketed rows (partial
    # aggregation before the window), then become per-sensor offsets over one
    # row per bucket.
    totals = bucketed.groupBy("sensor_id", "_bucket").agg(
        F.count(F.lit(1)).alias("_t_rn"),
        F.sum(cents("temperature_f")).alias("_t_fs"),
        F.count("temperature_f").alias("_t_fn"),
        F.sum(cents("humidity_percent")).alias("_t_hs"),
        F.count("humidity_percent").alias("_t_hn"),
    )
    ws = Window.partitionBy("sensor_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "sensor_id",
        "_bucket",
        *[
            F.coalesce(F.sum(f"_t_{c}").over(ws), F.lit(0)).alias(f"_o_{c}")
            for c in ("rn", "fs", "fn", "hs", "hn")
        ],
    )
    pos = df.join(offsets, ["sensor_id", "_bucket"]).select(
        "sensor_id",
        "read_at_utc",
        (F.col("_rn") + F.col("_o_rn")).alias("_pos"),
        *[(F.col(f"_{c}") + F.col(f"_o_{c}")).alias(f"_{c}") for c in ("fs", "fn", "hs", "hn")],
    )
    chunk = F.floor((F.col("_pos") - 1) / F.lit(long)).cast("long")
    copies = pos.withColumn("_chunk", chunk).withColumn(
        "_home", F.explode(F.array(F.struct(F.lit(True).alias("own"), F.col("_chunk").alias("c")),
                                   F.struct(F.lit(False).alias("own"), (F.col("_chunk") + 1).alias("c"))))
    ).select("*", F.col("_home.own").alias("_own"), F.col("_home.c").alias("_c")).drop("_home", "_chunk")
    wc = Window.partitionBy("sensor_id", "_c").orderBy("_pos")
    out = copies
    for label, n in (("7d", short), ("30d", long)):
        for c in ("fs", "fn", "hs", "hn"):
            back = F.lag(f"_{c}", n).over(wc)
            # Positions before the sensor's first row have zero prefix sums.
            out = out.withColumn(f"_{c}_{label}", F.col(f"_{c}") - F.coalesce(back, F.lit(0)))
    out = out.where(F.col("_own"))
    return out.select(
        "sensor_id",
        F.col("read_at_utc").alias("time"),
        mean_from_cents_double("_fs_7d", "_fn_7d").alias("temp_f_7d"),
        mean_from_cents_double("_fs_30d", "_fn_30d").alias("temp_f_30d"),
        mean_from_cents_double("_hs_7d", "_hn_7d").alias("humidity_7d"),
        mean_from_cents_double("_hs_30d", "_hn_30d").alias("humidity_30d"),
    )


def adaptive_rolling_means(stg: DataFrame, daily: DataFrame, start, end) -> DataFrame:
    """Rolling-averages panel: the range filter first, then row frames over readings or daily rows."""
    if span_uses_readings(start, end):
        return rolling_reading_means(stg.where(F.col("read_at_utc").between(ntz(start), ntz(end))))
    return rolling_daily_means(daily_in_range(daily, start, end))
