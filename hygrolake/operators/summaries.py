"""Summary marts over staged readings: daily, monthly and hourly profile.

Each is one hash aggregation keyed by sensor and a calendar bucket of the
local time.  Spark runs it as a partial (map-side) aggregation followed by a
shuffle of one row per key and map task, so a sensor that holds a large share
of the rows costs no more than any other.  Means are exact (see
:mod:`hygrolake.functions.decimals`); the quartiles of the monthly mart come
from a mergeable quantile sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hygrolake.functions import cents, mean_from_cents

DAILY_MEASURES = [("temp_f", "temperature_f"), ("temp_c", "temperature_c"), ("humidity", "humidity_percent")]
QUARTILES = [0.25, 0.5, 0.75]


def _sum_count(prefix: str, col: str) -> list[Column]:
    return [
        F.min(col).alias(f"{prefix}_min"),
        F.max(col).alias(f"{prefix}_max"),
        F.sum(cents(col)).alias(f"_{prefix}_cents"),
        F.count(col).alias(f"_{prefix}_n"),
    ]


def _finish_means(df: DataFrame, prefixes: list[str]) -> DataFrame:
    for p in prefixes:
        df = df.withColumn(f"{p}_avg", mean_from_cents(f"_{p}_cents", f"_{p}_n"))
    return df


def daily_aggregates(stg: DataFrame) -> DataFrame:
    """Per sensor and local day: count, min, max, summed cents and non-null count per measure."""
    aggs = [F.count(F.lit(1)).alias("reading_count")]
    for prefix, col in DAILY_MEASURES:
        aggs += _sum_count(prefix, col)
    return stg.groupBy("sensor_id", F.to_date("read_at_local").alias("day")).agg(*aggs)


DAILY_COLUMNS = [
    "sensor_id",
    "day",
    "reading_count",
    "temp_f_min",
    "temp_f_max",
    "temp_f_avg",
    "temp_c_min",
    "temp_c_max",
    "temp_c_avg",
    "humidity_min",
    "humidity_max",
    "humidity_avg",
]


def finish_daily(aggregates: DataFrame) -> DataFrame:
    """Turn :func:`daily_aggregates` rows into daily summary rows."""
    return _finish_means(aggregates, [p for p, _ in DAILY_MEASURES]).select(*DAILY_COLUMNS)


def daily_summary(stg: DataFrame) -> DataFrame:
    """Per sensor and local calendar day: count, and min, max and exact mean of °F, °C and humidity."""
    return finish_daily(daily_aggregates(stg))


MONTHLY_COLUMNS = ["sensor_id", "month", "month_label", "reading_count"] + [
    f"{p}_{s}" for p in ("temp_f", "humidity") for s in ("min", "p25", "median", "p75", "max", "avg")
]


def monthly_summary(stg: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per sensor and local calendar month: count, min, approximate quartiles, max and exact mean.

    The quartiles are values of the group whose rank is within ``n / accuracy``
    of the exact rank (Spark's mergeable percentile sketch).
    """
    aggs = [F.count(F.lit(1)).alias("reading_count")]
    for prefix, col in [("temp_f", "temperature_f"), ("humidity", "humidity_percent")]:
        aggs += _sum_count(prefix, col)
        aggs.append(F.percentile_approx(col, QUARTILES, accuracy).alias(f"_{prefix}_q"))
    df = stg.groupBy("sensor_id", F.trunc(F.to_date("read_at_local"), "month").alias("month")).agg(*aggs)
    df = _finish_means(df, ["temp_f", "humidity"])
    for prefix in ("temp_f", "humidity"):
        q = F.col(f"_{prefix}_q")
        df = (
            df.withColumn(f"{prefix}_p25", q.getItem(0))
            .withColumn(f"{prefix}_median", q.getItem(1))
            .withColumn(f"{prefix}_p75", q.getItem(2))
        )
    df = df.withColumn("month_label", F.date_format("month", "yyyy-MM"))
    return df.select(*MONTHLY_COLUMNS)


HOURLY_COLUMNS = [
    "sensor_id",
    "month_num",
    "month_name",
    "hour_of_day",
    "reading_count",
    "temp_f_avg",
    "temp_c_avg",
    "humidity_avg",
]


def hourly_profile(stg: DataFrame) -> DataFrame:
    """Per sensor, month of year and local hour, all years pooled: count and exact means."""
    aggs = [F.count(F.lit(1)).alias("reading_count")]
    for prefix, col in DAILY_MEASURES:
        aggs += [F.sum(cents(col)).alias(f"_{prefix}_cents"), F.count(col).alias(f"_{prefix}_n")]
    df = stg.groupBy(
        "sensor_id",
        F.month("read_at_local").alias("month_num"),
        F.hour("read_at_local").alias("hour_of_day"),
    ).agg(*aggs)
    df = _finish_means(df, [p for p, _ in DAILY_MEASURES])
    month_name = F.date_format(F.make_date(F.lit(2000), F.col("month_num"), F.lit(1)), "MMM")
    return df.withColumn("month_name", month_name).select(*HOURLY_COLUMNS)


def touched_days(stg_with_received: DataFrame, since) -> DataFrame:
    """Distinct (sensor_id, day) of staged rows whose source row was received after ``since``."""
    from hygrolake.functions.clock import ntz

    return (
        stg_with_received.where(F.col("received_at") > ntz(since))
        .select("sensor_id", F.to_date("read_at_local").alias("day"))
        .distinct()
    )


def hourly_cells(stg: DataFrame) -> DataFrame:
    """Per sensor, local day and local hour: mergeable aggregates of the staged readings.

    Count, minimum, maximum, summed cents and non-null count of each measure,
    and the newest reading (by UTC time, then °F, then humidity).  Every
    daily, hourly-profile, total and latest-value figure rolls up exactly from
    these cells, so jobs that need several of them scan the readings once.
    """
    aggs = [F.count(F.lit(1)).alias("reading_count")]
    for prefix, col in DAILY_MEASURES:
        aggs += _sum_count(prefix, col)
    aggs.append(F.max(F.struct("read_at_utc", "temperature_f", "humidity_percent")).alias("_latest"))
    return stg.groupBy(
        "sensor_id", F.to_date("read_at_local").alias("day"), F.hour("read_at_local").alias("hour_of_day")
    ).agg(*aggs)


def _roll_up(cells: DataFrame, keys, with_min_max: bool) -> DataFrame:
    aggs = [F.sum("reading_count").alias("reading_count")]
    for prefix, _ in DAILY_MEASURES:
        if with_min_max:
            aggs += [F.min(f"{prefix}_min").alias(f"{prefix}_min"), F.max(f"{prefix}_max").alias(f"{prefix}_max")]
        aggs += [F.sum(f"_{prefix}_cents").alias(f"_{prefix}_cents"), F.sum(f"_{prefix}_n").alias(f"_{prefix}_n")]
    return cells.groupBy(*keys).agg(*aggs)


def daily_from_cells(cells: DataFrame) -> DataFrame:
    """The daily summary rolled up from :func:`hourly_cells`."""
    return finish_daily(_roll_up(cells, ["sensor_id", "day"], True))


def profile_from_cells(cells: DataFrame) -> DataFrame:
    """The hourly profile rolled up from :func:`hourly_cells`."""
    rolled = _roll_up(cells.withColumn("month_num", F.month("day")), ["sensor_id", "month_num", "hour_of_day"], False)
    rolled = _finish_means(rolled, [p for p, _ in DAILY_MEASURES])
    month_name = F.date_format(F.make_date(F.lit(2000), F.col("month_num"), F.lit(1)), "MMM")
    return rolled.withColumn("month_name", month_name).select(*HOURLY_COLUMNS)
