"""Extreme days: per sensor, the coldest, hottest and most humid days of the past year.

The input is the daily mart, one row per sensor and day, so a sensor has at
most one row per calendar day however many readings it stores.  Ranking is a
``row_number`` filter, which Spark plans as a per-task group limit before the
shuffle and a final limit after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hygrolake.functions.clock import as_datetime

EXTREME_COLUMNS = ["sensor_id", "category", "rank", "day", "temp_f_avg", "temp_f_extreme", "humidity_avg"]

# (category, ranking column, ascending, column copied into temp_f_extreme)
CATEGORIES = [
    ("coldest", "temp_f_avg", True, "temp_f_min"),
    ("hottest", "temp_f_avg", False, "temp_f_max"),
    ("most_humid", "humidity_avg", False, None),
]


def recent_days(daily: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Daily rows on or after the UTC date of ``as_of`` minus ``months`` (no upper bound)."""
    today = as_datetime(as_of).date()
    cutoff = F.add_months(F.lit(today.isoformat()).cast("date"), -months)
    return daily.where(F.col("day") >= cutoff)


def rank_days(daily: DataFrame, by: str, ascending: bool, n: int = 15) -> DataFrame:
    """Rank each sensor's days by ``by`` (nulls last, ties to the earlier day) and keep ranks 1..n."""
    order = F.col(by).asc_nulls_last() if ascending else F.col(by).desc_nulls_last()
    w = Window.partitionBy("sensor_id").orderBy(order, F.col("day").asc())
    return daily.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= n)


def extreme_days(daily: DataFrame, as_of, n: int = 15, months: int = 12) -> DataFrame:
    """The n coldest, hottest and most humid days of the past year per sensor, stacked."""
    recent = recent_days(daily, as_of, months)
    parts = []
    for category, by, ascending, extreme in CATEGORIES:
        ranked = rank_days(recent, by, ascending, n)
        extreme_col = F.col(extreme) if extreme else F.lit(None).cast("decimal(5,2)")
        parts.append(
            ranked.select(
                "sensor_id",
                F.lit(category).alias("category"),
                "rank",
                "day",
                "temp_f_avg",
                extreme_col.alias("temp_f_extreme"),
                "humidity_avg",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def coldest_days_list(extremes: DataFrame) -> DataFrame:
    """The coldest-days table: day, mean °F, minimum °F, mean humidity and rank."""
    return extremes.where(F.col("category") == "coldest").select(
        "sensor_id", "rank", "day", "temp_f_avg", "temp_f_extreme", "humidity_avg"
    )


def most_humid_days_list(extremes: DataFrame) -> DataFrame:
    """The most-humid-days table: day, mean humidity, mean °F and rank."""
    return extremes.where(F.col("category") == "most_humid").select(
        "sensor_id", "rank", "day", "humidity_avg", "temp_f_avg"
    )
