"""Live samples -> stored readings: Fahrenheit is derived exactly as the logger does."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fahrenheit(c) -> Column:
    """``c * 9 / 5 + 32`` in double arithmetic, in that order; null stays null."""
    x = F.col(c) if isinstance(c, str) else c
    return x * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)


def successful(samples: DataFrame) -> DataFrame:
    """Samples that did not fail (error is null)."""
    return samples.where(F.col("error").isNull())


def derive_fahrenheit(samples: DataFrame) -> DataFrame:
    """(sample_id, temperature_c, temperature_f) for each successful sample."""
    return successful(samples).select("sample_id", "temperature_c", fahrenheit("temperature_c").alias("temperature_f"))


def samples_to_readings(samples: DataFrame) -> DataFrame:
    """Successful samples as readings rows (unvalidated, in arrival order of the input)."""
    return successful(samples).select(
        "sensor_id",
        F.col("sampled_at").alias("timestamp"),
        "temperature_c",
        fahrenheit("temperature_c").alias("temperature_f"),
        "humidity_percent",
    )
