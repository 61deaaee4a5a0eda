"""Readings from a relational database table, read in parallel time ranges.

The database is the system of record for the live logger; the export job
reads the rows after its cursor.  Spark splits the read into
``num_partitions`` queries over equal ranges of the timestamp column between
``lower`` and ``upper``, and the cursor predicate is sent to the database as a
WHERE clause, so no single connection reads the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrolake.functions.clock import as_datetime, ntz

READINGS_COLUMNS = ["sensor_id", "timestamp", "temperature_c", "temperature_f", "humidity_percent", "received_at"]


def read_readings(
    spark: SparkSession,
    url: str,
    table: str,
    lower,
    upper,
    num_partitions: int = 64,
    options: dict | None = None,
) -> DataFrame:
    """Rows of ``table`` with ``lower < timestamp <= upper``, timestamps read as naive UTC.

    ``options`` carries connection settings such as ``user``, ``password`` and
    ``driver``.
    """
    lo = as_datetime(lower).isoformat(sep=" ")
    hi = as_datetime(upper).isoformat(sep=" ")
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", "timestamp")
        .option("lowerBound", lo)
        .option("upperBound", hi)
        .option("numPartitions", num_partitions)
        .option("preferTimestampNTZ", True)
        .option("fetchsize", 10_000)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    return df.where((F.col("timestamp") > ntz(lower)) & (F.col("timestamp") <= ntz(upper))).select(*READINGS_COLUMNS)
