"""Silver: deduplicated readings as Snappy Parquet, one folder per year and month.

Writing replaces exactly the months present in the data (dynamic partition
overwrite); other months are left as they are.  Rows are range-partitioned
by (year, month, sensor, time) so a large month is split across several tasks
and files instead of landing in one, and each file is sorted by sensor and time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hygrolake.operators.lake import SILVER_COLUMNS

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("temperature_f", T.DoubleType()),
        T.StructField("humidity_percent", T.DoubleType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)


def write_silver(df: DataFrame, root: str, max_records: int = 5_000_000) -> None:
    """Replace the months present in ``df`` (columns as SILVER_COLUMNS) under ``root``."""
    (
        df.select(*SILVER_COLUMNS)
        .repartitionByRange("year", "month", "sensor_id", "timestamp")
        .sortWithinPartitions("year", "month", "sensor_id", "timestamp")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .option("maxRecordsPerFile", max_records)
        .partitionBy("year", "month")
        .parquet(root)
    )


def clear_months(months: DataFrame, root: str) -> None:
    """Replace the listed (year, month) partitions with empty ones; a dynamic overwrite leaves months without new rows alone."""
    spark = months.sparkSession
    stored = T.StructType([f for f in SILVER_SCHEMA.fields if f.name not in ("year", "month")])
    for row in months.collect():
        spark.createDataFrame([], stored).write.mode("overwrite").parquet(f"{root}/year={row.year}/month={row.month}")


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """The silver table with year and month kept as zero-padded text."""
    return spark.read.schema(SILVER_SCHEMA).parquet(root).select(*SILVER_COLUMNS)


def months_filter(df: DataFrame, months: DataFrame) -> DataFrame:
    """Rows of ``df`` in the listed (year, month) partitions."""
    return df.join(months.distinct(), ["year", "month"], "left_semi").select(*df.columns)
