"""Explicit schemas and readers for the tables the jobs consume.

A folder of tables holds one Parquet dataset per table name
(``<folder>/<name>.parquet``).  Reads select the declared columns by name so
that Catalyst prunes everything else at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("temperature_f", T.DoubleType()),
        T.StructField("humidity_percent", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

SENSOR_SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("sampled_at", T.TimestampNTZType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("humidity_percent", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)

BRONZE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_key", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("temperature_c", T.StringType()),
        T.StructField("temperature_f", T.StringType()),
        T.StructField("humidity_percent", T.StringType()),
    ]
)

BRONZE_OBJECTS_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampNTZType()),
    ]
)

JOB_STATE_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("cursor_value", T.StringType()),
        T.StructField("saved_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "sensor_samples": SENSOR_SAMPLES_SCHEMA,
    "bronze_lines": BRONZE_LINES_SCHEMA,
    "bronze_objects": BRONZE_OBJECTS_SCHEMA,
    "job_state": JOB_STATE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared columns, cast to the declared types."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def sensor_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_samples")


def bronze_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_lines")


def bronze_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_objects")


def job_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_state")
