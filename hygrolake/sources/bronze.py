"""Bronze files: gzipped CSV with a header, one folder per year and month.

Layout: ``<root>/year=YYYY/month=MM/run=<run_id>/part-*.csv.gz``.  The run
folder keeps one export run's files together, and run ids are
``yyyyMMdd_HHmmss`` so that keys of one month sort by arrival.  Timestamps are
written as ``yyyy-MM-ddTHH:mm:ss.SSSSSS`` (naive UTC) and numbers as their
shortest round-trip text (``nan`` for NaN, an empty field for null), so every
value reads back as the same double.  gzip cannot be split, so files are
capped with ``maxRecordsPerFile``.
"""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hygrolake.functions import format_iso_micros, format_number, parse_number
from hygrolake.operators.lake import EXPORT_COLUMNS, MEASURES, path_month, path_year

# Outer blanks, quotes, line breaks and empty text survive; a null is an empty field, empty text a quoted one.
WRITE_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": '""', "nullValue": ""}
READ_OPTIONS = {"escape": '"', "multiLine": True, "emptyValue": "", "nullValue": "\x00"}
CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])
KEY_PATTERN = "year=[^/]*/month=[^/]*/.*$"  # the part of a path that is its key
MAX_RECORDS_PER_FILE = 1_000_000


def to_csv_text(df: DataFrame, *more: str) -> DataFrame:
    """Rows with year and month -> the text columns written to bronze, plus year, month and ``more`` columns."""
    return df.select(
        "sensor_id",
        format_iso_micros("timestamp").alias("timestamp"),
        *[format_number(m).alias(m) for m in MEASURES],
        "year",
        "month",
        *more,
    )


def write_bronze(df: DataFrame, root: str, run_id: str, max_records: int = MAX_RECORDS_PER_FILE) -> None:
    """Append rows (with year and month columns) as gzipped CSV under year/month/run folders.

    Rows are range-partitioned by time so that each task writes a few files
    covering a contiguous span, and each file is sorted by time.  Rows of one
    time stand in the order in which they arrived, where ``df`` has a
    ``received_at``, then by their values: the first line of a sensor and time,
    which silver keeps, is the first version of that reading.
    """
    arrival = [c for c in ("received_at", *MEASURES) if c in df.columns]
    ordered = df.withColumn("run", F.lit(run_id)).repartitionByRange("year", "month", "timestamp")
    ordered = ordered.sortWithinPartitions("year", "month", "run", "timestamp", *arrival)
    (
        to_csv_text(ordered, "run")
        .write.mode("append")
        .option("header", True)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", max_records)
        .options(**WRITE_OPTIONS)
        .partitionBy("year", "month", "run")
        .csv(root)
    )


def _csv_files(reader, paths) -> DataFrame:
    """Text fields and ``file_key`` of every ``.csv.gz`` file under ``paths``, by a batch or stream reader.

    Reads nested or flat month folders alike; the schema is explicit, so no
    inference pass runs over the data.
    """
    files = (
        reader.schema(CSV_SCHEMA)
        .option("header", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv.gz")
        .option("mode", "PERMISSIVE")
        .options(**READ_OPTIONS)
        .csv(paths)
    )
    return files.select(*EXPORT_COLUMNS, F.regexp_extract("_metadata.file_path", KEY_PATTERN, 0).alias("file_key"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, which rises within every file.

    gzip files are never split, so one task reads a file from top to bottom.
    The numbers of a file need not start at 1, and another read may give
    others in the same order.
    """
    return lines.withColumn("line_no", F.monotonically_increasing_id())


def read_bronze_lines(spark: SparkSession, root: str, months: list[tuple[str, str]]) -> DataFrame:
    """The lines of all data files of the given (year, month) folders, as text with ``file_key`` and ``line_no``."""
    return number_lines(_csv_files(spark.read, [f"{root}/year={year}/month={month}" for year, month in months]))


def stream_bronze_lines(spark: SparkSession, root: str, max_files_per_trigger: int) -> DataFrame:
    """Lines of data files under ``root`` as they land, as text with ``file_key``; see :func:`number_lines` for their order."""
    return _csv_files(spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger), root)


def exported_number(c: str) -> Column:
    """A number as :func:`write_bronze` writes it, infinity included."""
    return F.when(F.col(c).isin("Infinity", "-Infinity"), F.col(c).try_cast("double")).otherwise(parse_number(c))


def read_bronze_files(spark: SparkSession, root: str) -> DataFrame:
    """Every ``.csv.gz`` file under ``root`` as typed rows, with year and month from the path."""
    return _csv_files(spark.read, root).select(
        "sensor_id",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        *[exported_number(m).alias(m) for m in MEASURES],
        path_year("file_key").alias("year"),
        path_month("file_key").alias("month"),
    )


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Listing of every file under ``root``: key (relative to root), size and upload time.

    Only the file metadata is read, never the content.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
        .select("path", "length", "modificationTime")
    )
    root_path = urlparse(root).path.rstrip("/") if "://" in root or root.startswith("file:") else root.rstrip("/")
    relative = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://[^/]*)?" + re.escape(root_path) + r"/(.*)$"
    return files.select(
        F.regexp_extract(F.col("path"), relative, 1).alias("key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"),
    )
