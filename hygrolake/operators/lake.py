"""Bronze and silver lake transforms: extraction, partition assignment, typing, parsing, dedup.

Bronze files are gzipped CSV under ``.../year=YYYY/month=MM/...``.  Their lines
are handled as a DataFrame of (file_key, line_no, sensor_id and four text
fields): :func:`hygrolake.sources.bronze.read_bronze_lines` reads them from the
files, and the table ``bronze_lines`` stores them.  Silver keeps, per month of
the path, one row per sensor and UTC time: the line of the earliest file key,
then the earliest line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hygrolake.functions import number_text_valid, parse_iso_utc, parse_number
from hygrolake.functions.clock import ntz

DATA_SUFFIX = ".csv.gz"
MEASURES = ["temperature_c", "temperature_f", "humidity_percent"]
EXPORT_COLUMNS = ["sensor_id", "timestamp"] + MEASURES
SILVER_COLUMNS = ["year", "month", "sensor_id", "timestamp"] + MEASURES


def incremental_extract(raw: DataFrame, cursor) -> DataFrame:
    """Rows timed strictly after the cursor (nulls never), sorted by timestamp."""
    return raw.where(F.col("timestamp") > ntz(cursor)).select(*EXPORT_COLUMNS).orderBy("timestamp")


def assign_partitions(raw: DataFrame, *more: str) -> DataFrame:
    """The exported columns, ``more`` ones, and the four-digit year and zero-padded month of the naive UTC timestamp, as text."""
    return raw.select(
        *EXPORT_COLUMNS,
        *more,
        F.date_format("timestamp", "yyyy").alias("year"),
        F.date_format("timestamp", "MM").alias("month"),
    )


def is_data_key(c="key"):
    """Keys of bronze data files: ending exactly in ``.csv.gz``."""
    return F.col(c).endswith(DATA_SUFFIX)


def path_year(c):
    return F.regexp_extract(F.col(c), r"(^|/)year=([^/]*)/", 2)


def path_month(c):
    return F.regexp_extract(F.col(c), r"(^|/)month=([^/]*)/", 2)


def discover_bronze_files(listing: DataFrame, after_key: str = "") -> DataFrame:
    """Data files whose key sorts strictly after ``after_key`` (binary order)."""
    return listing.where(is_data_key("key") & (F.col("key") > F.lit(after_key))).select("key", "size_bytes")


def affected_partitions(files: DataFrame) -> DataFrame:
    """Distinct (year, month) path values of the given files."""
    return files.select(path_year("key").alias("year"), path_month("key").alias("month")).distinct()


def typed_lines(lines: DataFrame, number: Callable[[str], Column] = parse_number) -> DataFrame:
    """Data-file lines with year and month from the path, timestamp text and measures as doubles, read by ``number``."""
    return lines.where(is_data_key("file_key")).select(
        "file_key",
        "line_no",
        path_year("file_key").alias("year"),
        path_month("file_key").alias("month"),
        "sensor_id",
        F.col("timestamp").alias("timestamp_text"),
        *[number(m).alias(m) for m in MEASURES],
    )


def read_bronze_months(lines: DataFrame, months: DataFrame, number: Callable[[str], Column] = parse_number) -> DataFrame:
    """Typed lines of every data file under the given (year, month) partitions, old and new.

    ``months`` is one row per partition, at most one per calendar month of the
    lake's history, so it is broadcast: a shuffle by month would bring all
    lines of a month to one task.
    """
    typed = typed_lines(lines, number)
    return typed.join(F.broadcast(months), ["year", "month"], "left_semi").select(*typed.columns)


def normalize_timestamps(lines: DataFrame) -> DataFrame:
    """Each line's timestamp text as naive UTC, with a validity flag (invalid text gives null)."""
    ts = parse_iso_utc("timestamp")
    return lines.select("file_key", "line_no", ts.alias("timestamp_utc"), ts.isNotNull().alias("valid"))


def parsed_lines(typed: DataFrame) -> DataFrame:
    """Typed lines with a parsed UTC ``timestamp`` (null when the text is not a valid time)."""
    return typed.withColumn("timestamp", parse_iso_utc("timestamp_text"))


def _spread(parsed: DataFrame) -> DataFrame:
    """The same lines dealt out evenly.

    A minimum over text is found by sorting, and the task that reads a packed
    file would sort all of its lines at once.  Copies of a reading are lines of
    their own, so they do not meet in one task here.
    """
    return parsed.repartition("file_key", "line_no")


def dedup_readings(parsed: DataFrame) -> DataFrame:
    """One line per (year, month, sensor, timestamp): the smallest file key, then line number.

    Lines whose timestamp did not parse (null) are left out.  A ``min`` over
    a struct led by (file_key, line_no) is an ordinary aggregate, so copies
    of one reading are reduced map-side however many there are; later
    corrections lose.  Invalid lines are dropped after the aggregation by a
    flag the aggregation computes, so the parse runs once per line instead of
    being copied into a pushed-down filter.
    """
    first = F.min(F.struct("file_key", "line_no", *MEASURES)).alias("_first")
    return (
        _spread(parsed)
        .groupBy("year", "month", "sensor_id", "timestamp")
        .agg(first, F.max(F.col("timestamp").isNotNull()).alias("_valid"))
        .where(F.col("_valid"))
        .select(
            "year",
            "month",
            "sensor_id",
            "timestamp",
            *[F.col(f"_first.{m}").alias(m) for m in MEASURES],
            F.col("_first.file_key").alias("file_key"),
            F.col("_first.line_no").alias("line_no"),
        )
    )


def ignored_corrections(parsed: DataFrame) -> DataFrame:
    """Readings whose newest line has other values than the first one, which silver keeps.

    First and last line come from one aggregation, like that of
    :func:`dedup_readings`.  Null equals null and NaN equals NaN.
    """
    line = F.struct("file_key", "line_no", *MEASURES)
    versions = _spread(parsed).groupBy("year", "month", "sensor_id", "timestamp").agg(F.min(line).alias("_first"), F.max(line).alias("_last"))
    same = [F.col(f"_first.{m}").eqNullSafe(F.col(f"_last.{m}")) for m in MEASURES]
    measures = [F.col(f"{version}.{m}").alias(name + m) for m in MEASURES for version, name in (("_first", ""), ("_last", "latest_"))]
    return versions.where(F.col("timestamp").isNotNull() & ~(same[0] & same[1] & same[2])).select(
        "year",
        "month",
        "sensor_id",
        "timestamp",
        F.col("_first.file_key").alias("kept_file_key"),
        F.col("_last.file_key").alias("latest_file_key"),
        *measures,
    )


def bronze_parse_errors(lines: DataFrame) -> DataFrame:
    """Data-file lines with an unparseable field: the first bad field and its raw text."""
    data = lines.where(is_data_key("file_key"))
    field = (
        F.when(parse_iso_utc("timestamp").isNull(), F.lit("timestamp"))
        .when(~number_text_valid("temperature_c"), F.lit("temperature_c"))
        .when(~number_text_valid("temperature_f"), F.lit("temperature_f"))
        .when(~number_text_valid("humidity_percent"), F.lit("humidity_percent"))
    )
    raw_text = (
        F.when(F.col("field") == "timestamp", F.col("timestamp"))
        .when(F.col("field") == "temperature_c", F.col("temperature_c"))
        .when(F.col("field") == "temperature_f", F.col("temperature_f"))
        .otherwise(F.col("humidity_percent"))
    )
    return (
        data.withColumn("field", field)
        .where(F.col("field").isNotNull())
        .select("file_key", "line_no", "field", raw_text.alias("raw_text"))
    )
