"""Continuous bronze -> silver merge.

Each micro-batch of bronze lines is parsed (invalid timestamp text goes to a
quarantine table), reduced to the first line per (year, month, sensor, time)
by (file_key, line_no), and merged into silver: the touched months are
rewritten as the first line per key among their stored rows and the batch.
Silver keeps each row's file_key and line_no so that a line from an earlier
file wins even when it arrives later.  The merge is a ``min`` and therefore
idempotent, so a replayed micro-batch leaves silver unchanged, and the final
silver does not depend on arrival order or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hygrolake.operators import lake
from hygrolake.sources.bronze import number_lines
from hygrolake.sources.stored import read_if_exists

MERGED_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("temperature_f", T.DoubleType()),
        T.StructField("humidity_percent", T.DoubleType()),
        T.StructField("file_key", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)
MERGED_COLUMNS = lake.SILVER_COLUMNS + ["file_key", "line_no"]


def merge_into_silver(spark: SparkSession, lines: DataFrame, silver_root: str, quarantine_path: str | None) -> None:
    """Merge one batch of bronze lines into silver (months rewritten, earliest file wins).

    Unparseable lines replace whatever ``quarantine_path`` held, so that a repeated batch adds nothing.
    """
    typed = lake.typed_lines(lines if "line_no" in lines.columns else number_lines(lines))
    # Held, because the batch is used for the quarantine, the months it touches and the merge.
    parsed = lake.parsed_lines(typed).withColumn("line_no", F.col("line_no").cast("long")).persist()
    try:
        if quarantine_path:
            parsed.where(F.col("timestamp").isNull()).drop("timestamp").write.mode("overwrite").parquet(quarantine_path)
        valid = parsed.where(F.col("timestamp").isNotNull()).select(*MERGED_COLUMNS)
        month = F.concat_ws("-", "year", "month")
        touched = [row[0] for row in valid.select(month).distinct().collect()]
        if not touched:
            return
        stored = read_if_exists(spark, silver_root, MERGED_SCHEMA)
        if stored is not None:
            valid = stored.where(month.isin(touched)).select(*MERGED_COLUMNS).unionByName(valid)
        # A dynamic overwrite replaces the months after all of their old files have been read.
        (
            lake.dedup_readings(valid)
            .select(*MERGED_COLUMNS)
            .repartitionByRange("year", "month", "sensor_id", "timestamp")
            .sortWithinPartitions("year", "month", "sensor_id", "timestamp")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month")
            .parquet(silver_root)
        )
    finally:
        parsed.unpersist()


def stream_bronze_to_silver(
    spark: SparkSession,
    lines: DataFrame,
    silver_root: str,
    checkpoint: str,
    quarantine_path: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge a stream of bronze lines (file_key, sensor_id and text fields) into silver.

    Lines without ``line_no`` must come from :func:`hygrolake.sources.bronze.stream_bronze_lines`, in the order of their files.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        quarantine = f"{quarantine_path}/batch_id={batch_id}" if quarantine_path else None
        merge_into_silver(batch.sparkSession, batch, silver_root, quarantine)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def read_merged_silver(spark: SparkSession, silver_root: str) -> DataFrame:
    """Silver as (year, month, sensor_id, timestamp, measures)."""
    return spark.read.schema(MERGED_SCHEMA).parquet(silver_root).select(*lake.SILVER_COLUMNS)
