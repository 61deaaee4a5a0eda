"""Live ingest: every successful sample is appended to the readings table with °F derived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hygrolake.operators.ingest import samples_to_readings


def ingest_samples(samples: DataFrame, readings_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append successful samples of a sample stream to Parquet readings; failed samples are skipped.

    No validation, dedup or reordering: late samples are appended when they
    arrive.  The file sink and its checkpoint make each sample land exactly once.
    """
    writer = (
        samples_to_readings(samples)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", readings_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()
