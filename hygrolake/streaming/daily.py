"""The daily summary, maintained as readings arrive.

Each arriving row passes through the staging rules and updates its sensor and
local day, however late it is.  A micro-batch is reduced to one row per sensor
and day with the count, minima, maxima, summed cents and non-null counts (all
mergeable, so the result is the same whatever the micro-batch boundaries) and
added to the stored days, a month-partitioned Parquet table.  Only the months
that it touches are read and rewritten, and no other state is kept.

A stored day names the stream and the micro-batch that changed it last, so a
micro-batch that is replayed after a failure is not added twice.  A stream
with a new checkpoint reads all readings again, so it starts its days anew.
"""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hygrolake.operators import staging, summaries
from hygrolake.sources.stored import read_if_exists


PARTITION = "year_month"
KEYS = ["sensor_id", "day"]


def add_to_stored_days(fresh: DataFrame, table_path: str, stream_id: str, batch_id: int) -> None:
    """Add the :func:`~hygrolake.operators.summaries.daily_aggregates` of one micro-batch to the table at ``table_path``."""
    spark = fresh.sparkSession
    measures = [c for c in fresh.columns if c not in KEYS]
    columns = [*KEYS, *measures, "stream_id", "batch_id", PARTITION]
    fresh = fresh.withColumns(
        {"stream_id": F.lit(stream_id), "batch_id": F.lit(batch_id).cast("long"), PARTITION: F.date_format("day", "yyyy-MM")}
    )
    # Held, because the months that it touches are needed before the merge.
    fresh = fresh.persist()
    try:
        months = [row[0] for row in fresh.select(PARTITION).distinct().collect()]
        if not months:
            return
        merged = fresh
        stored = read_if_exists(spark, table_path, fresh.schema)
        if stored is not None:
            old, new = stored.where(F.col(PARTITION).isin(months)).alias("old"), fresh.alias("new")
            same_day = F.col("old.sensor_id").eqNullSafe(F.col("new.sensor_id")) & (F.col("old.day") == F.col("new.day"))
            same_stream = F.col("old.stream_id") == stream_id
            untouched = F.col("new.day").isNull() | (same_stream & (F.col("old.batch_id") == batch_id))

            def updated(c: str):
                before, now = F.col(f"old.{c}"), F.col(f"new.{c}")
                if c not in measures:
                    total = now
                elif c.endswith("_min"):
                    total = F.least(before, now)
                elif c.endswith("_max"):
                    total = F.greatest(before, now)
                else:
                    total = F.coalesce(before + now, before, now)
                return F.when(untouched, before).when(same_stream, total).otherwise(now).alias(c)

            merged = old.join(new, same_day, "full_outer").select(*[updated(c) for c in columns])
        # A dynamic overwrite replaces the months after all of their old files have been read.
        (
            merged.repartitionByRange(PARTITION, *KEYS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION)
            .parquet(table_path)
        )
    finally:
        fresh.unpersist()


def maintain_daily_summary(
    spark: SparkSession, readings: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``table_path`` (month-partitioned aggregates) equal to the daily summary of all rows so far."""
    stream_id: Future[str] = Future()  # stays the same when the stream is restarted from its checkpoint

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        add_to_stored_days(summaries.daily_aggregates(batch), table_path, stream_id.result(), batch_id)

    writer = staging.stg_readings(readings).writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    query = writer.start()
    stream_id.set_result(query.id)
    return query


def read_daily_summary(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained table as daily summary rows."""
    return summaries.finish_daily(spark.read.parquet(table_path))
