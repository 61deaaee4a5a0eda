"""Contiguous time buckets per sensor, split further where a bucket is crowded.

Operators that need rows in time order (runs, positions, consecutive pairs)
work inside (sensor, bucket) partitions and stitch bucket edges afterwards,
so they are correct for any split of a sensor's timeline into contiguous
ranges.  Fixed-width buckets bound the work per task only as long as no
sensor is very dense; here a bucket holding more than ``target_rows`` rows
is cut into equal sub-ranges of time.  The crowded buckets come from one
aggregate over (sensor, time) - there are at most total rows /
``target_rows`` of them - which is fetched (at most ``broadcast_rows`` + 1
rows) before the rows are bucketed: with none crowded no join is needed; up
to ``broadcast_rows`` of them are broadcast; beyond that an ordinary join
runs, whose skewed partitions adaptive execution splits.

Bucket ids are longs that increase with time within a sensor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygrolake.functions.clock import MICROS_PER_HOUR, epoch_micros

SPLITS_PER_BUCKET = 1 << 20
DEFAULT_TARGET_ROWS = 2_000_000
BROADCAST_ROWS = 1_000_000


def with_time_buckets(
    df: DataFrame,
    time_col: str,
    width_hours: float,
    target_rows: int | None = DEFAULT_TARGET_ROWS,
    key: str = "sensor_id",
    name: str = "_bucket",
    is_micros: bool = False,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Add ``name``: the time bucket of each row, crowded buckets split into finer ranges.

    ``time_col`` is a naive UTC timestamp, or microseconds since the epoch when
    ``is_micros`` is set.
    """
    width = int(width_hours * MICROS_PER_HOUR)
    micros = F.col(time_col) if is_micros else epoch_micros(time_col)
    coarse = F.floor(micros / F.lit(width)).cast("long")
    if not target_rows:
        return df.withColumn(name, coarse * F.lit(SPLITS_PER_BUCKET))
    crowded = (
        df.select(key, coarse.alias("_coarse"))
        .groupBy(key, "_coarse")
        .count()
        .where(F.col("count") > F.lit(target_rows))
        .select(key, "_coarse", F.least(F.ceil(F.col("count") / F.lit(target_rows)), F.lit(SPLITS_PER_BUCKET)).alias("_k"))
    )
    # One job: at most broadcast_rows + 1 crowded buckets come back to the driver.
    found = crowded.limit(broadcast_rows + 1).collect()
    if not found:
        return df.withColumn(name, coarse * F.lit(SPLITS_PER_BUCKET))
    if len(found) <= broadcast_rows:
        side = F.broadcast(df.sparkSession.createDataFrame(found, crowded.schema))
    else:
        side = crowded
    placed = df.withColumn("_coarse", coarse).join(side, [key, "_coarse"], "left")
    k = F.coalesce(F.col("_k"), F.lit(1)).cast("long")
    offset = micros - F.col("_coarse") * F.lit(width)
    sub = F.least(F.floor(offset * k / F.lit(width)).cast("long"), k - 1)
    return placed.withColumn(name, F.col("_coarse") * F.lit(SPLITS_PER_BUCKET) + sub).drop("_coarse", "_k")
