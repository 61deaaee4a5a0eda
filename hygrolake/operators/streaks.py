"""High-humidity runs (gaps and islands) and the streaks built from them.

Per sensor, staged rows are ordered by local time, then UTC time, then
humidity.  A row is high when its rounded humidity is at least the threshold;
a run is a maximal block of consecutive rows with the same flag.  Outages and
dropped rows do not break a run; only a row with the other flag does.

A single window over each sensor's whole history would put a sensor's every
row into one task, so the work is split by time:

1. Rows are cut into time buckets (``bucket_hours`` of local time, crowded
   buckets split further, see :mod:`hygrolake.operators.buckets`) and runs
   are labelled inside each (sensor, bucket) with a running sum of flag
   changes.  Every bucket is an independent window partition.
2. Each bucket is reduced to its pieces: one aggregate row per local run.
3. Only a bucket's first and last piece can continue into a neighbouring
   bucket.  Those boundary pieces - at most two per sensor and bucket - are
   stitched across buckets with a small per-sensor window, giving every piece
   the identity of the run it belongs to.

The result does not depend on the bucket width; it only moves work between
the parallel step and the small stitching step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hygrolake.functions import cents, mean_from_cents
from hygrolake.operators.buckets import DEFAULT_TARGET_ROWS, with_time_buckets

HIGH_HUMIDITY = 60
ORDER = ["read_at_local", "read_at_utc", "humidity_percent"]
UTC_ORDER = ["read_at_utc", "read_at_local", "humidity_percent"]


def _distinct_rows(stg: DataFrame) -> DataFrame:
    """Distinct (sensor, local time, UTC time, humidity) with their multiplicity ``_m``.

    Copies are interchangeable in the run order, so runs are labelled over
    distinct rows and counted with weights; a large group of copies collapses
    map-side instead of filling one window partition.
    """
    return stg.groupBy("sensor_id", *ORDER).agg(F.count(F.lit(1)).alias("_m"))


def _label_local_runs(stg: DataFrame, threshold, bucket_hours: float, target_rows, order: list[str] = ORDER) -> DataFrame:
    """Distinct rows with _m, _bucket, is_high and _run (1-based run index inside the sensor's bucket).

    ``order`` begins with the time that the buckets cut.
    """
    w = Window.partitionBy("sensor_id", "_bucket").orderBy(*order)
    df = with_time_buckets(_distinct_rows(stg), order[0], bucket_hours, target_rows).withColumn(
        "is_high", F.col("humidity_percent") >= F.lit(threshold)
    )
    prev = F.lag("is_high").over(w)
    df = df.withColumn("_chg", F.when(prev.isNull() | (prev != F.col("is_high")), 1).otherwise(0))
    return df.withColumn(
        "_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).drop("_chg")


def _pieces(labelled: DataFrame) -> DataFrame:
    """One row per (sensor, bucket, local run) with its extent and humidity sums."""
    pieces = labelled.groupBy("sensor_id", "_bucket", "_run").agg(
        F.max("is_high").alias("is_high"),
        F.min("read_at_local").alias("start"),
        F.max("read_at_local").alias("end"),
        F.sum("_m").alias("rows"),
        F.sum(cents("humidity_percent") * F.col("_m")).alias("hum_cents"),
        F.sum(F.when(F.col("humidity_percent").isNotNull(), F.col("_m")).otherwise(0)).alias("hum_n"),
        F.max("humidity_percent").alias("peak"),
    )
    wb = Window.partitionBy("sensor_id", "_bucket")
    return pieces.withColumn("_n_runs", F.max("_run").over(wb))


def _stitch(pieces: DataFrame) -> DataFrame:
    """Boundary pieces with the run they belong to across buckets.

    Returns (sensor_id, _bucket, _run, run_key, g_start, g_rows) for the first
    and last piece of every bucket; run_key is the (bucket, run) of the piece
    where the run begins.
    """
    boundary = pieces.where((F.col("_run") == 1) | (F.col("_run") == F.col("_n_runs")))
    w = Window.partitionBy("sensor_id").orderBy("_bucket", "_run")
    prev_flag = F.lag("is_high").over(w)
    prev_bucket = F.lag("_bucket").over(w)
    new_chain = prev_flag.isNull() | (prev_bucket == F.col("_bucket")) | (prev_flag != F.col("is_high"))
    chained = boundary.withColumn("_new", F.when(new_chain, 1).otherwise(0)).withColumn(
        "_chain", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    wc = Window.partitionBy("sensor_id", "_chain")
    return chained.select(
        "sensor_id",
        "_bucket",
        "_run",
        F.min(F.struct("_bucket", "_run")).over(wc).alias("run_key"),
        F.min("start").over(wc).alias("g_start"),
        F.sum("rows").over(wc).alias("g_rows"),
    )


def runs(
    stg: DataFrame, threshold=HIGH_HUMIDITY, bucket_hours: float = 24, target_rows=DEFAULT_TARGET_ROWS, order: list[str] = ORDER
) -> DataFrame:
    """One row per run: sensor, run_key, is_high, start, end, rows, humidity cents, count and peak."""
    pieces = _pieces(_label_local_runs(stg, threshold, bucket_hours, target_rows, order))
    keyed = pieces.join(
        _stitch(pieces).select("sensor_id", "_bucket", "_run", "run_key"),
        ["sensor_id", "_bucket", "_run"],
        "left",
    ).withColumn("run_key", F.coalesce("run_key", F.struct("_bucket", "_run")))
    return keyed.groupBy("sensor_id", "run_key").agg(
        F.max("is_high").alias("is_high"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("rows").alias("rows"),
        F.sum("hum_cents").alias("hum_cents"),
        F.sum("hum_n").alias("hum_n"),
        F.max("peak").alias("peak"),
    )


def threshold_runs(
    stg: DataFrame, threshold=HIGH_HUMIDITY, bucket_hours: float = 24, target_rows=DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Each staged row with its high flag, the local start of its run and the run's row count.

    Runs are labelled over distinct rows; every staged row then takes its
    distinct row's labels through an equi-join, which adaptive execution
    splits when one group of copies is large.
    """
    labelled = _label_local_runs(stg, threshold, bucket_hours, target_rows)
    wr = Window.partitionBy("sensor_id", "_bucket", "_run")
    wb = Window.partitionBy("sensor_id", "_bucket")
    rows = (
        labelled.withColumn("_local_start", F.min("read_at_local").over(wr))
        .withColumn("_local_rows", F.sum("_m").over(wr))
        .withColumn("_n_runs", F.max("_run").over(wb))
    )
    stitched = _stitch(_pieces(labelled))
    per_bucket = stitched.groupBy("sensor_id", "_bucket").agg(
        F.max(F.when(F.col("_run") == 1, F.col("g_start"))).alias("_first_start"),
        F.max(F.when(F.col("_run") == 1, F.col("g_rows"))).alias("_first_rows"),
        F.max_by("g_rows", "_run").alias("_last_rows"),
    )
    joined = rows.join(per_bucket, ["sensor_id", "_bucket"], "left")
    run_start = F.when(F.col("_run") == 1, F.col("_first_start")).otherwise(F.col("_local_start"))
    run_rows = (
        F.when(F.col("_run") == 1, F.col("_first_rows"))
        .when(F.col("_run") == F.col("_n_runs"), F.col("_last_rows"))
        .otherwise(F.col("_local_rows"))
    )
    labels = joined.select(
        "sensor_id", *ORDER, "is_high", run_start.alias("run_start"), run_rows.cast("long").alias("run_rows")
    )
    return stg.select("sensor_id", *ORDER).join(labels, ["sensor_id", *ORDER]).select(
        "sensor_id",
        "read_at_utc",
        "read_at_local",
        "humidity_percent",
        "is_high",
        "run_start",
        "run_rows",
    )


STREAK_COLUMNS = [
    "sensor_id",
    "rank",
    "streak_start",
    "streak_end",
    "duration_minutes",
    "duration_hours",
    "avg_humidity",
    "peak_humidity",
    "reading_count",
]


def humidity_streaks(
    stg: DataFrame,
    threshold=HIGH_HUMIDITY,
    cadence_minutes: int = 30,
    min_minutes: int = 60,
    limit: int = 50,
    bucket_hours: float = 24,
    target_rows=DEFAULT_TARGET_ROWS,
    order: list[str] = ORDER,
) -> DataFrame:
    """Per sensor, the ``limit`` longest high runs of at least ``min_minutes``.

    Duration is the row count times the assumed cadence, never end minus start.
    Runs follow ``order``; equally long ones rank as they follow each other in it.
    """
    high = runs(stg, threshold, bucket_hours, target_rows, order).where(F.col("is_high"))
    minutes = (F.col("rows") * F.lit(cadence_minutes)).cast("long")
    streaks = high.select(
        "sensor_id",
        F.col("start").alias("streak_start"),
        F.col("end").alias("streak_end"),
        minutes.alias("duration_minutes"),
        F.round(minutes.cast("decimal(20,0)") / F.lit(60), 1).cast("decimal(10,1)").alias("duration_hours"),
        mean_from_cents("hum_cents", "hum_n").alias("avg_humidity"),
        F.col("peak").alias("peak_humidity"),
        F.col("rows").cast("long").alias("reading_count"),
        "run_key",
    ).where(F.col("duration_minutes") >= min_minutes)
    # Run keys rise with the rows' order, which also tells apart streaks that start together in the repeated autumn hour.
    w = Window.partitionBy("sensor_id").orderBy(F.col("duration_minutes").desc(), "run_key")
    ranked = streaks.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= limit)
    return ranked.select(*STREAK_COLUMNS)


def longest_streaks(streaks: DataFrame, n: int = 20) -> DataFrame:
    """The n longest of the :func:`humidity_streaks` per sensor, with their ranks."""
    return streaks.where(F.col("rank") <= n).select(
        "sensor_id", "rank", "streak_start", "streak_end", "duration_hours", "avg_humidity", "peak_humidity"
    )
