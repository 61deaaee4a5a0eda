"""Jobs that write tables: marts, data tests, quarantine, daily upsert, alert outbox, dashboard.

Each job takes its input DataFrames and output folders explicitly.  The
``*_job`` wrappers at the bottom run a job over a folder of stored tables
and write under a fresh folder of the session's shared work area.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrolake import session
from hygrolake.functions.clock import ntz
from hygrolake.operators import alerts, quality, ranking, serving, staging, streaks, summaries
from hygrolake.plans import reports
from hygrolake.session import reliable_checkpoint
from hygrolake.sources import tables, upsert
from hygrolake.sources.stored import read_if_exists

MART_NAMES = ["daily_summary", "monthly_summary", "hourly_profile", "extreme_days", "humidity_streaks"]


def _write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_marts(staged: DataFrame, out: str, as_of, order: list[str] = streaks.ORDER, without: tuple[str, ...] = ()) -> None:
    """Replace the five marts under ``out``, leaving out the columns ``without``; humidity runs follow ``order``."""
    spark = staged.sparkSession
    # Daily and hourly marts roll up from one checkpointed pass of hourly cells.
    cells = reliable_checkpoint(summaries.hourly_cells(staged))
    _write_table(summaries.daily_from_cells(cells).drop(*without), f"{out}/daily_summary")
    _write_table(summaries.monthly_summary(staged).drop(*without), f"{out}/monthly_summary")
    _write_table(summaries.profile_from_cells(cells).drop(*without), f"{out}/hourly_profile")
    stored_daily = spark.read.parquet(f"{out}/daily_summary").withColumns({c: F.lit("") for c in without})
    _write_table(ranking.extreme_days(stored_daily, as_of).drop(*without), f"{out}/extreme_days")
    _write_table(streaks.humidity_streaks(staged, order=order).drop(*without), f"{out}/humidity_streaks")


def build_site_marts(spark: SparkSession, raw: DataFrame, out_root: str, as_of) -> DataFrame:
    """Replace the five marts of the whole site, one half-hourly series over all sensors; returns its stored humidity streaks.

    The site's tables have no ``sensor_id``.  Its runs follow UTC time, so that
    the repeated autumn hour does not interleave.  The series has one row per
    half hour however many sensors there are, and is computed once.
    """
    out = out_root.rstrip("/")
    slots = staging.half_hour_readings(staging.stg_readings(raw))
    write_marts(reliable_checkpoint(staging.site_series(slots)), out, as_of, streaks.UTC_ORDER, ("sensor_id",))
    return spark.read.parquet(f"{out}/humidity_streaks")


def build_marts(spark: SparkSession, raw: DataFrame, out_root: str, as_of, view_name: str = "stg_readings") -> DataFrame:
    """Expose staging as a temp view and fully rebuild the five marts under ``out_root``.

    The extreme-days mart is ranked from the *stored* daily table.  Returns one
    row per mart with its stored row count.
    """
    stg = staging.stg_readings(raw)
    stg.createOrReplaceTempView(view_name)
    out = out_root.rstrip("/")
    write_marts(spark.table(view_name), out, as_of)
    counts = [
        spark.read.parquet(f"{out}/{name}").groupBy().count().select(
            F.lit(name).alias("mart"), F.col("count").alias("row_count")
        )
        for name in MART_NAMES
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def run_data_tests(stg: DataFrame, daily: DataFrame, monthly: DataFrame, as_of) -> DataFrame:
    """All ten data tests as (test, failures, status); every test runs even when others fail."""
    nulls = quality.null_counts(stg, "stg_readings", quality.STG_CHECKED).select(
        F.concat(F.lit("not_null_"), F.regexp_replace("column_name", r"\.", "_")).alias("test"), "failures"
    )
    day_nulls = daily.agg(F.count_if(F.col("day").isNull()).cast("long").alias("failures")).select(
        F.lit("not_null_daily_summary_day").alias("test"), "failures"
    )
    month_nulls = monthly.agg(F.count_if(F.col("month").isNull()).cast("long").alias("failures")).select(
        F.lit("not_null_monthly_summary_month").alias("test"), "failures"
    )
    day_repeats = quality.repeated_keys(daily, "daily_summary", "day").agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique_daily_summary_day").alias("test"), "failures"
    )
    month_repeats = (
        quality.repeated_keys(monthly, "monthly_summary", "month")
        .agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit("unique_monthly_summary_month").alias("test"), "failures")
    )
    gaps = quality.recent_gaps(stg, as_of).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("assert_no_recent_gaps").alias("test"), "failures"
    )
    out = nulls
    for part in (day_nulls, month_nulls, day_repeats, month_repeats, gaps):
        out = out.unionByName(part)
    return out.select(
        "test",
        F.col("failures").cast("long").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def quarantine_rejected(spark: SparkSession, raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Append the rows staging drops (with their reason) to a quarantine table; return what was written."""
    rejected = staging.rejected_readings(raw)
    run_path = quarantine_path.rstrip("/")
    rejected.write.mode("append").parquet(run_path)
    return spark.read.parquet(run_path)


DAILY_PARTITION = "year_month"


def with_daily_partition(daily: DataFrame) -> DataFrame:
    """Daily rows with the ``yyyy-MM`` folder they are stored under.

    The daily table has one row per sensor and day, so monthly folders keep
    files large while an upsert still rewrites only the touched months.
    """
    return daily.withColumn(DAILY_PARTITION, F.date_format("day", "yyyy-MM"))


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*summaries.DAILY_COLUMNS)


def upsert_daily(spark: SparkSession, raw: DataFrame, since, daily_path: str) -> DataFrame:
    """Recompute the sensor-days touched by rows received after ``since`` and merge them into the daily table.

    Touched days are recomputed from all of their rows; stored rows of other
    days are left as they are and only the months holding touched days are
    rewritten.  Returns the recomputed rows.
    """
    stg_all = staging.valid_readings(raw).select(
        "*",
        F.col("timestamp").alias("read_at_utc"),
        staging.local_time("timestamp").alias("read_at_local"),
    )
    touched = summaries.touched_days(stg_all, since)
    stg = staging.stg_readings(raw)
    fresh = reliable_checkpoint(
        summaries.daily_summary(
            stg.withColumn("day", F.to_date("read_at_local")).join(touched, ["sensor_id", "day"], "left_semi").drop("day")
        )
    )
    upsert.upsert_partitions(spark, with_daily_partition(fresh), daily_path, ["sensor_id", "day"], DAILY_PARTITION)
    return fresh


def replay_alert_outbox(spark: SparkSession, raw: DataFrame, outbox_path: str) -> DataFrame:
    """Replay the alert over all readings and append one outbox message per alert."""
    bound = alerts.largest_group(raw.where(F.col("timestamp").isNotNull()).select("sensor_id"))
    found = alerts.cooldown_alerts(alerts.threshold_breaches(raw), group_bound=bound)
    out = alerts.outbox_rows(found)
    return append_messages(spark, out, outbox_path)


def append_messages(spark: SparkSession, messages: DataFrame, outbox_path: str) -> DataFrame:
    """Append the messages whose alert the outbox does not hold yet; returns the whole outbox."""
    stored = read_if_exists(spark, outbox_path)
    if stored is not None:
        messages = reliable_checkpoint(messages.join(stored, ["sensor_id", "alert_at"], "left_anti").select(*stored.columns))
    messages.write.mode("append").parquet(outbox_path)
    return spark.read.parquet(outbox_path)


PANEL_COLUMNS = ["panel", "sensor_id", "time", "series", "value", "label"]


def _panel(df: DataFrame, panel: str, values: dict, labels: dict | None = None) -> DataFrame:
    """Unpivot one panel's columns into (panel, sensor_id, time, series, value, label)."""
    labels = labels or {}
    parts = []
    for series, col in values.items():
        label = F.col(labels[series]) if series in labels else F.lit(None).cast("string")
        parts.append(
            df.select(
                F.lit(panel).alias("panel"),
                "sensor_id",
                F.col("time").cast("timestamp_ntz").alias("time"),
                F.lit(series).alias("series"),
                F.col(col).cast("double").alias("value"),
                label.alias("label"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_dashboard(raw: DataFrame, as_of, start, end) -> DataFrame:
    """All thirteen dashboard panels for one range, in one long table.

    Columns: panel, sensor_id, time, series, value (double) and label (a band,
    a rank or an end time).  The intermediates several panels share - the
    daily mart, the hourly profile, the status tiles and the streaks, each at
    most a few rows per sensor and day - are computed once and checkpointed
    (reliably, in the session's checkpoint folder); the panels are then cheap
    projections of them.  Only the short-span branches read staged readings
    again, with the range pushed into the scan.
    """
    stg = staging.stg_readings(raw)
    cells = reliable_checkpoint(summaries.hourly_cells(stg))
    daily = reliable_checkpoint(summaries.daily_from_cells(cells))
    profile = summaries.profile_from_cells(cells)
    status = serving.current_status(None, as_of, latest=serving.latest_from_cells(cells))
    total = serving.totals_from_cells(cells, as_of)
    longest = reliable_checkpoint(streaks.longest_streaks(streaks.humidity_streaks(stg)))
    series = serving.adaptive_series(stg, daily, start, end)
    rolling = serving.adaptive_rolling_means(stg, daily, start, end)
    temp_range = serving.daily_temperature_range(daily, start, end)
    hum_range = serving.daily_humidity_range(daily, start, end)
    heat_t = serving.heatmap_series(profile, "temp_f_avg")
    heat_h = serving.heatmap_series(profile, "humidity_avg")
    extremes = ranking.extreme_days(daily, as_of)
    coldest = ranking.coldest_days_list(extremes).withColumn("time", F.col("day").cast("timestamp_ntz"))
    humid = ranking.most_humid_days_list(extremes).withColumn("time", F.col("day").cast("timestamp_ntz"))
    longest = longest.withColumn("time", F.col("streak_start"))
    panels = [
        _panel(status, "current_temperature", {"temperature_f": "temperature_f"}, {"temperature_f": "temp_band"}),
        _panel(status, "current_humidity", {"humidity_percent": "humidity_percent"}, {"humidity_percent": "humidity_band"}),
        _panel(status.withColumn("time", ntz(as_of)), "minutes_since_last",
               {"minutes": "minutes_since_last"}, {"minutes": "freshness_band"}),
        _panel(total, "total_readings", {"total_readings": "total_readings"}),
        _panel(series, "series_over_time", {"temperature_f": "temperature_f", "humidity_percent": "humidity_percent"}),
        _panel(rolling, "rolling_averages", {c: c for c in ("temp_f_7d", "temp_f_30d", "humidity_7d", "humidity_30d")}),
        _panel(temp_range, "daily_temperature_range", {c: c for c in ("temp_f_min", "temp_f_avg", "temp_f_max")}),
        _panel(hum_range, "daily_humidity_range", {c: c for c in ("humidity_min", "humidity_avg", "humidity_max")}),
        _panel(heat_t, "heatmap_temperature", {"temp_f_avg": "value"}),
        _panel(heat_h, "heatmap_humidity", {"humidity_avg": "value"}),
        _panel(coldest.withColumn("rank_label", F.col("rank").cast("string")), "coldest_days",
               {"temp_f_avg": "temp_f_avg", "temp_f_min": "temp_f_extreme", "humidity_avg": "humidity_avg"},
               {"temp_f_avg": "rank_label", "temp_f_min": "rank_label", "humidity_avg": "rank_label"}),
        _panel(humid.withColumn("rank_label", F.col("rank").cast("string")), "most_humid_days",
               {"humidity_avg": "humidity_avg", "temp_f_avg": "temp_f_avg"},
               {"humidity_avg": "rank_label", "temp_f_avg": "rank_label"}),
        _panel(longest.withColumn("end_label", F.col("streak_end").cast("string")), "humidity_streaks",
               {"duration_hours": "duration_hours", "avg_humidity": "avg_humidity", "peak_humidity": "peak_humidity"},
               {"duration_hours": "end_label", "avg_humidity": "end_label", "peak_humidity": "end_label"}),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out.select(*PANEL_COLUMNS)


# --- runs over a folder of stored tables -------------------------------------------------


def build_marts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    out = session.new_run_dir(spark, "marts")
    return build_marts(spark, tables.readings(spark, tables_dir), out, reports.AS_OF)


def site_marts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    out = session.new_run_dir(spark, "site-marts")
    return build_site_marts(spark, tables.readings(spark, tables_dir), out, reports.AS_OF)


def run_data_tests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    stg = staging.stg_readings(tables.readings(spark, tables_dir))
    return run_data_tests(stg, summaries.daily_summary(stg), summaries.monthly_summary(stg), reports.AS_OF)


def rejected_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    out = session.new_run_dir(spark, "quarantine")
    return quarantine_rejected(spark, tables.readings(spark, tables_dir), f"{out}/rejected_readings")


def incremental_daily_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    session.checkpoint_dir(spark)
    out = session.new_run_dir(spark, "daily-upsert")
    raw = tables.readings(spark, tables_dir)
    daily_path = f"{out}/daily_summary"
    # The stored table as it stood at UPSERT_SINCE: built from the rows received until then.
    before = raw.where(F.col("received_at") <= ntz(reports.UPSERT_SINCE))
    upsert.write_partitioned(
        with_daily_partition(summaries.daily_summary(staging.stg_readings(before))), daily_path, DAILY_PARTITION, ["sensor_id", "day"]
    )
    fresh = upsert_daily(spark, raw, reports.UPSERT_SINCE, daily_path)
    touched = fresh.select("sensor_id", "day")
    return read_daily_table(spark, daily_path).join(touched, ["sensor_id", "day"], "left_semi")


def replay_alert_outbox_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    out = session.new_run_dir(spark, "outbox")
    return replay_alert_outbox(spark, tables.readings(spark, tables_dir), f"{out}/alert_outbox")


def refresh_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    session.checkpoint_dir(spark)
    return refresh_dashboard(tables.readings(spark, tables_dir), reports.AS_OF, reports.RANGE_START, reports.RANGE_END)




def alert_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append one message per alert to a new outbox table; returns what it holds."""
    out = session.new_run_dir(spark, "outbox")
    return append_messages(spark, reports.alert_messages(spark, tables_dir), f"{out}/alert_messages")
