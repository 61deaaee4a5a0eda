"""The humidity alert: trailing 12-hour means, breaches, a 24-hour cooldown, messages.

The alert reads raw readings (no validation); NaN humidity counts as null and
repeated rows count each time.  A breach is an instant whose trailing mean,
over (t - 12 h, t], is strictly above the threshold.  An alert fires at the
first breach and then at each breach at least 24 hours after the previous
*alert*; suppressed breaches do not restart the timer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hygrolake.functions.clock import MICROS_PER_HOUR, epoch_micros, from_epoch_micros, ntz
from hygrolake.functions.text import format_iso_micros
from hygrolake.operators.buckets import DEFAULT_TARGET_ROWS, with_time_buckets
from hygrolake.session import reliable_checkpoint

WINDOW_HOURS = 12
THRESHOLD = 55.0
COOLDOWN_HOURS = 24


def _humidity_value():
    h = F.col("humidity_percent")
    return F.when(F.isnan(h), F.lit(None).cast("double")).otherwise(h)


def trailing_mean(raw: DataFrame, as_of, hours: float = WINDOW_HOURS) -> DataFrame:
    """Per sensor, mean raw humidity over rows timed strictly after ``as_of - hours`` (no upper bound)."""
    since = ntz(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(hours * 60)))
    recent = raw.where(F.col("timestamp") > since).select("sensor_id", _humidity_value().alias("_h"))
    return (
        recent.groupBy("sensor_id")
        .agg(F.avg("_h").alias("avg_humidity"), F.count("_h").alias("n_values"))
        .where(F.col("n_values") > 0)
    )


def alert_check_now(raw: DataFrame, as_of, hours: float = WINDOW_HOURS, threshold: float = THRESHOLD) -> DataFrame:
    """The check after an insert: the trailing mean now, and whether it calls for an alert."""
    return trailing_mean(raw, as_of, hours).select(
        "sensor_id", "avg_humidity", (~F.isnan("avg_humidity") & (F.col("avg_humidity") > F.lit(threshold))).alias("alert")
    )


# Exact sums of humidity: doubles are summed as their shortest decimal text.
EXACT = "decimal(36,16)"
ORDINARY = 1e9  # humidity below this is summed as it is
DECADES = 10  # larger values are summed apart, in classes of this many powers of ten
INFINITE = -1


def _size_class(h: Column) -> Column:
    """Null for null and ordinary values, else the power of ten by which a value is divided to be summed, or ``INFINITE``."""
    size = F.abs(h)
    power = F.floor((F.log10(size) + 1) / DECADES).cast("int") * DECADES
    return F.when(size == float("inf"), INFINITE).when(size >= ORDINARY, power)


def _humidity_parts(h: Column, classes: list[int]) -> dict[float, Column]:
    """Humidity split into columns whose sums are exact: factor of the column -> its share of the value.

    Infinite values are counted, under the factors plus and minus infinity.
    """
    parts = {1.0: F.when(_size_class(h).isNull(), h)}
    for power in sorted(classes):
        if power == INFINITE:
            parts |= {limit: F.when(h == limit, 1.0) for limit in (float("inf"), -float("inf"))}
        else:
            parts[float(f"1e{power}")] = F.when(_size_class(h) == power, h / float(f"1e{power}"))
    return {factor: part.cast(EXACT) for factor, part in parts.items()}


def trailing_means(
    raw: DataFrame,
    hours: float = WINDOW_HOURS,
    threshold: float = THRESHOLD,
    bucket_hours: float = 24,
    target_rows=DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """The trailing mean over (t - hours, t] of every (sensor, distinct timestamp) that has one, and whether it ``exceeds`` the threshold.

    The window sum is a difference of exact prefix sums, so no partition
    needs a whole window of rows:

    1. rows are summed per (sensor, timestamp) in decimals (repeated rows
       collapse map-side), and these sums are checkpointed, so that the
       readings are not read again for each of the next steps;
    2. each instant t adds a probe at t - hours to the same timeline; inside
       (sensor, time bucket) partitions - crowded buckets split - a running
       sum gives every instant and probe its prefix within the bucket
       (an instant exactly at a probe's time counts as before it, so it
       falls outside that window);
    3. per-bucket totals become per-sensor offsets, turning bucket prefixes
       into prefixes over the sensor's whole history;
    4. each instant meets its probe in a group of (sensor, t), and the
       window's sum and count are the differences of their prefixes.

    The comparison with the threshold is made on the exact sums; the mean is
    returned as a double.  Humidity may be any double: very large values are
    summed in columns of their own, which exist only if the readings have such
    values.  A window with infinite values has an infinite mean, and none if
    they have both signs.
    """
    span = int(hours * MICROS_PER_HOUR)
    timed = raw.where(F.col("timestamp").isNotNull()).select("sensor_id", "timestamp", _humidity_value().alias("_h"))
    classes = timed.agg(F.collect_set(_size_class(F.col("_h")))).first()[0]
    parts = _humidity_parts(F.col("_h"), classes)
    names = {factor: f"_s{i}" for i, factor in enumerate(parts)}
    sums = [*names.values(), "_n"]
    zero = F.lit(0).cast(EXACT)
    instants = reliable_checkpoint(
        timed.groupBy("sensor_id", "timestamp")
        .agg(*[F.coalesce(F.sum(part), zero).alias(names[factor]) for factor, part in parts.items()], F.count("_h").alias("_n"))
        .select("sensor_id", epoch_micros("timestamp").alias("_origin"), *sums)
    )
    probes = instants.select(
        "sensor_id",
        (F.col("_origin") - F.lit(span)).alias("_time"),
        F.lit(1).alias("_kind"),
        "_origin",
        *[(F.col(c) * 0).cast(instants.schema[c].dataType).alias(c) for c in sums],
    )
    events = instants.select("sensor_id", F.col("_origin").alias("_time"), F.lit(0).alias("_kind"), "_origin", *sums).unionByName(probes)
    bucketed = with_time_buckets(events, "_time", bucket_hours, target_rows, is_micros=True)
    w = (
        Window.partitionBy("sensor_id", "_bucket")
        .orderBy("_time", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = bucketed.select("sensor_id", "_bucket", "_kind", "_origin", *[F.sum(c).over(w).alias(c) for c in sums])
    totals = bucketed.groupBy("sensor_id", "_bucket").agg(*[F.sum(c).alias(c) for c in sums])
    wb = Window.partitionBy("sensor_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("sensor_id", "_bucket", *[F.coalesce(F.sum(c).over(wb), F.lit(0)).alias(f"{c}_before") for c in sums])
    prefix = local.join(offsets, ["sensor_id", "_bucket"])
    # The instant's prefix less its probe's.
    signed = [F.when(F.col("_kind") == 0, total).otherwise(-total).alias(c) for c in sums for total in [F.col(c) + F.col(f"{c}_before")]]
    window = prefix.select("sensor_id", "_origin", *signed).groupBy("sensor_id", "_origin").agg(*[F.sum(c).alias(c) for c in sums])

    ordinary = F.col(names[1.0])
    mean = ordinary.cast("double") / F.col("_n")
    exceeds = ordinary > F.lit(threshold).cast(EXACT) * F.col("_n").cast("decimal(20,0)")
    large = {factor: F.col(c) for factor, c in names.items() if factor != 1.0 and abs(factor) != float("inf")}
    if large:
        total = ordinary.cast("double")
        for factor, part in large.items():
            total = total + part.cast("double") * factor
        some = F.greatest(*[F.abs(part) for part in large.values()], F.lit(0)) != 0
        mean = F.when(some, total / F.col("_n")).otherwise(mean)
        exceeds = F.when(some, mean > threshold).otherwise(exceeds)
    has_mean = F.col("_n") > 0
    if INFINITE in classes:
        up, down = (F.col(names[limit]) > 0 for limit in (float("inf"), -float("inf")))
        mean = F.when(up, float("inf")).when(down, -float("inf")).otherwise(mean)
        exceeds = up | (~down & exceeds)
        has_mean = has_mean & ~(up & down)
    return window.where(has_mean).select(
        "sensor_id", from_epoch_micros("_origin").alias("timestamp"), mean.alias("avg_humidity"), exceeds.alias("exceeds")
    )


def threshold_breaches(raw: DataFrame, **options) -> DataFrame:
    """Every (sensor, distinct timestamp) whose trailing mean exceeds the threshold; ``options`` as for :func:`trailing_means`."""
    return trailing_means(raw, **options).where("exceeds").drop("exceeds")


def alert_episodes(means: DataFrame, alerts: DataFrame, silence_hours: float = WINDOW_HOURS, bucket_hours: float = 24 * 7, target_rows=DEFAULT_TARGET_ROWS) -> DataFrame:
    """Spells of elevated humidity, each with its recovery, its peak and the alerts sent during it.

    ``means`` are the :func:`trailing_means` of all times and ``alerts`` the
    :func:`cooldown_alerts` of their breaches.  A spell is a run of breaches
    that neither a lower mean nor ``silence_hours`` without readings interrupt.
    Times are compared inside time buckets, each of which learns from one row
    per bucket what lies next to it.  The part of a spell in one bucket becomes
    one row; these rows and the alerts, in time order, are then joined to spells.
    """
    silence = int(silence_hours * MICROS_PER_HOUR)
    times = means.select("sensor_id", epoch_micros("timestamp").alias("_t"), "avg_humidity", "exceeds")
    times = with_time_buckets(times, "_t", bucket_hours, target_rows, is_micros=True)
    # A time and whether it exceeds in one number, which sorts like the time.
    point = F.col("_t") * 2 + F.col("exceeds").cast("long")
    edges = times.groupBy("sensor_id", "_bucket").agg(F.min("_t").alias("_first"), F.max(point).alias("_last"))
    next_to = Window.partitionBy("sensor_id").orderBy("_bucket")
    edges = edges.select("sensor_id", "_bucket", F.lag("_last").over(next_to).alias("_left"), F.lead("_first").over(next_to).alias("_right"))
    inside = Window.partitionBy("sensor_id", "_bucket").orderBy("_t")
    known = times.join(edges, ["sensor_id", "_bucket"]).select(
        "sensor_id",
        "_bucket",
        "_t",
        "avg_humidity",
        "exceeds",
        F.coalesce(F.lag(point).over(inside), F.col("_left")).alias("_before"),
        F.coalesce(F.lead("_t").over(inside), F.col("_right"), F.col("_t") + silence).alias("_after"),
    )
    follows = (F.col("_before") % 2 != 0) & (F.col("_t") - F.shiftright("_before", 1) < silence)
    breaches = known.where("exceeds").withColumn("_starts", (~F.coalesce(follows, F.lit(False))).cast("long"))
    parts = (
        breaches.withColumn("_part", F.sum("_starts").over(inside))
        .groupBy("sensor_id", "_bucket", "_part")
        .agg(
            F.min("_t").alias("_t"),
            F.max("_starts").alias("_starts"),
            F.max("_t").alias("_last"),
            F.max("_after").alias("_after"),
            F.max("avg_humidity").alias("_peak"),
            F.count("*").alias("_breaches"),
        )
        .drop("_bucket", "_part")
    )
    sent = alerts.select("sensor_id", epoch_micros("alert_at").alias("_t"), F.lit(0).cast("long").alias("_starts"), F.lit(1).alias("_sent"))
    so_far = Window.partitionBy("sensor_id").orderBy("_t", F.col("_sent").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spells = (
        parts.unionByName(sent, allowMissingColumns=True)
        .withColumn("_spell", F.sum("_starts").over(so_far))
        .groupBy("sensor_id", "_spell")
        .agg(
            F.min("_t").alias("_start"),
            F.max("_last").alias("_last"),
            F.max("_after").alias("_after"),
            F.max("_peak").alias("peak_avg_humidity"),
            F.sum("_breaches").alias("breaches"),
            F.count("_sent").alias("alerts"),
        )
    )
    recovered = F.when(F.col("_after") - F.col("_last") < silence, F.col("_after"))
    return spells.select(
        "sensor_id",
        from_epoch_micros("_start").alias("started_at"),
        from_epoch_micros("_last").alias("last_breach_at"),
        from_epoch_micros(recovered).alias("recovered_at"),
        "peak_avg_humidity",
        "breaches",
        "alerts",
    )


# --- cooldown -------------------------------------------------------------------


def _cooldown_scan(breaches: DataFrame, cooldown: int) -> DataFrame:
    """Sequential scan per sensor; only used when every sensor's breach count is known to be bounded.

    The group function is self-contained so that it is shipped to the Python
    workers by value.
    """

    def per_sensor(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_t", kind="mergesort")
        times = pdf["_t"].to_numpy()
        # Jump from each alert straight to the first breach a cooldown later.
        picked = []
        i = 0
        while i < len(times):
            picked.append(i)
            i = int(np.searchsorted(times, times[i] + cooldown, side="left"))
        return pdf.iloc[picked][["sensor_id", "_t", "avg_humidity"]]

    prepared = breaches.select("sensor_id", epoch_micros("timestamp").alias("_t"), "avg_humidity")
    out = prepared.groupBy("sensor_id").applyInPandas(
        per_sensor, schema="sensor_id string, _t long, avg_humidity double"
    )
    return out.select("sensor_id", from_epoch_micros("_t").alias("alert_at"), "avg_humidity")


def _next_breach(b: DataFrame, cooldown: int, bucket_width: int, target_rows=DEFAULT_TARGET_ROWS) -> DataFrame:
    """For each breach time t, the first breach of the same sensor at or after t + cooldown.

    Probes at t + cooldown are merged with the breaches inside time buckets; a
    probe with no later breach in its own bucket takes the first breach of the
    next non-empty bucket, from one summary row per bucket.
    """
    probes = b.select("sensor_id", (F.col("_t") + F.lit(cooldown)).alias("_time"), F.col("_t").alias("_origin"))
    points = b.select("sensor_id", F.col("_t").alias("_time"), F.lit(None).cast("long").alias("_origin"))
    merged = with_time_buckets(
        points.unionByName(probes), "_time", bucket_width / MICROS_PER_HOUR, target_rows, is_micros=True
    )
    is_probe = F.col("_origin").isNotNull()
    # Descending time, breaches before probes at equal time: a running minimum then
    # gives the first breach at or after each probe inside its bucket.
    w = (
        Window.partitionBy("sensor_id", "_bucket")
        .orderBy(F.col("_time").desc(), F.col("_origin").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inside = merged.withColumn("_in", F.min(F.when(~is_probe, F.col("_time"))).over(w))
    buckets = merged.groupBy("sensor_id", "_bucket").agg(F.min(F.when(~is_probe, F.col("_time"))).alias("_first"))
    wb = Window.partitionBy("sensor_id").orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = buckets.select("sensor_id", "_bucket", F.min("_first").over(wb).alias("_after"))
    return (
        inside.where(is_probe)
        .join(later, ["sensor_id", "_bucket"], "left")
        .select("sensor_id", F.col("_origin").alias("_t"), F.coalesce("_in", "_after").alias("_j"))
    )


def _cooldown_doubling(breaches: DataFrame, cooldown: int, bucket_width: int, target_rows=DEFAULT_TARGET_ROWS) -> DataFrame:
    """Alerts as the orbit of "next breach at least a cooldown later" from each sensor's first breach.

    The orbit is found by pointer doubling: after round k the set S holds the
    first 2^k alerts and J maps each breach to the breach 2^k steps ahead.  It
    takes about log2(alerts per sensor) rounds of joins, each cut from the
    previous lineage with a reliable checkpoint.
    """
    b = breaches.select("sensor_id", epoch_micros("timestamp").alias("_t"), "avg_humidity")
    jump = reliable_checkpoint(_next_breach(b, cooldown, bucket_width, target_rows))
    found = reliable_checkpoint(b.groupBy("sensor_id").agg(F.min("_t").alias("_t")))
    frontier = found
    while True:
        step = (
            frontier.join(jump, ["sensor_id", "_t"])
            .where(F.col("_j").isNotNull())
            .select("sensor_id", F.col("_j").alias("_t"))
        )
        step = reliable_checkpoint(step)
        if step.isEmpty():
            break
        found = reliable_checkpoint(found.unionByName(step))
        frontier = found
        a, c = jump.alias("a"), jump.alias("c")
        jump = (
            a.join(c, (F.col("a.sensor_id") == F.col("c.sensor_id")) & (F.col("a._j") == F.col("c._t")), "left")
            .select(F.col("a.sensor_id").alias("sensor_id"), F.col("a._t").alias("_t"), F.col("c._j").alias("_j"))
        )
        jump = reliable_checkpoint(jump)
    return found.join(b, ["sensor_id", "_t"]).select(
        "sensor_id", from_epoch_micros("_t").alias("alert_at"), "avg_humidity"
    )


def largest_group(df: DataFrame, key: str = "sensor_id") -> int:
    """Row count of the largest ``key`` group of ``df`` (one aggregate over the key column only)."""
    return df.groupBy(key).count().agg(F.max("count")).first()[0] or 0


def cooldown_alerts(
    breaches: DataFrame,
    cooldown_hours: float = COOLDOWN_HOURS,
    max_group_rows: int = 5_000_000,
    group_bound: int | None = None,
    target_rows=DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Apply the cooldown to breaches (sensor_id, timestamp, avg_humidity) -> (sensor_id, alert_at, avg_humidity).

    When every sensor has at most ``max_group_rows`` breaches, each sensor is
    scanned in one pandas group; otherwise the distributed pointer-doubling
    plan runs, which no sensor's size can break.  Both give the same alerts.
    The group size is measured on ``breaches`` unless the caller passes a
    proven upper bound, such as the largest per-sensor row count of the
    readings the breaches come from.
    """
    cooldown = int(cooldown_hours * MICROS_PER_HOUR)
    if cooldown <= 0:
        raise ValueError("cooldown_hours must be positive")
    largest = group_bound if group_bound is not None else largest_group(breaches)
    if largest <= max_group_rows:
        return _cooldown_scan(breaches, cooldown)
    return _cooldown_doubling(breaches, cooldown, bucket_width=cooldown, target_rows=target_rows)


def one_decimal(x: Column) -> Column:
    """A number of at least 1, or 0, with one decimal, rounded from the exact value of the double, exact halves to the even digit.

    The part after the point is a whole number of 2**-52, so its tenths are exact in integers.
    From 2**52 on, where doubles have no such part, the text has the double's own digits and then zeros.
    """
    small = F.least(x, F.lit(2.0**52))
    whole = F.floor(small)
    scaled = ((small - whole) * F.lit(2.0**52)).cast("long") * 10
    digit, rest, half = F.shiftright(scaled, 52), scaled.bitwiseAND(F.lit(2**52 - 1)), F.lit(2**51)
    tenths = whole.cast("decimal(20,0)") * 10 + digit + ((rest > half) | ((rest == half) & (digit % 2 == 1))).cast("int")
    text = (tenths.cast("decimal(24,0)") / F.lit(10).cast("decimal(2,0)")).cast("decimal(24,1)").cast("string")
    return F.when(x < 2.0**52, text).otherwise(F.format_string("%.1f", x))


def message_columns(hours: float = WINDOW_HOURS, threshold: float = THRESHOLD):
    """(subject, body) expressions over an alert row (sensor_id, alert_at, avg_humidity)."""
    mean_text = one_decimal(F.col("avg_humidity"))
    body = F.concat_ws(
        "\n",
        F.lit("Humidity has been elevated."),
        F.concat(F.lit(f"{int(hours)}-hour rolling average: "), mean_text, F.lit("%")),
        F.lit(f"Threshold: {threshold:.1f}%"),
        F.concat(F.lit("Detected at: "), format_iso_micros("alert_at")),
    )
    subject = F.concat(F.lit("High humidity: "), F.col("sensor_id"))
    return subject.alias("subject"), body.alias("body")


def alert_messages(alerts: DataFrame, hours: float = WINDOW_HOURS, threshold: float = THRESHOLD) -> DataFrame:
    """One outbox message per alert: subject and a four-line body."""
    return alerts.select("sensor_id", "alert_at", *message_columns(hours, threshold))


def outbox_rows(alerts: DataFrame, hours: float = WINDOW_HOURS, threshold: float = THRESHOLD) -> DataFrame:
    """Alerts with their messages, as stored in the outbox."""
    return alerts.select("sensor_id", "alert_at", "avg_humidity", *message_columns(hours, threshold))
