"""Continuous humidity alerts with per-sensor state.

Readings arrive in ``received_at`` order (ties by timestamp, then humidity).
Per sensor the state holds the greatest timestamp seen (``newest``), a buffer
of the rows of the last 24 hours before it and the alerts of the last 36
hours before it - exactly what later rows can still need, so the state stays
bounded however long the stream runs.  An arriving row timed at or before
``newest - 12 h`` is ignored; otherwise it joins the buffer and is evaluated:
its mean over (t - 12 h, t] above the threshold is a breach, and a breach
alerts unless an emitted alert lies less than 24 hours before it (or at or
after it).  Alerts are never withdrawn.

The state lives in the streaming checkpoint, and alerts go to a Parquet
outbox through the exactly-once file sink, so a stop and restart neither
repeats nor loses an alert.  The size of one micro-batch (and so of one
sensor's group in it) is bounded by the source's files per trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from hygrolake.functions.clock import MICROS_PER_HOUR, epoch_micros, from_epoch_micros
from hygrolake.operators.alerts import COOLDOWN_HOURS, THRESHOLD, WINDOW_HOURS, outbox_rows

STATE_SCHEMA = T.StructType(
    [
        T.StructField("newest", T.LongType()),
        T.StructField("buf_t", T.ArrayType(T.LongType())),
        T.StructField("buf_h", T.ArrayType(T.DoubleType())),
        T.StructField("alerts", T.ArrayType(T.LongType())),
    ]
)
OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("_t", T.LongType()),
        T.StructField("avg_humidity", T.DoubleType()),
    ]
)


def alert_step(window: int, threshold: float, cooldown: int, buffer_rows: int = 10_000):
    """The per-sensor state update, self-contained so it ships to Python workers by value.

    The buffer is kept sorted by time with prefix sums of humidity (exact
    decimals of each value's shortest text) and of non-null counts, so an
    in-order row costs two binary searches and an append; a late row is
    inserted and the prefix sums are rebuilt from its position.  Whenever the
    buffer has doubled, from ``buffer_rows`` on, the rows that have left the
    last 24 hours are dropped, so a long micro-batch needs no more memory for
    it than a short one.  The breach
    test compares the exact window sum with threshold x count, the same rule
    as the batch breaches.  Infinite values are counted apart.
    """

    def step(key, chunks, state):
        import bisect
        import math
        from decimal import Decimal, localcontext

        import numpy as np
        import pandas as pd

        frames = [c for c in chunks if len(c)]
        if state.exists:
            newest, buf_t, buf_h, alerts = state.get
            times = [int(v) for v in (buf_t or [])]
            values = [None if v is None or v != v else float(v) for v in (buf_h or [])]
            alerts = [int(a) for a in (alerts or [])]
        else:
            newest, times, values, alerts = None, [], [], []
        out_t, out_h = [], []
        if frames:
            with localcontext() as ctx:
                ctx.prec = 1000  # holds sums of any doubles exactly
                limit = Decimal(repr(float(threshold)))

                def add(v):
                    finite = v is not None and math.isfinite(v)
                    sums.append(sums[-1] + (Decimal(repr(v)) if finite else 0))
                    counts.append(counts[-1] + (v is not None))
                    rises.append(rises[-1] + (v == math.inf))
                    drops.append(drops[-1] + (v == -math.inf))

                def rebuild(start):
                    for prefix in (sums, counts, rises, drops):
                        del prefix[start + 1 :]
                    for v in values[start:]:
                        add(v)

                sums, counts, rises, drops = [Decimal(0)], [0], [0], [0]
                rebuild(0)
                full = max(buffer_rows, 2 * len(times))
                pdf = pd.concat(frames, ignore_index=True)
                pdf = pdf.sort_values(["_r", "_t", "_h"], kind="mergesort", na_position="first")
                for t, h in zip(pdf["_t"].to_numpy(), pdf["_h"].to_numpy(dtype=np.float64)):
                    t = int(t)
                    h = None if h != h else float(h)
                    if newest is not None and t <= newest - window:
                        continue
                    if not times or t >= times[-1]:
                        times.append(t)
                        values.append(h)
                        add(h)
                    else:
                        pos = bisect.bisect_right(times, t)
                        times.insert(pos, t)
                        values.insert(pos, h)
                        rebuild(pos)
                    newest = t if newest is None else max(newest, t)
                    lo = bisect.bisect_right(times, t - window)
                    hi = bisect.bisect_right(times, t)
                    n = counts[hi] - counts[lo]
                    total = sums[hi] - sums[lo]
                    up, down = rises[hi] > rises[lo], drops[hi] > drops[lo]
                    exceeds = not down if up else n and not down and total > limit * n
                    if exceeds and not any(a > t - cooldown for a in alerts):
                        alerts.append(t)
                        out_t.append(t)
                        out_h.append(math.inf if up else float(total) / n)
                    if len(times) >= full:
                        # Rows that no later one can need; the prefix sums are only ever subtracted.
                        keep = bisect.bisect_right(times, newest - 2 * window)
                        for kept in (times, values, sums, counts, rises, drops):
                            del kept[:keep]
                        alerts = [a for a in alerts if a > newest - (window + cooldown)]
                        full = max(buffer_rows, 2 * len(times))
            keep = bisect.bisect_right(times, newest - 2 * window)
            times, values = times[keep:], values[keep:]
            alerts = [a for a in alerts if a > newest - (window + cooldown)]
            state.update((int(newest), times, values, alerts))
        yield pd.DataFrame({"sensor_id": [key[0]] * len(out_t), "_t": out_t, "avg_humidity": out_h})

    return step


def alert_stream(
    readings: DataFrame,
    hours: float = WINDOW_HOURS,
    threshold: float = THRESHOLD,
    cooldown_hours: float = COOLDOWN_HOURS,
) -> DataFrame:
    """Streaming alerts (sensor_id, alert_at, avg_humidity) from a streaming readings DataFrame."""
    h = F.col("humidity_percent")
    prepared = readings.where(F.col("timestamp").isNotNull()).select(
        "sensor_id",
        epoch_micros("timestamp").alias("_t"),
        epoch_micros("received_at").alias("_r"),
        F.when(F.isnan(h), F.lit(None).cast("double")).otherwise(h).alias("_h"),
    )
    step = alert_step(int(hours * MICROS_PER_HOUR), float(threshold), int(cooldown_hours * MICROS_PER_HOUR))
    alerts = prepared.groupBy("sensor_id").applyInPandasWithState(
        step, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return alerts.select("sensor_id", from_epoch_micros("_t").alias("alert_at"), "avg_humidity")


def stream_alerts(
    readings: DataFrame,
    outbox_path: str,
    checkpoint: str,
    available_now: bool = True,
    hours: float = WINDOW_HOURS,
    threshold: float = THRESHOLD,
    cooldown_hours: float = COOLDOWN_HOURS,
) -> StreamingQuery:
    """Run the alert stream into a Parquet outbox: each alert with its message subject and body."""
    alerts = alert_stream(readings, hours, threshold, cooldown_hours)
    writer = (
        outbox_rows(alerts, hours, threshold)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", outbox_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()
