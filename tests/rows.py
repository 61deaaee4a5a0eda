"""Builders for small made-up inputs."""

from __future__ import annotations

import datetime as dt

from hygrolake.sources.tables import READINGS_SCHEMA

BASE = dt.datetime(2024, 1, 1)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def readings(spark, rows):
    """rows: (sensor_id, timestamp, temperature_c, temperature_f, humidity_percent[, received_at])."""
    full = []
    for r in rows:
        sensor, t, c, f, h = r[:5]
        received = r[5] if len(r) > 5 else (t if t is not None else BASE)
        full.append((sensor, t, c, f, h, received))
    return spark.createDataFrame(full, READINGS_SCHEMA)


def hours(n: float) -> dt.timedelta:
    return dt.timedelta(hours=n)
