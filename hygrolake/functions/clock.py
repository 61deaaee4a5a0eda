"""Explicit clocks: every "now" is a parameter, passed as a naive UTC literal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def as_datetime(value) -> dt.datetime:
    """A naive UTC ``datetime`` from a ``datetime`` or ISO-8601 text (offsets applied)."""
    if isinstance(value, dt.datetime):
        d = value
    elif isinstance(value, dt.date):
        d = dt.datetime(value.year, value.month, value.day)
    else:
        d = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if d.tzinfo is not None:
        d = d.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return d


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session and Python time zones."""
    d = as_datetime(value)
    return F.lit(d.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


_EPOCH = "1970-01-01 00:00:00"


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a naive UTC timestamp (no time zone involved)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), x)


def from_epoch_micros(c) -> Column:
    """Naive UTC timestamp from microseconds since 1970-01-01."""
    x = F.col(c) if isinstance(c, str) else c
    return F.timestamp_add("MICROSECOND", x, F.lit(_EPOCH).cast("timestamp_ntz"))
