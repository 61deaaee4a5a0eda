"""Text in and out of the bronze CSV files.

Timestamps are ISO-8601: ``YYYY-MM-DD``, ``T`` or a space, ``HH:MM:SS``, an
optional fraction of one to six digits and an optional ``Z`` or ``+HH:MM`` /
``-HH:MM`` offset.  Text with an offset names an instant and is converted to
naive UTC; text without one is taken as UTC.  Anything else, or a date or time
that does not exist (30 February, hour 25), parses to null.  Parsing is done
with a regular expression and ``try_make_timestamp_ntz`` so it stays in the
JVM and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?(Z|([+-])(\d{2}):(\d{2}))?\z"
)
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_utc(c) -> Column:
    """ISO-8601 text -> naive UTC ``timestamp_ntz``; null when the text is not a valid time.

    One regular expression validates the layout; the fields then sit at fixed
    positions (the fraction and offset are read from the ends of the text), so
    a line costs a single regex evaluation.
    """
    text = _col(c)
    shape_ok = F.coalesce(text.rlike(ISO_TIMESTAMP_PATTERN), F.lit(False))

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    n = F.length(text)
    has_z = text.endswith("Z")
    sign = F.substring(text, -6, 1)
    has_offset = (n >= 25) & ((sign == "+") | (sign == "-"))
    zone_len = F.when(has_z, 1).when(has_offset, 6).otherwise(0)
    # Characters after the seconds and before the zone: "" or ".f" to ".ffffff".
    fraction = F.substring(text, 21, 6)
    fraction = F.when(n - zone_len > 19, F.substring(fraction, 1, n - zone_len - 20)).otherwise(F.lit(""))
    seconds = F.concat(F.substring(text, 18, 2), F.lit("."), F.rpad(fraction, 6, "0")).try_cast("decimal(8,6)")
    off_h = F.substring(text, -5, 2).try_cast("int")
    off_m = F.substring(text, -2, 2).try_cast("int")
    offset_minutes = F.when(has_offset, (off_h * 60 + off_m) * F.when(sign == "-", -1).otherwise(1)).otherwise(0)
    offset_ok = ~has_offset | ((off_h <= 23) & (off_m <= 59))
    ok = shape_ok & (part(18, 2) <= 59) & (part(1, 4) >= 1) & offset_ok
    wall = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds)
    utc = wall - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes, F.lit(0))
    return F.when(ok, utc).otherwise(F.lit(None).cast("timestamp_ntz"))


def number_text_valid(c) -> Column:
    """True for null, empty, ``nan`` in any case, or a decimal number with optional sign and exponent."""
    text = _col(c)
    return (
        text.isNull()
        | (text == "")
        | (F.lower(text) == "nan")
        | F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))
    )


def parse_number(c) -> Column:
    """Number text -> double: ``nan`` (any case) is NaN, empty or null is null, bad text is null."""
    text = _col(c)
    return (
        F.when(text.isNull() | (text == ""), F.lit(None).cast("double"))
        .when(F.lower(text) == "nan", F.lit(float("nan")))
        .when(text.rlike(NUMBER_PATTERN), text.cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def format_iso_micros(c) -> Column:
    """``timestamp_ntz`` -> ``yyyy-MM-ddTHH:mm:ss.SSSSSS`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def format_number(c) -> Column:
    """Double -> text that reads back as the same double; NaN as ``nan``, null stays null."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit("nan")).otherwise(x.cast("string"))
