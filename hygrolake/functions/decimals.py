"""Two-place decimal measures and exact means.

Measures are stored as ``decimal(5,2)``.  A mean of such values is the exact
rational ``sum / count`` rounded half away from zero to two places.  Spark's
``avg`` on decimals rounds the quotient to six places first and casting that
back to two places rounds a second time, which is wrong for groups of more
than about ten thousand values.  These helpers sum unscaled cents as longs and
round with integer arithmetic instead, which is exact and associative, so the
partial (map-side) aggregation and any window frame give identical results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double whose shortest decimal text is 999.995 or more rounds to 1000.00,
# which decimal(5,2) cannot hold.
_DEC52_LIMIT = 999.995


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_dec2(c) -> Column:
    """Double -> decimal(5,2), rounding the shortest decimal text half away from zero.

    NaN becomes null; a value that does not fit makes the query fail, whatever
    the session's ANSI setting.
    """
    x = _col(c)
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("decimal(5,2)"))
        .when(
            F.abs(x) >= F.lit(_DEC52_LIMIT),
            F.raise_error(F.concat(F.lit("value does not fit decimal(5,2): "), x.cast("string"))).cast(
                "decimal(5,2)"
            ),
        )
        .otherwise(x.cast("decimal(5,2)"))
    )


def cents(c) -> Column:
    """Unscaled value (hundredths) of a decimal(5,2) column as a long."""
    return (_col(c) * F.lit(100)).cast("long")


def _rounded_quotient(total: Column, n: Column) -> Column:
    """round_half_away_from_zero(total / n) for longs, with exact integer arithmetic."""
    num = F.abs(total) * F.lit(2) + n
    den = n * F.lit(2)
    exact_multiple = (num - F.pmod(num, den)).cast("decimal(38,0)")
    q = (exact_multiple / den.cast("decimal(38,0)")).cast("long")
    return F.when(total < 0, -q).otherwise(q)


def mean_from_cents(total_cents, n) -> Column:
    """Exact mean of two-place decimals from their summed cents and count, as decimal(5,2).

    Null when ``n`` is 0 or null.
    """
    total = _col(total_cents)
    cnt = _col(n)
    q = _rounded_quotient(total, cnt)
    value = (q.cast("decimal(18,0)") / F.lit(100)).cast("decimal(5,2)")
    return F.when(cnt.isNull() | (cnt == 0), F.lit(None).cast("decimal(5,2)")).otherwise(value)


def mean_from_cents_double(total_cents, n) -> Column:
    """The same rounded mean, returned as a double."""
    return mean_from_cents(total_cents, n).cast("double")
