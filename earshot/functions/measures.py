"""Aggregate measures with exact rounding.

Sums and means of the marts are rounded half away from zero from the exact
value, not from a floating-point running sum whose result depends on the
order rows were added in. Durations are summed as integers; temperatures are
summed as decimals and the rounded mean is taken with integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60000


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def minutes_from_ms_sum(ms_sum: Column) -> Column:
    """Exact ``round(sum_ms / 60000, 2)`` as a double; NULL stays NULL."""
    return F.round(ms_sum.cast("decimal(20,0)") / F.lit(MS_PER_MINUTE).cast("decimal(20,0)"), 2).cast("double")


def minutes_listened(ms: Column | str) -> Column:
    """Sum of full track durations in minutes, 2 decimals; NULL when every input is NULL."""
    return minutes_from_ms_sum(F.sum(_c(ms)))


def rounded_mean(name: str, decimals: int = 1) -> Column:
    """Mean of the non-NULL values of column ``name``, rounded half away from zero.

    The values are summed as decimals with six places (exact for values
    stored with up to six), and ``round(S / n, d)`` is taken as
    ``sign(S) * ((2 * |S| * 10^d + n) div (2 * n)) / 10^d`` with integral
    division, so the result is exact and does not depend on the order rows
    were summed in. NULL when there is no value.
    """
    v = f"CAST(`{name}` AS DECIMAL(24,6))"
    return rounded_ratio(f"sum({v})", f"count({v})", decimals)


def rounded_ratio(total: str, count: str, decimals: int = 1) -> Column:
    """The mean for a decimal ``total`` and a ``count``, both SQL expressions, rounded as in ``rounded_mean``."""
    scale = 10**decimals
    return F.expr(
        f"CASE WHEN coalesce({count}, 0) = 0 THEN CAST(NULL AS DOUBLE) "
        f"ELSE signum({total}) * CAST((abs({total}) * {2 * scale} + {count}) div (2 * {count}) AS DOUBLE)"
        f" / CAST({scale} AS DOUBLE) + CAST(0 AS DOUBLE) END"
    )


def temperature_bucket(temp: Column | str) -> Column:
    """Nearest multiple of 10 degrees, halves away from zero (45 -> 50, -5 -> -10)."""
    return (F.round(_c(temp) / F.lit(10.0), 0) * F.lit(10.0)).cast("double")
