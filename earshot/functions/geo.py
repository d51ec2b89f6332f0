"""Grid cells and hour buckets, the units of weather lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grid resolution of a weather cell, in decimal places of a degree (0.1 deg).
GRID_DECIMALS = 1


def grid_bucket(coordinate: Column | str, rounding: str = "half_up", decimals: int = GRID_DECIMALS) -> Column:
    """Snap a coordinate to the 0.1-degree grid.

    ``half_up`` rounds half away from zero on the shortest decimal form of the
    double (42.25 -> 42.3, -71.25 -> -71.3), the rule the warehouse applies;
    ``half_even`` is the banker's rule some dataframe libraries use.
    NULL stays NULL.
    """
    c = F.col(coordinate) if isinstance(coordinate, str) else coordinate
    if rounding == "half_up":
        return F.round(c, decimals)
    if rounding == "half_even":
        return F.bround(c, decimals)
    raise ValueError(f"unknown rounding rule: {rounding}")


def hour_bucket(ts: Column | str) -> Column:
    """Floor a timestamp to its UTC hour, written like ``2026-03-21T14:00:00Z``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.date_trunc("hour", c), "yyyy-MM-dd'T'HH:mm:ss'Z'")
