"""Calendar parts of a play, all in UTC (the session zone is pinned to UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts of the day by UTC hour; bounds are inclusive, anything else is night.
DAY_PARTS = [("morning", 5, 11), ("afternoon", 12, 16), ("evening", 17, 20)]
NIGHT = "night"

# Short weekday labels for day numbers 1 (Sunday) to 7 (Saturday).
WEEKDAY_LABELS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

# Zone and pattern of the wall-clock label shown next to recent plays.
LOCAL_ZONE = "America/New_York"
LOCAL_LABEL_PATTERN = "MMM dd, yyyy HH:mm"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def play_date(ts: Column | str) -> Column:
    return F.to_date(_c(ts))


def utc_hour(ts: Column | str) -> Column:
    return F.hour(_c(ts)).cast("bigint")


def day_of_week(ts: Column | str) -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(_c(ts)).cast("bigint")


def month(ts: Column | str) -> Column:
    return F.month(_c(ts)).cast("bigint")


def time_of_day(ts: Column | str) -> Column:
    h = F.hour(_c(ts))
    expr = None
    for name, lo, hi in DAY_PARTS:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(NIGHT))


def days_since_release(ts: Column | str, release_date: Column | str) -> Column:
    """Play date minus release date in days; negative when played before release."""
    return F.datediff(F.to_date(_c(ts)), _c(release_date)).cast("bigint")


def weekday_label(day_num: Column | str) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), _c(day_num).cast("int"))


def local_time_label(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock label in ``zone``, like ``Mar 21, 2026 10:32`` (daylight saving applied)."""
    return F.date_format(F.from_utc_timestamp(_c(ts), zone), LOCAL_LABEL_PATTERN)
