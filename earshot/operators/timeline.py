"""The latest value on a listener's timeline, without sorting a whole timeline in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.session import materialize


def with_latest(rows: DataFrame, value: str, out: str, order: list[str], now: bool = True) -> DataFrame:
    """Add ``out``: the listener's latest non-NULL ``value`` up to each row, or before it unless ``now``.

    ``order`` starts with a time. Rows are sorted by listener and UTC day; one row
    per listener and day carries the value on to later days, however far off.
    """
    rows = materialize(rows.withColumn("_day", F.to_date(order[0])), "timeline")
    in_day = Window.partitionBy("listener_id", "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if now else -1)
    earlier = Window.partitionBy("listener_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("listener_id", "_day").agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_newest")).select(
        "listener_id", "_day", F.last("_newest", ignorenulls=True).over(earlier).alias("_carried"))
    found = rows.withColumn(out, F.last(value, ignorenulls=True).over(in_day)).join(days, ["listener_id", "_day"])
    return found.withColumn(out, F.coalesce(out, "_carried")).drop("_day", "_carried")
