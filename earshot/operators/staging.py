"""Deduplication and staging of bronze plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.calendar import utc_hour
from earshot.functions.geo import grid_bucket
from earshot.schemas import BRONZE_PLAY_COLUMNS

# Preference order among copies of one play id: earliest play, then earliest
# delivery, then the smallest remaining values (NULL first).
COPY_ORDER = [
    "played_at",
    "arrived_at",
    "track_id",
    "track_name",
    "artist_name",
    "album_name",
    "duration_ms",
    "release_date",
    "latitude",
    "longitude",
    "source",
]

DEFAULT_SOURCE = "ios"


def earliest_copy_per_id(plays: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One row per play id: the copy that is smallest in ``order``.

    Written as ``min(struct(...))`` per id rather than a ranking window: the
    minimum is associative, so Spark combines copies before the shuffle and
    the same expression serves as streaming state. Struct comparison puts
    NULL fields first. Different ids are never merged.
    """
    order = order or [c for c in COPY_ORDER if c in plays.columns]
    others = [c for c in plays.columns if c != "id" and c not in order]
    picked = plays.groupBy("id").agg(F.min(F.struct(*order, *others)).alias("_row"))
    return picked.select("id", *[F.col(f"_row.{c}").alias(c) for c in order + others]).select(*plays.columns)


def dedup_plays(plays: DataFrame) -> DataFrame:
    """Keep the earliest copy of each play id; replays under other ids all survive."""
    return earliest_copy_per_id(plays)


def with_default_source(plays: DataFrame) -> DataFrame:
    return plays.withColumn("source", F.coalesce(F.col("source"), F.lit(DEFAULT_SOURCE)))


def stage_plays(deduped: DataFrame, rounding: str = "half_up") -> DataFrame:
    """The 11 bronze columns plus the play's grid cell and UTC hour."""
    return deduped.select(
        *[c for c in BRONZE_PLAY_COLUMNS if c != "source"],
        F.coalesce(F.col("source"), F.lit(DEFAULT_SOURCE)).alias("source"),
        grid_bucket("latitude", rounding).alias("lat_bucket"),
        grid_bucket("longitude", rounding).alias("lon_bucket"),
        utc_hour("played_at").alias("hour"),
    )


def stage_weather(bronze_weather: DataFrame) -> DataFrame:
    """Bronze weather with ``date`` named ``weather_date``; not deduplicated."""
    return bronze_weather.withColumnRenamed("date", "weather_date")
