"""The central fact: staged plays joined to hourly weather and its description."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions import calendar as cal

WEATHER_VALUES = ["temperature_f", "apparent_temp_f", "precipitation_in", "wind_speed_mph", "weather_code"]

ENRICHED_COLUMNS = [
    "id", "track_id", "track_name", "artist_name", "album_name", "duration_ms", "played_at",
    "release_date", "latitude", "longitude", "source", "lat_bucket", "lon_bucket", "hour",
    "temperature_f", "apparent_temp_f", "precipitation_in", "wind_speed_mph", "weather_code",
    "weather_description", "weather_category", "weather_severity",
    "play_date", "day_of_week", "month", "time_of_day", "days_since_release",
]


def join_weather(staged: DataFrame, bronze_weather: DataFrame, flag: bool = False) -> DataFrame:
    """Left equi-join on cell, UTC date and hour; NULL keys never match.

    A plain equi-join lets the planner pick the strategy from measured
    sizes (broadcast only under Spark's size threshold), and lets adaptive
    execution split a hot cell's partition. Plays with a NULL key are
    spread out rather than hashed together. Duplicate weather rows multiply plays, as the data checks
    expect.
    """
    weather = bronze_weather.select(
        F.col("lat_bucket").alias("_w_lat"),
        F.col("lon_bucket").alias("_w_lon"),
        F.col("date").alias("_w_date"),
        F.col("hour").alias("_w_hour"),
        *WEATHER_VALUES,
    )
    plays = staged.withColumn("play_date", cal.play_date("played_at"))
    # A play without a complete key can never match. Its latitude key is
    # replaced by a value outside [-90, 90] spread by the play id, so such
    # plays scatter over partitions instead of piling up where NULL hashes.
    complete = F.col("lat_bucket").isNotNull() & F.col("lon_bucket").isNotNull() & F.col("hour").isNotNull()
    no_match = F.lit(-1000.0) - F.pmod(F.xxhash64("id"), F.lit(997)).cast("double")
    plays = plays.withColumn("_lat_key", F.when(complete, F.col("lat_bucket")).otherwise(no_match))
    cond = (
        (plays["_lat_key"] == weather["_w_lat"])
        & (plays["lon_bucket"] == weather["_w_lon"])
        & (plays["play_date"] == weather["_w_date"])
        & (plays["hour"] == weather["_w_hour"])
    )
    joined = plays.join(weather, cond, "left")
    if flag:
        joined = joined.withColumn("weather_matched", F.col("_w_hour").isNotNull())
    return joined.drop("_lat_key", "_w_lat", "_w_lon", "_w_date", "_w_hour")


def join_weather_codes(plays: DataFrame, codes: DataFrame) -> DataFrame:
    """Describe each play's weather code; an unknown code is kept with NULL description.

    The code table is a fixed lookup of a few dozen rows; the planner
    broadcasts it on its measured size.
    """
    lookup = codes.select(
        F.col("weather_code").alias("_c_code"),
        F.col("description").alias("weather_description"),
        F.col("category").alias("weather_category"),
        F.col("severity").alias("weather_severity"),
    )
    return plays.join(lookup, plays["weather_code"] == lookup["_c_code"], "left").drop("_c_code")


def with_calendar_parts(plays: DataFrame) -> DataFrame:
    """``plays`` with weekday, month, part of the day and days since release, for reports that need no weather."""
    return plays.withColumns({
        "day_of_week": cal.day_of_week("played_at"),
        "month": cal.month("played_at"),
        "time_of_day": cal.time_of_day("played_at"),
        "days_since_release": cal.days_since_release("played_at", "release_date"),
    })


def enrich_plays(staged: DataFrame, bronze_weather: DataFrame, codes: DataFrame) -> DataFrame:
    """27 columns: staged play, weather values, code description and calendar parts."""
    return enrich_plays_flagged(staged, bronze_weather, codes).drop("weather_matched")


def enrich_plays_flagged(staged: DataFrame, bronze_weather: DataFrame, codes: DataFrame) -> DataFrame:
    """The enriched fact plus ``weather_matched``: whether a stored weather row was found."""
    joined = join_weather_codes(join_weather(staged, bronze_weather, flag=True), codes)
    return with_calendar_parts(joined).select(
        *ENRICHED_COLUMNS[:22], "play_date", "day_of_week", "month", "time_of_day", "days_since_release", "weather_matched"
    )
