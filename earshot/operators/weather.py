"""Hourly weather: work lists, choosing one answer per cell-day, and exploding answers to hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.geo import grid_bucket, hour_bucket

CELL_DAY = ["lat_bucket", "lon_bucket", "date"]

# Output names of the five hourly variables, keyed by the service's names.
HOURLY_VARIABLES = [
    ("temperature_2m", "temperature_f"),
    ("apparent_temperature", "apparent_temp_f"),
    ("precipitation", "precipitation_in"),
    ("weather_code", "weather_code"),
    ("wind_speed_10m", "wind_speed_mph"),
]


def _aligned(list_col: str, name: str) -> "F.Column":
    """Element ``hour`` of ``hourly.<list_col>``; fails the job when the list is too short."""
    arr = F.col(f"hourly.{list_col}")
    return F.when(
        F.coalesce(F.size(arr), F.lit(-1)) <= F.col("hour"),
        F.raise_error(F.concat(F.lit(f"hourly list '{list_col}' is shorter than temperature_2m in response "),
                               F.col("response_id").cast("string"))),
    ).otherwise(F.get(arr, F.col("hour").cast("int"))).alias(name)


def explode_hourly_weather(responses: DataFrame) -> DataFrame:
    """One row per element of each answer's temperature list, the index being the UTC hour.

    Answers with NULL ``hourly`` give no rows. A list shorter than the
    temperature list raises instead of padding with NULL.
    """
    exploded = responses.where(F.col("hourly").isNotNull()).select(
        "response_id", *CELL_DAY, "hourly",
        F.posexplode("hourly.temperature_2m").alias("hour", "temperature_f"),
    ).withColumn("hour", F.col("hour").cast("bigint"))
    return exploded.select(
        "response_id",
        *CELL_DAY,
        "hour",
        _aligned("time", "time"),
        "temperature_f",
        _aligned("apparent_temperature", "apparent_temp_f"),
        _aligned("precipitation", "precipitation_in"),
        _aligned("weather_code", "weather_code"),
        _aligned("wind_speed_10m", "wind_speed_mph"),
    )


def choose_stored_answers(responses: DataFrame) -> DataFrame:
    """Per cell-day, the non-NULL answer fetched first (ties to the smaller response_id)."""
    w = Window.partitionBy(*CELL_DAY).orderBy(F.col("fetched_at").asc(), F.col("response_id").asc())
    return (
        responses.where(F.col("hourly").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def ingest_weather_responses(responses: DataFrame) -> DataFrame:
    """Bronze weather: one row per cell, day and hour from each cell-day's chosen answer."""
    return explode_hourly_weather(choose_stored_answers(responses)).drop("response_id")


def play_cell_days(plays: DataFrame, rounding: str = "half_up") -> DataFrame:
    """Distinct (cell, UTC play date) of plays that carry both coordinates."""
    return (
        plays.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select(
            grid_bucket("latitude", rounding).alias("lat_bucket"),
            grid_bucket("longitude", rounding).alias("lon_bucket"),
            F.to_date("played_at").alias("date"),
        )
        .distinct()
    )


def weather_fetch_worklist(plays: DataFrame, responses: DataFrame, rounding: str = "half_up") -> DataFrame:
    """Cell-days plays need whose weather is not yet answered: one lookup per cell and day."""
    answered = responses.where(F.col("hourly").isNotNull()).select(*CELL_DAY)
    return play_cell_days(plays, rounding).join(answered, CELL_DAY, "left_anti")


def location_hour_buckets(plays: DataFrame, rounding: str = "half_up") -> DataFrame:
    """Distinct (cell, UTC hour) of plays with both coordinates; none is NULL."""
    return (
        plays.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select(
            grid_bucket("latitude", rounding).alias("lat_bucket"),
            grid_bucket("longitude", rounding).alias("lon_bucket"),
            hour_bucket("played_at").alias("time_bucket"),
        )
        .distinct()
    )


def location_buckets(cell_hours: DataFrame) -> DataFrame:
    """Distinct non-NULL cells of an already bucketed list; values are not rounded again."""
    return cell_hours.select("lat_bucket", "lon_bucket").dropna().distinct()
