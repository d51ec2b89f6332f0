"""Declared schemas of the inputs and of the bronze tables.

Nothing is inferred: every read passes one of these.
"""

from __future__ import annotations

from pyspark.sql import types as T

PLAYS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("played_at", T.TimestampType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# The eleven columns a play carries into bronze (arrival time excluded).
BRONZE_PLAY_COLUMNS = [f.name for f in PLAYS.fields if f.name != "arrived_at"]

PLAY_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("route", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

PLAYER_OBSERVATIONS = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("is_song", T.BooleanType()),
        T.StructField("logging_enabled", T.BooleanType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("duration_s", T.DoubleType()),
        T.StructField("release_date", T.DateType()),
    ]
)

LOCATION_FIXES = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("fixed_at", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("accuracy_m", T.DoubleType()),
    ]
)

HOURLY = T.StructType(
    [
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
        T.StructField("apparent_temperature", T.ArrayType(T.DoubleType())),
        T.StructField("precipitation", T.ArrayType(T.DoubleType())),
        T.StructField("weather_code", T.ArrayType(T.LongType())),
        T.StructField("wind_speed_10m", T.ArrayType(T.DoubleType())),
    ]
)

WEATHER_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("lat_bucket", T.DoubleType()),
        T.StructField("lon_bucket", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("hourly", HOURLY),
    ]
)

WEATHER_CODES = T.StructType(
    [
        T.StructField("weather_code", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("severity", T.LongType()),
    ]
)

BRONZE_WEATHER = T.StructType(
    [
        T.StructField("lat_bucket", T.DoubleType()),
        T.StructField("lon_bucket", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.LongType()),
        T.StructField("time", T.StringType()),
        T.StructField("temperature_f", T.DoubleType()),
        T.StructField("apparent_temp_f", T.DoubleType()),
        T.StructField("precipitation_in", T.DoubleType()),
        T.StructField("weather_code", T.LongType()),
        T.StructField("wind_speed_mph", T.DoubleType()),
    ]
)

RUN_LOG = T.StructType(
    [
        T.StructField("dag_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("task_failed", T.StringType()),
        T.StructField("row_counts", T.StringType()),
        T.StructField("ran_at", T.TimestampType()),
    ]
)

# Columns that must be filled before a load is accepted.
REQUIRED_BRONZE_PLAY = ["id", "track_id", "track_name", "artist_name", "played_at"]
REQUIRED_BRONZE_WEATHER = ["lat_bucket", "lon_bucket", "date", "hour"]
REQUIRED_RUN_LOG = ["dag_id", "run_id", "status", "ran_at"]
