"""Hand-made edge cases of the column functions, operators and marts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from earshot.functions import calendar as cal
from earshot.functions.geo import grid_bucket, hour_bucket
from earshot.functions.keys import parse_raw_object_key, raw_object_key
from earshot.functions.measures import minutes_listened, rounded_mean, temperature_bucket
from earshot.operators import enrich, marts, reports, staging, weather

PLAYS = ("id string, track_id string, track_name string, artist_name string, album_name string, duration_ms bigint, "
         "played_at timestamp, release_date date, latitude double, longitude double, source string, arrived_at timestamp")
SAMPLE_TIME = dt.datetime(2025, 10, 15, 16, 5, 40)


def test_grid_and_hour(spark):
    df = spark.createDataFrame([(51.5312,), (-3.1746,), (51.25,), (-3.25,), (None,)], "x double")
    got = [tuple(r) for r in df.select(grid_bucket("x"), grid_bucket("x", "half_even")).collect()]
    assert got == [(51.5, 51.5), (-3.2, -3.2), (51.3, 51.2), (-3.3, -3.2), (None, None)]
    one = spark.createDataFrame([(SAMPLE_TIME,)], "t timestamp")
    assert one.select(hour_bucket("t")).first()[0] == "2025-10-15T16:00:00Z"


def test_calendar_parts(spark):
    one = spark.createDataFrame([(SAMPLE_TIME, dt.date(2025, 9, 15))], "t timestamp, r date")
    row = one.select(cal.day_of_week("t"), cal.days_since_release("t", "r"), cal.local_time_label("t")).first()
    assert tuple(row) == (4, 30, "Oct 15, 2025 12:05")
    hours = spark.createDataFrame([(dt.datetime(2025, 10, 15, h),) for h in (4, 5, 11, 12, 16, 17, 20, 21)], "t timestamp")
    assert [r[0] for r in hours.select(cal.time_of_day("t")).collect()] == [
        "night", "morning", "morning", "afternoon", "afternoon", "evening", "evening", "night"]


def test_temperature_buckets_and_rounding(spark):
    df = spark.createDataFrame([(44.9,), (45.0,), (-5.0,), (-3.0,), (None,)], "t double")
    assert [r[0] for r in df.select(temperature_bucket("t")).collect()] == [40.0, 50.0, -10.0, 0.0, None]
    ms = spark.createDataFrame([(1, 210000), (2, 8700), (3, None)], "g int, ms bigint")
    got = {r.g: r.m for r in ms.groupBy("g").agg(minutes_listened("ms").alias("m")).collect()}
    assert got == {1: 3.5, 2: 0.15, 3: None}
    temps = spark.createDataFrame([(1, 0.05), (1, 0.0), (2, -0.05), (2, 0.0), (3, None)], "g int, t double")
    got = {r.g: r.m for r in temps.groupBy("g").agg(rounded_mean("t").alias("m")).collect()}
    assert got == {1: 0.0, 2: 0.0, 3: None} or got == {1: 0.0, 2: -0.0, 3: None}


def test_raw_object_key_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 10, 15, 16, 5, 40, 987654), None)], "a timestamp, s string")
    row = df.select(raw_object_key("a", "s").alias("k")).select("k", parse_raw_object_key("k").alias("t")).first()
    assert row.k == "bronze/plays/dt=2025-10-15/ios/hr=16/min=05/plays_20251015T160540Z.json"
    assert row.t == dt.datetime(2025, 10, 15, 16, 5, 40)


def test_short_hourly_list_fails(spark):
    hourly = {"time": ["a", "b"], "temperature_2m": [1.0, 2.0], "apparent_temperature": [1.0, 2.0],
              "precipitation": [0.0, 0.0], "weather_code": [1, 2], "wind_speed_10m": [3.0]}
    df = spark.createDataFrame([(1, 1.0, 2.0, dt.date(2026, 1, 1), SAMPLE_TIME, hourly)],
                               "response_id bigint, lat_bucket double, lon_bucket double, date date, fetched_at timestamp, "
                               "hourly struct<time:array<string>,temperature_2m:array<double>,apparent_temperature:array<double>,"
                               "precipitation:array<double>,weather_code:array<bigint>,wind_speed_10m:array<double>>")
    with pytest.raises(Exception):
        weather.explode_hourly_weather(df).collect()


def _play(i, minute, lat=42.25, lon=-71.25, artist="A", release=None, dur=200000, arrived_minute=None):
    t = dt.datetime(2025, 10, 15, 10, minute)
    a = dt.datetime(2025, 10, 15, 11, arrived_minute if arrived_minute is not None else minute)
    return (i, "t1", "Song", artist, "", dur, t, release, lat, lon, "ios", a)


def test_dedup_keeps_earliest_copy(spark):
    plays = spark.createDataFrame([_play("x", 5), _play("x", 0), _play("y", 0), _play("y", 0)], PLAYS)
    got = {r.id: r.played_at.minute for r in staging.dedup_plays(plays).collect()}
    assert got == {"x": 0, "y": 0}


def _weather_row(lat, lon, day, hour, code, temp=50.0):
    return (lat, lon, day, hour, None, temp, temp, 0.0, code, 1.0)


WEATHER = ("lat_bucket double, lon_bucket double, date date, hour bigint, time string, temperature_f double, "
           "apparent_temp_f double, precipitation_in double, weather_code bigint, wind_speed_mph double")
CODES = "weather_code bigint, description string, category string, severity bigint"


def test_enrich_edges_and_marts(spark):
    day = dt.date(2025, 10, 15)
    plays = spark.createDataFrame([
        _play("a", 0, release=dt.date(2025, 10, 5)),      # cell 42.3/-71.3, hour 10, known code
        _play("b", 1, lat=None, lon=None),                 # no coordinates
        _play("c", 2, lat=42.25, lon=None),                # latitude without longitude
        _play("d", 3, lat=1.0, lon=1.0),                   # cell with an unknown code
        _play("e", 4, release=dt.date(2025, 9, 15)),
    ], PLAYS)
    weather_rows = spark.createDataFrame([
        _weather_row(42.3, -71.3, day, 10, 61),
        _weather_row(42.3, -71.3, day - dt.timedelta(days=1), 10, 0),  # same cell and hour, other day
        _weather_row(1.0, 1.0, day, 10, 4),
    ], WEATHER)
    codes = spark.createDataFrame([(61, "rain, light", "Rain", 2), (0, "sky clear", "Clear", 0)], CODES)
    staged = staging.stage_plays(staging.dedup_plays(plays))
    enriched = enrich.enrich_plays(staged, weather_rows, codes)
    rows = {r.id: r for r in enriched.collect()}
    assert len(rows) == 5
    assert rows["a"].weather_category == "Rain" and rows["b"].temperature_f is None
    assert rows["d"].weather_code == 4 and rows["d"].weather_description is None and rows["d"].temperature_f == 50.0
    by_weather = marts.plays_by_weather(enriched).collect()
    assert sum(r.play_count for r in by_weather) == 2
    by_location = {(r.lat_bucket, r.lon_bucket): r.play_count for r in marts.plays_by_location(enriched).collect()}
    assert (42.3, None) in by_location
    albums = {r.release_date: (r.days_until_first_play, r.days_in_rotation) for r in marts.album_rotation(enriched).collect()}
    assert albums == {dt.date(2025, 10, 5): (10, 10), dt.date(2025, 9, 15): (30, 30)}
    later = plays.where("id = 'a'").withColumn("id", F.lit("z")).withColumn(
        "played_at", F.col("played_at") + F.expr("INTERVAL 20 DAYS"))
    both = enrich.enrich_plays(staging.stage_plays(staging.dedup_plays(plays.unionByName(later))), weather_rows, codes)
    rotation = {r.release_date: (r.days_until_first_play, r.days_in_rotation) for r in marts.album_rotation(both).collect()}
    assert rotation[dt.date(2025, 10, 5)] == (10, 30)
    parts = {r.time_of_day: r.play_count for r in reports.plays_by_time_of_day(enriched).collect()}
    assert parts == {"morning": 5, "afternoon": 0, "evening": 0, "night": 0}
    weekdays = [(r.day_num, r.day) for r in reports.plays_by_day_of_week(enriched).collect()]
    assert weekdays == [(4, "Wed")]


def test_most_common_counts_null_and_breaks_ties_low(spark):
    df = spark.createDataFrame([("g", None), ("g", None), ("g", "Rain"), ("h", "Rain"), ("h", "Clear")], "k string, v string")
    got = {r.k: r.top for r in marts.top_value_by_group(df, ["k"], "v", "top").collect()}
    assert got == {"g": None, "h": "Clear"}


def test_global_position_is_a_total_order(spark):
    from earshot.operators.ranking import global_position

    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"))
    got = [r.position for r in global_position(df, [F.col("v")], partitions=7).orderBy("v").collect()]
    assert got == list(range(1, 1001))
