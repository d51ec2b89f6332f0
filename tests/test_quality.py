"""The data checks pass on clean data and each kind reports failures on dirty data."""

import datetime as dt

from earshot.operators import enrich, marts, quality, staging

PLAYS = ("id string, track_id string, track_name string, artist_name string, album_name string, duration_ms bigint, "
         "played_at timestamp, release_date date, latitude double, longitude double, source string, arrived_at timestamp")
WEATHER = ("lat_bucket double, lon_bucket double, date date, hour bigint, time string, temperature_f double, "
           "apparent_temp_f double, precipitation_in double, weather_code bigint, wind_speed_mph double")
CODES = "weather_code bigint, description string, category string, severity bigint"
T = dt.datetime(2026, 3, 21, 10, 0)


def _suite(spark, plays, weather_rows):
    p = spark.createDataFrame(plays, PLAYS)
    w = spark.createDataFrame(weather_rows, WEATHER)
    codes = spark.createDataFrame([(61, "rain, light", "Rain", 2)], CODES)
    staged = staging.stage_plays(staging.dedup_plays(p))
    enriched = enrich.enrich_plays(staged, w, codes)
    built = {"plays_by_artist": marts.plays_by_artist(enriched), "plays_by_weather": marts.plays_by_weather(enriched),
             "plays_by_location": marts.plays_by_location(enriched), "album_rotation": marts.album_rotation(enriched)}
    rows = quality.quality_suite(staged, staging.stage_weather(w), enriched, built).collect()
    return {(r.model, r.column_name, r.check): r.failures for r in rows}


def test_clean_data_passes_every_check(spark):
    plays = [("a", "1", "Song", "Artist", "Album", 1000, T, dt.date(2020, 1, 1), 42.0, -71.0, "ios", T)]
    weather_rows = [(42.0, -71.0, T.date(), 10, None, 50.0, 50.0, 0.0, 61, 1.0)]
    got = _suite(spark, plays, weather_rows)
    assert len(got) == 24 and set(got.values()) == {0}


def test_each_kind_of_check_fails_on_dirty_data(spark):
    plays = [
        ("a", "1", "Song", "Artist", "Album", 1000, T, dt.date(2020, 1, 1), 42.0, -71.0, "web", T),
        ("b", "2", "Song", "Artist", None, 1000, T, dt.date(2020, 1, 1), 42.0, None, "ios", T),
    ]
    weather_rows = [(42.0, -71.0, T.date(), 10, None, 50.0, 50.0, 0.0, 61, 1.0),
                    (42.0, -71.0, T.date(), 10, None, 51.0, 51.0, 0.0, 61, 1.0)]
    got = _suite(spark, plays, weather_rows)
    assert got[("enriched_plays", "id", "unique")] == 1
    assert got[("staged_plays", "source", "accepted_values")] == 1
    assert got[("plays_by_location", "lon_bucket", "not_null")] == 1
    assert got[("album_rotation", "album_name", "not_null")] == 1
    assert got[("staged_plays", "id", "unique")] == 0
