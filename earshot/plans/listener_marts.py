"""Marts of each listener, from phone samples and location fixes to stored tables.

The whole run and the refresh of one listener are the same steps; a refresh
reads only that listener's samples and fixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.functions.calendar import utc_hour
from earshot.functions.geo import grid_bucket
from earshot.operators import enrich, marts, playback, weather
from earshot.session import materialize, use_utc
from earshot.sources.listener_store import ListenerStore
from earshot.sources.tables import Tables

OF_LISTENER = ("listener_id",)
MARTS = {
    "plays_by_artist": marts.plays_by_artist,
    "plays_by_weather": marts.plays_by_weather,
    "plays_by_location": marts.plays_by_location,
    "album_rotation": marts.album_rotation,
}



def play_events(samples: DataFrame, fixes: DataFrame) -> DataFrame:
    """Valid play events of the listeners in ``samples``, each with their latest accurate fix."""
    plays = playback.qualified_plays(samples)
    located = playback.attach_last_fix(plays, playback.filter_accurate_fixes(fixes))
    return playback.check_events(playback.device_play_events(located))[0]


def enriched_events(events: DataFrame, responses: DataFrame, codes: DataFrame) -> DataFrame:
    """Events with grid cell, hour, weather and calendar parts."""
    placed = events.withColumns({"lat_bucket": grid_bucket("latitude"), "lon_bucket": grid_bucket("longitude"),
                                 "hour": utc_hour("played_at")})
    hourly = weather.ingest_weather_responses(responses)
    return enrich.with_calendar_parts(enrich.join_weather_codes(enrich.join_weather(placed, hourly), codes))


def refresh_listener_marts(spark: SparkSession, tables: Tables, store: ListenerStore, listener_id: int | None = None) -> dict[str, T.StructType]:
    """Build events and marts anew, for all listeners or for one; return the stored tables' schemas.

    Until the last table is stored, readers see the earlier build.
    """
    use_utc(spark)
    samples, fixes = tables.player_observations(), tables.location_fixes()
    if listener_id is not None:
        samples, fixes = (t.where(F.col("listener_id") == listener_id) for t in (samples, fixes))
    build = store.start()
    events = play_events(samples, fixes)
    store.write(build, "events", events)
    stored = store.rows_of(build, "events", events.schema)
    enriched = materialize(enriched_events(stored, tables.weather_responses(), tables.weather_codes()), "listener-plays")
    schemas = {"events": events.schema}
    for name, mart in MARTS.items():
        rows = mart(enriched, OF_LISTENER)
        store.write(build, name, rows)
        schemas[name] = rows.schema
    store.finish(build, listener_id, everyone=listener_id is None)
    return schemas


def listener_marts(spark: SparkSession, tables: Tables, root: str) -> DataFrame:
    """Build the marts of all listeners below ``root`` and return the artist marts read back."""
    store = ListenerStore(spark, root)
    schemas = refresh_listener_marts(spark, tables, store)
    return store.read("plays_by_artist", schemas["plays_by_artist"])
