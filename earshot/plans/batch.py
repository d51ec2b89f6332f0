"""Batch jobs over a folder of the listening tables.

Each function takes a SparkSession and the folder holding the tables
(``plays.parquet``, ``weather_responses.parquet``, ...) and returns the
job's result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import StorageLevel

from earshot.operators import diagnostics, enrich, marts, reports, staging, weather
from earshot.plans.layers import Layers
from earshot.plans.publish import publish_table, publish_view, with_snapshot
from earshot.session import use_utc
from earshot.sources.tables import Tables


def dedup_plays(spark: SparkSession, folder: str) -> DataFrame:
    """One row per play id, the earliest copy."""
    return Layers(spark, folder).deduped


def stage_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated plays with grid cell and UTC hour."""
    return Layers(spark, folder).staged


def enrich_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The central fact: staged plays with hourly weather, its description and calendar parts.

    Published as the view ``silver_plays_enriched``.
    """
    return publish_view(Layers(spark, folder).enriched, "silver_plays_enriched")


def explode_hourly_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every weather answer exploded to one row per hour, refetches included."""
    use_utc(spark)
    return weather.explode_hourly_weather(Tables(spark, folder).weather_responses())


def ingest_weather_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze weather rows: one answer per cell-day, one row per hour; also written as a daily snapshot."""
    return with_snapshot(Layers(spark, folder).bronze_weather, "weather")


def weather_fetch_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Cell-days of plays whose weather is not answered yet; also written as a daily snapshot."""
    use_utc(spark)
    t = Tables(spark, folder)
    return with_snapshot(weather.weather_fetch_worklist(t.plays(), t.weather_responses()), "weather-worklist")


def location_hour_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cell-hours of plays with both coordinates; also written as a daily snapshot."""
    use_utc(spark)
    return with_snapshot(weather.location_hour_buckets(Tables(spark, folder).plays()), "location-hours")


def location_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cells of the cell-hour list."""
    use_utc(spark)
    return weather.location_buckets(weather.location_hour_buckets(Tables(spark, folder).plays()))


def plays_by_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Artist mart, published as ``mart_plays_by_artist``."""
    return publish_table(Layers(spark, folder).artist_mart, "mart_plays_by_artist")


def plays_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Weather mart, published as ``mart_plays_by_weather``."""
    return publish_table(Layers(spark, folder).weather_mart, "mart_plays_by_weather")


def plays_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Location mart, published as ``mart_plays_by_location``."""
    return publish_table(Layers(spark, folder).location_mart, "mart_plays_by_location")


def album_rotation(spark: SparkSession, folder: str) -> DataFrame:
    """Album mart, published as ``mart_new_album_rotation``."""
    return publish_table(Layers(spark, folder).album_mart, "mart_new_album_rotation")


def approx_plays_by_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Artist mart with sketched distinct-track counts."""
    return marts.approx_plays_by_artist(Layers(spark, folder).enriched_table)


def approx_plays_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Location mart with sketched distinct-artist counts."""
    return marts.approx_plays_by_location(Layers(spark, folder).enriched_table)


def summary_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the dashboard."""
    layers = Layers(spark, folder)
    return reports.summary_figures(layers.artist_mart, layers.enriched_table)


def approx_summary_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures with a sketched count of distinct track names."""
    layers = Layers(spark, folder)
    return reports.approx_summary_figures(layers.artist_mart, layers.enriched_table)


def weather_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of plays per weather category."""
    return reports.weather_share(Layers(spark, folder).weather_mart)


def location_center(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted center of the cells with plays."""
    cells = Layers(spark, folder).staged.where("lat_bucket is not null").select("lat_bucket", "lon_bucket").distinct()
    return reports.location_center(cells)


def plays_by_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per part of the day, four rows."""
    return reports.plays_by_time_of_day(Layers(spark, folder).dated)


def plays_by_day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per weekday present."""
    return reports.plays_by_day_of_week(Layers(spark, folder).dated)


def top_artists(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    """The n most played artists."""
    plays = Layers(spark, folder).deduped.groupBy("artist_name").agg(F.count("*").alias("total_plays"))
    return reports.top_artists(plays, n)


def albums_by_first_play(spark: SparkSession, folder: str) -> DataFrame:
    """Albums ordered by days to first play, with labels."""
    return reports.albums_by_first_play(Layers(spark, folder).album_mart)


def recent_plays(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The n latest plays with a New York time label."""
    layers = Layers(spark, folder)
    latest = layers.staged.orderBy(F.desc("played_at"), "id").limit(n)
    return reports.recent_plays(enrich.enrich_plays(latest, layers.bronze_weather, layers.tables.weather_codes()), n)


def play_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every enriched play, as the dashboard reads it."""
    return reports.play_history(Layers(spark, folder).enriched)


def mart_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the four marts: the number of their keys."""
    layers = Layers(spark, folder)
    return reports.mart_row_counts({
        "plays_by_artist": layers.deduped.select("artist_name").distinct(),
        "plays_by_weather": layers.weather_mart,
        "plays_by_location": layers.staged.where("lat_bucket is not null").select("lat_bucket", "lon_bucket").distinct(),
        "album_rotation": layers.deduped.where("release_date is not null").select("artist_name", "album_name", "release_date").distinct(),
    })


def weather_coverage_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per play date, plays with weather and the reasons others have none."""
    layers = Layers(spark, folder)
    return diagnostics.weather_coverage_by_day(layers.enriched_flagged, layers.tables.weather_codes())


def unknown_weather_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored weather codes the lookup does not describe."""
    layers = Layers(spark, folder)
    return diagnostics.unknown_weather_codes(layers.bronze_weather, layers.enriched, layers.tables.weather_codes())


def arrival_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day, late deliveries and the largest delay."""
    use_utc(spark)
    return diagnostics.arrival_lag_profile(Tables(spark, folder).plays())


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Play ids delivered more than once."""
    use_utc(spark)
    return diagnostics.duplicate_deliveries(Tables(spark, folder).plays())


def track_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Track ids reported under several names."""
    return diagnostics.track_name_conflicts(Layers(spark, folder).deduped)


def filter_accurate_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Location fixes accurate enough to tag a play."""
    use_utc(spark)
    from earshot.operators import playback

    return playback.filter_accurate_fixes(Tables(spark, folder).location_fixes())


def raw_object_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-zone object key of every landed play."""
    use_utc(spark)
    from earshot.functions.keys import raw_object_key

    plays = Tables(spark, folder).plays()
    return plays.select("id", "arrived_at", "source", raw_object_key("arrived_at", "source").alias("object_key"))


def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The 24 data checks over staged, enriched and mart data."""
    from earshot.operators import quality

    layers = Layers(spark, folder)
    marts_built = {
        "plays_by_artist": layers.artist_mart,
        "plays_by_weather": marts.plays_by_weather(layers.enriched_table),
        "plays_by_location": layers.location_mart,
        "album_rotation": marts.album_rotation(layers.enriched_table),
    }
    return quality.quality_suite(
        layers.staged, staging.stage_weather(layers.bronze_weather), layers.enriched_table, marts_built
    )


def validate_play_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Accept flag and sorted error codes of every posted payload."""
    from earshot.operators import payloads

    use_utc(spark)
    return payloads.validate_play_payloads(Tables(spark, folder).play_payloads())


def normalize_release_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Posted release dates read as dates, with a validity flag."""
    from earshot.operators import payloads

    use_utc(spark)
    return payloads.normalize_release_dates(Tables(spark, folder).play_payloads())


def payload_rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected payloads per day, route and reason."""
    from earshot.operators import payloads

    use_utc(spark)
    return payloads.payload_rejection_summary(Tables(spark, folder).play_payloads())


def land_play_payloads(spark: SparkSession, folder: str, landing_root: str | None = None) -> DataFrame:
    """Validate every payload, land accepted plays by arrival day and source, quarantine the rest.

    Writes under ``landing_root`` (default: a new folder under the session's
    checkpoint folder) and returns the landed plays read back.
    """
    from earshot.operators import payloads
    from earshot.session import fresh_dir
    from earshot.sources import landing

    use_utc(spark)
    root = landing_root or fresh_dir(spark, "landing")
    landed, rejected = payloads.land_play_payloads(Tables(spark, folder).play_payloads())
    landing.write_landed(landed, f"{root}/plays")
    landing.write_quarantine(rejected, f"{root}/quarantine")
    return landing.read_landed(spark, f"{root}/plays").select(*payloads.LANDED_COLUMNS)


def qualified_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays detected from player samples: runs that reached 75 % of the track."""
    from earshot.operators import playback

    use_utc(spark)
    return playback.qualified_plays(Tables(spark, folder).player_observations())


def listener_skip_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener: runs started, runs that qualified, skips and banked time."""
    from earshot.operators import playback

    use_utc(spark)
    return playback.listener_skip_rates(Tables(spark, folder).player_observations())


def attach_last_fix(spark: SparkSession, folder: str) -> DataFrame:
    """Each qualified play with its listener's latest accurate fix at commit time."""
    from earshot.operators import playback

    use_utc(spark)
    t = Tables(spark, folder)
    plays = playback.qualified_plays(t.player_observations())
    located = playback.attach_last_fix(plays, playback.filter_accurate_fixes(t.location_fixes()))
    return located.select("listener_id", "first_seen_at", "committed_at", "latitude", "longitude", "fixed_at", "accuracy_m")


def device_play_events(spark: SparkSession, folder: str, landing_root: str | None = None) -> DataFrame:
    """Located, shaped play events from samples and fixes; valid ones landed, invalid quarantined.

    Returns the landed events read back from ``landing_root`` (default: a
    new folder under the session's checkpoint folder).
    """
    from earshot.operators import playback
    from earshot.session import fresh_dir

    use_utc(spark)
    t = Tables(spark, folder)
    plays = playback.qualified_plays(t.player_observations())
    located = playback.attach_last_fix(plays, playback.filter_accurate_fixes(t.location_fixes()))
    events = playback.device_play_events(located).persist(StorageLevel.MEMORY_AND_DISK)
    valid, rejected = playback.check_events(events)
    root = landing_root or fresh_dir(spark, "device-events")
    (valid.withColumn("arrival_date", F.to_date("committed_at"))
     .write.mode("append").partitionBy("arrival_date", "source").parquet(f"{root}/events"))
    rejected.write.mode("append").parquet(f"{root}/quarantine")
    events.unpersist()
    landed = spark.read.schema(DEVICE_EVENT_SCHEMA).parquet(f"{root}/events")
    return landed.select(*[f.name for f in DEVICE_EVENT_SCHEMA.fields if f.name != "arrival_date"])


DEVICE_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("played_at", T.TimestampType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("arrival_date", T.DateType()),
        T.StructField("source", T.StringType()),
    ]
)


def plays_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated plays and minutes per UTC hour of play."""
    return reports.plays_per_hour(Layers(spark, folder).deduped)


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Listening sessions of each listener: plays grouped until a 30-minute silence."""
    from earshot.operators import playback

    use_utc(spark)
    return playback.listening_sessions(playback.qualified_plays(Tables(spark, folder).player_observations()))


def artist_weather_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Artists played more or less than usual in each kind of weather."""
    return reports.artist_weather_affinity(Layers(spark, folder).enriched)


def weather_listening_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per hour of each kind of weather."""
    layers = Layers(spark, folder)
    return reports.weather_listening_rate(layers.enriched, layers.bronze_weather, layers.tables.weather_codes())


def monthly_recap(spark: SparkSession, folder: str) -> DataFrame:
    """Recap of the listening history by month."""
    return reports.monthly_recap(Layers(spark, folder).enriched)


def materialize_layers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the silver views and gold tables; by default below a new folder of the session's checkpoint folder."""
    from earshot.plans import warehouse_layers
    from earshot.session import fresh_dir
    from earshot.sources.tables import table_path

    bronze = {name: table_path(folder, name) for name in ("plays", "weather_responses", "weather_codes")}
    return warehouse_layers.materialize_layers(spark, bronze, root or fresh_dir(spark, "layers"))


def listener_marts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Artist mart of every listener; all four marts and the play events are stored apart for each listener."""
    from earshot.plans import listener_marts as marts_of_listeners
    from earshot.session import fresh_dir

    return marts_of_listeners.listener_marts(spark, Tables(spark, folder), root or fresh_dir(spark, "listeners"))


def rebuild_from_payloads(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Enriched plays made anew from the posted payloads, together with the marts and data checks."""
    from earshot.plans import rebuild
    from earshot.session import fresh_dir

    t = Tables(spark, folder)
    return rebuild.rebuild_from_payloads(spark, t.play_payloads(), t.weather_responses(), t.weather_codes(),
                                         root or fresh_dir(spark, "rebuilt"))


def track_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One agreed description per track, published as ``track_catalog``."""
    from earshot.operators import catalog

    return publish_table(catalog.track_catalog(Layers(spark, folder).deduped), "track_catalog")


def listening_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Listening summed up by area, an area being grid cells with plays that touch each other."""
    from earshot.operators import areas

    return areas.listening_areas(Layers(spark, folder).staged)


def listening_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's trips away from home with the plays on them."""
    from earshot.operators import playback, trips

    use_utc(spark)
    t = Tables(spark, folder)
    return trips.listening_trips(playback.qualified_plays(t.player_observations()), playback.filter_accurate_fixes(t.location_fixes()))


def fill_weather_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Located plays with the weather of the nearest cell that has it."""
    from earshot.operators import weather_gaps

    layers = Layers(spark, folder)
    return weather_gaps.fill_weather_gaps(layers.enriched, layers.bronze_weather, layers.tables.weather_codes())


def restate_revised_weather(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Plays whose weather changed when cells were answered again; stored weather, plays and marts are brought in line."""
    from earshot.plans import revised_weather
    from earshot.session import fresh_dir

    layers = Layers(spark, folder)
    return revised_weather.restate_revised_weather(spark, layers.staged, layers.tables.weather_responses(), layers.tables.weather_codes(),
                                                   root or fresh_dir(spark, "revised"))
