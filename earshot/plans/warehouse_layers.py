"""Publish the warehouse layers: silver views over the bronze files and gold tables built from them.

The views are catalog views written in SQL over the bronze paths. They are
computed when read, from the files that are there then, so later bronze rows
show without publishing again. With a shared metastore they outlast the session.
The marts are one build: they change together, and only when rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import marts
from earshot.session import materialize, use_utc
from earshot.sources.builds import Builds

#: Earliest copy of each play, with its grid cell and UTC hour.
STAGED_PLAYS = """
SELECT id, kept.track_id, kept.track_name, kept.artist_name, kept.album_name, kept.duration_ms, kept.played_at,
       kept.release_date, kept.latitude, kept.longitude, coalesce(kept.source, 'ios') AS source,
       round(kept.latitude, 1) AS lat_bucket, round(kept.longitude, 1) AS lon_bucket, CAST(hour(kept.played_at) AS BIGINT) AS hour
FROM (SELECT id, min(struct(played_at, arrived_at, track_id, track_name, artist_name, album_name, duration_ms,
                            release_date, latitude, longitude, source)) AS kept
      FROM {plays} GROUP BY id)
"""
#: The first answer for each cell and day, one row an hour. A list shorter than the temperatures fails the query.
STAGED_WEATHER = """
SELECT lat_bucket, lon_bucket, date AS weather_date, CAST(hour AS BIGINT) AS hour, hourly.time[hour] AS time, temperature_f,
       hourly.apparent_temperature[hour] AS apparent_temp_f, hourly.precipitation[hour] AS precipitation_in,
       hourly.weather_code[hour] AS weather_code, hourly.wind_speed_10m[hour] AS wind_speed_mph
FROM (SELECT lat_bucket, lon_bucket, date, min_by(hourly, struct(fetched_at, response_id)) AS hourly
      FROM {weather_responses} WHERE hourly IS NOT NULL GROUP BY lat_bucket, lon_bucket, date)
LATERAL VIEW posexplode(hourly.temperature_2m) hours AS hour, temperature_f
"""
ENRICHED_PLAYS = """
SELECT p.*, w.temperature_f, w.apparent_temp_f, w.precipitation_in, w.wind_speed_mph, w.weather_code,
       c.description AS weather_description, c.category AS weather_category, c.severity AS weather_severity,
       to_date(p.played_at) AS play_date, CAST(dayofweek(p.played_at) AS BIGINT) AS day_of_week,
       CAST(month(p.played_at) AS BIGINT) AS month,
       CASE WHEN p.hour BETWEEN 5 AND 11 THEN 'morning' WHEN p.hour BETWEEN 12 AND 16 THEN 'afternoon'
            WHEN p.hour BETWEEN 17 AND 20 THEN 'evening' ELSE 'night' END AS time_of_day,
       CAST(datediff(p.played_at, p.release_date) AS BIGINT) AS days_since_release
FROM {silver}.stg_plays p
LEFT JOIN {silver}.stg_weather w
  -- Plays without a cell match nothing; their ids spread them over the tasks.
  ON coalesce(p.lat_bucket, -1000D - pmod(xxhash64(p.id), 997)) = w.lat_bucket AND p.lon_bucket = w.lon_bucket
     AND to_date(p.played_at) = w.weather_date AND p.hour = w.hour
LEFT JOIN {weather_codes} c ON w.weather_code = c.weather_code
"""
VIEWS = {"stg_plays": STAGED_PLAYS, "stg_weather": STAGED_WEATHER, "silver_plays_enriched": ENRICHED_PLAYS}


def create_silver_views(spark: SparkSession, bronze: dict[str, str], root: str, schema: str = "silver") -> None:
    """Define the silver views over the Parquet folders or files in ``bronze`` (plays, weather_responses, weather_codes)."""
    use_utc(spark)  # the zone is stored with a view
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{root}/{schema}'")
    names = {name: f"parquet.`{path}`" for name, path in bronze.items()}
    for view, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{view} AS {query.format(silver=schema, **names)}")


def rebuild_gold_tables(spark: SparkSession, root: str, silver: str = "silver", gold: str = "gold") -> None:
    """Build the four marts anew from the enriched view and let them replace the earlier ones together."""
    enriched = materialize(spark.table(f"{silver}.silver_plays_enriched"), "enriched")
    builds = Builds(spark, f"{root}/marts")
    build = builds.start()
    build.write("mart_plays_by_artist", marts.plays_by_artist(enriched))
    build.write("mart_plays_by_weather", marts.plays_by_weather(enriched))
    build.write("mart_plays_by_location", marts.plays_by_location(enriched))
    build.write("mart_new_album_rotation", marts.album_rotation(enriched))
    build.publish()
    builds.name_tables(gold)


def materialize_layers(spark: SparkSession, bronze: dict[str, str], root: str) -> DataFrame:
    """Publish three silver views and four gold tables; return each relation with the rows it holds when read back."""
    create_silver_views(spark, bronze, root)
    rebuild_gold_tables(spark, root)
    found = None
    for schema in ("silver", "gold"):
        for table in spark.catalog.listTables(schema):
            if table.isTemporary:
                continue
            kind = "view" if table.tableType == "VIEW" else "table"
            rows = spark.sql(f"SELECT '{schema}' AS schema_name, '{table.name}' AS relation_name, '{kind}' AS kind, "
                             f"count(*) AS row_count FROM {schema}.{table.name}")
            found = rows if found is None else found.union(rows)
    return found
