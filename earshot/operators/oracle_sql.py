"""DuckDB statements of what the batch jobs return, over the input tables as views.

They restate each job's result independently of Spark so tests can compare
the two. Times are UTC (the statements assume a UTC session). Rounding is
written out in integer arithmetic so both engines round the exact value
half away from zero.
"""

from __future__ import annotations


def _grid(x: str) -> str:
    # Round the shortest decimal form of the double, half away from zero.
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE)"


def _minutes(ms_sum: str) -> str:
    return f"(sign({ms_sum}) * ((abs({ms_sum}) + 300) // 600) / 100.0 + 0.0)"


def _mean1(x: str) -> str:
    units = f"sum(CAST(round({x} * 1000000) AS HUGEINT))"
    n = f"count({x})"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL ELSE "
        f"sign({units}) * ((20 * abs({units}) + 1000000 * {n}) // (2000000 * {n})) / 10.0 + 0.0 END)"
    )


BRONZE_COLUMNS = "id, track_id, track_name, artist_name, album_name, duration_ms, played_at, release_date, latitude, longitude"

DEDUPED_CTE = """
deduped AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY played_at, arrived_at, track_id NULLS FIRST, track_name NULLS FIRST, artist_name NULLS FIRST,
               album_name NULLS FIRST, duration_ms NULLS FIRST, release_date NULLS FIRST, latitude NULLS FIRST,
               longitude NULLS FIRST, source NULLS FIRST) AS _rn
    FROM plays)
  WHERE _rn = 1)"""

STAGED_CTE = DEDUPED_CTE + f""",
staged AS (
  SELECT {BRONZE_COLUMNS}, coalesce(source, 'ios') AS source,
         {_grid('latitude')} AS lat_bucket, {_grid('longitude')} AS lon_bucket,
         CAST(hour(played_at) AS BIGINT) AS hour
  FROM deduped)"""

EXPLODE_SELECT = """
  SELECT response_id, lat_bucket, lon_bucket, date, CAST(h AS BIGINT) AS hour,
         hourly.time[h + 1] AS time,
         hourly.temperature_2m[h + 1] AS temperature_f,
         hourly.apparent_temperature[h + 1] AS apparent_temp_f,
         hourly.precipitation[h + 1] AS precipitation_in,
         hourly.weather_code[h + 1] AS weather_code,
         hourly.wind_speed_10m[h + 1] AS wind_speed_mph
  FROM (SELECT *, unnest(range(len(hourly.temperature_2m))) AS h FROM {source} WHERE hourly IS NOT NULL)"""

STORED_WEATHER_CTE = """
chosen AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lat_bucket, lon_bucket, date ORDER BY fetched_at, response_id) AS _rn
    FROM weather_responses WHERE hourly IS NOT NULL)
  WHERE _rn = 1),
stored AS (""" + EXPLODE_SELECT.format(source="chosen") + ")"

ENRICHED_CTE = STAGED_CTE + "," + STORED_WEATHER_CTE + """,
enriched AS (
  SELECT s.*, w.temperature_f, w.apparent_temp_f, w.precipitation_in, w.wind_speed_mph, w.weather_code,
         c.description AS weather_description, c.category AS weather_category, c.severity AS weather_severity,
         CAST(s.played_at AS DATE) AS play_date,
         CAST(dayofweek(s.played_at) + 1 AS BIGINT) AS day_of_week,
         CAST(month(s.played_at) AS BIGINT) AS month,
         CASE WHEN hour(s.played_at) BETWEEN 5 AND 11 THEN 'morning'
              WHEN hour(s.played_at) BETWEEN 12 AND 16 THEN 'afternoon'
              WHEN hour(s.played_at) BETWEEN 17 AND 20 THEN 'evening'
              ELSE 'night' END AS time_of_day,
         CAST(CAST(s.played_at AS DATE) - s.release_date AS BIGINT) AS days_since_release,
         w.hour IS NOT NULL AS weather_matched
  FROM staged s
  LEFT JOIN stored w
    ON s.lat_bucket = w.lat_bucket AND s.lon_bucket = w.lon_bucket
   AND CAST(s.played_at AS DATE) = w.date AND s.hour = w.hour
  LEFT JOIN weather_codes c ON w.weather_code = c.weather_code)"""


def _top(table: str, keys: list[str], value: str, name: str) -> str:
    k = ", ".join(keys)
    return f"""
{name} AS (
  SELECT {k}, v AS {name} FROM (
    SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY n DESC, v ASC NULLS FIRST) AS _rn
    FROM (SELECT {k}, {value} AS v, count(*) AS n FROM {table} GROUP BY ALL))
  WHERE _rn = 1)"""


ARTIST_MART_PART = "," + _top("enriched", ["artist_name"], "weather_category", "top_weather") + "," + _top(
    "enriched", ["artist_name"], "time_of_day", "top_part"
) + f""",
artist_mart AS (
  SELECT e.artist_name, count(*) AS total_plays, count(DISTINCT track_id) AS unique_tracks,
         {_minutes('sum(duration_ms)')} AS total_minutes, {_mean1('temperature_f')} AS avg_temp_f,
         any_value(w.top_weather) AS most_common_weather, any_value(p.top_part) AS most_common_time_of_day,
         min(played_at) AS first_played, max(played_at) AS last_played
  FROM enriched e
  JOIN top_weather w ON e.artist_name IS NOT DISTINCT FROM w.artist_name
  JOIN top_part p ON e.artist_name IS NOT DISTINCT FROM p.artist_name
  GROUP BY e.artist_name)"""

WEATHER_MART_PART = f""",
weather_mart AS (
  SELECT weather_category, weather_description, weather_severity,
         CAST(round(temperature_f / 10.0) * 10 AS DOUBLE) + 0.0 AS temp_bucket_f,
         count(*) AS play_count, {_minutes('sum(duration_ms)')} AS minutes_listened,
         count(DISTINCT artist_name) AS unique_artists
  FROM enriched WHERE weather_category IS NOT NULL
  GROUP BY ALL)"""

LOCATION_MART_PART = "," + _top(
    "(SELECT * FROM enriched WHERE lat_bucket IS NOT NULL)", ["lat_bucket", "lon_bucket"], "artist_name", "top_artist"
) + f""",
location_mart AS (
  SELECT e.lat_bucket, e.lon_bucket, count(*) AS play_count, {_minutes('sum(duration_ms)')} AS minutes_listened,
         count(DISTINCT artist_name) AS unique_artists, any_value(t.top_artist) AS top_artist,
         {_mean1('temperature_f')} AS avg_temp_f
  FROM enriched e
  JOIN top_artist t ON e.lat_bucket IS NOT DISTINCT FROM t.lat_bucket AND e.lon_bucket IS NOT DISTINCT FROM t.lon_bucket
  WHERE e.lat_bucket IS NOT NULL
  GROUP BY e.lat_bucket, e.lon_bucket)"""

ALBUM_MART_PART = f""",
album_mart AS (
  SELECT artist_name, album_name, release_date,
         min(days_since_release) AS days_until_first_play, count(*) AS total_plays,
         {_minutes('sum(duration_ms)')} AS total_minutes, max(days_since_release) AS days_in_rotation
  FROM enriched WHERE release_date IS NOT NULL
  GROUP BY ALL)"""

ARTIST_MART_CTE = ENRICHED_CTE + ARTIST_MART_PART
WEATHER_MART_CTE = ENRICHED_CTE + WEATHER_MART_PART
LOCATION_MART_CTE = ENRICHED_CTE + LOCATION_MART_PART
ALBUM_MART_CTE = ENRICHED_CTE + ALBUM_MART_PART
ALL_MARTS_CTE = ENRICHED_CTE + ARTIST_MART_PART + WEATHER_MART_PART + LOCATION_MART_PART + ALBUM_MART_PART

ENRICHED_COLUMNS = (
    "id, track_id, track_name, artist_name, album_name, duration_ms, played_at, release_date, latitude, longitude, "
    "source, lat_bucket, lon_bucket, hour, temperature_f, apparent_temp_f, precipitation_in, wind_speed_mph, "
    "weather_code, weather_description, weather_category, weather_severity, play_date, day_of_week, month, "
    "time_of_day, days_since_release"
)

DEDUP_PLAYS_SQL = "WITH " + DEDUPED_CTE + " SELECT * FROM deduped"

STAGE_PLAYS_SQL = "WITH " + STAGED_CTE + " SELECT * FROM staged"

ENRICH_PLAYS_SQL = "WITH " + ENRICHED_CTE + f" SELECT {ENRICHED_COLUMNS} FROM enriched"

EXPLODE_HOURLY_WEATHER_SQL = EXPLODE_SELECT.format(source="weather_responses")

INGEST_WEATHER_RESPONSES_SQL = "WITH " + STORED_WEATHER_CTE + " SELECT * EXCLUDE (response_id) FROM stored"

WEATHER_FETCH_WORKLIST_SQL = f"""
SELECT DISTINCT {_grid('latitude')} AS lat_bucket, {_grid('longitude')} AS lon_bucket, CAST(played_at AS DATE) AS date
FROM plays p
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM weather_responses r
    WHERE r.hourly IS NOT NULL AND r.lat_bucket = {_grid('p.latitude')} AND r.lon_bucket = {_grid('p.longitude')}
      AND r.date = CAST(p.played_at AS DATE))"""

LOCATION_HOUR_BUCKETS_SQL = f"""
SELECT DISTINCT {_grid('latitude')} AS lat_bucket, {_grid('longitude')} AS lon_bucket,
       strftime(date_trunc('hour', played_at), '%Y-%m-%dT%H:00:00Z') AS time_bucket
FROM plays WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

LOCATION_BUCKETS_SQL = f"""
SELECT DISTINCT {_grid('latitude')} AS lat_bucket, {_grid('longitude')} AS lon_bucket
FROM plays WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

PLAYS_BY_ARTIST_SQL = "WITH " + ARTIST_MART_CTE + " SELECT * FROM artist_mart"

PLAYS_BY_WEATHER_SQL = "WITH " + WEATHER_MART_CTE + " SELECT * FROM weather_mart"

PLAYS_BY_LOCATION_SQL = "WITH " + LOCATION_MART_CTE + " SELECT * FROM location_mart"

ALBUM_ROTATION_SQL = "WITH " + ALBUM_MART_CTE + " SELECT * FROM album_mart"

SUMMARY_FIGURES_SQL = "WITH " + ARTIST_MART_CTE + """
SELECT CAST(coalesce((SELECT sum(total_plays) FROM artist_mart), 0) AS BIGINT) AS total_plays,
       CAST(coalesce((SELECT round(sum(CAST(total_minutes AS DECIMAL(20,2))), 1) FROM artist_mart), 0) AS DOUBLE) AS total_minutes,
       (SELECT count(*) FROM artist_mart) AS total_artists,
       (SELECT count(DISTINCT track_name) FROM enriched) AS total_tracks"""

WEATHER_SHARE_SQL = "WITH " + WEATHER_MART_CTE + """
SELECT weather_category, CAST(sum(play_count) AS BIGINT) AS play_count,
       CAST(sum(sum(play_count)) OVER () AS BIGINT) AS total_plays,
       100.0 * sum(play_count) / sum(sum(play_count)) OVER () AS share_pct
FROM weather_mart GROUP BY weather_category"""

LOCATION_CENTER_SQL = "WITH " + LOCATION_MART_CTE + """
SELECT avg(lat_bucket) AS center_lat, avg(lon_bucket) AS center_lon FROM location_mart"""

PLAYS_BY_TIME_OF_DAY_SQL = "WITH " + ENRICHED_CTE + """
SELECT CAST(d.position AS BIGINT) AS position, d.time_of_day, CAST(count(e.id) AS BIGINT) AS play_count
FROM (VALUES (1, 'morning'), (2, 'afternoon'), (3, 'evening'), (4, 'night')) AS d(position, time_of_day)
LEFT JOIN enriched e ON e.time_of_day = d.time_of_day
GROUP BY ALL"""

PLAYS_BY_DAY_OF_WEEK_SQL = "WITH " + ENRICHED_CTE + """
SELECT day_of_week AS day_num, count(*) AS play_count,
       ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][day_of_week] AS day
FROM enriched GROUP BY day_of_week"""

TOP_ARTISTS_SQL = "WITH " + ARTIST_MART_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_plays DESC, artist_name) AS BIGINT) AS rank, artist_name, total_plays
  FROM artist_mart)
WHERE rank <= 15"""

ALBUMS_BY_FIRST_PLAY_SQL = "WITH " + ALBUM_MART_CTE + """
SELECT CAST(row_number() OVER (ORDER BY days_until_first_play NULLS FIRST, artist_name NULLS FIRST,
                                      album_name NULLS FIRST, release_date NULLS FIRST) AS BIGINT) AS position,
       artist_name, album_name, release_date,
       artist_name || ' — ' || album_name AS label,
       CAST(days_until_first_play AS VARCHAR) || 'd' AS days_label,
       days_until_first_play, total_plays, total_minutes
FROM album_mart"""

RECENT_PLAYS_SQL = "WITH " + ENRICHED_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY played_at DESC, id) AS BIGINT) AS rank, id, played_at,
         strftime(timezone('America/New_York', played_at), '%b %d, %Y %H:%M') AS played_at_label,
         track_name, artist_name, album_name, temperature_f, weather_description, time_of_day
  FROM enriched)
WHERE rank <= 20"""

PLAY_HISTORY_SQL = "WITH " + ENRICHED_CTE + """
SELECT played_at, track_name, artist_name, album_name, duration_ms, temperature_f, weather_description,
       time_of_day, day_of_week, days_since_release, latitude, longitude
FROM enriched"""

MART_ROW_COUNTS_SQL = "WITH " + ALL_MARTS_CTE + """
SELECT 'plays_by_artist' AS table_name, (SELECT count(*) FROM artist_mart) AS row_count
UNION ALL SELECT 'plays_by_weather', (SELECT count(*) FROM weather_mart)
UNION ALL SELECT 'plays_by_location', (SELECT count(*) FROM location_mart)
UNION ALL SELECT 'album_rotation', (SELECT count(*) FROM album_mart)"""

QUALITY_SUITE_SQL = "WITH " + ALL_MARTS_CTE + """,
staged_weather AS (SELECT * EXCLUDE (date), date AS weather_date FROM stored),
checks AS (
  SELECT 'staged_plays' AS model, 'id' AS column_name, 'not_null' AS "check", (SELECT count(*) FROM staged WHERE id IS NULL) AS failures
  UNION ALL SELECT 'staged_plays', 'track_id', 'not_null', (SELECT count(*) FROM staged WHERE track_id IS NULL)
  UNION ALL SELECT 'staged_plays', 'track_name', 'not_null', (SELECT count(*) FROM staged WHERE track_name IS NULL)
  UNION ALL SELECT 'staged_plays', 'artist_name', 'not_null', (SELECT count(*) FROM staged WHERE artist_name IS NULL)
  UNION ALL SELECT 'staged_plays', 'played_at', 'not_null', (SELECT count(*) FROM staged WHERE played_at IS NULL)
  UNION ALL SELECT 'staged_plays', 'source', 'not_null', (SELECT count(*) FROM staged WHERE source IS NULL)
  UNION ALL SELECT 'staged_weather', 'lat_bucket', 'not_null', (SELECT count(*) FROM staged_weather WHERE lat_bucket IS NULL)
  UNION ALL SELECT 'staged_weather', 'lon_bucket', 'not_null', (SELECT count(*) FROM staged_weather WHERE lon_bucket IS NULL)
  UNION ALL SELECT 'staged_weather', 'hour', 'not_null', (SELECT count(*) FROM staged_weather WHERE hour IS NULL)
  UNION ALL SELECT 'staged_weather', 'weather_date', 'not_null', (SELECT count(*) FROM staged_weather WHERE weather_date IS NULL)
  UNION ALL SELECT 'enriched_plays', 'id', 'not_null', (SELECT count(*) FROM enriched WHERE id IS NULL)
  UNION ALL SELECT 'enriched_plays', 'track_name', 'not_null', (SELECT count(*) FROM enriched WHERE track_name IS NULL)
  UNION ALL SELECT 'enriched_plays', 'artist_name', 'not_null', (SELECT count(*) FROM enriched WHERE artist_name IS NULL)
  UNION ALL SELECT 'enriched_plays', 'played_at', 'not_null', (SELECT count(*) FROM enriched WHERE played_at IS NULL)
  UNION ALL SELECT 'plays_by_artist', 'artist_name', 'not_null', (SELECT count(*) FROM artist_mart WHERE artist_name IS NULL)
  UNION ALL SELECT 'plays_by_location', 'lat_bucket', 'not_null', (SELECT count(*) FROM location_mart WHERE lat_bucket IS NULL)
  UNION ALL SELECT 'plays_by_location', 'lon_bucket', 'not_null', (SELECT count(*) FROM location_mart WHERE lon_bucket IS NULL)
  UNION ALL SELECT 'plays_by_weather', 'weather_category', 'not_null', (SELECT count(*) FROM weather_mart WHERE weather_category IS NULL)
  UNION ALL SELECT 'album_rotation', 'artist_name', 'not_null', (SELECT count(*) FROM album_mart WHERE artist_name IS NULL)
  UNION ALL SELECT 'album_rotation', 'album_name', 'not_null', (SELECT count(*) FROM album_mart WHERE album_name IS NULL)
  UNION ALL SELECT 'staged_plays', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM staged WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'enriched_plays', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM enriched WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'plays_by_artist', 'artist_name', 'unique', (SELECT count(*) FROM (SELECT artist_name FROM artist_mart WHERE artist_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'staged_plays', 'source', 'accepted_values', (SELECT count(DISTINCT source) FROM staged WHERE source IS NOT NULL AND source NOT IN ('ios', 'lastfm')))
SELECT model, column_name, "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks"""

WEATHER_COVERAGE_BY_DAY_SQL = "WITH " + ENRICHED_CTE + """
SELECT play_date, count(*) AS plays,
       count(*) FILTER (WHERE lat_bucket IS NULL OR lon_bucket IS NULL) AS no_coordinates,
       count(*) FILTER (WHERE lat_bucket IS NOT NULL AND lon_bucket IS NOT NULL AND NOT weather_matched) AS no_weather,
       count(*) FILTER (WHERE weather_matched AND weather_code IS NOT NULL AND weather_description IS NULL) AS unknown_code,
       count(*) FILTER (WHERE lat_bucket IS NOT NULL AND lon_bucket IS NOT NULL AND weather_matched) AS with_weather
FROM enriched GROUP BY play_date"""

UNKNOWN_WEATHER_CODES_SQL = "WITH " + ENRICHED_CTE + """
SELECT s.weather_code, count(*) AS hours,
       (SELECT count(*) FROM enriched e WHERE e.weather_code = s.weather_code) AS plays
FROM stored s
WHERE s.weather_code IS NOT NULL AND s.weather_code NOT IN (SELECT weather_code FROM weather_codes)
GROUP BY s.weather_code"""

ARRIVAL_LAG_PROFILE_SQL = """
SELECT CAST(arrived_at AS DATE) AS arrival_date, count(*) AS deliveries,
       count(*) FILTER (WHERE CAST(played_at AS DATE) < CAST(arrived_at AS DATE)) AS late_rows,
       CAST(coalesce(max(CAST(arrived_at AS DATE) - CAST(played_at AS DATE))
                     FILTER (WHERE CAST(played_at AS DATE) < CAST(arrived_at AS DATE)), 0) AS BIGINT) AS max_lag_days,
       count(*) FILTER (WHERE CAST(played_at AS DATE) > CAST(arrived_at AS DATE)) AS early_rows
FROM plays GROUP BY 1"""

DUPLICATE_DELIVERIES_SQL = """
SELECT id, count(*) AS copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM plays q WHERE q.id = p.id)) AS distinct_versions,
       min(played_at) AS first_played_at, max(played_at) AS last_played_at,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM plays p GROUP BY id HAVING count(*) >= 2"""

TRACK_NAME_CONFLICTS_SQL = "WITH " + DEDUPED_CTE + """
SELECT track_id, CAST(count(DISTINCT track_name) AS BIGINT) AS name_count,
       list_sort(list_distinct(list(track_name))) AS names, count(*) AS plays
FROM deduped GROUP BY track_id HAVING count(DISTINCT track_name) >= 2"""

FILTER_ACCURATE_FIXES_SQL = "SELECT * FROM location_fixes WHERE accuracy_m < 500"

RAW_OBJECT_KEYS_SQL = """
SELECT id, arrived_at, source,
       'bronze/plays/dt=' || strftime(arrived_at, '%Y-%m-%d') || '/' || coalesce(source, 'ios')
       || '/hr=' || strftime(arrived_at, '%H') || '/min=' || strftime(arrived_at, '%M')
       || '/plays_' || strftime(arrived_at, '%Y%m%dT%H%M%SZ') || '.json' AS object_key
FROM plays"""

PLAYS_PER_HOUR_SQL = "WITH " + DEDUPED_CTE + f"""
SELECT date_trunc('hour', played_at) AS hour_start, count(DISTINCT id) AS plays,
       CASE WHEN count(duration_ms) = 0 THEN NULL ELSE {_minutes('sum(duration_ms)')} END AS minutes
FROM deduped GROUP BY 1"""

def _jt(field: str) -> str:
    return f"json_type(body, '$.{field}')"


def _string_checks(field: str) -> str:
    t = _jt(field)
    return (f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN 'missing:{field}' "
            f"WHEN {t} <> 'VARCHAR' THEN 'type:{field}' END")


_DURATION = """(CASE
    WHEN json_type(body, '$.duration_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.duration_ms') AS HUGEINT)
    WHEN json_type(body, '$.duration_ms') = 'DOUBLE'
         AND TRY_CAST(json_extract(body, '$.duration_ms') AS DOUBLE) = floor(TRY_CAST(json_extract(body, '$.duration_ms') AS DOUBLE))
         THEN TRY_CAST(TRY_CAST(json_extract(body, '$.duration_ms') AS DOUBLE) AS HUGEINT)
    WHEN json_type(body, '$.duration_ms') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.duration_ms'), '[0-9]+')
         THEN TRY_CAST(json_extract_string(body, '$.duration_ms') AS HUGEINT)
  END)"""

_PLAYED_AT = """(CASE
    WHEN json_type(body, '$.played_at') = 'VARCHAR'
         AND regexp_full_match(json_extract_string(body, '$.played_at'),
             '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?')
         THEN TRY_CAST(json_extract_string(body, '$.played_at') AS TIMESTAMPTZ)
    WHEN json_type(body, '$.played_at') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN to_timestamp(TRY_CAST(json_extract(body, '$.played_at') AS DOUBLE))
  END)"""

_RELEASE_OK = """(CASE
    WHEN json_type(body, '$.release_date') = 'NULL' THEN true
    WHEN json_type(body, '$.release_date') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(body, '$.release_date') AS BIGINT) BETWEEN 1 AND 9999
    WHEN json_type(body, '$.release_date') = 'VARCHAR' THEN (
         regexp_full_match(json_extract_string(body, '$.release_date'), '[0-9]{4}')
             AND TRY_CAST(json_extract_string(body, '$.release_date') AS INTEGER) >= 1)
      OR (regexp_full_match(json_extract_string(body, '$.release_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND TRY_CAST(json_extract_string(body, '$.release_date') AS DATE) IS NOT NULL)
      OR (regexp_full_match(json_extract_string(body, '$.release_date'),
                            '[0-9]{4}-[0-9]{2}-[0-9]{2}T00:00:00(\\.0+)?(Z|\\+00:00)?')
             AND TRY_CAST(left(json_extract_string(body, '$.release_date'), 10) AS DATE) IS NOT NULL)
    ELSE false
  END)"""


def _coordinate_checks(field: str, bound: int) -> list[str]:
    t = _jt(field)
    value = f"TRY_CAST(json_extract(body, '$.{field}') AS DOUBLE)"
    return [
        f"CASE WHEN {t} IS NOT NULL AND {t} NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type:{field}' END",
        f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND ({value} < -{bound} OR {value} > {bound}) "
        f"THEN 'range:{field}' END",
    ]


_CODES = [_string_checks(f) for f in ["id", "track_id", "track_name", "artist_name", "album_name"]] + [
    "CASE WHEN json_type(body, '$.duration_ms') IS NULL THEN 'missing:duration_ms' END",
    f"CASE WHEN json_type(body, '$.duration_ms') IS NOT NULL AND {_DURATION} IS NULL THEN 'type:duration_ms' END",
    f"CASE WHEN {_DURATION} < 0 THEN 'range:duration_ms' END",
    "CASE WHEN json_type(body, '$.played_at') IS NULL THEN 'missing:played_at' END",
    f"CASE WHEN json_type(body, '$.played_at') IS NOT NULL AND {_PLAYED_AT} IS NULL THEN 'type:played_at' END",
    f"CASE WHEN json_type(body, '$.release_date') IS NOT NULL AND NOT {_RELEASE_OK} THEN 'type:release_date' END",
    *_coordinate_checks("latitude", 90),
    *_coordinate_checks("longitude", 180),
]

VALIDATE_PLAY_PAYLOADS_SQL = f"""
SELECT payload_id, len(errors) = 0 AS accepted, errors FROM (
  SELECT payload_id,
         CASE WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN ['not_object']
              ELSE list_sort(list_distinct(list_filter([{', '.join(_CODES)}], lambda x: x IS NOT NULL))) END AS errors
  FROM play_payloads)"""

PAYLOAD_REJECTION_SUMMARY_SQL = f"""
SELECT CAST(received_at AS DATE) AS received_date, route, error, count(*) AS payloads
FROM (SELECT received_at, route, unnest(errors) AS error
      FROM play_payloads JOIN ({VALIDATE_PLAY_PAYLOADS_SQL}) v USING (payload_id))
GROUP BY ALL"""

_RELEASE_DATE = """(CASE
    WHEN json_type(body, '$.release_date') IN ('BIGINT', 'UBIGINT')
         AND TRY_CAST(json_extract(body, '$.release_date') AS BIGINT) BETWEEN 1 AND 9999
         THEN make_date(TRY_CAST(json_extract(body, '$.release_date') AS INTEGER), 1, 1)
    WHEN json_type(body, '$.release_date') = 'VARCHAR'
         AND regexp_full_match(json_extract_string(body, '$.release_date'), '[0-9]{4}')
         AND TRY_CAST(json_extract_string(body, '$.release_date') AS INTEGER) >= 1
         THEN make_date(TRY_CAST(json_extract_string(body, '$.release_date') AS INTEGER), 1, 1)
    WHEN json_type(body, '$.release_date') = 'VARCHAR'
         AND regexp_full_match(json_extract_string(body, '$.release_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(json_extract_string(body, '$.release_date') AS DATE)
    WHEN json_type(body, '$.release_date') = 'VARCHAR'
         AND regexp_full_match(json_extract_string(body, '$.release_date'),
                               '[0-9]{4}-[0-9]{2}-[0-9]{2}T00:00:00(\\.0+)?(Z|\\+00:00)?')
         THEN TRY_CAST(left(json_extract_string(body, '$.release_date'), 10) AS DATE)
  END)"""

NORMALIZE_RELEASE_DATES_SQL = f"""
SELECT payload_id,
       CASE json_type(body, '$.release_date') WHEN 'NULL' THEN NULL
            WHEN 'VARCHAR' THEN json_extract_string(body, '$.release_date')
            ELSE CAST(json_extract(body, '$.release_date') AS VARCHAR) END AS raw,
       {_RELEASE_DATE} AS release_date,
       {_RELEASE_OK} AS valid
FROM play_payloads
WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' AND json_type(body, '$.release_date') IS NOT NULL"""

def _coordinate_value(field: str) -> str:
    return (f"CASE WHEN json_type(body, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract(body, '$.{field}') AS DOUBLE) END")


LAND_PLAY_PAYLOADS_SQL = f"""
SELECT p.payload_id,
       json_extract_string(body, '$.id') AS id, json_extract_string(body, '$.track_id') AS track_id,
       json_extract_string(body, '$.track_name') AS track_name, json_extract_string(body, '$.artist_name') AS artist_name,
       json_extract_string(body, '$.album_name') AS album_name,
       CAST({_DURATION} AS BIGINT) AS duration_ms, {_PLAYED_AT} AS played_at, {_RELEASE_DATE} AS release_date,
       {_coordinate_value('latitude')} AS latitude, {_coordinate_value('longitude')} AS longitude,
       route AS source, received_at AS arrived_at
FROM play_payloads p JOIN ({VALIDATE_PLAY_PAYLOADS_SQL}) v USING (payload_id)
WHERE v.accepted"""

# Statement per job name; the approximate marts have no exact statement.
BY_QUERY = {
    "dedup_plays": DEDUP_PLAYS_SQL,
    "stage_plays": STAGE_PLAYS_SQL,
    "enrich_plays": ENRICH_PLAYS_SQL,
    "explode_hourly_weather": EXPLODE_HOURLY_WEATHER_SQL,
    "ingest_weather_responses": INGEST_WEATHER_RESPONSES_SQL,
    "weather_fetch_worklist": WEATHER_FETCH_WORKLIST_SQL,
    "location_hour_buckets": LOCATION_HOUR_BUCKETS_SQL,
    "location_buckets": LOCATION_BUCKETS_SQL,
    "plays_by_artist": PLAYS_BY_ARTIST_SQL,
    "plays_by_weather": PLAYS_BY_WEATHER_SQL,
    "plays_by_location": PLAYS_BY_LOCATION_SQL,
    "album_rotation": ALBUM_ROTATION_SQL,
    "summary_figures": SUMMARY_FIGURES_SQL,
    "weather_share": WEATHER_SHARE_SQL,
    "location_center": LOCATION_CENTER_SQL,
    "plays_by_time_of_day": PLAYS_BY_TIME_OF_DAY_SQL,
    "plays_by_day_of_week": PLAYS_BY_DAY_OF_WEEK_SQL,
    "top_artists": TOP_ARTISTS_SQL,
    "albums_by_first_play": ALBUMS_BY_FIRST_PLAY_SQL,
    "recent_plays": RECENT_PLAYS_SQL,
    "play_history": PLAY_HISTORY_SQL,
    "mart_row_counts": MART_ROW_COUNTS_SQL,
    "quality_suite": QUALITY_SUITE_SQL,
    "weather_coverage_by_day": WEATHER_COVERAGE_BY_DAY_SQL,
    "unknown_weather_codes": UNKNOWN_WEATHER_CODES_SQL,
    "arrival_lag_profile": ARRIVAL_LAG_PROFILE_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "track_name_conflicts": TRACK_NAME_CONFLICTS_SQL,
    "filter_accurate_fixes": FILTER_ACCURATE_FIXES_SQL,
    "raw_object_keys": RAW_OBJECT_KEYS_SQL,
    "plays_per_hour": PLAYS_PER_HOUR_SQL,
    "validate_play_payloads": VALIDATE_PLAY_PAYLOADS_SQL,
    "payload_rejection_summary": PAYLOAD_REJECTION_SUMMARY_SQL,
    "normalize_release_dates": NORMALIZE_RELEASE_DATES_SQL,
    "land_play_payloads": LAND_PLAY_PAYLOADS_SQL,
}

INGESTED_PLAYS_SQL = f"""
SELECT {BRONZE_COLUMNS}, coalesce(source, 'ios') AS source, CAST(arrived_at AS DATE) AS arrival_date FROM plays"""

RAW_ZONE_PLAYS_SQL = f"SELECT {BRONZE_COLUMNS}, coalesce(source, 'ios') AS source FROM plays"

# Jobs whose result equals a statement above when they have read every table
# in full: streams (after their input is drained) and warehouse jobs run for
# every arrival day.
EQUIVALENT_RESULTS = {
    "stream_land_play_payloads": LAND_PLAY_PAYLOADS_SQL,
    "stream_dedup_plays": DEDUP_PLAYS_SQL,
    "stream_location_hour_buckets": LOCATION_HOUR_BUCKETS_SQL,
    "stream_weather_ingest": INGEST_WEATHER_RESPONSES_SQL,
    "stream_enrich_plays": ENRICH_PLAYS_SQL,
    "stream_plays_by_artist": PLAYS_BY_ARTIST_SQL,
    "stream_hourly_plays": PLAYS_PER_HOUR_SQL,
    "upsert_bronze_plays": DEDUP_PLAYS_SQL,
    "ingest_arrival_day": INGESTED_PLAYS_SQL,
}


_SAMPLE_ORDER = ("observed_at, status NULLS FIRST, track_id NULLS FIRST, is_song NULLS FIRST, "
                 "logging_enabled NULLS FIRST, track_name NULLS FIRST, artist_name NULLS FIRST, "
                 "album_name NULLS FIRST, duration_s NULLS FIRST, release_date NULLS FIRST")

RUNS_CTE = f"""
kept AS (SELECT DISTINCT * FROM player_observations WHERE coalesce(is_song, true)),
flagged AS (SELECT *, track_id IS NULL OR NOT coalesce(logging_enabled, false) AS is_break FROM kept),
neighbours AS (
  SELECT *,
         lag(is_break) OVER (PARTITION BY listener_id ORDER BY {_SAMPLE_ORDER}) AS prev_break,
         lag(track_id) OVER (PARTITION BY listener_id ORDER BY {_SAMPLE_ORDER}) AS prev_track,
         lead(observed_at) OVER (PARTITION BY listener_id ORDER BY {_SAMPLE_ORDER}) AS next_t
  FROM flagged),
starts AS (
  SELECT *, NOT is_break AND (prev_break IS NULL OR prev_break OR prev_track <> track_id) AS starts FROM neighbours),
numbered AS (
  SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END)
              OVER (PARTITION BY listener_id ORDER BY {_SAMPLE_ORDER} ROWS UNBOUNDED PRECEDING) AS run
  FROM starts),
clocked AS (
  SELECT *,
         coalesce(last_value(CASE WHEN status = 'playing' THEN true WHEN status IN ('paused', 'stopped') THEN false
                                  WHEN starts THEN false END IGNORE NULLS)
                  OVER (PARTITION BY listener_id, run ORDER BY {_SAMPLE_ORDER} ROWS UNBOUNDED PRECEDING), false) AS running,
         first_value(duration_s) OVER (PARTITION BY listener_id, run ORDER BY {_SAMPLE_ORDER}) AS run_duration
  FROM numbered WHERE NOT is_break),
banked AS (
  SELECT *, CASE WHEN running AND next_t IS NOT NULL THEN epoch_us(next_t) - epoch_us(observed_at) ELSE 0 END AS banked_us
  FROM clocked),
progress AS (
  SELECT *, coalesce(sum(banked_us) OVER (PARTITION BY listener_id, run ORDER BY {_SAMPLE_ORDER}
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before_us
  FROM banked),
candidates AS (
  SELECT *,
         CASE WHEN running AND (run_duration IS NULL OR run_duration <= 0) THEN epoch_us(observed_at)
              WHEN running AND run_duration > 0 AND before_us + banked_us >= run_duration * 0.75 * 1000000
                   THEN epoch_us(observed_at) + CAST(round(run_duration * 0.75 * 1000000 - before_us) AS BIGINT)
         END AS commit_us
  FROM progress),
runs AS (
  SELECT listener_id, run, min(observed_at) AS first_seen_at, min(commit_us) AS commit_us,
         sum(banked_us) AS banked_us,
         first(track_id ORDER BY {_SAMPLE_ORDER}) AS track_id,
         first(track_name ORDER BY {_SAMPLE_ORDER}) AS track_name,
         first(artist_name ORDER BY {_SAMPLE_ORDER}) AS artist_name,
         first(album_name ORDER BY {_SAMPLE_ORDER}) AS album_name,
         first(duration_s ORDER BY {_SAMPLE_ORDER}) AS duration_s,
         first(release_date ORDER BY {_SAMPLE_ORDER}) AS release_date
  FROM candidates GROUP BY listener_id, run)"""

QUALIFIED_PLAYS_SQL = "WITH " + RUNS_CTE + """
SELECT listener_id, first_seen_at, make_timestamp(commit_us) AS committed_at, track_id, track_name, artist_name,
       album_name, duration_s, release_date
FROM runs WHERE commit_us IS NOT NULL"""

LISTENER_SKIP_RATES_SQL = "WITH " + RUNS_CTE + """
SELECT listener_id, count(*) AS runs, count(commit_us) AS plays, count(*) - count(commit_us) AS skipped,
       (count(*) - count(commit_us)) / count(*) AS skip_share, CAST(sum(banked_us) AS DOUBLE) / 1000000 AS banked_s
FROM runs GROUP BY listener_id"""

ATTACH_LAST_FIX_SQL = "WITH " + RUNS_CTE + """,
plays AS (SELECT listener_id, first_seen_at, make_timestamp(commit_us) AS committed_at FROM runs WHERE commit_us IS NOT NULL),
best_fixes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY listener_id, fixed_at ORDER BY accuracy_m, latitude, longitude) AS _rn
    FROM location_fixes WHERE accuracy_m < 500)
  WHERE _rn = 1)
SELECT p.listener_id, p.first_seen_at, p.committed_at, f.latitude, f.longitude, f.fixed_at, f.accuracy_m
FROM plays p ASOF LEFT JOIN best_fixes f ON p.listener_id = f.listener_id AND p.committed_at >= f.fixed_at"""

BY_QUERY.update({
    "qualified_plays": QUALIFIED_PLAYS_SQL,
    "listener_skip_rates": LISTENER_SKIP_RATES_SQL,
    "attach_last_fix": ATTACH_LAST_FIX_SQL,
})

DEVICE_PLAY_EVENTS_SQL = "WITH " + RUNS_CTE + """,
plays AS (SELECT *, make_timestamp(commit_us) AS committed_at FROM runs WHERE commit_us IS NOT NULL),
best_fixes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY listener_id, fixed_at ORDER BY accuracy_m, latitude, longitude) AS _rn
    FROM location_fixes WHERE accuracy_m < 500)
  WHERE _rn = 1),
events AS (
  SELECT p.listener_id,
         sha256(concat_ws('|', CAST(p.listener_id AS VARCHAR), coalesce(p.track_id, ''),
                          CAST(epoch_us(p.first_seen_at) AS VARCHAR))) AS id,
         p.track_id, p.track_name, p.artist_name, coalesce(p.album_name, '') AS album_name,
         CAST(coalesce(trunc(p.duration_s * 1000.0), 0) AS BIGINT) AS duration_ms,
         date_trunc('second', p.first_seen_at) AS played_at, p.committed_at, p.release_date,
         f.latitude, f.longitude, 'ios' AS source
  FROM plays p ASOF LEFT JOIN best_fixes f ON p.listener_id = f.listener_id AND p.committed_at >= f.fixed_at)
SELECT * FROM events
WHERE id IS NOT NULL AND track_id IS NOT NULL AND track_name IS NOT NULL AND artist_name IS NOT NULL
  AND duration_ms >= 0 AND (latitude IS NULL OR latitude BETWEEN -90 AND 90)
  AND (longitude IS NULL OR longitude BETWEEN -180 AND 180)"""

BY_QUERY["device_play_events"] = DEVICE_PLAY_EVENTS_SQL

LISTENING_SESSIONS_SQL = "WITH " + RUNS_CTE + """,
plays AS (SELECT *, make_timestamp(commit_us) AS committed_at FROM runs WHERE commit_us IS NOT NULL),
ordered AS (
  SELECT *, max(first_seen_at) OVER (PARTITION BY listener_id ORDER BY first_seen_at
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_latest
  FROM plays),
sessions AS (
  SELECT *, sum(CASE WHEN prev_latest IS NULL OR first_seen_at >= prev_latest + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY listener_id ORDER BY first_seen_at ROWS UNBOUNDED PRECEDING) AS session
  FROM ordered)
SELECT listener_id, min(first_seen_at) AS session_start, max(committed_at) AS session_end, count(*) AS plays,
       count(DISTINCT track_id) AS distinct_tracks, round(sum(duration_s) / 60.0, 2) AS minutes
FROM sessions GROUP BY listener_id, session"""

BY_QUERY["listening_sessions"] = LISTENING_SESSIONS_SQL

BACKFILL_ARRIVAL_DAYS_SQL = """
WITH landed AS (SELECT *, CAST(arrived_at AS DATE) AS arrival_date FROM plays),
loaded AS (SELECT arrival_date, count(*) AS plays_loaded FROM landed GROUP BY arrival_date),
firsts AS (
  SELECT {grid_lat} AS lat_bucket, {grid_lon} AS lon_bucket, CAST(played_at AS DATE) AS date,
         min(arrival_date) AS arrival_date
  FROM landed WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL),
answered AS (SELECT DISTINCT lat_bucket, lon_bucket, date FROM weather_responses WHERE hourly IS NOT NULL),
per_day AS (
  SELECT f.arrival_date, count(*) AS new_cell_days, count(a.date) AS stored_cell_days
  FROM firsts f LEFT JOIN answered a
    ON f.lat_bucket = a.lat_bucket AND f.lon_bucket = a.lon_bucket AND f.date = a.date
  GROUP BY f.arrival_date)
SELECT l.arrival_date, l.plays_loaded, CAST(coalesce(p.new_cell_days, 0) AS BIGINT) AS new_cell_days,
       CAST(coalesce(p.stored_cell_days, 0) AS BIGINT) AS stored_cell_days
FROM loaded l LEFT JOIN per_day p ON l.arrival_date = p.arrival_date""".format(
    grid_lat=_grid("latitude"), grid_lon=_grid("longitude"))

EQUIVALENT_RESULTS["backfill_arrival_days"] = BACKFILL_ARRIVAL_DAYS_SQL

MONTHLY_RECAP_SQL = "WITH " + ENRICHED_CTE + """,
dated AS (SELECT *, CAST(date_trunc('month', play_date) AS DATE) AS month_start FROM enriched),
firsts AS (SELECT artist_name, min(month_start) AS month_start FROM dated GROUP BY artist_name),
ranked AS (
  SELECT month_start, 'artist' AS kind, artist_name AS value, count(*) AS n FROM dated GROUP BY ALL
  UNION ALL SELECT month_start, 'track', track_id, count(*) FROM dated GROUP BY ALL
  UNION ALL SELECT month_start, 'weather', weather_category, count(*) FROM dated GROUP BY ALL),
tops AS (
  SELECT * FROM ranked
  QUALIFY row_number() OVER (PARTITION BY month_start, kind ORDER BY n DESC, value NULLS FIRST) = 1)
SELECT month_start, count(*) AS plays,
       CAST((sum(duration_ms) * 2 + 600) // 1200 AS DOUBLE) / 100 AS total_minutes,
       count(DISTINCT artist_name) AS artists,
       (SELECT count(*) FROM firsts f WHERE f.month_start = d.month_start) AS new_artists,
       (SELECT value FROM tops t WHERE t.month_start = d.month_start AND kind = 'artist') AS top_artist,
       (SELECT value FROM tops t WHERE t.month_start = d.month_start AND kind = 'track') AS top_track_id,
       (SELECT value FROM tops t WHERE t.month_start = d.month_start AND kind = 'weather') AS most_common_weather
FROM dated d GROUP BY month_start
"""
BY_QUERY["monthly_recap"] = MONTHLY_RECAP_SQL


def _agreed(column: str) -> str:
    return f"""
{column}_votes AS (
  SELECT track_id, {column} FROM (
    SELECT track_id, {column}, row_number() OVER (PARTITION BY track_id ORDER BY count(*) DESC, {column}) AS place
    FROM deduped WHERE {column} IS NOT NULL GROUP BY track_id, {column})
  WHERE place = 1)"""


_DESCRIPTION = ["track_name", "artist_name", "album_name", "duration_ms", "release_date"]
TRACK_CATALOG_SQL = ("WITH " + DEDUPED_CTE + "," + ",".join(map(_agreed, _DESCRIPTION)) + f"""
SELECT t.track_id, {', '.join(_DESCRIPTION)}, t.plays
FROM (SELECT track_id, count(*) AS plays FROM deduped GROUP BY track_id) t
""" + "\n".join(f"LEFT JOIN {c}_votes ON {c}_votes.track_id IS NOT DISTINCT FROM t.track_id" for c in _DESCRIPTION))

LISTENING_AREAS_SQL = "WITH RECURSIVE " + STAGED_CTE + """,
located AS (SELECT * FROM staged WHERE lat_bucket IS NOT NULL AND lon_bucket IS NOT NULL),
cells AS (SELECT DISTINCT lat_bucket, lon_bucket, CAST(round(lat_bucket * 10) AS INT) AS r, CAST(round(lon_bucket * 10) AS INT) AS c FROM located),
touching AS (
  SELECT a.lat_bucket AS lat, a.lon_bucket AS lon, b.lat_bucket AS lat2, b.lon_bucket AS lon2
  FROM cells a JOIN cells b ON b.r BETWEEN a.r - 1 AND a.r + 1 AND (abs(a.c - b.c) <= 1 OR abs(a.c - b.c) >= 3599)),
reached(lat, lon, lat2, lon2) AS (
  SELECT * FROM touching
  UNION
  SELECT x.lat, x.lon, t.lat2, t.lon2 FROM reached x JOIN touching t ON x.lat2 = t.lat AND x.lon2 = t.lon),
areas AS (SELECT lat, lon, min({'a': lat2, 'b': lon2}) AS area FROM reached GROUP BY lat, lon),
placed AS (SELECT l.*, area FROM located l JOIN areas ON lat = lat_bucket AND lon = lon_bucket),
""" + _top("placed", ["area"], "artist_name", "top_artist").strip() + f"""
SELECT p.area.a AS area_lat, p.area.b AS area_lon, count(DISTINCT (lat_bucket, lon_bucket)) AS cells, count(*) AS plays,
       {_minutes('sum(duration_ms)')} AS minutes_listened, count(DISTINCT artist_name) AS unique_artists,
       any_value(t.top_artist) AS top_artist
FROM placed p JOIN top_artist t ON p.area = t.area GROUP BY p.area"""

LISTENING_TRIPS_SQL = "WITH " + RUNS_CTE + f""",
plays AS (SELECT listener_id, make_timestamp(commit_us) AS committed_at, artist_name FROM runs WHERE commit_us IS NOT NULL),
fixes AS (
  SELECT listener_id, fixed_at, {_grid('latitude')} AS lat, {_grid('longitude')} AS lon
  FROM location_fixes WHERE accuracy_m < 500
  QUALIFY row_number() OVER (PARTITION BY listener_id, fixed_at ORDER BY accuracy_m, latitude, longitude) = 1),
homes AS (
  SELECT listener_id, lat AS home_lat, lon AS home_lon FROM fixes GROUP BY listener_id, lat, lon
  QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, lat, lon) = 1),
placed AS (
  SELECT *, abs(round(lat * 10) - round(home_lat * 10)) > 1 OR abs(round(lon * 10) - round(home_lon * 10)) > 1 AS away
  FROM fixes JOIN homes USING (listener_id)),
counted AS (
  SELECT *, sum(CASE WHEN away THEN 0 ELSE 1 END) OVER (PARTITION BY listener_id ORDER BY fixed_at) AS trip FROM placed),
trips AS (
  SELECT listener_id, trip, min(fixed_at) AS trip_start, home_lat, home_lon, count(DISTINCT (lat, lon)) AS cells
  FROM counted WHERE away GROUP BY ALL),
ended AS (
  SELECT t.*, n.fixed_at AS trip_end FROM trips t
  LEFT JOIN counted n ON n.listener_id = t.listener_id AND NOT n.away AND n.trip = t.trip + 1),
played AS (
  SELECT e.listener_id, e.trip_start, artist_name FROM ended e JOIN plays p
  ON p.listener_id = e.listener_id AND committed_at >= trip_start AND (trip_end IS NULL OR committed_at < trip_end)),
tops AS (
  SELECT listener_id, trip_start, artist_name FROM played WHERE artist_name IS NOT NULL GROUP BY listener_id, trip_start, artist_name
  QUALIFY row_number() OVER (PARTITION BY listener_id, trip_start ORDER BY count(*) DESC, artist_name) = 1)
SELECT e.listener_id, e.trip_start, e.trip_end, home_lat, home_lon, cells,
       (SELECT count(*) FROM played p WHERE p.listener_id = e.listener_id AND p.trip_start = e.trip_start) AS plays,
       t.artist_name AS top_artist
FROM ended e LEFT JOIN tops t ON t.listener_id = e.listener_id AND t.trip_start = e.trip_start"""

FILL_WEATHER_GAPS_SQL = "WITH " + ENRICHED_CTE + """,
places AS (SELECT DISTINCT lat_bucket, lon_bucket FROM enriched WHERE lat_bucket IS NOT NULL AND lon_bucket IS NOT NULL),
sources AS (SELECT DISTINCT lat_bucket AS from_lat, lon_bucket AS from_lon FROM stored),
distances AS (
  SELECT *, round(2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(from_lat - lat_bucket) / 2), 2)
         + cos(radians(lat_bucket)) * cos(radians(from_lat)) * pow(sin(radians(from_lon - lon_bucket) / 2), 2)))), 1) AS distance_km
  FROM places, sources),
found AS (
  SELECT e.id, s.temperature_f, s.weather_code, from_lat, from_lon, distance_km
  FROM enriched e JOIN distances d ON e.lat_bucket = d.lat_bucket AND e.lon_bucket = d.lon_bucket
  JOIN stored s ON s.lat_bucket = from_lat AND s.lon_bucket = from_lon AND s.date = e.play_date AND s.hour = e.hour AND s.temperature_f IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY e.lat_bucket <> from_lat OR e.lon_bucket <> from_lon, distance_km, from_lat, from_lon) = 1)
SELECT e.id, f.temperature_f, f.weather_code, c.category AS weather_category, from_lat, from_lon, distance_km
FROM enriched e LEFT JOIN found f ON e.id = f.id LEFT JOIN weather_codes c ON c.weather_code = f.weather_code
WHERE e.lat_bucket IS NOT NULL AND e.lon_bucket IS NOT NULL"""

RESTATE_REVISED_WEATHER_SQL = "WITH " + ENRICHED_CTE + """,
latest AS (
  SELECT * FROM weather_responses WHERE hourly IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lat_bucket, lon_bucket, date ORDER BY fetched_at DESC, response_id DESC) = 1),
revised AS (""" + EXPLODE_SELECT.format(source="latest") + """)
SELECT e.id, e.play_date, e.hour, e.temperature_f AS old_temperature_f, r.temperature_f AS new_temperature_f,
       e.weather_code AS old_weather_code, r.weather_code AS new_weather_code,
       e.weather_category AS old_weather_category, c.category AS new_weather_category
FROM enriched e
LEFT JOIN revised r ON e.lat_bucket = r.lat_bucket AND e.lon_bucket = r.lon_bucket AND e.play_date = r.date AND e.hour = r.hour
LEFT JOIN weather_codes c ON c.weather_code = r.weather_code
WHERE (e.temperature_f, e.apparent_temp_f, e.precipitation_in, e.wind_speed_mph, e.weather_code)
      IS DISTINCT FROM (r.temperature_f, r.apparent_temp_f, r.precipitation_in, r.wind_speed_mph, r.weather_code)"""

BY_QUERY.update({
    "track_catalog": TRACK_CATALOG_SQL,
    "listening_areas": LISTENING_AREAS_SQL,
    "listening_trips": LISTENING_TRIPS_SQL,
    "fill_weather_gaps": FILL_WEATHER_GAPS_SQL,
    "restate_revised_weather": RESTATE_REVISED_WEATHER_SQL,
})
