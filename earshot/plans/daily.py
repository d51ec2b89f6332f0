"""The daily refresh and its catch-up form, over a landing zone and a warehouse.

One run loads an arrival day of landed plays into bronze (replacing that
day), appends weather only for cell-days not stored yet, rebuilds the
enriched view and the four marts over all of bronze, runs the data checks
and appends a run-log row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import enrich, marts, quality, reports, staging, weather
from earshot.operators.weather import CELL_DAY
from earshot.plans.weather_fetch import fetch_missing_weather
from earshot.session import use_utc
from earshot.sources import landing
from earshot.sources.warehouse import Warehouse, row_counts_json, run_log_row

QUALITY_STEP = "quality_checks"


class DataChecksFailed(RuntimeError):
    """Some data check failed; the message names each with its number of failures."""


def landed_day(spark: SparkSession, landing_root: str, day: dt.date) -> DataFrame:
    """Landed plays of one arrival day; the partition filter prunes every other day."""
    rows = landing.read_landed(spark, landing_root).where(F.col("arrival_date") == F.lit(day))
    return rows.withColumn("source", F.coalesce("source", F.lit(staging.DEFAULT_SOURCE)))


def load_weather_for(wh: Warehouse, plays: DataFrame, responses: DataFrame, snapshot_root: str | None = None,
                     label: str | None = None) -> DataFrame:
    """Append the chosen answer of every cell-day ``plays`` need that bronze does not hold yet.

    Returns the new cell-days. The work list and the appended rows are also
    written as JSON snapshots when ``snapshot_root`` is given.
    """
    needed = weather.play_cell_days(plays)
    new_cell_days = needed.join(wh.stored_cell_days(), CELL_DAY, "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    answers = weather.choose_stored_answers(responses).join(new_cell_days, CELL_DAY, "left_semi")
    rows = weather.explode_hourly_weather(answers).drop("response_id")
    if snapshot_root and label:
        write_json_snapshot(new_cell_days, f"{snapshot_root}/worklist/dt={label}")
    wh.append_weather(rows)
    if snapshot_root and label:
        write_json_snapshot(wh.bronze_weather().join(new_cell_days, CELL_DAY, "left_semi"), f"{snapshot_root}/weather/dt={label}")
    return new_cell_days


def write_json_snapshot(df: DataFrame, path: str) -> None:
    """Replace one day's JSON snapshot; dates as text, NULL fields kept."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def rebuild(wh: Warehouse, codes: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Rebuild the enriched view and the four marts over all of bronze; run the checks.

    Returns the published marts and the check results.
    """
    spark = wh.spark
    bronze = wh.bronze_plays().drop("arrival_date")
    # The enriched fact and the checks both read the staged plays; all plays are deduplicated once for them.
    staged = staging.stage_plays(staging.dedup_plays(bronze)).persist(StorageLevel.MEMORY_AND_DISK)
    bronze_weather = wh.bronze_weather()
    # The enriched fact is written once as a silver table and published as a
    # view over it; the marts and checks scan it instead of recomputing it.
    enrich.enrich_plays(staged, bronze_weather, codes).write.mode("overwrite").parquet(wh.path("silver/enriched_plays"))
    enriched = spark.read.parquet(wh.path("silver/enriched_plays"))
    enriched.createOrReplaceTempView("enriched_plays")
    published = {
        "plays_by_artist": wh.publish_mart("plays_by_artist", marts.plays_by_artist(enriched)),
        "plays_by_weather": wh.publish_mart("plays_by_weather", marts.plays_by_weather(enriched)),
        "plays_by_location": wh.publish_mart("plays_by_location", marts.plays_by_location(enriched)),
        "album_rotation": wh.publish_mart("album_rotation", marts.album_rotation(enriched)),
    }
    checks = quality.quality_suite(staged, staging.stage_weather(bronze_weather), enriched, published)
    checks = spark.createDataFrame(checks.collect(), checks.schema)
    staged.unpersist()
    return published, checks


def mart_counts(published: dict[str, DataFrame]) -> dict[str, int]:
    rows = {r.table_name: r.row_count for r in reports.mart_row_counts(published).collect()}
    return {name: int(rows[name]) for name in reports.MART_NAMES}


def outcome_row(spark: SparkSession, published: dict[str, DataFrame], checks: DataFrame, dag_id: str,
                run_id: str) -> DataFrame:
    if checks.where(~F.col("passed")).isEmpty():
        try:
            counts = row_counts_json(mart_counts(published))
        except Exception as err:  # a failed count is reported in the log, the run stays a success
            counts = row_counts_json({"error": str(err)})
        return run_log_row(spark, dag_id, run_id, "success", None, counts)
    return run_log_row(spark, dag_id, run_id, "failure", QUALITY_STEP, "{}")


def daily_listening_refresh(spark: SparkSession, landing_root: str, responses: DataFrame | None, codes: DataFrame,
                            warehouse_root: str, day: dt.date, dag_id: str, run_id: str,
                            snapshot_root: str | None = None,
                            transport: Callable[[dict], dict] | None = None, stop_on_failure: bool = False) -> DataFrame:
    """Run the daily refresh for arrival day ``day`` and return its run-log row.

    The weather comes from ``responses``, answers already at hand. Without them
    it is requested from the weather service, or through ``transport``. With
    ``stop_on_failure`` a failed data check raises ``DataChecksFailed``, after
    its outcome is in the run log.

    A day without plays changes no table and returns a success row with
    the marts' current counts.
    """
    use_utc(spark)
    wh = Warehouse(spark, warehouse_root)
    wh.ensure_tables()
    rows = landed_day(spark, landing_root, day)
    if rows.isEmpty():
        published = {name: wh.spark.read.parquet(wh.path(f"gold/{name}")) if wh.exists(f"gold/{name}")
                     else wh.spark.createDataFrame([], "x int") for name in reports.MART_NAMES}
        return run_log_row(spark, dag_id, run_id, "success", None, row_counts_json(mart_counts(published)))
    wh.replace_plays_days(rows.withColumn("arrival_date", F.lit(day)))
    if responses is None:
        fetch_missing_weather(wh, weather.play_cell_days(rows), transport)
    else:
        load_weather_for(wh, rows, responses, snapshot_root, day.isoformat()).unpersist()
    published, checks = rebuild(wh, codes)
    row = outcome_row(spark, published, checks, dag_id, run_id)
    row = spark.createDataFrame(row.collect(), row.schema)
    wh.append_run_log(row)
    if stop_on_failure and row.first().status == "failure":
        failed = [f"{c.model}.{c.column_name} {c.check}: {c.failures}" for c in checks.where(~F.col("passed")).collect()]
        raise DataChecksFailed("; ".join(failed))
    return row


def arrival_day_report(landed: DataFrame, responses: DataFrame) -> DataFrame:
    """Per arrival day: plays loaded, cell-days first needed that day, and how many have a stored answer."""
    loaded = landed.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("plays_loaded"))
    firsts = (
        landed.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select(
            "arrival_date",
            weather.grid_bucket("latitude").alias("lat_bucket"),
            weather.grid_bucket("longitude").alias("lon_bucket"),
            F.to_date("played_at").alias("date"),
        )
        .groupBy(*CELL_DAY)
        .agg(F.min("arrival_date").alias("arrival_date"))
    )
    answered = weather.choose_stored_answers(responses).select(*CELL_DAY).withColumn("_stored", F.lit(True))
    per_day = (
        firsts.join(answered, CELL_DAY, "left")
        .groupBy("arrival_date")
        .agg(F.count(F.lit(1)).alias("new_cell_days"), F.count("_stored").alias("stored_cell_days"))
    )
    return loaded.join(per_day, "arrival_date", "left").select(
        "arrival_date", "plays_loaded",
        F.coalesce("new_cell_days", F.lit(0)).cast("bigint").alias("new_cell_days"),
        F.coalesce("stored_cell_days", F.lit(0)).cast("bigint").alias("stored_cell_days"),
    )


def backfill_arrival_days(spark: SparkSession, landing_root: str, responses: DataFrame, codes: DataFrame,
                          warehouse_root: str, dag_id: str, run_prefix: str = "backfill-",
                          days_per_pass: int | None = None) -> DataFrame:
    """Catch up every arrival day not finished yet, oldest first, and report per day.

    Pending days are loaded in passes of ``days_per_pass`` days (all in one
    pass by default): each pass replaces its days in bronze, appends the
    weather its new cell-days need, rebuilds the marts, runs the checks,
    writes one run-log row per day and records the days as finished, so a
    restart resumes at the first unfinished day. The result is the same as
    running the daily refresh for each day in order.
    """
    use_utc(spark)
    wh = Warehouse(spark, warehouse_root)
    wh.ensure_tables()
    landed = landing.read_landed(spark, landing_root).withColumn(
        "source", F.coalesce("source", F.lit(staging.DEFAULT_SOURCE)))
    all_days = sorted(r.arrival_date for r in landed.select("arrival_date").distinct().collect())
    done = {r.arrival_date for r in wh.finished_days().select("arrival_date").distinct().collect()}
    pending = [d for d in all_days if d not in done]
    step = days_per_pass or max(len(pending), 1)
    for start in range(0, len(pending), step):
        chunk = pending[start:start + step]
        rows = landed.where(F.col("arrival_date").isin(chunk))
        wh.replace_plays_days(rows)
        load_weather_for(wh, rows, responses).unpersist()
        published, checks = rebuild(wh, codes)
        outcome = outcome_row(spark, published, checks, dag_id, "").first()
        log = spark.createDataFrame(
            [(dag_id, f"{run_prefix}{d.isoformat()}", outcome.status, outcome.task_failed, outcome.row_counts)
             for d in chunk],
            "dag_id string, run_id string, status string, task_failed string, row_counts string",
        ).withColumn("ran_at", F.current_timestamp())
        wh.append_run_log(log)
        wh.record_finished(spark.createDataFrame([(d, f"{run_prefix}{d.isoformat()}") for d in chunk],
                                                 "arrival_date date, run_id string"))
    return arrival_day_report(landed, responses)


INGESTED_COLUMNS = [
    "id", "track_id", "track_name", "artist_name", "album_name", "duration_ms", "played_at", "release_date",
    "latitude", "longitude", "source", "arrival_date",
]


def ingest_arrival_days(spark: SparkSession, landing_root: str, warehouse_root: str,
                        days: list[dt.date] | None = None) -> DataFrame:
    """Replace the given arrival days (all landed days by default) in bronze plays; return their bronze rows.

    The days are selected by partition, required columns are checked
    before writing, and only those days' partitions are overwritten. An
    empty selection writes nothing.
    """
    use_utc(spark)
    wh = Warehouse(spark, warehouse_root)
    wh.ensure_tables()
    rows = landing.read_landed(spark, landing_root)
    if days is not None:
        rows = rows.where(F.col("arrival_date").isin(days))
    rows = rows.withColumn("source", F.coalesce("source", F.lit(staging.DEFAULT_SOURCE)))
    if not rows.isEmpty():
        wh.replace_plays_days(rows)
    stored = wh.bronze_plays()
    if days is not None:
        stored = stored.where(F.col("arrival_date").isin(days))
    return stored.select(*INGESTED_COLUMNS)


def ingest_arrival_day(spark: SparkSession, landing_root: str, warehouse_root: str, day: dt.date) -> DataFrame:
    """Replace arrival day ``day`` in bronze plays and return that day's bronze rows."""
    return ingest_arrival_days(spark, landing_root, warehouse_root, [day])


def upsert_bronze_plays(spark: SparkSession, landing_root: str, warehouse_root: str, day: dt.date) -> DataFrame:
    """Merge arrival day ``day`` into the deduplicated bronze table by id; return the whole table."""
    use_utc(spark)
    wh = Warehouse(spark, warehouse_root)
    wh.ensure_tables()
    wh.merge_plays(landing.read_landed(spark, landing_root).where(F.col("arrival_date") == F.lit(day)))
    return wh.merged_plays().drop("play_date")


def append_run_log(spark: SparkSession, published: dict[str, DataFrame], warehouse_root: str, dag_id: str,
                   run_id: str, outcome: str = "success") -> DataFrame:
    """Append one run-log row for a run's outcome and return the log.

    ``outcome`` is ``success`` or the name of the failed step. On success
    the row carries each mart's row count as JSON text.
    """
    wh = Warehouse(spark, warehouse_root)
    wh.ensure_tables()
    if outcome == "success":
        try:
            counts = row_counts_json(mart_counts(published))
        except Exception as err:  # a failed count is reported in the log, the run stays a success
            counts = row_counts_json({"error": str(err)})
        row = run_log_row(spark, dag_id, run_id, "success", None, counts)
    else:
        row = run_log_row(spark, dag_id, run_id, "failure", outcome, "{}")
    wh.append_run_log(spark.createDataFrame(row.collect(), row.schema))
    return wh.run_log()


def dashboard_refresh(spark: SparkSession, warehouse_root: str, codes: DataFrame, top_n: int = 15,
                      recent_n: int = 20) -> DataFrame:
    """Derive every dashboard widget from the published marts and the enriched plays.

    Returns one long table (widget, position, label, value, text): the four
    summary tiles, the weather ring, the map center, the part-of-day and
    weekday bars, the top artists, the album chart and the recent plays.
    """
    use_utc(spark)
    wh = Warehouse(spark, warehouse_root)
    gold = {name: spark.read.parquet(wh.path(f"gold/{name}")) for name in reports.MART_NAMES}
    if wh.exists("silver/enriched_plays"):
        enriched = spark.read.parquet(wh.path("silver/enriched_plays"))
    else:
        staged = staging.stage_plays(staging.dedup_plays(wh.bronze_plays().drop("arrival_date")))
        enriched = enrich.enrich_plays(staged, wh.bronze_weather(), codes)

    def widget(name: str, df: DataFrame, position, label, value, text=None) -> DataFrame:
        pos = F.col(position) if isinstance(position, str) else position
        return df.select(
            F.lit(name).alias("widget"),
            pos.cast("bigint").alias("position"),
            label.cast("string").alias("label"),
            value.cast("double").alias("value"),
            (text if text is not None else F.lit(None)).cast("string").alias("text"),
        )

    summary = reports.summary_figures(gold["plays_by_artist"], enriched)
    tiles = summary.selectExpr(
        "stack(4, 1L, 'total_plays', CAST(total_plays AS DOUBLE), 2L, 'total_minutes', total_minutes, "
        "3L, 'total_artists', CAST(total_artists AS DOUBLE), 4L, 'total_tracks', CAST(total_tracks AS DOUBLE)) "
        "AS (position, label, value)")
    parts = [
        widget("summary", tiles, "position", F.col("label"), F.col("value")),
        widget("weather_share", reports.weather_share(gold["plays_by_weather"]), F.lit(0), F.col("weather_category"),
               F.col("share_pct"), F.col("play_count")),
        widget("time_of_day", reports.plays_by_time_of_day(enriched), "position", F.col("time_of_day"), F.col("play_count")),
        widget("day_of_week", reports.plays_by_day_of_week(enriched), "day_num", F.col("day"), F.col("play_count")),
        widget("top_artists", reports.top_artists(gold["plays_by_artist"], top_n), "rank", F.col("artist_name"),
               F.col("total_plays")),
        widget("albums", reports.albums_by_first_play(gold["album_rotation"]), "position", F.col("label"),
               F.col("days_until_first_play"), F.col("days_label")),
        widget("recent_plays", reports.recent_plays(enriched, recent_n), "rank", F.col("track_name"),
               F.col("temperature_f"), F.col("played_at_label")),
    ]
    center = reports.location_center(gold["plays_by_location"])
    parts.append(widget("map_center", center.selectExpr("stack(2, 1L, 'lat', center_lat, 2L, 'lon', center_lon) AS (position, label, value)"),
                        "position", F.col("label"), F.col("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
