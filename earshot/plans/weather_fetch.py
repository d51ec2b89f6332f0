"""Fetch the hourly weather that plays need, with a stored ledger of every request.

Requests go out in rounds. Each round asks once for every cell and day that has
neither an answer nor used up its attempts, and appends the outcomes to the
ledger. A run that stopped goes on from there: what was answered is not asked
again, and a cell-day that keeps failing holds up no other.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot import schemas
from earshot.operators import enrich, staging, weather
from earshot.operators.weather import CELL_DAY
from earshot.session import materialize, use_utc
from earshot.sources.builds import Builds
from earshot.sources.warehouse import Warehouse
from earshot.sources.weather_service import fetch_hourly_weather

ATTEMPTS, PAUSE_S = 3, 5.0
LEDGER = ("lat_bucket double, lon_bucket double, response_id long, fetched_at timestamp, "
          f"hourly {schemas.HOURLY.simpleString()}, error string, date date")


def ledger(wh: Warehouse) -> DataFrame:
    """Every weather request made so far and its outcome; ``hourly`` is NULL where it failed."""
    try:
        return wh.spark.read.schema(LEDGER).parquet(wh.path("log/weather_requests"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return wh.spark.createDataFrame([], LEDGER)


def outcomes(wh: Warehouse) -> DataFrame:
    """Per cell-day requested: ``attempts``, whether one succeeded (``fetched``) and the ``hours`` it gave."""
    return ledger(wh).groupBy(*CELL_DAY).agg(
        F.count("*").alias("attempts"), (F.count("hourly") > 0).alias("fetched"),
        F.coalesce(F.max(F.when(F.col("hourly").isNotNull(), F.greatest(F.size("hourly.temperature_2m"), F.lit(0)))), F.lit(0))
        .cast("long").alias("hours"))


def fetch_missing_weather(wh: Warehouse, requests: DataFrame, transport: Callable[[dict], dict] | None = None,
                          attempts: int = ATTEMPTS, pause_s: float = PAUSE_S, concurrency: int = 8) -> None:
    """Request each cell-day of ``requests`` until it is answered, at most ``attempts`` times over all runs, and store the answers.

    Cell-days already in bronze weather are not requested. ``transport`` gets each
    request as a dictionary of its columns and its ``attempt``, counted from 1.
    """
    distinct = requests.dropDuplicates(CELL_DAY)
    for turn in range(attempts):
        known = outcomes(wh).select(*CELL_DAY, "attempts", "fetched")
        still = distinct.join(wh.stored_cell_days(), CELL_DAY, "left_anti").join(known, CELL_DAY, "left").where(
            f"not coalesce(fetched, false) and coalesce(attempts, 0) < {attempts}")
        still = materialize(still.withColumn("attempt", F.coalesce("attempts", F.lit(0)) + 1).drop("attempts", "fetched"),
                            "weather-requests")
        if still.isEmpty():
            break
        if turn:
            time.sleep(pause_s)
        # One outcome is written for each request; a task that is run again repeats only its own requests.
        answers = fetch_hourly_weather(still, transport, attempts=1, pause_s=0.0, concurrency=concurrency)
        answers.drop("attempts").write.mode("append").partitionBy("date").parquet(wh.path("log/weather_requests"))
    store_fetched_weather(wh)


def store_fetched_weather(wh: Warehouse) -> None:
    """Append the answered cell-days of the ledger that bronze weather lacks, as hourly rows."""
    answered = ledger(wh).where("hourly is not null").join(wh.stored_cell_days(), CELL_DAY, "left_anti")
    wh.append_weather(weather.ingest_weather_responses(answered))


def weather_fetch_run(spark: SparkSession, plays: DataFrame, codes: DataFrame, warehouse_root: str,
                      requests: DataFrame | None = None, **options) -> DataFrame:
    """Fetch the weather of all plays with coordinates, publish the enriched plays, and report every cell-day.

    ``requests`` may give the cell-days with further columns for the transport.
    Returns per cell-day: ``attempts``, ``fetched``, ``hours`` of the answer,
    ``plays`` there that day and ``plays_with_weather``. See
    ``fetch_missing_weather`` for the options.
    """
    use_utc(spark)
    wh = Warehouse(spark, warehouse_root)
    wh.ensure_tables()
    needed = weather.play_cell_days(plays)
    fetch_missing_weather(wh, needed if requests is None else requests, **options)
    staged = staging.stage_plays(staging.dedup_plays(plays))
    build = Builds(spark, wh.path("silver/enriched")).start()
    build.write("enriched_plays", enrich.enrich_plays(staged, wh.bronze_weather(), codes))
    build.publish()

    found = needed.join(outcomes(wh), CELL_DAY, "left")
    hourly = staged.where("lat_bucket is not null and lon_bucket is not null").groupBy(
        "lat_bucket", "lon_bucket", F.to_date("played_at").alias("date"), "hour").count()
    there = hourly.join(found.select(*CELL_DAY, "hours"), CELL_DAY).groupBy(*CELL_DAY).agg(
        F.sum("count").alias("plays"), F.sum(F.when(F.col("hour") < F.col("hours"), F.col("count"))).alias("plays_with_weather"))
    return found.join(there, CELL_DAY, "left").select(*CELL_DAY, *(
        F.coalesce(c, F.lit(False if c == "fetched" else 0)).alias(c) for c in ("attempts", "fetched", "hours", "plays", "plays_with_weather")))
