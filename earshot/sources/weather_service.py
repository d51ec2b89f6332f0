"""Fetch hourly weather for cell-days from an HTTP weather service.

Requests are the distinct (cell, date) pairs plays need. They are spread
over ``concurrency`` tasks, which caps how many requests run at once;
each task calls the service per request with a timeout and retries with a
pause. A request that still fails gives an answer row with NULL ``hourly``
and the error text, so one bad cell never fails the job.

Remote calls must not repeat on every action or task retry, so callers
write the answers once (``fetch_and_store``) and read them back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot import schemas

# Hourly variables requested from the service, and their units.
HOURLY_VARIABLES = ["temperature_2m", "apparent_temperature", "precipitation", "weather_code", "wind_speed_10m"]
UNITS = {"temperature_unit": "fahrenheit", "wind_speed_unit": "mph", "precipitation_unit": "inch"}
SERVICE_URL = "https://historical-forecast-api.open-meteo.com/v1/forecast"

ANSWER_SCHEMA = (
    "response_id bigint, lat_bucket double, lon_bucket double, date date, fetched_at timestamp, "
    "hourly struct<time:array<string>,temperature_2m:array<double>,apparent_temperature:array<double>,"
    "precipitation:array<double>,weather_code:array<bigint>,wind_speed_10m:array<double>>, "
    "attempts int, error string"
)


def http_transport(timeout_s: float = 30.0) -> Callable[[dict], dict]:
    """A transport calling the public archive of forecasts; returns the ``hourly`` object of the answer."""

    def call(request: dict) -> dict:
        import json
        import urllib.parse
        import urllib.request

        day = request["date"].isoformat()
        query = {
            "latitude": request["lat_bucket"], "longitude": request["lon_bucket"], "start_date": day,
            "end_date": day, "hourly": ",".join(HOURLY_VARIABLES), "timezone": "UTC", **UNITS,
        }
        url = f"{SERVICE_URL}?{urllib.parse.urlencode(query)}"
        with urllib.request.urlopen(url, timeout=timeout_s) as resp:
            if resp.status != 200:
                raise OSError(f"weather service answered HTTP {resp.status}")
            return json.loads(resp.read().decode("utf-8"))["hourly"]

    return call


def _fetcher(transport: Callable[[dict], dict], attempts: int, pause_s: float):
    def fetch(batches):
        import datetime as dt
        import time

        import pandas as pd

        for pdf in batches:
            out = []
            for request in pdf.to_dict("records"):
                hourly, error, tries = None, None, 0
                for tries in range(1, attempts + 1):
                    try:
                        hourly = transport(request)
                        error = None
                        break
                    except Exception as err:  # every failure is retried, then recorded
                        error = f"{type(err).__name__}: {err}"
                        if tries < attempts:
                            time.sleep(pause_s)
                if hourly is not None:
                    hourly = {k: hourly.get(k) for k in ["time", *HOURLY_VARIABLES]}
                out.append({
                    "lat_bucket": request["lat_bucket"], "lon_bucket": request["lon_bucket"],
                    "date": request["date"], "fetched_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                    "hourly": hourly, "attempts": tries, "error": error,
                })
            frame = pd.DataFrame(out, columns=["lat_bucket", "lon_bucket", "date", "fetched_at", "hourly",
                                               "attempts", "error"])
            frame.insert(0, "response_id", 0)
            yield frame

    return fetch


def fetch_hourly_weather(requests: DataFrame, transport: Callable[[dict], dict] | None = None, attempts: int = 3,
                         pause_s: float = 5.0, concurrency: int = 8) -> DataFrame:
    """One answer per distinct (lat_bucket, lon_bucket, date) request, fetched in ``concurrency`` tasks."""
    transport = transport or http_transport()
    distinct = requests.dropDuplicates(["lat_bucket", "lon_bucket", "date"])
    answers = distinct.repartition(concurrency, "lat_bucket", "lon_bucket", "date").mapInPandas(
        _fetcher(transport, attempts, pause_s), ANSWER_SCHEMA)
    return answers.withColumn(
        "response_id", F.xxhash64("lat_bucket", "lon_bucket", "date", "fetched_at"))


def fetch_and_store(spark: SparkSession, requests: DataFrame, path: str, **options) -> DataFrame:
    """Fetch once, append the answers to ``path`` (partitioned by date), and return them read back."""
    answers = fetch_hourly_weather(requests, **options)
    answers.write.mode("append").partitionBy("date").parquet(path)
    return spark.read.schema(ANSWER_SCHEMA).parquet(path)


RESPONSE_COLUMNS = [f.name for f in schemas.WEATHER_RESPONSES.fields]
