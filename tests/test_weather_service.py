"""The weather client retries failed requests, records failures, and asks once per cell-day."""

import datetime as dt

from earshot.sources import weather_service

HOURLY = {"time": ["2026-03-21T00:00"], "temperature_2m": [50.0], "apparent_temperature": [49.0],
          "precipitation": [0.0], "weather_code": [61], "wind_speed_10m": [3.0]}


def flaky_transport(request: dict) -> dict:
    # Made-up service: the cell at latitude 1 fails twice, latitude 2 always fails.
    request["_calls"] = request.get("_calls", 0) + 1
    if request["lat_bucket"] == 2.0 or (request["lat_bucket"] == 1.0 and request["_calls"] < 3):
        raise TimeoutError("made-up timeout")
    return HOURLY


def test_retries_and_failures(spark):
    day = dt.date(2026, 3, 21)
    requests = spark.createDataFrame([(0.0, 0.0, day), (1.0, 0.0, day), (2.0, 0.0, day), (0.0, 0.0, day)],
                                     "lat_bucket double, lon_bucket double, date date")
    rows = {r.lat_bucket: r for r in weather_service.fetch_hourly_weather(
        requests, transport=flaky_transport, attempts=3, pause_s=0.0, concurrency=2).collect()}
    assert sorted(rows) == [0.0, 1.0, 2.0]
    assert rows[0.0].attempts == 1 and rows[0.0].hourly.temperature_2m == [50.0]
    assert rows[1.0].attempts == 3 and rows[1.0].error is None
    assert rows[2.0].hourly is None and rows[2.0].error.startswith("TimeoutError")
    assert len({r.response_id for r in rows.values()}) == 3
