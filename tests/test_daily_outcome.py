"""What a daily run logs when its data checks pass and when they fail, on made-up plays of one day."""

import datetime as dt

import pytest

from earshot import schemas
from earshot.plans import daily
from earshot.sources import landing
from earshot.sources.warehouse import Warehouse

DAY = dt.date(2025, 10, 3)


def service(request: dict) -> dict:
    """A made-up weather service with the same hour all day."""
    return {"time": ["t"] * 24, "temperature_2m": [50.0] * 24, "apparent_temperature": [49.0] * 24, "precipitation": [0.0] * 24,
            "weather_code": [61] * 24, "wind_speed_10m": [3.0] * 24}


def run(spark, root, longitude, **options):
    at = dt.datetime(2025, 10, 3, 9)
    plays = [(None, str(k), "1", "t", "a", "album", 60_000, at, dt.date(2025, 10, 1), 1.0, x, at, "ios")
             for k, x in enumerate([8.0, longitude])]
    columns = "payload_id long, id string, track_id string, track_name string, artist_name string, album_name string, " \
              "duration_ms long, played_at timestamp, release_date date, latitude double, longitude double, arrived_at timestamp, source string"
    landing.write_landed(spark.createDataFrame(plays, columns), f"{root}/landing")
    codes = spark.createDataFrame([(61, "Slight rain", "Rain", 2)], schemas.WEATHER_CODES)
    return daily.daily_listening_refresh(spark, f"{root}/landing", None, codes, f"{root}/warehouse", DAY, "daily", "run-1",
                                         transport=service, **options)


def test_success_logs_the_marts_row_counts(spark, tmp_path):
    row = run(spark, tmp_path, 9.0, stop_on_failure=True).first()
    assert (row.dag_id, row.run_id, row.status, row.task_failed) == ("daily", "run-1", "success", None)
    assert row.row_counts == '{"plays_by_artist": 1, "plays_by_weather": 1, "plays_by_location": 2, "album_rotation": 1}'
    assert Warehouse(spark, f"{tmp_path}/warehouse").bronze_weather().count() == 48


def test_a_failed_check_is_logged_and_then_stops_the_run(spark, tmp_path):
    with pytest.raises(daily.DataChecksFailed, match="plays_by_location.lon_bucket not_null: 1"):
        run(spark, tmp_path, None, stop_on_failure=True)
    row = Warehouse(spark, f"{tmp_path}/warehouse").run_log().first()
    assert (row.status, row.task_failed, row.row_counts) == ("failure", "quality_checks", "{}")
