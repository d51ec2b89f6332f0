"""Weather requests: rounds of retries, a ledger that outlives a stopped run, and the report."""

import datetime as dt

import pytest
from pyspark.errors import PythonException

from earshot import schemas
from earshot.plans import weather_fetch
from earshot.sources.builds import Builds
from earshot.sources.warehouse import Warehouse

DAY = dt.datetime(2025, 10, 3)


def play(number, hour, latitude, longitude=8.0, day=0):
    played = DAY + dt.timedelta(days=day, hours=hour)
    return (str(number), "1", "track", "artist", "album", 1000, played, None, latitude, longitude, "ios", played)


PLAYS = [play(1, 0, 1.04), play(2, 5, 1.0), play(2, 6, 2.0), play(3, 0, 3.0), play(4, 0, 4.0), play(5, 0, None, None), play(6, 1, 1.0, day=1)]
CODES = [(61, "Rain", "Rain", 2)]


def answering(hours):
    """Made-up service: latitude 3 answers at the third request, latitude 4 never, others at once."""
    def call(request: dict) -> dict:
        if request["lat_bucket"] == 4.0 or request["lat_bucket"] == 3.0 and request["attempt"] < 3:
            raise TimeoutError("made-up timeout")
        return {"time": ["t"] * hours, "temperature_2m": [50.0] * hours, "apparent_temperature": [49.0] * hours,
                "precipitation": [0.0] * hours, "weather_code": [61] * hours, "wind_speed_10m": [3.0] * hours}

    return call


def must_not_ask(request: dict) -> dict:
    raise SystemExit(f"asked again for {request}")


@pytest.fixture
def tables(spark):
    return spark.createDataFrame(PLAYS, schemas.PLAYS), spark.createDataFrame(CODES, schemas.WEATHER_CODES)


def report(df):
    return sorted((r.lat_bucket, r.date.day, r.attempts, r.fetched, r.hours, r.plays, r.plays_with_weather) for r in df.collect())


EXPECTED = [(1.0, 3, 1, True, 3, 2, 1), (1.0, 4, 1, True, 3, 1, 1), (2.0, 3, 1, True, 3, 0, 0), (3.0, 3, 3, True, 3, 1, 1),
            (4.0, 3, 3, False, 0, 1, 0)]


def test_each_cell_day_is_reported_and_a_failed_one_stops_no_other(spark, tables, tmp_path):
    found = weather_fetch.weather_fetch_run(spark, *tables, str(tmp_path), transport=answering(3), pause_s=0.0)
    assert report(found) == EXPECTED
    wh = Warehouse(spark, str(tmp_path))
    assert wh.bronze_weather().count() == 4 * 3
    enriched = Builds(spark, wh.path("silver/enriched")).tables()["enriched_plays"]
    assert {r.id for r in enriched.where("weather_category = 'Rain'").collect()} == {"1", "3", "6"}
    # Nothing is left to ask, neither for the answered nor for the given-up.
    again = weather_fetch.weather_fetch_run(spark, *tables, str(tmp_path), transport=must_not_ask, pause_s=0.0)
    assert report(again) == EXPECTED and wh.bronze_weather().count() == 4 * 3


def test_a_stopped_run_goes_on_where_it_was(spark, tables, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.ensure_tables()

    def stops_in_the_second_round(request: dict) -> dict:
        if request["attempt"] == 2:
            raise SystemExit("made-up stop")
        return answering(3)(request)

    with pytest.raises(PythonException):
        weather_fetch.weather_fetch_run(spark, *tables, str(tmp_path), transport=stops_in_the_second_round, pause_s=0.0)
    answered = {(r.lat_bucket, r.date) for r in weather_fetch.ledger(wh).where("hourly is not null").collect()}
    assert len(answered) == 3

    def asks_no_answered_cell(request: dict) -> dict:
        if (request["lat_bucket"], request["date"]) in answered:
            raise SystemExit("asked again")
        return answering(3)(request)

    found = weather_fetch.weather_fetch_run(spark, *tables, str(tmp_path), transport=asks_no_answered_cell, pause_s=0.0)
    assert report(found) == EXPECTED
