"""Areas, nearest weather and trips on small made-up maps with hand-written answers."""

import datetime as dt

from earshot.operators.areas import cell_areas
from earshot.operators.trips import listening_trips
from earshot.operators.weather_gaps import nearest_weather

DAY = dt.date(2026, 3, 1)


def test_areas_cross_the_180th_meridian_and_follow_long_chains(spark):
    chain = [(round(10 + k / 10, 1), round(20 + k / 10, 1)) for k in range(60)]
    cells = [*chain, (5.0, 179.9), (5.1, 180.0), (5.1, -180.0), (5.0, -179.9), (5.0, -179.6)]
    found = {(r.lat_bucket, r.lon_bucket): r.area for r in cell_areas(spark.createDataFrame(cells, "lat_bucket double, lon_bucket double")).collect()}
    assert len(found) == len(cells)
    assert len({found[c] for c in chain}) == 1
    assert len({found[c] for c in cells[60:64]}) == 1
    assert len(set(found.values())) == 3


def test_nearest_weather_over_the_date_line_the_pole_and_far_away(spark):
    keys = "lat_bucket double, lon_bucket double, date date, hour long"
    wanted = spark.createDataFrame([(0.0, 179.9, DAY, 1), (89.9, 0.0, DAY, 1), (-40.0, 0.0, DAY, 2), (1.0, 1.0, DAY, 3)], keys)
    weather = spark.createDataFrame(
        [(0.0, -179.9, DAY, 1, 50.0, 1), (0.0, 179.0, DAY, 1, 51.0, 1), (89.9, 180.0, DAY, 1, 10.0, 2), (40.0, 180.0, DAY, 2, 60.0, 3)],
        keys + ", temperature_f double, weather_code long")
    found = {(r.lat_bucket, r.hour): (r.from_lat, r.from_lon, r.distance_km) for r in nearest_weather(wanted, weather).collect()}
    assert found == {(0.0, 1): (0.0, -179.9, 22.2), (89.9, 1): (89.9, 180.0, 22.2), (-40.0, 2): (40.0, 180.0, 20015.1)}
    assert nearest_weather(wanted, weather.where("false")).count() == 0


def test_a_trip_lasts_over_days_until_the_next_fix_at_home(spark):
    def at(day: int, hour: int) -> dt.datetime:
        return dt.datetime(2026, 3, day, hour, tzinfo=dt.UTC)

    fixes = spark.createDataFrame(
        [(1, at(1, 8), 10.0, 10.0, 5.0), (1, at(1, 9), 10.0, 10.0, 5.0), (1, at(1, 10), 10.1, 10.1, 5.0), (1, at(2, 8), 12.0, 10.0, 5.0),
         (1, at(2, 8), 10.0, 10.0, 50.0), (1, at(3, 8), 12.5, 10.0, 5.0), (1, at(5, 8), 10.0, 10.0, 5.0), (1, at(6, 8), 12.0, 10.0, 5.0)],
        "listener_id long, fixed_at timestamp, latitude double, longitude double, accuracy_m double")
    plays = spark.createDataFrame([(1, at(2, 7), "x"), (1, at(2, 8), "b"), (1, at(4, 9), "a"), (1, at(4, 10), None), (1, at(5, 8), "x")],
                                  "listener_id long, committed_at timestamp, artist_name string")
    found = sorted(listening_trips(plays, fixes).collect(), key=lambda r: r.cells, reverse=True)
    assert [(r.cells, r.plays, r.top_artist, r.trip_end is None) for r in found] == [(2, 3, "a", False), (1, 0, None, True)]
    assert (found[0].home_lat, found[0].home_lon) == (10.0, 10.0)
