"""Sketched figures must stay within their error of the exact ones; everything else in them is exact."""

import pytest

from earshot.plans import batch


@pytest.mark.parametrize("exact, sketched, keys, counted", [
    (batch.plays_by_artist, batch.approx_plays_by_artist, ["artist_name"], "unique_tracks"),
    (batch.plays_by_location, batch.approx_plays_by_location, ["lat_bucket", "lon_bucket"], "unique_artists"),
])
def test_sketched_marts(spark, sf0001, exact, sketched, keys, counted):
    wanted, found = ({tuple(r[k] for k in keys): r.asDict() for r in job(spark, sf0001).collect()} for job in (exact, sketched))
    assert wanted.keys() == found.keys()
    for key, row in wanted.items():
        assert found[key].pop(counted) == pytest.approx(row.pop(counted), rel=0.1, abs=1)
        assert found[key] == row


def test_sketched_figures(spark, sf0001):
    wanted, found = (job(spark, sf0001).first().asDict() for job in (batch.summary_figures, batch.approx_summary_figures))
    assert wanted.keys() == found.keys()
    assert all(found[k] == pytest.approx(v, rel=0.1) for k, v in wanted.items())


@pytest.mark.parametrize("job", [batch.plays_by_time_of_day, batch.plays_by_day_of_week, batch.albums_by_first_play])
def test_reports_without_weather_do_not_read_it(spark, sf0001, job):
    assert not any("weather" in file for file in job(spark, sf0001).inputFiles())
