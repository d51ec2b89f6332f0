"""Weather reports of the listening history: their totals and shares must add up."""

from collections import defaultdict

import pytest

from earshot.plans import batch


def test_affinity_shares(spark, sf0001):
    plays = [r.weather_category for r in batch.enrich_plays(spark, sf0001).select("weather_category").collect() if r.weather_category]
    rows = batch.artist_weather_affinity(spark, sf0001).collect()
    assert sum(r.plays for r in rows) == len(plays)
    shares = defaultdict(float)
    for r in rows:
        shares[r.artist_name] += r.share
        assert r.overall_share == pytest.approx(plays.count(r.weather_category) / len(plays))
        assert r.affinity == pytest.approx(r.plays / r.artist_plays / r.overall_share)
    assert all(s == pytest.approx(1) for s in shares.values())


def test_listening_rate_is_relative_to_all_hours(spark, sf0001):
    plays = [r.weather_category for r in batch.enrich_plays(spark, sf0001).select("weather_category").collect() if r.weather_category]
    rows = batch.weather_listening_rate(spark, sf0001).collect()
    assert sum(r.plays for r in rows) == len(plays)
    hours = sum(r.weather_hours for r in rows)
    assert sum(r.rate_index * r.weather_hours for r in rows) / hours == pytest.approx(1)
