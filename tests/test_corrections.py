"""Stored results that are corrected by late or revised input equal results made anew from everything."""

import datetime as dt
import random

from pyspark.sql import types as T

from earshot.operators import marts
from earshot.plans.late_samples import SAMPLES, DetectedPlays
from earshot.plans.layers import Layers
from earshot.plans.revised_weather import WeatherFollowers
from tests.compare import normalized


def timelines(seed: int = 5) -> list[tuple]:
    """Made-up samples of three listeners over five days, with ties, breaks and repeated rows."""
    pick, rows = random.Random(seed), []
    for listener in (1, 2, 3):
        at, track = dt.datetime(2026, 1, 30, 22, tzinfo=dt.UTC), "a"
        for _ in range(250):
            at += dt.timedelta(seconds=pick.choice([0, 20, 60, 60, 200, 40_000 if pick.random() < 0.05 else 30]))
            track = pick.choice(["a", "b", None]) if pick.random() < 0.3 else track
            rows.append((listener, at, pick.choice(["playing", "playing", "paused"]), track, pick.choice([True, True, None, False]),
                         pick.random() < 0.95, f"name {track}", "artist", None, pick.choice([180.0, 180.0, None]), None))
    return rows + rows[::40]


def test_a_late_sample_leaves_other_days_and_all_stored_files_alone(spark, tmp_path):
    """Made-up samples: three tracks on each of five days; the late one falls on the last day."""
    schema, begin = T.StructType(SAMPLES.fields), dt.datetime(2026, 1, 1, 9, tzinfo=dt.UTC)

    def sample(day, minute, track):
        return (1, begin + dt.timedelta(days=day, minutes=minute), "playing", track, True, True, track, "artist", None, 60.0, None)

    def stored():
        return {p: p.stat().st_mtime_ns for p in (tmp_path / "plays").rglob("*.parquet")}

    detected = DetectedPlays(spark, str(tmp_path / "plays"))
    detected.correct(spark.createDataFrame([sample(day, 2 * k, f"{day}-{k}") for day in range(5) for k in range(3)], schema))
    before = stored()
    changes = detected.correct(spark.createDataFrame([sample(4, 3, "late")], schema)).collect()
    assert [(c.change, c.track_id) for c in changes] == [("added", "late")]
    assert before.items() <= stored().items()
    again = spark.read.parquet(str(tmp_path / "plays" / "days")).where("batch_id = 2").select("_day").collect()
    assert sorted(r[0].day for r in again) == [4, 5]


def test_revised_weather_leaves_what_a_rebuild_would_give(spark, odd, tmp_path):
    layers = Layers(spark, odd)
    answers = layers.tables.weather_responses()
    store = WeatherFollowers(spark, str(tmp_path / "weather"), layers.tables.weather_codes())
    store.start(layers.staged, answers)
    assert store.revise(answers).count() > 0
    tables = store.tables()
    for name, mart in (("plays_by_artist", marts.plays_by_artist), ("plays_by_weather", marts.plays_by_weather),
                       ("plays_by_location", marts.plays_by_location), ("album_rotation", marts.album_rotation)):
        assert normalized(tables[name].collect()) == normalized(mart(tables["enriched"]).collect()), name
    assert store.revise(answers).count() == 0
