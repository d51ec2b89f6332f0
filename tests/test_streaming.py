"""Streaming jobs equal their batch forms, across micro-batch splits and restarts from the checkpoint."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from earshot.operators import reports
from earshot.plans import batch
from earshot.sources.tables import DECLARED, Tables
from earshot.sources.warehouse import Warehouse
from earshot.streaming import jobs


def _split(spark, folder, name, parts, out):
    """Write table ``name`` as ``parts`` files under ``out/part=<i>`` folders, rows spread by hash."""
    df = Tables(spark, folder).read(name)
    tagged = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        tagged.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(os.path.join(out, f"part={i}"))
    return [os.path.join(out, f"part={i}") for i in range(parts)]


def _feed(parts, source):
    """Move prepared files into the source folder, as if they had just arrived."""
    for p in parts:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(source, f"{os.path.basename(p)}-{f}"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dedup_and_hourly_survive_restart(spark, sf0001, tmp_path):
    parts = _split(spark, sf0001, "plays", 3, str(tmp_path / "prep"))
    source = tmp_path / "source"
    source.mkdir()
    out_dedup, out_hourly = str(tmp_path / "dedup"), str(tmp_path / "hourly")
    _feed(parts[:1], source)
    jobs.stream_dedup_plays(spark, str(source), out_dedup, max_files_per_trigger=1)
    jobs.stream_hourly_plays(spark, str(source), out_hourly, max_files_per_trigger=1)
    _feed(parts[1:], source)
    deduped = jobs.stream_dedup_plays(spark, str(source), out_dedup, max_files_per_trigger=1)
    hourly = jobs.stream_hourly_plays(spark, str(source), out_hourly, max_files_per_trigger=1)
    expected = batch.dedup_plays(spark, sf0001)
    assert _rows(deduped.select(*expected.columns)) == _rows(expected)
    assert _rows(hourly) == _rows(reports.plays_per_hour(expected))


def test_buckets_and_weather_equal_batch(spark, sf0001, tmp_path):
    plays = _split(spark, sf0001, "plays", 2, str(tmp_path / "prep-plays"))
    answers = _split(spark, sf0001, "weather_responses", 3, str(tmp_path / "prep-weather"))
    src_p, src_w = tmp_path / "plays", tmp_path / "weather"
    src_p.mkdir()
    src_w.mkdir()
    _feed(plays, src_p)
    _feed(answers[2:] + answers[:2], src_w)
    buckets = jobs.stream_location_hour_buckets(spark, str(src_p), str(tmp_path / "b"), max_files_per_trigger=1)
    assert _rows(buckets) == _rows(batch.location_hour_buckets(spark, sf0001))
    stored = jobs.stream_weather_ingest(spark, str(src_w), str(tmp_path / "w"), max_files_per_trigger=1)
    assert _rows(stored) == _rows(batch.ingest_weather_responses(spark, sf0001))


def test_landing_stream_equals_batch(spark, sf0001, tmp_path):
    parts = _split(spark, sf0001, "play_payloads", 3, str(tmp_path / "prep"))
    source = tmp_path / "source"
    source.mkdir()
    out = str(tmp_path / "landing")
    _feed(parts[:2], source)
    jobs.stream_land_play_payloads(spark, str(source), out, max_files_per_trigger=1)
    _feed(parts[2:], source)
    landed = jobs.stream_land_play_payloads(spark, str(source), out, max_files_per_trigger=1)
    assert _rows(landed) == _rows(batch.land_play_payloads(spark, sf0001, str(tmp_path / "batch-landing")))


def test_empty_answer_fetched_first_replaces_a_later_one(spark, tmp_path):
    """Made-up answers for one cell-day: the one fetched first has empty lists and arrives last."""
    schema = DECLARED["weather_responses"]
    lists = [f.name for f in schema["hourly"].dataType.fields]

    def answer(number, hour, values):
        row = {"response_id": number, "lat_bucket": 1.0, "lon_bucket": 2.0, "date": dt.date(2026, 1, 1),
               "fetched_at": dt.datetime(2026, 1, 2, hour), "hourly": {k: values.get(k, []) for k in lists}}
        return tuple(row.get(name) for name in schema.names)

    full = {k: [1.0] for k in lists} | {"time": ["2026-01-01T00:00"], "weather_code": [1]}
    source = tmp_path / "source"
    source.mkdir()
    for n, (row, expected) in enumerate([(answer(2, 9, full), 1), (answer(1, 3, {}), 0)]):
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(str(tmp_path / f"answer-{n}"))
        _feed([str(tmp_path / f"answer-{n}")], source)
        assert jobs.stream_weather_ingest(spark, str(source), str(tmp_path / "out")).count() == expected


def test_replayed_batch_leaves_no_second_copy(spark, sf0001, tmp_path):
    """A made-up play moves to another date; its batch stops after the merge and is run again."""
    play = {"id": "p", "track_id": "t", "track_name": "n", "artist_name": "a", "duration_ms": 1000, "source": "s"}

    def arriving(day, arrived):
        row = play | {"played_at": dt.datetime(2026, 1, day), "arrived_at": dt.datetime(2026, 2, arrived)}
        plays = spark.createDataFrame([tuple(row.get(name) for name in DECLARED["plays"].names)], DECLARED["plays"])
        return plays.select(F.lit("play").alias("kind"), F.struct("*").alias("play"), F.lit(None).cast(jobs.ANSWER_TYPE).alias("answer"))

    root = str(tmp_path / "tables")
    handle = jobs._maintain_enriched(spark, root, Tables(spark, sf0001).weather_codes(), False)
    handle(arriving(5, 9), 0)
    moved = arriving(2, 1)
    Warehouse(spark, root).merge_plays(moved.select("play.*"))
    handle(moved, 1)
    assert [str(r.play_date) for r in jobs.read_enriched(spark, root).collect()] == ["2026-01-02"]


def test_artist_mart_updates_only_the_artists_of_a_batch(spark, tmp_path):
    # Made-up plays: a second delivery moves one play to another artist and leaves the third alone.
    def play(number, artist, hour, arrived):
        return (number, f"track {hour}", "n", artist, None, 90_000, dt.datetime(2025, 10, 1, hour), None, None, None, "ios",
                dt.datetime(2025, 10, 2, arrived))

    t, plays, answers, out = DECLARED, str(tmp_path / "plays"), str(tmp_path / "answers"), str(tmp_path / "out")
    codes = spark.createDataFrame([], t["weather_codes"])
    spark.createDataFrame([], t["weather_responses"]).write.parquet(answers)

    def deliver(*rows):
        spark.createDataFrame(rows, t["plays"]).coalesce(1).write.mode("append").parquet(plays)
        mart = jobs.stream_plays_by_artist(spark, plays, answers, codes, out)
        return {r.artist_name: (r.total_plays, r.unique_tracks, r.total_minutes) for r in mart.collect()}

    assert deliver(play("1", "a", 9, 1), play("2", "b", 9, 1), play("3", "c", 9, 1)) == {n: (1, 1, 1.5) for n in "abc"}
    assert deliver(play("1", "b", 8, 2)) == {"b": (2, 2, 3.0), "c": (1, 1, 1.5)}
    changes = spark.read.parquet(f"{out}/gold/artist_changes")
    last = changes.agg(F.max("batch_id")).first()[0]
    assert {r.artist_name for r in changes.where(F.col("batch_id") == last).collect()} == {"a", "b"}


def test_an_earlier_copy_moves_a_play_to_its_hour(spark, tmp_path):
    """Made-up copies of one play: an earlier one arrives last, after a redelivery that changes nothing."""
    schema = DECLARED["plays"]

    def copy(hour, arrived, length):
        values = {"id": "p", "track_id": "t", "track_name": "n", "artist_name": "a", "duration_ms": length,
                  "played_at": dt.datetime(2026, 1, 1, hour), "arrived_at": dt.datetime(2026, 1, 2, arrived)}
        return tuple(values.get(name) for name in schema.names)

    source = tmp_path / "source"
    source.mkdir()
    arrivals = [([copy(5, 1, 60_000), copy(6, 1, 1)], (5, 1, 1.0)), ([copy(5, 2, 1)], (5, 1, 1.0)), ([copy(3, 3, None)], (3, 1, None))]
    for n, (rows, expected) in enumerate(arrivals):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"arrival-{n}"))
        _feed([str(tmp_path / f"arrival-{n}")], source)
        hours = jobs.stream_hourly_plays(spark, str(source), str(tmp_path / "out")).collect()
        assert [(h.hour_start.hour, h.plays, h.minutes) for h in hours] == [expected]


def test_hourly_plays_call_no_python_function_per_play(spark, sf0001, monkeypatch):
    def refuse(*_):
        raise AssertionError("a Python function was called for each play")

    monkeypatch.setattr("pyspark.sql.GroupedData.applyInPandasWithState", refuse)
    monkeypatch.setattr(jobs, "start", lambda *_, **__: None)
    monkeypatch.setattr(jobs, "run_until_drained", lambda _: None)
    jobs.stream_hourly_plays(spark, f"{sf0001}/plays.parquet", f"{sf0001}/not-written")
