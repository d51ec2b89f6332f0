"""Settled play detection equals the batch job, reports late samples and survives restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from earshot.sources.tables import DECLARED, Tables
from earshot.streaming import settled

SAMPLES = DECLARED["player_observations"]
T0 = dt.datetime(2025, 10, 1, 12)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def deliver(samples, source: str, parts: int, shift: str = "0 minutes"):
    """The samples as ``parts`` batches in the order of their time, up to ``shift`` of disorder."""
    order = F.expr(f"observed_at + (abs(xxhash64(*)) % 1000) / 1000 * interval {shift}")
    tagged = samples.withColumn("_order", order)
    cuts = tagged.agg(F.percentile_approx("_order", [k / parts for k in range(1, parts)])).first()[0]
    edges = [None, *cuts, None]
    for low, high in zip(edges, edges[1:]):
        within = F.lit(True) if low is None else F.col("_order") > F.lit(low)
        part = tagged.where(within if high is None else within & (F.col("_order") <= F.lit(high)))
        yield lambda part=part: part.drop("_order").coalesce(1).write.mode("append").parquet(source)


def sample(listener, seconds, status="playing", track="1", length=100.0):
    return (listener, T0 + dt.timedelta(seconds=seconds), status, True, True, track, "t", "a", "b", length, dt.date(2020, 1, 1))


def write(spark, source, *samples):
    spark.createDataFrame(samples, SAMPLES).coalesce(1).write.mode("append").parquet(source)


def test_a_play_is_reported_when_its_deciding_sample_has_settled(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    write(spark, source, sample(1, 0), sample(1, 60), sample(1, 90))
    assert rows(settled.stream_qualified_plays_settled(spark, source, out, ended=False)) == []
    # Another listener's clock settles the play; the listener itself stays silent.
    write(spark, source, sample(2, 90 + 3600 + 1))
    play = (1, T0, T0 + dt.timedelta(seconds=75), "1", "t", "a", "b", 100.0, dt.date(2020, 1, 1))
    assert rows(settled.stream_qualified_plays_settled(spark, source, out, ended=False)) == [play]
    # Too late: this pause would have prevented the play.
    write(spark, source, sample(1, 30, "paused"), sample(2, 90 + 3600 + 3))
    assert rows(settled.stream_qualified_plays_settled(spark, source, out, ended=False)) == [play]
    assert [(r.listener_id, r.observed_at, r.status) for r in settled.late_samples(spark, out).collect()] == [
        (1, T0 + dt.timedelta(seconds=30), "paused")]


def test_state_holds_only_unsettled_samples(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    for hour in range(4):
        write(spark, source, *(sample(1, hour * 3600 + s, track=str(s // 300)) for s in range(0, 3600, 60)))
        settled.stream_qualified_plays_settled(spark, source, out, ended=False)
    held = spark.read.format("statestore").load(f"{out}/_checkpoint").selectExpr("size(value.groupState.waiting)").first()[0]
    assert held <= 61
    times = spark.read.format("statestore").load(f"{out}/_checkpoint").selectExpr("size(flatten(value.groupState.waiting.times))").first()[0]
    assert held <= times <= 61


def test_equal_reports_wait_as_one_and_are_followed_at_their_ends(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    # Made up for the test: a pause is reported between samples that came before it.
    write(spark, source, *(sample(1, s) for s in range(0, 600, 3)))
    settled.stream_qualified_plays_settled(spark, source, out, ended=False)
    state = spark.read.format("statestore").load(f"{out}/_checkpoint").selectExpr("value.groupState.waiting").first()[0]
    assert [len(report.times) for report in state] == [200]
    write(spark, source, sample(1, 31, "paused"))
    play = (1, T0, T0 + dt.timedelta(seconds=77), "1", "t", "a", "b", 100.0, dt.date(2020, 1, 1))
    assert rows(settled.stream_qualified_plays_settled(spark, source, out)) == [play]

    timeline = settled.Timeline()
    timeline.waiting = {("playing", "1", True, True, "t", "a", "b", 1000.0, None): list(range(0, 600_000_000, 3_000_000))}
    assert [s.observed_at for s in timeline._turning(300_000_001)] == [0, 300_000_000]
    assert timeline.next_time() == 303_000_000
