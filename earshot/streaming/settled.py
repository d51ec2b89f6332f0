"""Streaming play detection with bounded state: a play is reported once no sample can change it any more.

A sample is settled when it is older than the newest sample of any listener by
more than an hour. Each listener's state holds their unsettled samples and a
summary of the settled ones: the open run, how long it has played, and the last
sample. Event-time timers wake a listener whose samples have settled, so plays
appear while the stream runs, also when the listener falls silent.

A player mostly reports that nothing changed. Unsettled samples are therefore held
as lists of times, one for each distinct report, and of a stretch of equal reports
only the first and the last sample are followed.

Samples that arrive after their time has settled change nothing and are recorded as late.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from earshot.operators.playback import QUALIFYING_SHARE, RUN_COLUMNS, RUNNING_STATUS, SAMPLE_ORDER, STOPPING_STATUSES
from earshot.session import use_utc
from earshot.streaming.common import (
    prefer_rocksdb_state, read_changes, run_until_drained, start, stream_table, write_changes,
)

SETTLES_AFTER = "1 hour"

#: A sample's columns in the order in which samples of one time follow. Times are microseconds, dates days since 1970.
SAMPLE = T.StructType([
    T.StructField("observed_at", T.LongType()), T.StructField("status", T.StringType()), T.StructField("track_id", T.StringType()),
    T.StructField("is_song", T.BooleanType()), T.StructField("logging_enabled", T.BooleanType()),
    T.StructField("track_name", T.StringType()), T.StructField("artist_name", T.StringType()),
    T.StructField("album_name", T.StringType()), T.StructField("duration_s", T.DoubleType()),
    T.StructField("release_date", T.IntegerType()),
])
#: What a sample reports, whenever it was taken, and the times of all samples that report it.
REPORTED = T.StructType([*SAMPLE.fields[1:], T.StructField("times", T.ArrayType(T.LongType()))])
STATE = T.StructType([
    T.StructField("previous", SAMPLE), T.StructField("run", SAMPLE), T.StructField("running", T.BooleanType()),
    T.StructField("banked", T.LongType()), T.StructField("counted", T.BooleanType()),
    T.StructField("waiting", T.ArrayType(REPORTED)),
])
#: A play with its run's first sample, or a late sample.
FOUND = T.StructType([T.StructField("kind", T.StringType()), T.StructField("listener_id", T.LongType()),
                      T.StructField("committed_at", T.LongType()), *SAMPLE.fields])


class Sample(NamedTuple):
    observed_at: int
    status: str | None
    track_id: str | None
    is_song: bool | None
    logging_enabled: bool | None
    track_name: str | None
    artist_name: str | None
    album_name: str | None
    duration_s: float | None
    release_date: int | None


def _place(report: tuple) -> tuple:
    """Sort key of samples taken at the same time: ascending, NULL first."""
    return tuple((v is not None, v) for v in report)


class Timeline:
    """A listener's timeline up to its last settled sample, and the samples that still wait."""

    def __init__(self, state: tuple | None = None):
        previous, run, self.running, self.banked, self.counted, waiting = state or (None, None, False, 0, False, [])
        self.previous = Sample(*previous) if previous else None
        #: First sample of the open run.
        self.run = Sample(*run) if run else None
        #: Times of the samples that wait, by what they report.
        self.waiting: dict[tuple, list[int]] = {tuple(report): list(times) for *report, times in waiting}

    def state(self) -> tuple:
        return (self.previous and tuple(self.previous), self.run and tuple(self.run), self.running, self.banked, self.counted,
                [(*report, times) for report, times in self.waiting.items()])

    def next_time(self) -> int | None:
        """Time of the first sample that waits."""
        return min(map(min, self.waiting.values()), default=None)

    def settle(self, before: float, share: float) -> Iterator[tuple[Sample, int]]:
        """Follow the waiting samples older than ``before``; yield the first sample and commit time of each play."""
        for sample in self._turning(before):
            if sample != self.previous:
                yield from self._follow(sample, share)

    def _turning(self, before: float) -> Iterator[Sample]:
        """Take the samples older than ``before`` from the waiting ones; yield the first and last of each stretch of equal reports."""
        reports, settled, waiting = [], [], {}
        for report in sorted(self.waiting, key=_place):
            times = sorted(self.waiting[report])
            count = bisect_left(times, before)
            if count:
                reports.append(report)
                settled.append(times[:count])
            if count < len(times):
                waiting[report] = times[count:]
        self.waiting = waiting
        if not reports:
            return
        times, which = np.concatenate(settled), np.repeat(np.arange(len(reports)), [len(t) for t in settled])
        order = np.lexsort((which, times))
        times, which = times[order], which[order]
        changes = which[1:] != which[:-1]
        turning = np.append(True, changes) | np.append(changes, True)
        for time, place in zip(times[turning].tolist(), which[turning].tolist()):
            yield Sample(time, *reports[place])

    def _follow(self, sample: Sample, share: float) -> Iterator[tuple[Sample, int]]:
        if self.run and self.running:
            played = sample.observed_at - self.previous.observed_at
            # A run without a known length has counted as soon as it was playing.
            if not self.counted and self.banked + played >= (needed := self.run.duration_s * (share * 1_000_000.0)):
                self.counted = True
                yield self.run, self.previous.observed_at + int(needed - self.banked + 0.5)
            self.banked += played
        if sample.track_id is None or not sample.logging_enabled:
            self.run = None
        elif self.run is None or self.previous.track_id != sample.track_id:
            self.run, self.running, self.banked, self.counted = sample, False, 0, False
        self.previous = sample
        if self.run is None:
            return
        if sample.status == RUNNING_STATUS or sample.status in STOPPING_STATUSES:
            self.running = sample.status == RUNNING_STATUS
        if self.running and not self.counted and not (self.run.duration_s and self.run.duration_s > 0):
            self.counted = True
            yield self.run, sample.observed_at


def _values(column: pd.Series) -> list:
    """The column's values with NULL as None; times and dates, which pandas may hold as floats, as whole numbers."""
    values = column.tolist()
    if column.name in ("observed_at", "release_date"):
        return values if column.dtype.kind == "i" else [None if v is None or v != v else int(v) for v in values]
    return [None if v is None or v != v else v for v in values] if column.hasnans else values


def _samples(frame: pd.DataFrame) -> Iterator[tuple[int | None, tuple]]:
    """Time and report of each row of ``frame``."""
    times, *reports = (_values(frame[c]) for c in SAMPLE.names)
    return zip(times, zip(*reports))


def _found(kind: str, listener: int, rows: list[tuple[Sample, int | None]]) -> pd.DataFrame:
    return pd.DataFrame([(kind, listener, committed, *sample) for sample, committed in rows], columns=FOUND.names).astype(
        {"committed_at": "Int64", "release_date": "Int32", "listener_id": "Int64", "duration_s": "float64"})


def _detector(share: float):
    """The stateful function of one listener."""
    song = REPORTED.names.index("is_song")

    def detect(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        settled = state.getCurrentWatermarkMs() * 1000
        timeline = Timeline(state.get if state.exists else None)
        late = []
        for frame in arrived:
            for time, report in _samples(frame):
                if time is None or time < settled:
                    late.append((Sample(time, *report), None))
                elif report[song] is not False:
                    timeline.waiting.setdefault(report, []).append(time)
        plays = list(timeline.settle(settled, share))
        state.update(timeline.state())
        if timeline.waiting:
            # Wake when the next sample has settled.
            state.setTimeoutTimestamp(timeline.next_time() // 1000 + 1)
        if plays:
            yield _found("play", key[0], plays)
        if late:
            yield _found("late", key[0], late)

    return detect


def _as_plays(found: DataFrame) -> DataFrame:
    return found.where("kind = 'play'").select(
        "listener_id", F.timestamp_micros("observed_at").alias("first_seen_at"), F.timestamp_micros("committed_at").alias("committed_at"),
        *(F.date_from_unix_date(c).alias(c) if c == "release_date" else F.col(c) for c in RUN_COLUMNS))


def late_samples(spark: SparkSession, out_root: str) -> DataFrame:
    """Samples that came after their time had settled, or had no time."""
    return read_changes(spark, f"{out_root}/found", FOUND).where("kind = 'late'").select(
        "listener_id", F.timestamp_micros("observed_at").alias("observed_at"),
        *(F.date_from_unix_date(c).alias(c) if c == "release_date" else F.col(c) for c in SAMPLE_ORDER[1:]))


def settled_plays(spark: SparkSession, out_root: str) -> DataFrame:
    """Plays reported so far. None of them will change."""
    return _as_plays(read_changes(spark, f"{out_root}/found", FOUND))


def remaining_plays(spark: SparkSession, out_root: str, share: float = QUALIFYING_SHARE) -> DataFrame:
    """Plays among the samples that wait in the stream's state, as if no more would come."""

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for listener, previous, run, running, banked, counted, waiting in batch.itertuples(index=False, name=None):
                previous, run = (s and tuple(s[c] for c in SAMPLE.names) for s in (previous, run))
                timeline = Timeline((previous, run, running, banked, counted, [tuple(r[c] for c in REPORTED.names) for r in waiting]))
                plays = list(timeline.settle(float("inf"), share))
                if plays:
                    yield _found("play", listener, plays)

    states = spark.read.format("statestore").load(f"{out_root}/_checkpoint").select("key.listener_id", "value.groupState.*")
    return _as_plays(states.mapInPandas(finish, FOUND))


def stream_qualified_plays_settled(spark: SparkSession, observations_dir: str, out_root: str, ended: bool = True,
                                   settles_after: str = SETTLES_AFTER, share: float = QUALIFYING_SHARE,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Detect plays from the samples that arrived in ``observations_dir`` and return those reported.

    Run it again to go on with new files: no play is lost, repeated or changed.
    With ``ended`` the stream is taken to be over, and the plays among the samples
    that still wait are returned as well; they are the only ones that a later
    run could still change. See ``late_samples`` for what came too late.
    """
    use_utc(spark)
    prefer_rocksdb_state(spark)
    samples = stream_table(spark, observations_dir, "player_observations", max_files_per_trigger)
    # Spark drops rows older than the watermark. Every time is therefore shown to it on a row of
    # its own, and the samples pass without a time that could be late.
    times = F.expr("array(coalesce(observed_at, timestamp'1970-01-01 00:00:00'), null)")
    samples = samples.withColumn("clock", F.explode(times)).withWatermark("clock", settles_after).where("clock is null")
    samples = samples.withColumn("observed_at", F.unix_micros("observed_at")).withColumn("release_date", F.unix_date("release_date"))
    found = samples.select("clock", "listener_id", *SAMPLE.names).groupBy("listener_id").applyInPandasWithState(
        _detector(share), FOUND, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    run_until_drained(start(found, f"{out_root}/_checkpoint", output_mode="append",
                            handler=lambda df, batch_id: write_changes(df, f"{out_root}/found", batch_id)))
    plays = settled_plays(spark, out_root)
    return plays.unionByName(remaining_plays(spark, out_root, share)) if ended else plays
