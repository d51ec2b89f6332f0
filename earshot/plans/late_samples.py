"""Detected plays that are corrected when player samples arrive late, as from a phone that was offline.

A late sample can change the plays of its listener on its own UTC day, on the
days with samples beside it, and on days joined to these by a track that goes on
over midnight. Only such days are detected anew. Nothing stored is rewritten: a
correction adds its samples, the first and last sample of each day it detected,
and the plays that now count once more or once less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot import schemas
from earshot.operators.playback import QUALIFIED_COLUMNS, QUALIFYING_SHARE, SAMPLE_ORDER, qualified_plays, turning_samples
from earshot.session import materialize
from earshot.streaming.common import read_changes, write_changes

SAMPLES = T.StructType([schemas.PLAYER_OBSERVATIONS[c] for c in ("listener_id", *SAMPLE_ORDER)])
#: What orders a day's samples and tells whether a track goes on after them.
EDGE = SAMPLE_ORDER[: SAMPLE_ORDER.index("logging_enabled") + 1]
_EDGE = T.StructType([SAMPLES[c] for c in EDGE])
DAYS = T.StructType([SAMPLES["listener_id"], T.StructField("_day", T.DateType()), T.StructField("first", _EDGE), T.StructField("last", _EDGE)])
PLAYS = T.StructType([*(SAMPLES[c] if c in SAMPLES.names else T.StructField(c, T.TimestampType()) for c in QUALIFIED_COLUMNS),
                      T.StructField("n", T.LongType())])


def _day(time: str) -> Column:
    """UTC day of a column; what has no time comes before all else."""
    return F.expr(f"coalesce(to_date({time}), date'0001-01-01')")


class DetectedPlays:
    """Samples and the plays found in them, stored below ``root`` by the number of the correction that brought them."""

    def __init__(self, spark: SparkSession, root: str, share: float = QUALIFYING_SHARE):
        self.spark, self.root, self.share = spark, root.rstrip("/"), share

    def _stored(self, name: str, schema: T.StructType, before: int | None) -> DataFrame:
        rows = read_changes(self.spark, f"{self.root}/{name}", schema)
        return rows if before is None else rows.where(F.col("batch_id") < before)

    def _next(self) -> int:
        """Number of the next correction. One that was stopped is not counted, and the next takes its place."""
        done = self._stored("corrections", T.StructType.fromDDL("id long"), None)
        return (done.agg(F.max("batch_id")).first()[0] or 0) + 1

    def plays(self, before: int | None = None) -> DataFrame:
        """The plays that hold after all finished corrections, or after those numbered below ``before``."""
        changes = self._stored("plays", PLAYS, self._next() if before is None else before)
        held = changes.groupBy(*QUALIFIED_COLUMNS).agg(F.sum("n").alias("n")).where("n > 0")
        return held.withColumn("n", F.explode(F.expr("sequence(1, n)"))).select(*QUALIFIED_COLUMNS)

    def _days_to_detect(self, late: DataFrame, number: int) -> DataFrame:
        """Days of listeners whose plays ``late`` samples can change.

        Where the next day with samples is not among them, ``stop`` is the time of its first sample.
        """
        known = self._stored("days", DAYS, number).groupBy("listener_id", "_day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        hit = late.select("listener_id", _day("observed_at").alias("_day")).distinct().withColumn("hit", F.lit(True))
        line = known.join(hit, ["listener_id", "_day"], "full").withColumn("hit", F.coalesce("hit", F.lit(False)))
        by_day = Window.partitionBy("listener_id").orderBy("_day")
        line = line.withColumn("before", F.lag(F.struct("hit", "last")).over(by_day))
        goes_on = F.expr("hit or before.hit or (before.last.logging_enabled and first.logging_enabled and before.last.track_id = first.track_id)")
        line = line.withColumn("part", F.count_if(~F.coalesce(goes_on, F.lit(False))).over(by_day))
        line = line.withColumn("again", F.max("hit").over(Window.partitionBy("listener_id", "part")))
        line = line.withColumn("after", F.lead(F.struct("again", "first.observed_at")).over(by_day))
        return line.where("again").select("listener_id", "_day", F.expr("if(after.again, null, after.observed_at)").alias("stop"))

    def correct(self, late: DataFrame, number: int | None = None) -> DataFrame:
        """Take in ``late`` samples and return the plays that changed: ``change`` is ``withdrawn`` or ``added``.

        Samples may come at once or in parts, in any order and repeatedly; the first
        call may bring all there are. A caller that numbers its corrections can repeat
        the latest one, which then replaces what it stored.
        """
        own = self._next() if number is None else number
        songs = late.where(F.coalesce("is_song", F.lit(True)) & F.col("listener_id").isNotNull())
        write_changes(songs.select(*SAMPLES.names), f"{self.root}/samples", own)
        samples = self._stored("samples", SAMPLES, own + 1)
        days = materialize(self._days_to_detect(samples.where(F.col("batch_id") == own), own), "days-to-detect")

        first, last = days.agg(F.min("_day"), F.max("_day")).first()
        near = samples.where(F.col("observed_at").isNull() | (
            (F.col("observed_at") >= F.lit(first)) & (F.col("observed_at") < F.date_add(F.lit(last), 1))))
        again = near.select(*SAMPLES.names, _day("observed_at").alias("_day")).join(days, ["listener_id", "_day"], "left_semi")
        again = materialize(turning_samples(again), "turning-samples")
        edge = F.struct(*EDGE)
        write_changes(again.groupBy("listener_id", "_day").agg(F.min(edge).alias("first"), F.max(edge).alias("last")), f"{self.root}/days", own)

        # The next day's first sample ends the last run before it; its time stands for it as a sample without a track.
        stops = days.where("stop is not null").select("listener_id", F.col("stop").alias("observed_at"))
        found = qualified_plays(again.select(*SAMPLES.names).unionByName(stops, allowMissingColumns=True), self.share)
        held = self._stored("plays", PLAYS, own).withColumn("_day", _day("first_seen_at")).join(days, ["listener_id", "_day"], "left_semi")
        both = found.withColumn("n", F.lit(1)).unionByName(held.select(*QUALIFIED_COLUMNS, (-F.col("n")).alias("n")))
        write_changes(both.groupBy(*QUALIFIED_COLUMNS).agg(F.sum("n").alias("n")).where("n <> 0"), f"{self.root}/plays", own)
        if number is None:
            write_changes(self.spark.range(1), f"{self.root}/corrections", own)
        return self._stored("plays", PLAYS, own + 1).where(F.col("batch_id") == own).select(
            F.when(F.col("n") < 0, "withdrawn").otherwise("added").alias("change"), *QUALIFIED_COLUMNS)
