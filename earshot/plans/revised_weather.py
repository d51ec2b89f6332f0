"""Stored weather, plays and marts that follow when a cell's day is answered again with other values.

The relations are one set of builds, so readers see all of them before a
revision or all after it. Of each relation only the part that a revision
concerns is computed: the plays of revised cells and days, and the mart rows
that such a play belonged to or belongs to now.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.measures import temperature_bucket
from earshot.operators import enrich, marts
from earshot.operators.weather import CELL_DAY, explode_hourly_weather
from earshot.session import materialize
from earshot.sources.builds import Builds

WEATHER_KEYS = ["weather_category", "weather_description", "weather_severity", "temp_bucket_f"]
#: The marts that depend on weather, and what a row of each stands for.
MARTS = {"plays_by_artist": (marts.plays_by_artist, ["artist_name"]), "plays_by_weather": (marts.plays_by_weather, WEATHER_KEYS),
         "plays_by_location": (marts.plays_by_location, ["lat_bucket", "lon_bucket"])}


def _answers(responses: DataFrame, newest: bool) -> DataFrame:
    """One non-NULL answer per cell and day: the newest (ties to the larger id) or the oldest (to the smaller)."""
    order = F.struct("fetched_at", "response_id")
    chosen = responses.where("hourly is not null").groupBy(*CELL_DAY).agg((F.max if newest else F.min)(order).alias("answer"))
    return responses.where("hourly is not null").join(chosen, CELL_DAY).where(order == F.col("answer")).drop("answer").dropDuplicates(CELL_DAY)


def _among(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``rows`` whose key is (``left_semi``) or is not (``left_anti``) among ``keys``; NULL equals NULL."""
    other = keys.select(*[F.col(k).alias(f"_{k}") for k in keys.columns]).distinct()
    return rows.join(other, reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys.columns]), how)


class WeatherFollowers:
    """Weather, enriched plays and the four marts stored below ``root``."""

    def __init__(self, spark: SparkSession, root: str, codes: DataFrame):
        self.builds, self.codes = Builds(spark, root), codes

    def tables(self) -> dict[str, DataFrame]:
        return self.builds.tables()

    def start(self, staged: DataFrame, responses: DataFrame) -> None:
        """Store everything from the first answer of every cell and day."""
        build, answers = self.builds.start(), materialize(_answers(responses, newest=False), "answers")
        build.write("answers", answers.select(*CELL_DAY, "fetched_at", "response_id"))
        weather = build.write("weather", explode_hourly_weather(answers).drop("response_id"))
        enriched = build.write("enriched", enrich.enrich_plays(staged, weather, self.codes))
        for name, (mart, _) in MARTS.items():
            build.write(name, mart(enriched))
        build.write("album_rotation", marts.album_rotation(enriched))
        build.publish()

    def revise(self, responses: DataFrame) -> DataFrame:
        """Take in ``responses`` that are newer than the stored answers, and return the plays whose weather changed.

        An answer replaces the one before as a whole, also where it has no value.
        Older answers and those already taken in change nothing. Columns are
        ``id``, ``play_date``, ``hour`` and each weather value as ``old_`` and ``new_``.
        """
        old = self.tables()
        stored = old["answers"].select(*CELL_DAY, F.struct("fetched_at", "response_id").alias("stored"))
        newer = F.col("stored").isNull() | (F.struct("fetched_at", "response_id") > F.col("stored"))
        revised = materialize(_answers(responses, newest=True).join(stored, CELL_DAY, "left").where(newer).drop("stored"), "revised-answers")
        days = revised.select(*CELL_DAY)
        new_weather = materialize(explode_hourly_weather(revised).drop("response_id"), "revised-weather")

        concerned = old["enriched"].join(days.withColumnRenamed("date", "play_date"), ["lat_bucket", "lon_bucket", "play_date"], "left_semi")
        staged = concerned.select(*enrich.ENRICHED_COLUMNS[: enrich.ENRICHED_COLUMNS.index("hour") + 1])
        again = enrich.enrich_plays(staged, new_weather, self.codes)
        values = [*enrich.WEATHER_VALUES, "weather_category"]
        before = concerned.select("id", *[F.col(v).alias(f"old_{v}") for v in values], *[F.col(k).alias(f"old_{k}") for k in WEATHER_KEYS[1:3]])
        differs = reduce(lambda a, b: a | b, [~F.col(v).eqNullSafe(F.col(f"old_{v}")) for v in enrich.WEATHER_VALUES])
        changed = materialize(again.join(before, "id").where(differs), "corrected-plays")

        build = self.builds.start()
        build.write("answers", old["answers"].join(days, CELL_DAY, "left_anti").unionByName(
            revised.select(*CELL_DAY, "fetched_at", "response_id")))
        build.write("weather", old["weather"].join(days, CELL_DAY, "left_anti").unionByName(new_weather))
        enriched = build.write("enriched", old["enriched"].join(changed.select("id"), "id", "left_anti").unionByName(
            changed.select(*enrich.ENRICHED_COLUMNS)))
        was = changed.select(*[F.col(f"old_{k}").alias(k) for k in WEATHER_KEYS[:3]], temperature_bucket("old_temperature_f").alias("temp_bucket_f"))
        keyed = changed.withColumn("temp_bucket_f", temperature_bucket("temperature_f"))
        for name, (mart, keys) in MARTS.items():
            touched = keyed.select(*keys)
            plays = enriched
            if keys == WEATHER_KEYS:
                touched, plays = touched.union(was), enriched.withColumn("temp_bucket_f", temperature_bucket("temperature_f"))
            fresh = mart(_among(plays, touched, "left_semi"))
            build.write(name, _among(old[name], touched, "left_anti").unionByName(fresh))
        build.write("album_rotation", old["album_rotation"])
        build.publish()
        return changed.select("id", "play_date", "hour", *[c for v in values for c in (f"old_{v}", F.col(v).alias(f"new_{v}"))])


def restate_revised_weather(spark: SparkSession, staged: DataFrame, responses: DataFrame, codes: DataFrame, root: str) -> DataFrame:
    """Store the first answers and what follows from them, take in the revised ones, and return each corrected play."""
    store = WeatherFollowers(spark, root, codes)
    store.start(staged, responses)
    return store.revise(responses).select(
        "id", "play_date", "hour", "old_temperature_f", "new_temperature_f", "old_weather_code", "new_weather_code",
        "old_weather_category", "new_weather_category")
