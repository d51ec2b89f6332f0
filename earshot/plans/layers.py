"""The layered model of one folder of tables: bronze, silver and gold.

``Layers`` wires the operators together lazily; nothing is computed until a
job asks for a result. Within one job, a layer used by several outputs is
one logical plan, so Spark can reuse its shuffles.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import enrich, marts, staging, weather
from earshot.session import materialize, use_utc
from earshot.sources.tables import Tables


class Layers:
    def __init__(self, spark: SparkSession, folder: str, rounding: str = "half_up"):
        self.spark = use_utc(spark)
        self.tables = Tables(spark, folder)
        self.rounding = rounding

    # bronze
    @cached_property
    def plays(self) -> DataFrame:
        return self.tables.plays()

    @cached_property
    def bronze_weather(self) -> DataFrame:
        return weather.ingest_weather_responses(self.tables.weather_responses())

    # silver
    @cached_property
    def deduped(self) -> DataFrame:
        return staging.dedup_plays(self.plays)

    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage_plays(self.deduped, self.rounding)

    @cached_property
    def dated(self) -> DataFrame:
        """Deduplicated plays with calendar parts: what reports without weather read."""
        return enrich.with_calendar_parts(self.deduped)

    @cached_property
    def enriched_flagged(self) -> DataFrame:
        return enrich.enrich_plays_flagged(self.staged, self.bronze_weather, self.tables.weather_codes())

    @cached_property
    def enriched(self) -> DataFrame:
        return self.enriched_flagged.drop("weather_matched")

    @cached_property
    def enriched_table(self) -> DataFrame:
        """The enriched fact written once, for jobs that aggregate it several ways."""
        return materialize(self.enriched, "enriched")

    # gold
    @cached_property
    def artist_mart(self) -> DataFrame:
        return marts.plays_by_artist(self.enriched_table)

    @cached_property
    def weather_mart(self) -> DataFrame:
        return marts.plays_by_weather(self.enriched)

    @cached_property
    def location_mart(self) -> DataFrame:
        return marts.plays_by_location(self.enriched_table)

    @cached_property
    def album_mart(self) -> DataFrame:
        return marts.album_rotation(self.dated)

    def marts(self) -> dict[str, DataFrame]:
        return {
            "plays_by_artist": self.artist_mart,
            "plays_by_weather": self.weather_mart,
            "plays_by_location": self.location_mart,
            "album_rotation": self.album_mart,
        }
