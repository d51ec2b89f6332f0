"""Read the input tables of a folder, one Parquet file or directory per table.

Each table is read with its declared schema, so a scan reads only the
columns a job selects and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot import schemas

DECLARED = {
    "plays": schemas.PLAYS,
    "play_payloads": schemas.PLAY_PAYLOADS,
    "player_observations": schemas.PLAYER_OBSERVATIONS,
    "location_fixes": schemas.LOCATION_FIXES,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "weather_codes": schemas.WEATHER_CODES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` under its declared schema."""
    return spark.read.schema(DECLARED[name]).parquet(table_path(folder, name))


class Tables:
    """The listening tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def plays(self) -> DataFrame:
        return self.read("plays")

    def play_payloads(self) -> DataFrame:
        return self.read("play_payloads")

    def player_observations(self) -> DataFrame:
        return self.read("player_observations")

    def location_fixes(self) -> DataFrame:
        return self.read("location_fixes")

    def weather_responses(self) -> DataFrame:
        return self.read("weather_responses")

    def weather_codes(self) -> DataFrame:
        return self.read("weather_codes")
