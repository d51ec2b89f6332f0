"""Data diagnostics: weather coverage, unknown codes, arrival lag, redeliveries, name conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.schemas import PLAYS


def weather_coverage_by_day(enriched: DataFrame, codes: DataFrame) -> DataFrame:
    """Per play date: plays, and why plays without weather have none.

    Needs the ``weather_matched`` flag of :func:`earshot.operators.enrich.enrich_plays_flagged`.
    """
    no_coords = F.col("lat_bucket").isNull() | F.col("lon_bucket").isNull()
    unknown = F.col("weather_matched") & F.col("weather_code").isNotNull() & F.col("weather_description").isNull()
    return enriched.groupBy("play_date").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(no_coords).alias("no_coordinates"),
        F.count_if(~no_coords & ~F.col("weather_matched")).alias("no_weather"),
        F.count_if(unknown).alias("unknown_code"),
    ).select(
        "play_date", "plays", "no_coordinates", "no_weather", "unknown_code",
        (F.col("plays") - F.col("no_coordinates") - F.col("no_weather")).alias("with_weather"),
    )


def unknown_weather_codes(bronze_weather: DataFrame, enriched: DataFrame, codes: DataFrame) -> DataFrame:
    """Stored codes absent from the lookup, with the hours and plays carrying each."""
    known = codes.select("weather_code")
    hours = (
        bronze_weather.where(F.col("weather_code").isNotNull())
        .join(known, "weather_code", "left_anti")
        .groupBy("weather_code")
        .agg(F.count(F.lit(1)).alias("hours"))
    )
    plays = (
        enriched.where(F.col("weather_code").isNotNull())
        .join(known, "weather_code", "left_anti")
        .groupBy("weather_code")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return hours.join(plays, "weather_code", "left").select(
        "weather_code", "hours", F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays")
    )


def arrival_lag_profile(plays: DataFrame) -> DataFrame:
    """Per UTC arrival day: deliveries, late rows, largest delay in days, early rows."""
    arrival = F.to_date("arrived_at")
    played = F.to_date("played_at")
    return (
        plays.select(arrival.alias("arrival_date"), played.alias("_played"))
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(F.col("_played") < F.col("arrival_date")).alias("late_rows"),
            F.coalesce(
                F.max(F.when(F.col("_played") < F.col("arrival_date"), F.datediff("arrival_date", "_played"))),
                F.lit(0),
            ).cast("bigint").alias("max_lag_days"),
            F.count_if(F.col("_played") > F.col("arrival_date")).alias("early_rows"),
        )
    )


def duplicate_deliveries(plays: DataFrame) -> DataFrame:
    """Ids delivered more than once: copies, distinct versions, spread of play and arrival times.

    Rows are hash-partitioned by id once; counting versions (all columns)
    and then copies per id both reuse that partitioning, so there is one
    shuffle.
    """
    columns = [f.name for f in PLAYS.fields]
    versions = (
        plays.select(*columns)
        .repartition("id")
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        versions.groupBy("id")
        .agg(
            F.sum("_n").cast("bigint").alias("copies"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_versions"),
            F.min("played_at").alias("first_played_at"),
            F.max("played_at").alias("last_played_at"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .where(F.col("copies") >= 2)
    )


def track_name_conflicts(deduped: DataFrame) -> DataFrame:
    """Track ids whose plays carry two or more distinct names (exact text)."""
    return (
        deduped.groupBy("track_id")
        .agg(F.array_sort(F.collect_set("track_name")).alias("names"), F.count(F.lit(1)).alias("plays"))
        .where(F.size("names") >= 2)
        .select("track_id", F.size("names").cast("bigint").alias("name_count"), "names", "plays")
    )
