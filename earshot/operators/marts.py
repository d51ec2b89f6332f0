"""The four gold marts over enriched plays, exact and approximate forms.

Every mart is a single grouped aggregation whose partial aggregates are
combined before the shuffle, so a hot artist or home cell reaches the final
stage as one small partial row per task rather than as its raw plays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.measures import minutes_from_ms_sum, minutes_listened, rounded_mean, rounded_ratio, temperature_bucket


def top_value_by_group(df: DataFrame, keys: list[str], value: str, out: str, rows: Column | None = None) -> DataFrame:
    """Per group, the value with the most rows; ties to the smallest, NULL first.

    Counts (group, value) pairs first, which Spark pre-aggregates per task,
    then keeps the best pair per group with ``min_by``. Memory per group is
    one row, however many distinct values the group holds. ``rows`` is the
    number of rows that each row stands for, by default one.
    """
    counts = df.groupBy(*keys, value).agg(F.sum(F.lit(1) if rows is None else rows).alias("_n"))
    order = F.struct((-F.col("_n")).alias("_neg"), F.col(value).isNotNull().alias("_filled"), F.col(value).alias("_v"))
    return counts.groupBy(*keys).agg(F.min_by(F.col(value), order).alias(out))


def with_top_values(figures: DataFrame, df: DataFrame, keys: list[str], tops: list[tuple[str, str]],
                    rows: Column | None = None) -> DataFrame:
    """Join per-group figures with the most common value of each (value, output name) pair.

    Keys are matched NULL-safely, so a NULL key (a cell without longitude)
    is a group like any other.
    """
    out = figures
    for value, name in tops:
        top = top_value_by_group(df, keys, value, name, rows)
        renamed = top.select(*[F.col(k).alias(f"_k_{k}") for k in keys], name)
        cond = None
        for k in keys:
            c = out[k].eqNullSafe(renamed[f"_k_{k}"])
            cond = c if cond is None else cond & c
        out = out.join(renamed, cond, "left").drop(*[f"_k_{k}" for k in keys])
    return out


def plays_by_artist(enriched: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Per artist: plays, distinct track ids, minutes, mean temperature, most common weather and part of day.

    Like every mart, it can be made apart for each value of the columns ``within``, such as each listener.
    """
    keys = [*within, "artist_name"]
    figures = enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_plays"),
        F.count_distinct("track_id").alias("unique_tracks"),
        minutes_listened("duration_ms").alias("total_minutes"),
        rounded_mean("temperature_f", 1).alias("avg_temp_f"),
        F.min("played_at").alias("first_played"),
        F.max("played_at").alias("last_played"),
    )
    return with_top_values(
        figures, enriched, keys,
        [("weather_category", "most_common_weather"), ("time_of_day", "most_common_time_of_day")],
    ).select(*within, *ARTIST_MART_COLUMNS)


ARTIST_MART_COLUMNS = [
    "artist_name", "total_plays", "unique_tracks", "total_minutes", "avg_temp_f",
    "most_common_weather", "most_common_time_of_day", "first_played", "last_played",
]
LOCATION_MART_COLUMNS = [
    "lat_bucket", "lon_bucket", "play_count", "minutes_listened", "unique_artists", "top_artist", "avg_temp_f",
]


def artist_days(enriched: DataFrame) -> DataFrame:
    """What each artist's plays of one day add to the artist mart, by track, weather and part of day.

    A day's part can be replaced when its plays change, and ``plays_by_artist_from_days`` adds the parts up.
    """
    return enriched.groupBy("artist_name", "track_id", "weather_category", "time_of_day", "play_date").agg(
        F.count("*").alias("plays"), F.sum("duration_ms").alias("duration_ms"),
        F.sum(F.col("temperature_f").cast("decimal(24,6)")).alias("temperature_f"), F.count("temperature_f").alias("temperatures"),
        F.min("played_at").alias("first_played"), F.max("played_at").alias("last_played"))


def plays_by_artist_from_days(days: DataFrame) -> DataFrame:
    """The artist mart from the parts that ``artist_days`` made."""
    figures = days.groupBy("artist_name").agg(
        F.sum("plays").alias("total_plays"), F.count_distinct("track_id").alias("unique_tracks"),
        minutes_from_ms_sum(F.sum("duration_ms")).alias("total_minutes"),
        rounded_ratio("sum(temperature_f)", "sum(temperatures)").alias("avg_temp_f"),
        F.min("first_played").alias("first_played"), F.max("last_played").alias("last_played"))
    tops = [("weather_category", "most_common_weather"), ("time_of_day", "most_common_time_of_day")]
    return with_top_values(figures, days, ["artist_name"], tops, F.col("plays")).select(*ARTIST_MART_COLUMNS)


def plays_by_weather(enriched: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Per weather category, description, severity and 10-degree bucket: plays, minutes, artists."""
    return (
        enriched.where(F.col("weather_category").isNotNull())
        .withColumn("temp_bucket_f", temperature_bucket("temperature_f"))
        .groupBy(*within, "weather_category", "weather_description", "weather_severity", "temp_bucket_f")
        .agg(
            F.count(F.lit(1)).alias("play_count"),
            minutes_listened("duration_ms").alias("minutes_listened"),
            F.count_distinct("artist_name").alias("unique_artists"),
        )
    )


def plays_by_location(enriched: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Per grid cell with a latitude bucket: plays, minutes, artists, top artist, mean temperature."""
    located = enriched.where(F.col("lat_bucket").isNotNull())
    keys = [*within, "lat_bucket", "lon_bucket"]
    figures = located.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("play_count"),
        minutes_listened("duration_ms").alias("minutes_listened"),
        F.count_distinct("artist_name").alias("unique_artists"),
        rounded_mean("temperature_f", 1).alias("avg_temp_f"),
    )
    return with_top_values(figures, located, keys, [("artist_name", "top_artist")]).select(*within, *LOCATION_MART_COLUMNS)


def album_rotation(enriched: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Per dated album: days from release to first play, plays, minutes, age of the latest play."""
    return (
        enriched.where(F.col("release_date").isNotNull())
        .groupBy(*within, "artist_name", "album_name", "release_date")
        .agg(
            F.min("days_since_release").alias("days_until_first_play"),
            F.count(F.lit(1)).alias("total_plays"),
            minutes_listened("duration_ms").alias("total_minutes"),
            F.max("days_since_release").alias("days_in_rotation"),
        )
    )


# Relative standard deviation of the approximate distinct counts. The error
# bound of the approximate marts is 5 %; 1 % keeps a wide margin.
APPROX_RSD = 0.01


def approx_plays_by_artist(enriched: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Artist mart with a HyperLogLog count of distinct tracks.

    The sketch replaces the exact distinct count's (artist, track) shuffle;
    the other figures are exact, and the most common values are exact too,
    which is within any allowed slack.
    """
    figures = enriched.groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("total_plays"),
        F.approx_count_distinct("track_id", rsd).alias("unique_tracks"),
        minutes_listened("duration_ms").alias("total_minutes"),
        rounded_mean("temperature_f", 1).alias("avg_temp_f"),
        F.min("played_at").alias("first_played"),
        F.max("played_at").alias("last_played"),
    )
    return with_top_values(
        figures, enriched, ["artist_name"],
        [("weather_category", "most_common_weather"), ("time_of_day", "most_common_time_of_day")],
    ).select(*ARTIST_MART_COLUMNS)


def approx_plays_by_location(enriched: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Location mart with a HyperLogLog count of distinct artists; the top artist is exact."""
    located = enriched.where(F.col("lat_bucket").isNotNull())
    keys = ["lat_bucket", "lon_bucket"]
    figures = located.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("play_count"),
        minutes_listened("duration_ms").alias("minutes_listened"),
        F.approx_count_distinct("artist_name", rsd).alias("unique_artists"),
        rounded_mean("temperature_f", 1).alias("avg_temp_f"),
    )
    return with_top_values(figures, located, keys, [("artist_name", "top_artist")]).select(*LOCATION_MART_COLUMNS)
