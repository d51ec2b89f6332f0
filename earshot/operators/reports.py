"""Dashboard summaries derived from the marts and the enriched plays.

Each returns a small DataFrame; the history itself is never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.calendar import DAY_PARTS, NIGHT, local_time_label, weekday_label
from earshot.functions.measures import minutes_listened
from earshot.operators.ranking import global_position
from earshot.session import materialize

HISTORY_COLUMNS = [
    "played_at", "track_name", "artist_name", "album_name", "duration_ms", "temperature_f",
    "weather_description", "time_of_day", "day_of_week", "days_since_release", "latitude", "longitude",
]

MART_NAMES = ["plays_by_artist", "plays_by_weather", "plays_by_location", "album_rotation"]

# Separator of artist and album in chart labels: space, em dash, space.
LABEL_SEPARATOR = " — "


def summary_figures(artist_mart: DataFrame, enriched: DataFrame, distinct=F.count_distinct) -> DataFrame:
    """Total plays, minutes (sum of the artists' rounded minutes), artists and distinct track names.

    Both inputs are folded into one global aggregation over a union, so
    the four figures come out of one row without joining two results.
    """
    from_mart = artist_mart.select(
        F.col("total_plays").alias("_plays"),
        F.col("total_minutes").cast("decimal(20,2)").alias("_minutes"),
        F.lit(1).alias("_artist"),
        F.lit(None).cast("string").alias("_track"),
    )
    from_plays = enriched.select(
        F.lit(None).cast("bigint").alias("_plays"),
        F.lit(None).cast("decimal(20,2)").alias("_minutes"),
        F.lit(None).cast("int").alias("_artist"),
        F.col("track_name").alias("_track"),
    )
    return from_mart.unionByName(from_plays).agg(
        F.coalesce(F.sum("_plays"), F.lit(0)).cast("bigint").alias("total_plays"),
        F.coalesce(F.round(F.sum("_minutes"), 1).cast("double"), F.lit(0.0)).alias("total_minutes"),
        F.count("_artist").cast("bigint").alias("total_artists"),
        distinct(F.col("_track")).cast("bigint").alias("total_tracks"),
    )


# Relative standard deviation of the sketched distinct count of track names
# (the headline figure allows 2 % error).
APPROX_TRACKS_RSD = 0.005


def approx_summary_figures(artist_mart: DataFrame, enriched: DataFrame, rsd: float = APPROX_TRACKS_RSD) -> DataFrame:
    """Headline figures with a HyperLogLog count of distinct track names; 0 exactly when there are no plays."""
    return summary_figures(artist_mart, enriched, distinct=lambda c: F.approx_count_distinct(c, rsd))


def weather_share(weather_mart: DataFrame) -> DataFrame:
    """Plays per weather category with the grand total and the percentage of it.

    The window spans only the per-category rows (a handful), not the plays.
    """
    per_category = weather_mart.groupBy("weather_category").agg(F.sum("play_count").cast("bigint").alias("play_count"))
    total = F.sum("play_count").over(Window.partitionBy(F.lit(0)))
    return per_category.select(
        "weather_category",
        "play_count",
        total.cast("bigint").alias("total_plays"),
        (F.lit(100.0) * F.col("play_count") / total).alias("share_pct"),
    )


def location_center(location_mart: DataFrame) -> DataFrame:
    """Unweighted mean of the cells' latitude and longitude buckets."""
    return location_mart.agg(F.avg("lat_bucket").alias("center_lat"), F.avg("lon_bucket").alias("center_lon"))


def plays_by_time_of_day(enriched: DataFrame) -> DataFrame:
    """Always four rows, morning to night, zero-filled."""
    parts = [name for name, _, _ in DAY_PARTS] + [NIGHT]
    counts = enriched.agg(*[F.count_if(F.col("time_of_day") == p).alias(f"_{p}") for p in parts])
    stacked = ", ".join(f"{i}L, '{p}', `_{p}`" for i, p in enumerate(parts, start=1))
    return counts.selectExpr(f"stack({len(parts)}, {stacked}) AS (position, time_of_day, play_count)").select(
        F.col("position").cast("bigint"), "time_of_day", F.col("play_count").cast("bigint")
    )


def plays_by_day_of_week(enriched: DataFrame) -> DataFrame:
    """Plays per weekday present, with its short label; absent weekdays have no row."""
    return (
        enriched.groupBy(F.col("day_of_week").alias("day_num"))
        .agg(F.count(F.lit(1)).alias("play_count"))
        .where(F.col("day_num").isNotNull())
        .select(F.col("day_num").cast("bigint"), "play_count", weekday_label("day_num").alias("day"))
    )


def top_artists(artist_mart: DataFrame, n: int = 15) -> DataFrame:
    """The n most played artists, ties to the smaller name; rank 1 is the most played."""
    order = [F.col("total_plays").desc(), F.col("artist_name").asc_nulls_first()]
    top = artist_mart.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("bigint").alias("rank"),
        "artist_name",
        "total_plays",
    )


def albums_by_first_play(album_mart: DataFrame) -> DataFrame:
    """Albums by days from release to first play, with chart labels."""
    order = [
        F.col("days_until_first_play").asc_nulls_first(),
        F.col("artist_name").asc_nulls_first(),
        F.col("album_name").asc_nulls_first(),
        F.col("release_date").asc_nulls_first(),
    ]
    ranked = global_position(album_mart, order, "position")
    return ranked.select(
        "position",
        "artist_name",
        "album_name",
        "release_date",
        F.concat(F.col("artist_name"), F.lit(LABEL_SEPARATOR), F.col("album_name")).alias("label"),
        F.concat(F.col("days_until_first_play").cast("string"), F.lit("d")).alias("days_label"),
        "days_until_first_play",
        "total_plays",
        "total_minutes",
    )


def recent_plays(enriched: DataFrame, n: int = 20) -> DataFrame:
    """The n latest plays, ties to the smaller id, with a New York wall-clock label."""
    order = [F.col("played_at").desc(), F.col("id").asc()]
    latest = enriched.orderBy(*order).limit(n)
    return latest.select(
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("bigint").alias("rank"),
        "id",
        "played_at",
        local_time_label("played_at").alias("played_at_label"),
        "track_name",
        "artist_name",
        "album_name",
        "temperature_f",
        "weather_description",
        "time_of_day",
    )


def play_history(enriched: DataFrame) -> DataFrame:
    """Every enriched play, twelve columns; readers sort it newest first."""
    return enriched.select(*HISTORY_COLUMNS)


def mart_row_counts(marts: dict[str, DataFrame]) -> DataFrame:
    """Row count of each mart, one row per mart, in the run log's order."""
    rows = None
    for name in MART_NAMES:
        one = marts[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows


def plays_per_hour(deduped: DataFrame) -> DataFrame:
    """Deduplicated plays and minutes per UTC hour of play (hours without plays are absent)."""
    from earshot.functions.measures import minutes_listened

    return deduped.groupBy(F.date_trunc("hour", "played_at").alias("hour_start")).agg(
        F.count_distinct("id").alias("plays"), minutes_listened("duration_ms").alias("minutes"))


def artist_weather_affinity(enriched: DataFrame) -> DataFrame:
    """Per artist and weather category, the share of the artist's plays against the share over all plays.

    Plays without a weather category count nowhere. An ``affinity`` above 1
    means the artist is played more than usual in that weather.
    """
    pairs = enriched.where("weather_category is not null").groupBy("artist_name", "weather_category").agg(
        F.count("*").alias("plays"))
    artists = pairs.groupBy("artist_name").agg(F.sum("plays").alias("artist_plays"))
    # At most one row per weather category, so the totals are small.
    categories = pairs.groupBy("weather_category").agg(F.sum("plays").alias("category_plays"))
    total = categories.agg(F.sum("category_plays").alias("all_plays"))
    overall = categories.join(F.broadcast(total)).select(
        "weather_category", (F.col("category_plays") / F.col("all_plays")).alias("overall_share"))
    return pairs.join(artists, "artist_name").withColumn("share", F.col("plays") / F.col("artist_plays")).join(
        F.broadcast(overall), "weather_category").select(
        "artist_name", "weather_category", "plays", "artist_plays", "share", "overall_share",
        (F.col("share") / F.col("overall_share")).alias("affinity"))


def weather_listening_rate(enriched: DataFrame, hours: DataFrame, codes: DataFrame) -> DataFrame:
    """Per weather category, plays per hour of that weather, also relative to all weather together.

    An hour is one stored cell and hour whose code is described; it counts
    whether or not anything was played in it.
    """
    described = codes.select("weather_code", F.col("category").alias("weather_category"))
    spent = hours.join(described, "weather_code").groupBy("weather_category").agg(F.count("*").alias("weather_hours"))
    played = enriched.where("weather_category is not null").groupBy("weather_category").agg(F.count("*").alias("plays"))
    rates = spent.join(played, "weather_category", "left").withColumn("plays", F.coalesce("plays", F.lit(0).cast("long")))
    total = rates.agg(F.sum("plays").alias("all_plays"), F.sum("weather_hours").alias("all_hours"))
    rate = F.col("plays") / F.col("weather_hours")
    return rates.join(F.broadcast(total)).select(
        "weather_category", "weather_hours", "plays", rate.alias("plays_per_hour"),
        F.when(F.col("all_plays") > 0, rate / (F.col("all_plays") / F.col("all_hours"))).alias("rate_index"))


def monthly_recap(enriched: DataFrame) -> DataFrame:
    """Per UTC month with plays: plays, minutes, artists, artists heard for the first time, and what was heard most.

    ``enriched`` is first counted by month, artist, track and weather, so the
    five figures that follow read counts instead of plays. Ties of the most
    common values go to the smallest, NULL first.
    """
    keys = ["month_start", "artist_name", "track_id", "weather_category"]
    counted = materialize(
        enriched.withColumn("month_start", F.trunc("play_date", "month")).groupBy(*keys).agg(
            F.count("*").alias("plays"), F.sum("duration_ms").alias("ms")), "monthly-counts")
    figures = counted.groupBy("month_start").agg(
        F.sum("plays").alias("plays"), minutes_listened("ms").alias("total_minutes"),
        F.count_distinct("artist_name").alias("artists"))
    first_heard = counted.groupBy("artist_name").agg(F.min("month_start").alias("month_start"))
    recap = figures.join(first_heard.groupBy("month_start").agg(F.count("*").alias("new_artists")), "month_start", "left")
    for value, name in (("artist_name", "top_artist"), ("track_id", "top_track_id"), ("weather_category", "most_common_weather")):
        order = F.struct(-F.col("n"), F.col(value).isNotNull(), F.col(value))
        top = counted.groupBy("month_start", value).agg(F.sum("plays").alias("n")).groupBy("month_start").agg(
            F.min_by(value, order).alias(name))
        recap = recap.join(top, "month_start")
    return recap.select(
        "month_start", "plays", "total_minutes", "artists", F.coalesce("new_artists", F.lit(0).cast("long")).alias("new_artists"),
        "top_artist", "top_track_id", "most_common_weather")
