"""The declared data checks: not-null, unique and accepted values.

Each model is scanned once for all of its not-null checks; unique checks
count repeated values with a grouped aggregation. The result is one row per
check with its failure count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The declared checks: (model, column) pairs per kind.
NOT_NULL = [
    ("staged_plays", ["id", "track_id", "track_name", "artist_name", "played_at", "source"]),
    ("staged_weather", ["lat_bucket", "lon_bucket", "hour", "weather_date"]),
    ("enriched_plays", ["id", "track_name", "artist_name", "played_at"]),
    ("plays_by_artist", ["artist_name"]),
    ("plays_by_location", ["lat_bucket", "lon_bucket"]),
    ("plays_by_weather", ["weather_category"]),
    ("album_rotation", ["artist_name", "album_name"]),
]
UNIQUE = [("staged_plays", "id"), ("enriched_plays", "id"), ("plays_by_artist", "artist_name")]
ACCEPTED_VALUES = [("staged_plays", "source", ["ios", "lastfm"])]


def not_null_failures(model: str, df: DataFrame, columns: list[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stacked}) AS (column_name, failures)").select(
        F.lit(model).alias("model"), "column_name", F.lit("not_null").alias("check"),
        F.col("failures").cast("bigint"),
    )


def unique_failures(model: str, df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values that occur more than once."""
    repeated = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    return repeated.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit("unique").alias("check"), "failures"
    )


def accepted_values_failures(model: str, df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Distinct non-NULL values outside the accepted list."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
    return bad.agg(F.count_distinct(column).cast("bigint").alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit("accepted_values").alias("check"),
        "failures",
    )


def quality_suite(staged: DataFrame, staged_weather: DataFrame, enriched: DataFrame,
                  marts: dict[str, DataFrame]) -> DataFrame:
    """All 24 checks: (model, column_name, check, failures, passed)."""
    models = {"staged_plays": staged, "staged_weather": staged_weather, "enriched_plays": enriched, **marts}
    parts = [not_null_failures(m, models[m], cols) for m, cols in NOT_NULL]
    parts += [unique_failures(m, models[m], c) for m, c in UNIQUE]
    parts += [accepted_values_failures(m, models[m], c, v) for m, c, v in ACCEPTED_VALUES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)
