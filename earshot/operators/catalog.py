"""One agreed description per track, since deliveries write names, lengths and dates differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DESCRIPTION = ["track_name", "artist_name", "album_name", "duration_ms", "release_date"]


def track_catalog(deduped: DataFrame) -> DataFrame:
    """Per track id, the value that most plays carry, each column judged on its own, and the number of plays.

    NULL wins only where no play has a value; ties go to the smallest value. All
    columns are counted in one pass over the plays, so the shuffle carries counts.
    """
    votes = deduped.groupingSets([[F.col("track_id"), F.col(c)] for c in DESCRIPTION], "track_id", *DESCRIPTION).agg(
        F.count("*").alias("n"), *[F.grouping(c).alias(f"_{c}") for c in DESCRIPTION])

    def agreed(column: str):
        voted = (F.col(f"_{column}") == 0) & F.col(column).isNotNull()
        return F.min_by(column, F.when(voted, F.struct(-F.col("n"), column))).alias(column)

    plays = F.sum(F.when(F.col(f"_{DESCRIPTION[0]}") == 0, F.col("n"))).alias("plays")
    return votes.groupBy("track_id").agg(*map(agreed, DESCRIPTION), plays)
