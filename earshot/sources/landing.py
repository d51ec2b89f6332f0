"""The landing zone: typed plays by arrival day and source, and the quarantine of rejects.

Landed plays are Parquet partitioned by ``arrival_date`` and ``source``, so
a daily job reading one arrival day prunes every other directory. Rejected
payloads keep their body and reasons for inspection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDED = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("played_at", T.TimestampType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("arrival_date", T.DateType()),
        T.StructField("source", T.StringType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("route", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("errors", T.ArrayType(T.StringType())),
        T.StructField("received_date", T.DateType()),
    ]
)


def write_landed(plays: DataFrame, root: str, mode: str = "append") -> None:
    """Append typed plays under ``root/arrival_date=<day>/source=<source>``."""
    (
        plays.withColumn("arrival_date", F.to_date("arrived_at"))
        .select(*[f.name for f in LANDED.fields])
        .write.mode(mode)
        .partitionBy("arrival_date", "source")
        .parquet(root)
    )


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LANDED).parquet(root)


def write_quarantine(rejected: DataFrame, root: str, mode: str = "append") -> None:
    (
        rejected.withColumn("received_date", F.to_date("received_at"))
        .select(*[f.name for f in QUARANTINE.fields])
        .write.mode(mode)
        .partitionBy("received_date")
        .parquet(root)
    )


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).parquet(root)
