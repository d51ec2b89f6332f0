"""Tables stored apart for each listener, so one listener's part is read and replaced alone.

Rows lie in buckets of listeners, below the ``build`` that wrote them. A build
covers all listeners or a single one, and counts once its entry is in the log.
For each listener the newest build that covers them holds; files of others are
neither read nor touched when one listener is refreshed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 256
LOG = "build string, listener_id long, everyone boolean"


def _bucket(listener: Column) -> Column:
    return F.pmod(F.xxhash64(listener), F.lit(BUCKETS)).cast("int")


class ListenerStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _builds(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.root}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG)

    def start(self) -> str:
        """Name of a new build. Names sort by age."""
        last = self._builds().agg(F.max("build")).first()[0]
        return f"{int(last.split('-')[0]) + 1 if last else 1:09d}-{uuid.uuid4().hex[:8]}"

    def write(self, build: str, table: str, rows: DataFrame) -> None:
        """Store rows of ``table`` for ``build``. A listener with many rows is spread over several files."""
        placed = rows.withColumn("build", F.lit(build)).withColumn("bucket", _bucket(F.col("listener_id")))
        placed.hint("rebalance", "bucket").write.mode("append").partitionBy("build", "bucket").parquet(f"{self.root}/{table}")

    def rows_of(self, build: str, table: str, schema: T.StructType) -> DataFrame:
        """What ``build`` stored in ``table``, also before it is finished."""
        return self._read(table, schema).where(F.col("build") == build).drop("build", "bucket")

    def finish(self, build: str, listener_id: int | None = None, everyone: bool = True) -> None:
        """Let a build count, for everyone or for one listener. Its log entry is a single file."""
        self.spark.createDataFrame([(build, listener_id, everyone)], LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        placed = T.StructType([*schema.fields, T.StructField("build", T.StringType()), T.StructField("bucket", T.IntegerType())])
        return self.spark.read.schema(placed).parquet(f"{self.root}/{table}")

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """Current rows of all listeners."""
        builds = self._builds()
        whole = builds.where("everyone").agg(F.max("build")).first()[0] or ""
        alone = builds.where(~F.col("everyone") & (F.col("build") > whole)).groupBy(F.col("listener_id").alias("_listener")).agg(
            F.max("build").alias("_newest"))
        rows = self._read(table, schema).where(F.col("build") >= whole)
        return rows.join(alone, F.expr("listener_id <=> _listener"), "left").where(
            F.col("build") == F.coalesce("_newest", F.lit(whole))).select(*schema.names)

    def read_listener(self, table: str, schema: T.StructType, listener_id: int) -> DataFrame:
        """Current rows of one listener; only their bucket of one build is read."""
        newest = self._builds().where(F.col("everyone") | (F.col("listener_id") == listener_id)).agg(F.max("build")).first()[0]
        return self._read(table, schema).where(
            (F.col("build") == newest) & (F.col("bucket") == _bucket(F.lit(listener_id).cast("long"))) & (F.col("listener_id") == listener_id)
        ).select(*schema.names)
