"""Bronze and gold tables stored as Parquet under one warehouse folder.

* ``bronze/plays`` — plays partitioned by ``arrival_date``; a day is
  replaced with dynamic partition overwrite, so other days are untouched.
* ``bronze/weather`` — hourly weather partitioned by ``date``; cell-days
  are only ever appended, never rewritten.
* ``bronze/plays_by_id`` — the deduplicated plays, merged day by day and
  partitioned by the kept copy's UTC play date, so a merge rewrites only
  the play dates it touches.
* ``gold/<mart>`` — fully rebuilt mart tables.
* ``log/run_log`` — the append-only run log.
* ``log/finished_days`` — arrival days a backfill has completed.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot import schemas
from earshot.operators.staging import earliest_copy_per_id
from earshot.session import fresh_dir

BRONZE_PLAYS = T.StructType(list(schemas.PLAYS.fields) + [T.StructField("arrival_date", T.DateType())])
MERGED_PLAYS = T.StructType(list(schemas.PLAYS.fields) + [T.StructField("play_date", T.DateType())])
BRONZE_WEATHER = schemas.BRONZE_WEATHER
ANSWERS = T.StructType(
    [
        T.StructField("lat_bucket", T.DoubleType()),
        T.StructField("lon_bucket", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("hourly", schemas.HOURLY),
        T.StructField("date", T.DateType()),
    ]
)
FINISHED_DAYS = T.StructType([T.StructField("arrival_date", T.DateType()), T.StructField("run_id", T.StringType())])


class MissingRequiredValues(ValueError):
    """A load was refused because required columns hold NULLs."""


def check_required(df: DataFrame, columns: list[str], what: str) -> None:
    """Raise when any required column holds a NULL (one aggregation over the rows to load)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    bad = {c: counts[c] for c in columns if counts[c]}
    if bad:
        raise MissingRequiredValues(f"{what}: NULL in required columns {bad}")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # creation
    def ensure_tables(self) -> None:
        """Create the bronze tables and the run log when missing (an existing table is left as it is)."""
        for name, schema in (
            ("bronze/plays", BRONZE_PLAYS),
            ("bronze/weather", BRONZE_WEATHER),
            ("bronze/plays_by_id", MERGED_PLAYS),
            ("log/run_log", schemas.RUN_LOG),
            ("log/finished_days", FINISHED_DAYS),
            ("bronze/answers", ANSWERS),
        ):
            self.ensure_table(name, schema)

    def ensure_table(self, name: str, schema: T.StructType) -> None:
        if not self.exists(name):
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(name))

    def exists(self, name: str) -> bool:
        """Whether table ``name`` has been created (listing the folder, no job)."""
        try:
            self.spark.read.schema("x int").parquet(self.path(name))
            return True
        except AnalysisException:
            return False

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    # bronze plays
    def bronze_plays(self) -> DataFrame:
        return self.read("bronze/plays", BRONZE_PLAYS)

    def replace_plays_days(self, rows: DataFrame) -> None:
        """Overwrite exactly the arrival days present in ``rows`` (which carry ``arrival_date``).

        Required columns are checked before anything is written.
        """
        check_required(rows, schemas.REQUIRED_BRONZE_PLAY, "bronze plays")
        (
            rows.select(*[f.name for f in BRONZE_PLAYS.fields])
            .hint("rebalance", "arrival_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("arrival_date")
            .parquet(self.path("bronze/plays"))
        )

    # bronze weather
    def bronze_weather(self) -> DataFrame:
        return self.read("bronze/weather", BRONZE_WEATHER)

    def stored_cell_days(self) -> DataFrame:
        return self.bronze_weather().select("lat_bucket", "lon_bucket", "date").distinct()

    def append_weather(self, rows: DataFrame) -> None:
        check_required(rows, schemas.REQUIRED_BRONZE_WEATHER, "bronze weather")
        rows.select(*[f.name for f in BRONZE_WEATHER.fields]).write.mode("append").partitionBy("date").parquet(
            self.path("bronze/weather")
        )

    # merged plays
    def merged_plays(self) -> DataFrame:
        return self.read("bronze/plays_by_id", MERGED_PLAYS)

    def merge_plays(self, incoming: DataFrame) -> list:
        """Merge plays into the deduplicated table by id, keeping each id's earliest copy.

        Only play-date partitions that hold an incoming row, or a stored row
        of an incoming id, are rewritten. The new content is staged in the
        shared checkpoint folder first, because a partition cannot be read
        and overwritten by the same job.
        """
        columns = [f.name for f in schemas.PLAYS.fields]
        incoming = incoming.select(*columns).withColumn("play_date", F.to_date("played_at"))
        stored = self.merged_plays()
        incoming_ids = incoming.select("id").distinct()
        touched_rows = stored.join(incoming_ids, "id", "left_semi").select("play_date")
        dates = [r.play_date for r in incoming.select("play_date").union(touched_rows).distinct().collect()]
        if not dates:
            return []
        affected = stored.where(F.col("play_date").isin(dates))
        merged = earliest_copy_per_id(affected.drop("play_date").unionByName(incoming.drop("play_date")))
        merged = merged.withColumn("play_date", F.to_date("played_at"))
        staging = fresh_dir(self.spark, "merge-staging")
        merged.hint("rebalance", "play_date").write.partitionBy("play_date").parquet(staging)
        # Dates whose every row moved away must be emptied as well: rewrite
        # each affected date, possibly with no rows.
        restaged = self.spark.read.schema(MERGED_PLAYS).parquet(staging)
        present = {r.play_date for r in restaged.select("play_date").distinct().collect()}
        emptied = [d for d in dates if d not in present]
        (
            restaged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("play_date").parquet(self.path("bronze/plays_by_id"))
        )
        without_date = T.StructType([f for f in MERGED_PLAYS.fields if f.name != "play_date"])
        for day in emptied:
            self.spark.createDataFrame([], without_date).write.mode("overwrite").parquet(
                self.path(f"bronze/plays_by_id/play_date={day.isoformat()}")
            )
        return dates

    # chosen weather answers (streaming)
    def answers(self) -> DataFrame:
        return self.read("bronze/answers", ANSWERS)

    def merge_answers(self, incoming: DataFrame) -> list:
        """Keep, per cell-day, the answer fetched first (then smaller response_id); return the touched dates.

        Only the dates of incoming answers are rewritten, through a staging
        folder in the shared checkpoint folder.
        """
        incoming = incoming.where(F.col("hourly").isNotNull()).select(*[f.name for f in ANSWERS.fields])
        dates = [r.date for r in incoming.select("date").distinct().collect()]
        if not dates:
            return []
        stored = self.answers().where(F.col("date").isin(dates))
        both = stored.unionByName(incoming)
        keys = ["lat_bucket", "lon_bucket", "date"]
        best = both.groupBy(*keys).agg(F.min(F.struct("fetched_at", "response_id", "hourly")).alias("_a")).select(
            *keys, "_a.fetched_at", "_a.response_id", "_a.hourly")
        staging = fresh_dir(self.spark, "answers-staging")
        best.hint("rebalance", "date").write.partitionBy("date").parquet(staging)
        (
            self.spark.read.schema(ANSWERS).parquet(staging).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(self.path("bronze/answers"))
        )
        return dates

    def replace_dates(self, name: str, rows: DataFrame, column: str, dates: list) -> None:
        """Overwrite the ``column`` partitions listed in ``dates`` of table ``name`` with ``rows``.

        Dates without rows are emptied.
        """
        rows.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            column).parquet(self.path(name))
        present = {r[0] for r in rows.select(column).distinct().collect()}
        blank = T.StructType([f for f in rows.schema.fields if f.name != column])
        for day in dates:
            if day not in present:
                self.spark.createDataFrame([], blank).write.mode("overwrite").parquet(
                    self.path(f"{name}/{column}={day.isoformat()}"))

    # gold
    def publish_mart(self, name: str, df: DataFrame) -> DataFrame:
        """Fully rebuild a mart table and return it read back."""
        df.write.mode("overwrite").parquet(self.path(f"gold/{name}"))
        return self.spark.read.schema(df.schema).parquet(self.path(f"gold/{name}"))

    # run log
    def run_log(self) -> DataFrame:
        return self.read("log/run_log", schemas.RUN_LOG)

    def append_run_log(self, row: DataFrame) -> None:
        check_required(row, schemas.REQUIRED_RUN_LOG, "run log")
        row.select(*[f.name for f in schemas.RUN_LOG.fields]).write.mode("append").parquet(self.path("log/run_log"))

    def finished_days(self) -> DataFrame:
        return self.read("log/finished_days", FINISHED_DAYS)

    def record_finished(self, days: DataFrame) -> None:
        days.select(*[f.name for f in FINISHED_DAYS.fields]).write.mode("append").parquet(self.path("log/finished_days"))


def load_table(df: DataFrame, path: str, required: list[str], mode: str = "append",
               partition_by: list[str] | None = None) -> bool:
    """Load ``df`` into the Parquet table at ``path`` under a required-column check.

    ``mode`` is ``append``, ``truncate`` (replace the whole table) or
    ``replace_partitions`` (overwrite only the partitions present in ``df``).
    Empty input is skipped and leaves the table unchanged; returns whether
    anything was written.
    """
    if df.isEmpty():
        return False
    check_required(df, required, path)
    writer = df.write
    if mode == "append":
        writer = writer.mode("append")
    elif mode == "truncate":
        writer = writer.mode("overwrite")
    elif mode == "replace_partitions":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        raise ValueError(f"unknown load mode: {mode}")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def row_counts_json(counts: dict[str, int]) -> str:
    """``{"plays_by_artist": n, ...}`` with ', ' and ': ' separators, in the given key order."""
    return json.dumps(counts, separators=(", ", ": "))


def run_log_row(spark: SparkSession, dag_id: str, run_id: str, status: str, task_failed: str | None,
                row_counts: str) -> DataFrame:
    """One run-log row stamped with the wall time of writing."""
    return spark.createDataFrame(
        [(dag_id, run_id, status, task_failed, row_counts)],
        "dag_id string, run_id string, status string, task_failed string, row_counts string",
    ).withColumn("ran_at", F.current_timestamp())
