"""Session settings and shared storage locations.

Every job computes calendar parts in UTC, so the session time zone is pinned
to UTC before any timestamp is cast or formatted. Jobs that write
intermediate tables, streaming checkpoints or sinks put them under the
shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: What opening a file costs, as bytes read. Spark's own figure lets a task open a few dozen files only.
SMALL_FILE_COST = 4096


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (hours, dates and weekdays are UTC)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs that write intermediate tables "
        "need a shared folder every executor can reach"
    )


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run."""
    return f"{shared_dir(spark)}/earshot/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str):
    """Write ``df`` once as Parquet under the shared folder and return it read back.

    Used where several aggregations read the same expensive intermediate
    (each then scans only the columns it needs), where later steps depend on
    one fixed order or partitioning, and to end a lineage that would otherwise
    be recomputed. Raises if the session has no shared folder.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Let each task of the jobs run meanwhile list hundreds of folders and read thousands of small files."""
    settings = {"spark.sql.files.openCostInBytes": SMALL_FILE_COST,
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": 4 * spark.sparkContext.defaultParallelism}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
