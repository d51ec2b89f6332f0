"""A distributed global row number for sorted reports.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the sort key and sorted within each
partition; a row's position is the number of rows in earlier partitions plus
its place in its own partition. Only one row per partition (its count) is
combined globally, so no task holds more than its own range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.session import materialize


def global_position(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (which must be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    )
    # Partition ids and local positions are only meaningful for one
    # evaluation of the range partitioning, so it is written once and both
    # the partition sizes and the rows are read from that copy.
    ranged = materialize(ranged, "ranked")
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )
