"""Bounded samples of labelled documents that the classifiers learn from."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents of each label that are chosen before any others.
FIRST_OF_LABEL = 20


def held_out(id_column: str, folds: int, fold: int):
    """Whether a document belongs to the fold that no model learns from (CRC-32 of its id as text)."""
    return F.crc32(F.col(id_column).cast("string")) % folds == fold


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int, id_column: str = "doc_id",
                   text_column: str = "text") -> pd.DataFrame:
    """Up to ``limit`` labelled documents (``text``, ``label``), chosen by a hash of their ids.

    The first few of each label come before all others, so a rare label is
    learned too; with more labels than ``limit``, one document of each is chosen.
    Rows with a NULL id or label are left out; of repeated ids one row counts.
    Only the chosen ids are sent to the executors, and as many texts come back.
    """
    known = (labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull())
             .groupBy(F.col(id_column).alias("_id")).agg(F.min(label).alias("label")).withColumn("hash", F.xxhash64("_id")))
    place = F.row_number().over(Window.partitionBy("label").orderBy("hash", "_id"))
    first = known.withColumn("place", place).where(F.col("place") <= FIRST_OF_LABEL)
    usual = known.orderBy("hash", "_id").limit(limit).withColumn("place", F.lit(FIRST_OF_LABEL + 1))
    most = max(limit, known.agg(F.count_distinct("label")).first()[0])
    chosen = (first.union(usual).groupBy("_id", "label", "hash").agg(F.min("place").alias("place"))
              .orderBy("place", "hash", "_id").limit(most).select("_id", "label"))
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "_id").dropDuplicates(["_id"]).select("_id", "text", "label").toPandas(
    ).sort_values("_id", ignore_index=True)[["text", "label"]]
