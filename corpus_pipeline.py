"""Prepare a corpus for training: five stages, each written as Parquet before the next one reads it.

``run`` applies them to ``documents``. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import queries
from earshot.llm.decontamination import contaminated
from earshot.llm.jaccard_join import similar_classes
from earshot.llm.language import UNKNOWN, language
from earshot.llm.packing import packed
from earshot.llm.personal_data import sanitised
from earshot.session import materialize


#: Languages to keep; None keeps every language of the corpus.
WANTED_LANGUAGES: tuple[str, ...] | None = None
#: Share of a document's words that must be in its main language.
LEAST_LANGUAGE_SHARE = 0.5


def in_a_wanted_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents written mainly in one of the wanted languages.

    Documents without letters go, and those of which no language makes up half.
    Where no document is tagged, no language is learned, and all with letters stay.
    """
    model = queries.fitted_language_model(docs)
    rows = docs.withColumn("_language", language(model, "text")).where(F.col("_language.score") > 0)
    if model.labels != [UNKNOWN]:
        rows = rows.where(F.col("_language.score") >= LEAST_LANGUAGE_SHARE)
        if WANTED_LANGUAGES is not None:
            rows = rows.where(F.col("_language.lang").isin(*WANTED_LANGUAGES))
    return rows.drop("_language")


def one_of_each_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate class, with the smallest id there (five-word shingles, similarity 80 %).

    Rows are told apart by a number of their own, since ids may be missing or repeated.
    """
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    classes = similar_classes(rows, width=5, percent=80, id_column="_row").withColumnRenamed("doc", "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = classes.join(rows.select("_row", "doc_id"), "_row").groupBy("component").agg(first.alias("first"))
    return rows.join(kept.select("first._row"), "_row", "left_semi").select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold half of a benchmark item or more.

    Rows are known by their id and text, so a missing or shared id neither saves a leak nor drops its namesake.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    leaks = contaminated(keyed, queries.read_table(spark, folder, "benchmark"), id_column="_key").select("_key").distinct()
    return keyed.join(leaks, "_key", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind; NULL texts stay NULL."""
    return sanitised(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def as_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in training sequences: per piece its sequence, its place there and its ``content`` in UTF-8.

    Tokens are bytes. A document's last piece has one more for its end mark, which ``content`` leaves out.
    """
    text = F.coalesce("text", F.lit(""))
    # Rows are known by id and text, so they need no numbers of their own and thus no stored copy. Equal rows share a text.
    rows = docs.select("doc_id", text.alias("text"), F.concat_ws(" ", "doc_id", F.sha2(text, 256)).alias("_row"))
    pieces = packed(rows, id_column="_row")
    content = F.substring(F.encode("text", "UTF-8"), F.col("first_token").cast("int") + 1, F.col("tokens").cast("int"))
    return pieces.join(rows.dropDuplicates(["_row"]), "_row").select(
        "doc_id", *(c for c in pieces.columns if c != "_row"), content.alias("content"))


STAGES = [
    ("language", in_a_wanted_language),
    ("near duplicates", one_of_each_near_copy),
    ("decontamination", without_benchmark_items),
    ("personal data", without_personal_data),
    ("packing", as_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept document's text, divided into its places in training sequences."""
    docs = queries.read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
