"""Corpus jobs over the tables of one folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.archives import archive_round_trip
from earshot.llm.decontamination import contaminated
from earshot.llm.fingerprints import edit_fingerprints
from earshot.llm.jaccard_join import similar_classes
from earshot.llm.language import LanguageModel, language
from earshot.llm.packing import packed
from earshot.llm.personal_data import KINDS, personal_spans
from earshot.llm.quality import fit_quality, quality_score
from earshot.llm.samples import held_out, labelled_texts
from earshot.llm.toxicity import fit_toxicity, toxicity_score
from earshot.llm.url_filter import judged_urls

#: Rows handed to Python at a time; documents may be very long.
ROWS_PER_BATCH = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document: four-word shingles, similarity of at least 85 %."""
    found = similar_classes(read_table(spark, folder, "documents"), width=4, percent=85)
    return found.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"),
                        F.col("component").alias("component_id"))


#: Labelled documents that a classifier learns from at most.
TRAINING_ROWS = {"quality": 12_000, "toxic": 8_000, "lang": 1_500}


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out fifth."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    unseen = held_out("doc_id", 5, 0)
    model = fit_quality(labelled_texts(docs, labels.where(~unseen), "quality", TRAINING_ROWS["quality"]))
    scored = docs.select("doc_id", unseen.alias("held_out"), quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones outside the held-out third."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    unseen = held_out("doc_id", 3, 1)
    model = fit_toxicity(labelled_texts(docs, labels.where(~unseen), "toxic", TRAINING_ROWS["toxic"]))
    scored = docs.select("doc_id", unseen.alias("held_out"), toxicity_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def fitted_language_model(docs: DataFrame) -> LanguageModel:
    known = docs.where(~held_out("doc_id", 3, 1))
    return LanguageModel(labelled_texts(known.select("doc_id", "text"), known.select("doc_id", "lang"), "lang",
                                        TRAINING_ROWS["lang"]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the tagged ones outside the held-out third."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"),
                        language(fitted_language_model(docs), "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, with the share they hold."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document placed in training sequences of 2,048 to 16,384 byte-level tokens."""
    return packed(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprint of every document and of an edited copy, with their likeness."""
    return edit_fingerprints(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the direct identifiers, and all spans."""
    found = personal_spans(read_table(spark, folder, "documents"))

    def listed(*columns: str):
        parts = F.concat(*columns) if len(columns) > 1 else F.col(columns[0])
        return F.array_join(F.transform(parts, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("doc").alias("doc_id"), *map(number, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("base", "terms").alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back, in the order of the merged capture index."""
    found = archive_round_trip(read_table(spark, folder, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL, by rule or by the words in it."""
    return judged_urls(read_table(spark, folder, "pages"), URL_RULES)
