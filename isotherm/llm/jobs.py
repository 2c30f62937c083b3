"""Training-data jobs over a folder of Parquet tables.

Each function takes a session and the folder that holds ``documents``,
``labels`` and ``embeddings``, applies one operator to a whole table and
returns its full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm import bpe, filter_audit, importance, language, line_dedup, line_quality, lm_scoring, mixing, near_dedup, personal_data, secret_scan, similarity_join, vector_forest
from isotherm.sources.tables import read_table


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from each document so that sources weigh 1, 2, 3 in turn."""
    docs = read_table(spark, folder, "documents")
    sized = docs.select("doc_id", mixing.count_words(F.col("text")).alias("size"), F.array("source").alias("members"))
    first = lambda c: F.get(F.col(c), F.lit(0))
    return mixing.mix_sources(sized).select(
        "doc_id", "size", first("sizes").alias("source_size"), first("targets").alias("target"), "taken"
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text, per document."""
    return bpe.encode_documents(read_table(spark, folder, "documents"), bpe.vocabulary_path(), digests=True)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without later copies of repeated line runs."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and revealing terms per document."""
    return personal_data.find_personal_data(read_table(spark, folder, "documents")).drop("base")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials, access keys and long hexadecimal strings per document."""
    return secret_scan.scan_secrets(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures per document, and whether to keep it."""
    return line_quality.quality_verdicts(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_forest.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language per document, learned from three folds of four."""
    docs, held_out = read_table(spark, folder, "documents"), language.fold() == 2
    labelled = docs.where(~held_out)
    own = docs.select("doc_id", "text")
    return language.identify_languages(own, labelled).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document looks like those labelled good than like the whole corpus."""
    good = read_table(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    return lm_scoring.entropy_difference(read_table(spark, folder, "documents"), good)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), percent=85)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of the documents that best resembles the benchmark's texts, drawn by chance and likeness."""
    return importance.resample_to_target(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing 90% of their three-word shingles."""
    return similarity_join.join_similar(read_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove per language, in every order."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
