"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before it kept, and returns a DataFrame.  :func:`run` writes every result
before the next stage reads it, so a lost executor never sets the work back
by more than one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm import bpe, language, line_dedup, mixing, near_dedup
from isotherm.llm.storage import stored
from isotherm.session import shared_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in some language: texts without a letter go, whatever languages the labelled ones teach."""
    unknown = language.identify_languages(docs, docs).where(F.col("lang_pred") == language.UNKNOWN).select(F.col("doc_id").alias("__unknown"))
    # If nothing is labelled, every language is unknown, but a text with letters still stays.
    rejected = (docs["doc_id"] == unknown["__unknown"]) & ~F.coalesce(docs["text"], F.lit("")).rlike(r"\p{L}")
    return docs.join(unknown, rejected, "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of passages; those that were copies throughout go."""
    deduped = line_dedup.dedup_lines(docs, count="__removed").where("__removed = 0 or text != ''")
    length = F.when(F.col("__removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return deduped.withColumn("n_chars", length).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each that comes several times."""
    found = near_dedup.near_duplicates(docs).groupBy("doc_id").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
    found = stored(found.where("not kept or rows > 1"))
    left, repeated = docs.join(found.where("not kept"), "doc_id", "left_anti"), found.where("kept")
    if not repeated.isEmpty():
        once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
        left = left.join(repeated, "doc_id", "left_anti").unionByName(once)
    return left.select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them; rows without a doc_id stay as they are."""
    named = docs.where(F.col("doc_id").isNotNull())
    sized = named.select("doc_id", mixing.count_words(F.col("text")).alias("size"), F.array("source").alias("members"))
    return mixing.repeated_rows(docs, mixing.mix_sources(sized))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids per document."""
    return bpe.encode_documents(docs, bpe.vocabulary_path()).drop("decoded")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_similar),
    ("source mixing", mix_by_source),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder`` and return the last one's result."""
    work = os.path.join(shared_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(work, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
