"""Quality rules over documents and over the lines that documents share.

Uses Spark's own functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
# Rules on the document itself.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# A line is boilerplate of its host when more than this many different texts
# hold it, however large the host is.
LINE_TEXTS = 20
# A document is depleted when less than this share of its words is left without boilerplate.
LEAST_LEFT_PERCENT = 50


def words_of(text: Column) -> Column:
    """Words of a text, cut at space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.filter(F.split(text, WORD_GAP), lambda w: w != "")


def _repeat_words(windows: Column) -> Column:
    """Words covered by the repeated three-word windows.

    ``windows`` holds (hash, position) in order of hash, so equal windows
    are neighbours.  Their positions are put in order; each covers three
    words, less what the next one covers itself.
    """
    repeated = F.filter(
        windows,
        lambda x, i: (x["hash"] == F.get(windows, i - 1)["hash"]) | (x["hash"] == F.get(windows, i + 1)["hash"]),
    )
    places = F.array_sort(F.transform(repeated, lambda x: x["at"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("covered"))
    return F.aggregate(
        places,
        start,
        lambda sums, at: F.struct(at.alias("last"), (sums["covered"] + F.least(F.lit(3), at - sums["last"])).alias("covered")),
        lambda sums: sums["covered"].cast("long"),
    )


def text_measures(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of ``docs(doc_id, text)``; ``copy`` is a hash of the text."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.xxhash64("text").alias("copy"), text.alias("text")).withColumn("words", words_of(F.col("text")))
    window = lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at"))
    windows = F.array_sort(F.transform(F.slice("words", 1, F.greatest(F.lit(0), F.size("words") - 2)), window))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        "doc_id",
        "copy",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        windows.alias("windows"),
    )
    return counted.select(
        "doc_id",
        "copy",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("windows")).alias("n_repeat_words"),
    )


def boilerplate_words(docs: DataFrame) -> DataFrame:
    """Words of ``docs(doc_id, text, source)`` that stand in boilerplate lines of the document's host.

    Documents are named by doc_id and ``copy``, a hash of the text.

    Lines are compared without case, digits and outer white space.  Copies
    of a text count once, so a document is not boilerplate for being copied.
    """
    normal = lambda line: F.regexp_replace(F.lower(F.trim(line)), "[0-9]+", "0")
    piece = lambda line: F.struct(F.xxhash64(normal(line)).alias("line"), F.size(words_of(line)).alias("words"))
    host = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("host")
    texts = docs.select("doc_id", host, F.xxhash64("text").alias("copy"), F.transform(F.split("text", "\n"), piece).alias("lines"))
    lines = texts.select("doc_id", "host", "copy", F.posexplode("lines").alias("line_no", "piece"))
    lines = lines.select("doc_id", "host", "copy", "line_no", "piece.*").where(F.col("words") > 0)
    texts_per_line = lines.groupBy("host", "line", "copy").agg(F.lit(1).alias("one")).groupBy("host", "line").agg(F.count("one").alias("n"))
    boilerplate = texts_per_line.where(F.col("n") > LINE_TEXTS).select("host", "line")
    found = lines.join(boilerplate, ["host", "line"]).dropDuplicates(["doc_id", "copy", "line_no"])
    return found.groupBy("doc_id", "copy").agg(F.sum("words").alias("boilerplate_words"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measure ``docs(doc_id, text, source)`` and say which documents to keep.

    A document fails the base rules if it has under 50 words or if repeated
    three-word windows cover more than half of them.  It is also rejected if
    under half of its words remain once its host's boilerplate lines are
    removed.  A null or empty text has no words and fails; a null source is
    a host of its own; repeated rows get equal verdicts; other columns of
    ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text", "source")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("boilerplate_words", F.lit(0))
    return (
        text_measures(docs)
        .join(boilerplate_words(docs), ["doc_id", "copy"], "left")
        .drop("copy")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (100 * left >= LEAST_LEFT_PERCENT * F.col("n_words")))
        .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)).cast("long"))
    )
