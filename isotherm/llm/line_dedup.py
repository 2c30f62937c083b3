"""Removal of repeated runs of lines across documents.

The corpus is one long sequence of line numbers in which every repeated run
of lines is an interval of the suffix array: the suffixes that start with
that run.  Prefix doubling finds these intervals.  Lines that occur more
than once get a name; then runs of 2, 4, 8 ... lines are named by the names
of their halves, one distributed round per doubling, and runs that occur
only once drop out.  Two named halves that overlap identify a run of any
length.  The order of the suffixes is never needed, only which of them share
an interval, so grouping takes the place of sorting.

Uses Spark's own functions only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.line_quality import words_of
from isotherm.llm.storage import stored

# A repeated run of lines is removed if it has at least this many words.
LEAST_WORDS = 50


def _run_lengths(least: int, backwards: bool) -> Column:
    """For each line, how many lines from there on (or back) have ``least`` words together; null if all have fewer.

    Every line has a word, so ``least`` lines are always enough.
    """

    def length(_, i):
        near = F.slice("sizes", i + 1, F.lit(least))
        if backwards:
            first = F.greatest(F.lit(0), i + 1 - least)
            near = F.reverse(F.slice("sizes", first + 1, i + 1 - first))
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines"))
        add = lambda a, x: F.when(a["words"] >= least, a).otherwise(
            F.struct((a["words"] + x).alias("words"), (a["lines"] + 1).alias("lines"))
        )
        return F.aggregate(near, start, add, lambda a: F.when(a["words"] >= least, a["lines"]))

    return F.transform("sizes", length)


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _positions(docs: DataFrame, least: int) -> DataFrame:
    """One row per line with a word: two hashes of the line and the run lengths forwards and backwards."""
    lines = docs.select("doc_id", _lines(F.col("text")).alias("lines"))
    sized = lines.select("doc_id", "lines", F.transform("lines", lambda x: F.size(words_of(x))).alias("sizes"))
    hashes = lambda line: F.struct(F.xxhash64(line).alias("h"), F.xxhash64(F.lit(1), line).alias("h2"))
    columns = F.arrays_zip(
        F.transform("lines", hashes).alias("id"), _run_lengths(least, False).alias("ahead"), _run_lengths(least, True).alias("back")
    )
    rows = sized.select("doc_id", F.posexplode(columns).alias("line", "at"))
    return rows.select("doc_id", "line", "at.id.h", "at.id.h2", "at.ahead", "at.back")


def _named(rows: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """Rows whose ``keys`` occur more than once, with one number per combination as ``name``."""
    names = rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
    names = stored(names.select(*keys, F.monotonically_increasing_id().alias("name")))
    return rows.join(names, keys).select(*carry, "name")


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Lines of ``docs(doc_id, text)`` in runs of ``least_words`` words or more that occur earlier.

    Earlier means in a document with a smaller doc_id, or further up in the
    same one.  Returns doc_id and the sorted numbers of the lines to remove,
    counted from 0 over the lines that have a word.
    """
    # Rows that repeat a doc_id are one document here.
    positions = _positions(docs.where(F.col("doc_id").isNotNull()), least_words)
    lines = stored(_named(positions, ["h", "h2"], ["doc_id", "line", "ahead", "back"]))
    runs = lines.select("doc_id", F.col("line").alias("start"), F.col("ahead").alias("length")).unionByName(
        lines.select("doc_id", (F.col("line") - F.col("back") + 1).alias("start"), F.col("back").alias("length"))
    )
    runs = runs.where(F.col("length").isNotNull())
    names, size, found = lines.select("doc_id", "line", "name"), 1, []
    while True:
        # Runs of size to 2 * size - 1 lines: the names of their first and last `size` lines tell them apart.
        first = names.select("doc_id", F.col("line").alias("start"), F.col("name").alias("first"))
        last = names.select("doc_id", F.col("line").alias("end"), F.col("name").alias("last"))
        due = runs.where(F.col("length").between(size, 2 * size - 1)).withColumn("end", F.col("start") + F.col("length") - size)
        found.append(due.join(first, ["doc_id", "start"]).join(last, ["doc_id", "end"]).select("doc_id", "start", "length", "first", "last"))
        if 2 * size > least_words:
            break
        ahead = Window.partitionBy("doc_id").orderBy("line").rangeBetween(size, size)
        pairs = names.withColumn("next", F.max("name").over(ahead)).where(F.col("next").isNotNull())
        names = stored(_named(pairs.withColumnRenamed("name", "half"), ["half", "next"], ["doc_id", "line"]))
        size *= 2
        if names.isEmpty():
            break
    found = stored(reduce(DataFrame.unionByName, found).distinct())
    run = ["length", "first", "last"]
    place = F.struct("doc_id", "start")
    originals = found.groupBy(*run).agg(F.min(place).alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = found.join(originals, run).where(place > F.col("original"))
    gone = copies.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("line"))
    return gone.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("removed"))


def dedup_lines(docs: DataFrame, least_words: int = LEAST_WORDS, count: str = "removed_lines") -> DataFrame:
    """``docs`` with later copies of repeated line runs removed from ``text``.

    A run counts if it has ``least_words`` words or more; short repeated
    lines stay.  Adds ``removed_lines``.  A text that loses lines also loses
    its blank lines, and one that is a copy throughout becomes empty; all
    other texts stay as they are, null and empty ones included, and so do
    rows without a doc_id.  Rows that repeat a doc_id with the same text
    lose the same lines.  All columns of ``docs`` are kept.
    """
    removed = repeated_lines(docs, least_words).select(F.col("doc_id").alias("__id"), F.col("removed").alias("__removed"))
    joined = docs.join(removed, docs["doc_id"] == removed["__id"], "left").drop("__id")
    joined = joined.withColumn("__lines", F.when(F.col("__removed").isNotNull(), _lines(F.col("text"))))
    left = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__removed")
    text = F.array_join(F.transform(left, lambda i: F.get("__lines", i)), "\n")
    return joined.select(
        *[F.when(F.size("__lines") > 0, text).otherwise(F.col("text")).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        F.coalesce(F.size("__removed"), F.lit(0)).alias(count),
    )
