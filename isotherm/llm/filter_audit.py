"""What each of several filters removes, in every order they could run in.

Documents are counted by part and by which filters they fail: one small
2x2x2x2x2 table per part.  Everything the audit reports is a sum over such a
table that takes, along each filter's axis, those that pass, those that fail
or all.  So the corpus is read once, whatever the number of orders.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
SPACE = " \t\n\x0b\f\r"
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
MEASURES = ("documents", "good", "toxic")


def failed_text_filters(text: Column) -> Column:
    """Which of the filters on a single text it fails, one bit each from the left.

    A: under 100 words.  B: under 80% distinct words.  C: more than 10%
    capitals.  D: any of ``#$%&*|``.
    """
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))
    few = F.size(words) < 100
    repetitive = 100 * F.size(F.array_distinct(words)) < 80 * F.size(words)
    capitals = 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 10 * F.length(text).cast("long")
    fails = (few, repetitive, capitals, text.rlike("[#$%&*|]"))
    return sum(((fail.cast("int") * (16 >> i)) for i, fail in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters, and how many of them are labelled good or toxic.

    Filter E fails a text that a smaller doc_id has too.  All copies fail the
    same other filters, so it is enough to count all documents and take the
    first of each text out of those that fail E; no copy has to meet another.
    """
    text = F.coalesce("text", F.lit(""))
    checked = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), failed_text_filters(text).alias("failed")
    )
    one = lambda c: F.coalesce((F.max(c) == 1).cast("long"), F.lit(0)).alias(c)
    marks = labels.where("quality = 1 or toxic = 1").groupBy("doc_id").agg(one("quality"), one("toxic"))
    marked = checked.join(marks, "doc_id", "left").select(
        "doc_id", "part", "digest", "failed", F.coalesce("quality", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")
    )
    sums = F.count("*").alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "good", "toxic")).alias("first")
    per_text = marked.groupBy("digest", "part", "failed").agg(*sums, smallest)
    holds_first = (F.col("first") == F.min("first").over(Window.partitionBy("digest"))).cast("long")
    per_text = per_text.select("*", holds_first.alias("passing_documents"), *[(holds_first * F.col(f"first.{m}")).alias(f"passing_{m}") for m in ("good", "toxic")])
    passing = F.struct("failed", *[F.col(f"passing_{m}").alias(m) for m in MEASURES])
    failing = F.struct((F.col("failed") + 1).alias("failed"), *[(F.col(m) - F.col(f"passing_{m}")).alias(m) for m in MEASURES])
    rows = per_text.select("part", F.explode(F.array(passing, failing)).alias("row"))
    return rows.groupBy("part", "row.failed").agg(*[F.sum(f"row.{m}").alias(m) for m in MEASURES])


def _selectors() -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """Every step of every order, and per reported count what the step takes along each filter's axis."""
    steps, takes = [], {name: [] for name in ("kept", "removed", "failing", "unique_fails")}
    for order in permutations(FILTERS):
        for step, name in enumerate(order, start=1):
            steps.append(("".join(order), step))
            earlier = order[: step - 1]
            takes["kept"].append([PASS if f in earlier or f == name else ALL for f in FILTERS])
            takes["removed"].append([FAIL if f == name else PASS if f in earlier else ALL for f in FILTERS])
            takes["failing"].append([FAIL if f == name else ALL for f in FILTERS])
            takes["unique_fails"].append([FAIL if f == name else PASS for f in FILTERS])
    return steps, {name: np.array(take, np.int64) for name, take in takes.items()}


_STEPS, _TAKES = _selectors()


def contract(counts: np.ndarray, take: np.ndarray) -> np.ndarray:
    """Sums of ``counts``, one row per measure and 32 columns, for every step's selection."""
    return np.einsum("zabcde,sa,sb,sc,sd,se->zs", counts.reshape(-1, 2, 2, 2, 2, 2), *np.moveaxis(take, 1, 0), optimize=True)


def _audit(rows: pd.DataFrame) -> pd.DataFrame:
    """All steps of one part, from its 32 counts at most."""
    counts = np.zeros((len(MEASURES), 32), np.int64)
    counts[:, rows["failed"].to_numpy()] = rows[list(MEASURES)].to_numpy().T
    removed, good, toxic = contract(counts, _TAKES["removed"])
    kept, failing, unique = (contract(counts[:1], _TAKES[name])[0] for name in ("kept", "failing", "unique_fails"))
    out = pd.DataFrame(_STEPS, columns=["filter_order", "step"])
    out.insert(0, "part", rows["part"].iloc[0])
    out = out.assign(kept=kept, removed=removed, redundant=failing - removed, unique_fails=unique, good_lost=good, toxic_lost=toxic)
    name = [order[step - 1] for order, step in _STEPS]
    return out.assign(shapley=out.groupby(name)["removed"].transform("sum"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes from ``docs(doc_id, text, lang)`` at every step of all 120 orders, per language.

    One row per ``part`` (a language; null counts as empty), ``filter_order``
    and ``step``.  Documents after the step (``kept``), removed by it, failing
    its filter but removed earlier (``redundant``) and failing no other filter
    (``unique_fails``); removed ones that ``labels(doc_id, quality, toxic)``
    mark good or toxic; and ``shapley``, what the filter removes in all 120
    orders together.  A null text is empty.  Of rows with the same text and
    doc_id one is the first and the others are its copies; a text whose rows
    all lack a doc_id has one first row too.  No documents give no rows.
    """
    counts = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return failure_counts(docs, labels).groupBy("part").applyInPandas(_audit, f"part string, filter_order string, step int, {counts}")
