"""Mixing sources to target weights.

Sources may overlap: a document can belong to several.  Documents are first
summed by membership pattern.  A minimum-cost flow then routes the patterns'
words to the sources' targets; each further repetition of a pattern costs
more than the one before, so repeating is spread as thinly as the targets
allow.  Last, whole documents are drawn in a seeded random order until each
pattern gives what the flow asks of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.flow import Network
from isotherm.llm.storage import stored

MOST_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
# Membership patterns the driver plans for.  More mean that the memberships are not a choice of sources.
MOST_PATTERNS = 20_000
# Documents drawn one by one per pattern, at the end of its share; the others are drawn in whole blocks.
BLOCK_DOCUMENTS = 1000
MOST_BLOCKS = 1 << 20


def targets_by_weight(sizes: dict, weights: dict, most: int = MOST_REPEATS) -> dict[object, float]:
    """Share the total of ``sizes`` by ``weights``, no source above ``most`` times its size.

    What a source cannot take is shared again among the others by weight.
    """
    left, targets = Fraction(sum(sizes.values())), {}
    open_ = set(sizes)
    while open_:
        total = sum(weights[k] for k in open_)
        full = {k for k in open_ if left * weights[k] > most * sizes[k] * total}
        if not full:
            return targets | {k: float(left * weights[k] / total) for k in open_}
        targets |= {k: float(most * sizes[k]) for k in full}
        left -= sum(most * sizes[k] for k in full)
        open_ -= full
    return targets


def _connected(patterns: Iterable[tuple]) -> list[list[tuple]]:
    """Groups of patterns that share sources, directly or through other patterns."""
    group: dict[object, list[tuple]] = {}
    for pattern in patterns:
        merged = [pattern]
        for old in {id(group[s]): group[s] for s in pattern if s in group}.values():
            # The smaller list moves, so that long chains stay cheap.
            merged, old = (old, merged) if len(old) > len(merged) else (merged, old)
            merged += old
            group.update((source, merged) for moved in old for source in moved)
        group.update((source, merged) for source in pattern)
    return list({id(found): found for found in group.values()}.values())


def plan_patterns(sizes: dict[tuple, int], targets: dict, most: int = MOST_REPEATS) -> dict[tuple, int]:
    """Words to take from each membership pattern, repeats counted, for the sources' ``targets``.

    Patterns that share no source, not even through others, are planned apart.
    """
    taken = dict.fromkeys(sizes, 0)
    for patterns in _connected(sizes):
        sources = list(dict.fromkeys(source for pattern in patterns for source in pattern))
        place = {s: 2 + len(patterns) + i for i, s in enumerate(sources)}
        net = Network(2 + len(patterns) + len(sources))
        edges = []
        for i, pattern in enumerate(patterns):
            # Convex costs: the first pass is free, every later one dearer.
            edges.append([net.edge(0, 2 + i, sizes[pattern], repeat * repeat) for repeat in range(most)])
            for source in pattern:
                net.edge(2 + i, place[source], most * sizes[pattern])
        for source in sources:
            net.edge(place[source], 1, round(targets[source]))
        net.send(0, 1)
        taken |= {pattern: sum(map(net.used, own)) for pattern, own in zip(patterns, edges, strict=True)}
    return taken


def _draw(block: pd.DataFrame) -> pd.DataFrame:
    """Draw documents of one block in random order as long as they fit into what is missing."""
    block = block.sort_values(["ticket", "doc_id"])
    room, drawn = int(block["missing"].iloc[0]), np.zeros(len(block), np.int64)
    for i, size in enumerate(block["size"].to_numpy()):
        if size <= room:
            drawn[i] = size
            room -= size
    return pd.DataFrame({"pattern": block["pattern"], "ticket": block["ticket"], "doc_id": block["doc_id"], "drawn": drawn})


def mix_sources(sized: DataFrame, weight: dict | None = None, seed: int = 7, most: int = MOST_REPEATS) -> DataFrame:
    """Mix ``sized(doc_id, size, members)`` to target weights.

    ``members`` lists the sources a document belongs to; ``weight`` gives the
    share of each source.  Without it, the sources in order of code point,
    null last, weigh 1, 2, 3, 1, 2, 3 and so on.  A document counts for each
    of its sources when sizes are summed.  Returns the rows with ``taken``,
    the words that the mix takes from the document: a whole number of
    repeats, ``most`` at most.  ``sizes`` and ``targets`` hold the sizes and
    targets of its sources in the order of ``members``, which is sorted.

    The same rows and seed give the same mix.  Rows without members or words
    take nothing.  Repeated rows are one document each.
    """
    sized = sized.select("doc_id", F.coalesce("size", F.lit(0)).cast("long").alias("size"), F.array_sort(F.array_distinct(F.coalesce("members", F.array()))).alias("members"))
    key = F.xxhash64("members", F.size("members"))
    ticket = F.xxhash64("doc_id", "size", F.lit(seed))
    sized = stored(sized.select("*", key.alias("pattern"), ticket.alias("ticket")))
    sums = sized.groupBy("pattern").agg(F.first("members").alias("members"), F.sum("size").alias("words"), F.count("*").alias("documents"))
    rows = sums.limit(MOST_PATTERNS + 1).collect()
    if len(rows) > MOST_PATTERNS:
        raise ValueError(f"more than {MOST_PATTERNS} different memberships")
    sizes: dict = {}
    for row in rows:
        for source in set(row["members"]):
            sizes[source] = sizes.get(source, 0) + row["words"]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = weight or {s: 1 + i % 3 for i, s in enumerate(names)}
    targets = targets_by_weight(sizes, {s: weight.get(s, 0) for s in names}, most) if any(weight.get(s) for s in names) else dict.fromkeys(names, 0.0)
    flow = plan_patterns({tuple(r["members"]): r["words"] for r in rows}, targets, most)

    plan = []
    for row in rows:
        take, words = flow[tuple(row["members"])], row["words"]
        whole, missing = divmod(take, words) if words else (0, 0)
        blocks = min(MOST_BLOCKS, math.ceil(row["documents"] / BLOCK_DOCUMENTS))
        # Of a share above half, the documents left out are drawn, so that a very long one does not keep it from being reached.
        inverse = 2 * missing > words
        plan.append((row["pattern"], whole, words - missing if inverse else missing, inverse, blocks, [sizes[s] for s in row["members"]], [targets[s] for s in row["members"]]))
    schema = "pattern long, whole long, missing long, inverse boolean, blocks long, sizes array<long>, targets array<double>"
    spark = sized.sparkSession
    block = F.pmod(F.xxhash64("ticket"), F.col("blocks")).alias("block")
    dealt = sized.join(F.broadcast(spark.createDataFrame(plan, schema)), "pattern").select("*", block)
    passes, drawn = _fill(dealt, {pattern: missing for pattern, _, missing, *_ in plan if missing})
    drawn = drawn.groupBy("ticket", "doc_id").agg(F.max("drawn").alias("drawn"))
    rest = F.when(F.col("block") == F.col("last"), F.coalesce("drawn", F.lit(0))).when(F.col("size") <= F.col("room"), F.col("size")).otherwise(0)
    rest = F.when(F.col("inverse"), F.col("size") - rest).otherwise(rest)
    return _in_pass(dealt, passes, "left").join(drawn, ["ticket", "doc_id"], "left").select(
        "doc_id", "size", "members", "sizes", "targets", (F.col("whole") * F.col("size") + rest).alias("taken")
    )


def _in_pass(dealt: DataFrame, passes: DataFrame, how: str) -> DataFrame:
    """``dealt`` with the pass that its block belongs to."""
    passes = passes.withColumnRenamed("pattern", "of")
    return dealt.join(F.broadcast(passes), (F.col("pattern") == F.col("of")) & (F.col("block") > F.col("after")) & (F.col("block") <= F.col("last")), how)


def _fill(dealt: DataFrame, rooms: dict[int, int]) -> tuple[DataFrame, DataFrame]:
    """Fill the ``rooms``, words per pattern, from the blocks in order.

    A pass takes the documents that fit into the room, block by block, up to
    the block that would overfill it, and draws from that one singly.  What
    a long document leaves open there is filled by further passes over the
    later blocks, until nothing in them fits.  Returns the passes (pattern,
    after, last, room), ``last`` being the block drawn from, and the drawn
    documents.

    Blocks are summed before they are put in order, so no task sees more
    than the block sums of one pattern.
    """
    spark, schema = dealt.sparkSession, "pattern long, after long, last long, room long"
    passes: list[tuple[int, int, int, int]] = []
    drawn = spark.createDataFrame([], "ticket long, doc_id long, drawn long")
    open_ = [(pattern, -1, MOST_BLOCKS, room) for pattern, room in rooms.items()]
    before = Window.partitionBy("pattern").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    while open_:
        fitting = _in_pass(dealt, spark.createDataFrame(open_, schema), "inner").where("size > 0 and size <= room")
        sums = fitting.groupBy("pattern", "block").agg(F.sum("size").alias("words"), F.first("room").alias("room"))
        left = sums.select("pattern", "block", "words", (F.col("room") - F.coalesce(F.sum("words").over(before), F.lit(0))).alias("missing"))
        over = left.where("words > missing").groupBy("pattern").agg(F.min(F.struct("block", "missing")).alias("at"))
        found = {row["pattern"]: row["at"] for row in over.collect()}
        # Where no block overfills the room, all that fits is taken and the pattern is done.
        passes += [(p, after, found[p]["block"] if p in found else MOST_BLOCKS, room) for p, after, _, room in open_]
        if not found:
            break
        last = spark.createDataFrame([(p, at["block"], at["missing"]) for p, at in found.items()], "pattern long, block long, missing long")
        single = fitting.select("pattern", "block", "ticket", "doc_id", "size").join(F.broadcast(last), ["pattern", "block"])
        now = stored(single.groupBy("pattern", "block").applyInPandas(_draw, "pattern long, ticket long, doc_id long, drawn long"))
        drawn = drawn.union(now.select("ticket", "doc_id", "drawn"))
        used = {row["pattern"]: row["used"] for row in now.groupBy("pattern").agg(F.sum("drawn").alias("used")).collect()}
        open_ = [(p, at["block"], MOST_BLOCKS, at["missing"] - used[p]) for p, at in found.items() if at["missing"] > used[p]]
    return spark.createDataFrame(passes, schema), drawn


def count_words(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeated_rows(docs: DataFrame, taken: DataFrame) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: once per repeat in ``taken(doc_id, size, taken)``.

    Rows without a doc_id can't be told apart in the mix and stay once each.
    """
    times = taken.where(F.col("taken") > 0).select(F.col("doc_id").alias("__mixed"), F.expr("sequence(1, taken div size)").alias("__times"))
    times = times.dropDuplicates(["__mixed"])
    joined = docs.join(times, docs["doc_id"] == times["__mixed"])
    mixed = joined.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.explode(times["__times"])).select("row.*")
    return mixed.union(docs.where(F.col("doc_id").isNull()))
