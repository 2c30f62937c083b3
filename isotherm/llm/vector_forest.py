"""Nearest neighbours by a forest of hash prefixes.

Vectors are dealt into blocks of bounded size.  In each block every tree
gives a vector a long string of bits, the sides of random planes it lies on,
and keeps the strings in a sorted array.  A query descends to its longest
matching prefixes and then ascends in all trees at once, one bit at a time,
until the stretches that share its prefix hold enough candidates, and at
least as many different ones as neighbours are wanted.  These are compared
exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 32
BITS = 32
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048
# Candidates that a query looks for in a block, counted in every tree, as a share of the block's vectors.
# Vectors without clusters have no close neighbours, and a smaller share would miss one in ten.
CANDIDATES = 1.0

NEAREST = "query_id long, vec_id long, score double"


class PrefixForest:
    """Sorted arrays of hash strings over one block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        random = np.random.default_rng(seed)
        self.planes = random.standard_normal((vectors.shape[1], TREES * BITS))
        hashes = self.hashes(vectors)
        self.order = np.argsort(hashes, axis=0, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=0)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        """One whole number per vector and tree, its first plane in the highest bit."""
        sides = (vectors @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return sides @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def stretches(self, queries: np.ndarray, wanted: int, different: int) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of each query's candidates in each tree.

        They are ``wanted`` or more, counted in every tree, and ``different``
        or more vectors, or all there are.
        """
        hashes = self.hashes(queries)
        begin, end = np.zeros_like(hashes), np.zeros_like(hashes)
        open_ = np.arange(len(queries))
        for free in range(BITS + 1):
            low = hashes[open_] >> free << free
            for tree in range(TREES):
                begin[open_, tree] = np.searchsorted(self.sorted[:, tree], low[:, tree])
                end[open_, tree] = np.searchsorted(self.sorted[:, tree], low[:, tree] + (1 << free))
            sizes = end[open_] - begin[open_]
            enough = sizes.sum(axis=1) >= wanted
            # One tree's stretch has no vector twice, so only queries with short stretches need a closer look.
            for i in np.flatnonzero(enough & (sizes.max(axis=1) < min(different, len(self.order)))):
                enough[i] = len(self.candidates(begin[open_[i]], end[open_[i]])) >= different
            open_ = open_[~enough]
            if not len(open_):
                break
        return begin, end

    def candidates(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Places of the vectors in one query's stretches, in order."""
        near = np.zeros(len(self.order), bool)
        for tree in range(TREES):
            near[self.order[begin[tree] : end[tree], tree]] = True
        return np.flatnonzero(near)


def _search(nearest: int):
    def run(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        block = block.drop_duplicates("vec_id")
        if len(block) and len(queries):
            ids, vectors, asked = block["vec_id"].to_numpy(), np.stack(block["embedding"]), np.stack(queries["embedding"])
            units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            forest = PrefixForest(units)
            # A query's own rows are no neighbours, and rows that repeat a vec_id are one.
            begin, end = forest.stretches(asked, math.ceil(CANDIDATES * len(block)), nearest + 1)
            for i, (query, vector) in enumerate(zip(queries["vec_id"], asked, strict=True)):
                near = forest.candidates(begin[i], end[i])
                near = near[ids[near] != query]
                rough = units[near] @ (vector / np.linalg.norm(vector))
                if len(near) > nearest:
                    # Keep every candidate that ties with the last place, and settle ties on equal sums.
                    near = near[rough >= np.partition(rough, -nearest)[-nearest] - 1e-9]
                score = (vectors[near] * vector).sum(axis=1) / np.sqrt((vectors[near] ** 2).sum(axis=1) * (vector**2).sum())
                best = np.lexsort((ids[near], -score))[:nearest]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return run


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors(vec_id, embedding)`` that have a direction: no null or infinite component, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    embedding = F.col("embedding").cast("array<double>")
    usable = vectors.select("vec_id", embedding.alias("embedding")).where("vec_id is not null and embedding is not null")
    return usable.where(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = 5) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` for each row of ``queries``, both (vec_id, embedding).

    Nearness is the cosine in double precision, ties go to the smaller
    vec_id, and a query never finds its own vec_id.  Only vectors of the
    query's length are candidates.  Vectors that are null, zero or hold a
    null or infinite component take no part.  Rows that repeat a vec_id count
    once.  Returns query_id, rank (from 1), vec_id and score.
    """
    vectors, queries = (usable_vectors(x).withColumn("length", F.size("embedding")) for x in (vectors, queries))
    # All queries meet all vectors, a block of each at a time.
    blocks = max(1, math.ceil(vectors.count() / BLOCK_VECTORS))
    chunks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    rows = vectors.withColumn("block", own(blocks, 1)).select("*", each(chunks).alias("chunk"))
    asked = queries.withColumn("chunk", own(chunks, 2)).select("*", each(blocks).alias("block"))
    keys = ["length", "block", "chunk"]
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(_search(nearest), NEAREST)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
