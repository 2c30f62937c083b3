"""Near-duplicate documents by MinHash and an LSH forest.

Every document gets a signature of minimum hashes of its word shingles.  The
forest is a set of sorted orders of these signatures, each starting at
another place of the signature.  Similar documents share long prefixes in
some order and so become neighbours there, however crowded the region is:
the depth that separates documents adapts to it.  Candidates from all orders
are confirmed on the full shingle sets.

Neighbours alone can miss links in crowded regions.  So documents that share
all hashes of some short band, and are in different groups by then, are all
compared with each other, however many share the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.similarity_join import close_pairs, confirm_links, groups_in_blocks, parity_bits
from isotherm.llm.storage import stored
from isotherm.llm.texts import map_texts, tidy, word_hashes

SHINGLE_WORDS = 5
# Sorted orders, and hashes by which one starts later than the one before; one byte is kept of each hash.
ORDERS = 12
STEP = 10
HASHES = ORDERS * STEP
# Neighbours on either side that a signature is compared with.
NEIGHBOURS = 8
# Of these, the most similar ones become candidates.
BEST = 2
# Chance that two documents of the least similarity share no band; more similar ones have far less.
MOST_MISSED = 1e-10
# Shared leading bytes that make a region; a region's most central document is compared with all others in it.
REGION_DEPTHS = (3, 6)

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, HASHES, np.uint64)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles; a shorter text is one shingle, one without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(words.tobytes())], np.uint64)
    sums = np.zeros(len(words) - SHINGLE_WORDS + 1, np.uint64)
    for i, factor in enumerate(_MIX):
        part = words[i : i + len(sums)] * factor
        sums += part ^ (part >> np.uint64(31))
    sums *= _MIX[0]
    return np.unique(sums ^ (sums >> np.uint64(32)))


def least_hashes(found: np.ndarray) -> np.ndarray:
    """The minimum of the shingles under each of :data:`HASHES` hash functions."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for part in np.array_split(found, len(found) // 2000 + 1):
        np.minimum(least, (part[:, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least


def signature(least: np.ndarray) -> bytes:
    """One byte from each minimum hash."""
    return ((least * _MIX[1]) >> np.uint64(56)).astype(np.uint8).tobytes()


def band_width(percent: int) -> int:
    """The most hashes per band with which documents this similar still share a band."""
    missed = lambda width: (1 - (percent / 100) ** width) ** (HASHES // width)
    return max([width for width in (1, 2, 3, 4, 5) if missed(width) <= MOST_MISSED], default=1)


def band_keys(least: np.ndarray, width: int) -> np.ndarray:
    """One key per band of ``width`` whole minimum hashes, different for every band."""
    bands = least.reshape(-1, width)
    keys = np.arange(len(bands), dtype=np.uint64)
    for i, factor in enumerate(_MIX[:width]):
        keys = (keys ^ bands[:, i]) * factor
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _sign(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text if isinstance(text, str) else None)
                if len(found):
                    least = least_hashes(found)
                    rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), signature(least), parity_bits(found), band_keys(least, width)))
                else:
                    rows.append((0, None, None, None, None))
            out = pd.DataFrame(rows, columns=["n_shingles", "copy", "signature", "bits", "keys"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return run


def _least_agreement(percent: int) -> int:
    """Equal bytes that two signatures of documents this similar have, but for about one pair in 100,000."""
    share = percent / 100
    return int(HASHES * share - 4.4 * (HASHES * share * (1 - share)) ** 0.5)


def _regions(tree: np.ndarray, rows: np.ndarray, depth: int) -> Iterator[tuple[int, int]]:
    """Bounds of the stretches with equal leading bytes that neighbours alone don't cover, or that may go on outside."""
    starts = np.flatnonzero(np.r_[True, (tree[1:] != tree[:-1]) | (rows[1:, :depth] != rows[:-1, :depth]).any(axis=1)])
    ends = np.r_[starts[1:], len(rows)]
    wanted = (ends - starts > NEIGHBOURS) | (starts == 0) | (ends == len(rows))
    yield from zip(starts[wanted].tolist(), ends[wanted].tolist(), strict=True)


def candidate_pairs(tree: np.ndarray, rows: np.ndarray, least: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Pairs of places in a sorted stretch of signatures that agree in ``least`` bytes or more.

    These pairs join most groups at little cost.  They need not be all:
    :func:`near_duplicates` compares what they leave apart, band by band.

    Of its neighbours, a signature is paired with the most similar ones.  In
    crowded regions it is also paired with the region's centre, the signature
    that agrees best with its own neighbours: there, copies with different
    changes resemble the original more than each other.  Also returns the
    place, depth and centrality of the centres of regions that touch either
    end of the stretch, since the whole region may have a better one.
    """
    n = len(rows)
    agree = np.zeros((2 * NEIGHBOURS, n), np.int16)
    for d in range(1, min(NEIGHBOURS, n - 1) + 1):
        same = np.where(tree[d:] == tree[:-d], (rows[d:] == rows[:-d]).sum(axis=1), 0)
        agree[d - 1, :-d] = same
        agree[NEIGHBOURS + d - 1, d:] = same
    offsets = np.r_[np.arange(1, NEIGHBOURS + 1), -np.arange(1, NEIGHBOURS + 1)]
    pairs, outer, places = [], [], np.arange(n)
    for best in np.argsort(-agree, axis=0, kind="stable")[:BEST]:
        good = agree[best, places] >= least
        pairs.append(np.column_stack((places, places + offsets[best]))[good])
    centrality = agree.sum(axis=0)
    for depth in REGION_DEPTHS:
        for start, end in _regions(tree, rows, depth):
            centre = start + int(centrality[start:end].argmax())
            like = start + np.flatnonzero((rows[start:end] == rows[centre]).sum(axis=1) >= least)
            pairs.append(np.column_stack((like, np.full(len(like), centre))))
            if start == 0 or end == n:
                outer.append((centre, depth, int(centrality[centre])))
    return np.concatenate(pairs), outer


def _search(least: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees, signatures, ids = [], [], []
        for batch in batches:
            trees.append(batch["tree"].to_numpy())
            signatures.append(np.frombuffer(b"".join(batch["order"]), np.uint8).reshape(-1, HASHES))
            ids.append(batch["id"].to_numpy())
        if ids:
            id_, tree, rows = np.concatenate(ids), np.concatenate(trees), np.concatenate(signatures)
            places, outer = candidate_pairs(tree, rows, least)
            found = id_[places]
            found = np.unique(np.sort(found[found[:, 0] != found[:, 1]], axis=1), axis=0)
            yield pd.DataFrame({"a": found[:, 0], "b": found[:, 1], "tree": 0, "prefix": None, "centrality": 0, "centre": None})
            regions = [(id_[i], id_[i], tree[i], rows[i, :depth].tobytes(), central, rows[i].tobytes()) for i, depth, central in outer]
            yield pd.DataFrame(regions, columns=["a", "b", "tree", "prefix", "centrality", "centre"])

    return run


def _compare(least: int):
    """Keep the pairs of a document and its region's centre whose signatures agree in ``least`` bytes or more."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch[c]), np.uint8).reshape(-1, HASHES) for c in ("order", "centre"))
            yield batch.loc[(one == other).sum(axis=1) >= least, ["a", "b"]]

    return run


def _pairs_with_centres(orders: DataFrame, outer: DataFrame, least: int) -> DataFrame:
    """Pairs of documents with the centre of their region, for regions that several partitions share.

    ``outer`` has each partition's best centre of the regions at its ends,
    so there are no more such regions than partitions and depths.  They fit
    every task, and a region's members stay where they are, however many.
    """
    best = F.max(F.struct("centrality", "a", "centre")).alias("best")
    centres = outer.groupBy("tree", "prefix").agg(F.count("*").alias("parts"), best).where("parts > 1")
    centres = centres.select("tree", "prefix", F.col("best.a").alias("other"), "best.centre")
    prefixes = F.explode(F.array(*[F.substring("order", 1, depth) for depth in REGION_DEPTHS])).alias("prefix")
    members = orders.select("tree", "order", "id", prefixes).join(F.broadcast(centres), ["tree", "prefix"]).where("id != other")
    ends = F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")
    return members.select(*ends, "order", "centre").mapInPandas(tidy(_compare(least)), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group ``docs(doc_id, text)`` by similarity of their five-word shingles.

    Two documents are linked if the intersection of their shingle sets is at
    least ``percent`` of the union; a group is what links connect.  Returns
    per row doc_id, ``n_shingles``, ``component_id`` (the group's smallest
    doc_id) and ``kept`` (whether that is the row's own).  Documents without
    words are linked with nothing.  Rows without a doc_id are left out; rows
    that repeat one are members of one group.  Other columns are ignored.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    signed = stored(map_texts(docs, _sign(band_width(percent)), "n_shingles long, copy binary, signature binary, bits binary, keys array<long>"))
    # Texts with equal sets are one class; its smallest doc_id stands for it from here on.
    same = [F.first(c).alias(c) for c in ("n_shingles", "signature", "bits", "keys")]
    classes = stored(signed.where("n_shingles > 0").groupBy("copy").agg(F.min("doc_id").alias("id"), *same))
    turned = F.expr(f"concat(substring(signature, tree * {STEP} + 1), substring(signature, 1, tree * {STEP}))")
    orders = classes.select("id", "signature", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree"))
    orders = orders.select("tree", turned.alias("order"), "id")
    sorted_orders = orders.repartitionByRange("tree", "order", "id").sortWithinPartitions("tree", "order", "id")
    least = _least_agreement(percent)
    found = stored(sorted_orders.mapInPandas(tidy(_search(least)), "a long, b long, tree int, prefix binary, centrality int, centre binary"))
    central = _pairs_with_centres(orders, found.where("prefix is not null"), least)
    pairs = found.where("prefix is null").select("a", "b").union(central)
    pairs = stored(close_pairs(classes.select("id", "n_shingles", "bits"), pairs, percent))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    links = stored(confirm_links(texts, pairs, percent, shingles).where("linked").select("a", "b"))
    groups = groups_in_blocks(docs, classes, percent, shingles, links).select(F.col("node").alias("id"), "component")
    named = classes.join(groups, "id", "left").select("copy", F.coalesce("component", "id").alias("group"))
    component = F.coalesce("group", "doc_id").alias("component_id")
    return signed.join(named, "copy", "left").select(
        "doc_id", "n_shingles", component, (F.col("doc_id") == F.coalesce("group", "doc_id")).alias("kept")
    )
