"""Links between texts that share most of their word runs, found by parity sketches.

A text's sketch is made by parity alone.  Every word run flips one bit, so
two sketches differ in no more bits than the sets differ in runs.  Every run
is also XORed into one of several blocks.  For texts of about the same size
the least similarity sets the most runs they may differ in; with one block
more than that, linked texts have a block in common.  Texts meet in the
blocks they share, their bits tell which of them are close enough, and these
are confirmed on the full sets.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.components import connected_components
from isotherm.llm.storage import stored
from isotherm.llm.texts import map_texts, tidy, word_hashes

SHINGLE_WORDS = 3
# Bits of the shortest sketch; it doubles until it has a bit for every run.
LEAST_BITS = 2048
# Texts compared with each other at once.
LOT = 1024
# Pairs that are confirmed before two groups count as joined, and how much this grows where all of them were wrong.
TRIES = 32
MORE_TRIES = 8
LARGEST_SET = 1 << 40
# Short rows that every task can hold, at about 50 bytes each.
MOST_BROADCAST = 2_000_000

# Cuts a text into the sorted distinct hashes of its word runs.
Runs = Callable[[str | None], np.ndarray]

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the three-word runs; a shorter text is one run, one without words has none."""
    words = word_hashes(text)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(words.tobytes())] if len(words) else [], np.uint64)
    runs = np.zeros(len(words) - SHINGLE_WORDS + 1, np.uint64)
    for i, factor in enumerate(_FACTORS):
        runs = (runs ^ words[i : i + len(runs)]) * factor
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


class Bands:
    """Size bands for a least similarity in percent: a text's partners are in its own band or a neighbouring one."""

    def __init__(self, percent: int):
        self.percent, self.starts = percent, [1]
        while self.starts[-1] < LARGEST_SET:
            self.starts.append(max(self.starts[-1] + 1, self.starts[-1] * 110 // percent + 1))

    def blocks(self, band: int) -> int:
        """One more than the runs in which two linked sets of this band's largest size or less can differ."""
        return 2 * (self.starts[band + 1] - 1) * (100 - self.percent) // (100 + self.percent) + 1

    def of(self, size: int) -> list[int]:
        """The text's own band, and the next one if it can have partners there."""
        band = bisect_right(self.starts, size) - 1
        return [band] + [band + 1] * (100 * size >= self.percent * self.starts[band + 1])


def parity_bits(found: np.ndarray) -> bytes:
    """A bit for each place that an odd number of runs falls on."""
    size = max(LEAST_BITS, 1 << (len(found) - 1).bit_length())
    return np.packbits((np.bincount((found & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).astype(np.uint8)).tobytes()


def fold(bits: bytes, size: int) -> np.ndarray:
    """Parity bits as they would be on ``size`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, size // 8), axis=0)


def block_keys(found: np.ndarray, band: int, blocks: int) -> np.ndarray:
    """The XOR of the runs in each block, made different for every band and block."""
    place = ((found >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    held, starts = np.unique(place[order], return_index=True)
    keys = np.arange(blocks, dtype=np.uint64) * _FACTORS[0] + np.uint64(band) * _FACTORS[1]
    keys[held] ^= np.bitwise_xor.reduceat(found[order], starts)
    return keys.view(np.int64)


def _sketch(percent: int):
    bands = Bands(percent)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text if isinstance(text, str) else None)
                if len(found):
                    keys = np.concatenate([block_keys(found, band, bands.blocks(band)) for band in bands.of(len(found))])
                    rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), parity_bits(found), keys))
                else:
                    rows.append((0, None, None, None))
            out = pd.DataFrame(rows, columns=["n_shingles", "copy", "bits", "keys"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return run


def _rows(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of numbers, all folded to the shortest."""
    size = min(map(len, sketches))
    return np.stack([fold(bits, size) for bits in sketches])


def _close(percent: int):
    """Keep the pairs whose whole sketches differ in no more bits than linked sets of their sizes can differ in runs."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            apart = [int(np.bitwise_count(np.bitwise_xor(*_rows(pair))).sum()) for pair in zip(batch["bits_a"], batch["bits_b"], strict=True)]
            sizes = batch["n_shingles_a"] + batch["n_shingles_b"]
            yield batch.loc[np.array(apart, np.int64) * (100 + percent) <= sizes * (100 - percent), ["a", "b"]]

    return run


def _root(parent: list[int], x: int) -> int:
    while parent[x] != x:
        parent[x] = x = parent[parent[x]]
    return x


def closest_links(ids: np.ndarray, groups: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, refused: set[tuple[int, int]], percent: int, most: int) -> tuple[list[tuple[int, int]], bool]:
    """Few pairs, closest first, that join all groups with texts close enough to be linked, and whether close ones were left out.

    A pair is close enough if its sketches differ in no more bits than the
    sets of linked texts of these sizes can differ in runs.  That can be
    wrong, so two groups count as joined after ``most`` pairs.
    ``refused`` pairs, known not to be linked, join nothing.
    """
    found = []
    for i in range(len(ids) - 1):
        apart = np.bitwise_count(sketches[i + 1 :] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        close = (apart * (100 + percent) <= (sizes[i + 1 :] + sizes[i]) * (100 - percent)) & (groups[i + 1 :] != groups[i])
        found += [(int(apart[j]), i, i + 1 + int(j)) for j in np.flatnonzero(close)]
    own = np.unique(groups, return_inverse=True)[1].tolist()
    parent, tries, links, cut = list(range(len(ids))), Counter(), [], False
    for _, i, j in sorted(found):
        a, b = sorted((_root(parent, own[i]), _root(parent, own[j])))
        pair = (int(min(ids[i], ids[j])), int(max(ids[i], ids[j])))
        if pair in refused:
            continue
        if a == b:
            cut = True
            continue
        links.append(pair)
        tries[a, b] += 1
        if tries[a, b] == most:
            parent[b] = a
    return links, cut


def _lots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole lots from batches that are sorted by key, one and two; a lot may span batches."""
    rest = []
    for batch in batches:
        names = batch[["key", "one", "two"]].to_numpy()
        cuts = np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1
        if rest and len(batch) and (rest[0][["key", "one", "two"]].iloc[0].to_numpy() != names[0]).any():
            yield pd.concat(rest)
            rest = []
        for start, end in zip([0, *cuts], cuts, strict=False):
            yield pd.concat([*rest, batch.iloc[start:end]]) if rest else batch.iloc[start:end]
            rest = []
        rest.append(batch.iloc[cuts[-1] if len(cuts) else 0 :])
    if rest:
        yield pd.concat(rest)


def _compare(percent: int, most: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lot in _lots(batches):
            sketches = _rows(lot["bits"].tolist())
            refused = {(min(a, b), max(a, b)) for a, others in zip(lot["id"], lot["refused"], strict=True) if others is not None for b in others}
            columns = (lot[c].to_numpy() for c in ("id", "component", "n_shingles"))
            links, cut = closest_links(*columns, sketches, refused, percent, most)
            if links:
                yield pd.DataFrame(links, columns=["a", "b"]).assign(key=lot["key"].iloc[0], cut=cut)

    return run


def _confirm(percent: int, runs: Runs):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good, last, one = [], None, None
            for a, b in zip(batch["text_a"], batch["text_b"], strict=True):
                if a != last:
                    last, one = a, runs(a)
                other = runs(b)
                both = len(np.intersect1d(one, other, assume_unique=True))
                good.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch[["a", "b"]].assign(linked=good)

    return run


def _sized(rows: DataFrame) -> DataFrame:
    """``rows`` computed once, and marked for sending to every task if they fit; larger ones are joined by a shuffle."""
    rows = stored(rows)
    return F.broadcast(rows) if rows.count() <= MOST_BROADCAST else rows


def close_pairs(sketches: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` that may be linked, judged by their sketches."""
    pairs = stored(pairs.distinct())
    wanted = sketches.join(_sized(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()), "id", "left_semi")
    side = lambda c: wanted.select(F.col("id").alias(c), *[F.col(x).alias(f"{x}_{c}") for x in ("n_shingles", "bits")])
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(tidy(_close(percent)), "a long, b long")


def confirm_links(texts: DataFrame, pairs: DataFrame, percent: int, runs: Runs = shingles) -> DataFrame:
    """``pairs(a, b)`` with ``linked``, decided on the full sets of both texts."""
    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(tidy(_confirm(percent, runs)), "a long, b long, linked boolean")


def _open_lots(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of crowded blocks that hold several components, dealt to lots that a task can compare.

    Most members usually belong to the component of the block's first text
    and need no comparing with each other.  So every lot of other members
    meets every lot of the block, but lots of that component don't meet.
    """
    component = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_component"))
    named = members.join(component("id"), "id", "left").join(component("first"), "first", "left")
    named = named.select("key", "id", F.coalesce("id_component", "id").alias("component"), (F.coalesce("id_component", "id") != F.coalesce("first_component", "first")).alias("other"))
    named = stored(named)
    sums = named.groupBy("key").agg(F.count_if("other").alias("others"), F.count_if(~F.col("other")).alias("inner")).where("others > 0")
    lots = lambda c: F.ceil(F.col(c) / (LOT // 2)).cast("int")
    sums = stored(sums.select("key", lots("others").alias("others"), lots("inner").alias("inner")))
    dealt = named.join(sums, "key").withColumn("lot", F.pmod(F.xxhash64("id"), F.when(F.col("other"), F.col("others")).otherwise(F.col("inner"))).cast("int"))
    # A pairing is named by two lots; those of the first component are numbered after the others.
    place = F.when(F.col("other"), F.col("lot")).otherwise(F.col("others") + F.col("lot"))
    partners = F.when(F.col("other"), F.col("others") + F.col("inner")).otherwise(F.col("others"))
    met = F.explode(F.sequence(F.lit(0), partners - 1)).alias("met")
    dealt = dealt.select("key", "id", "component", place.alias("lot"), met)
    return dealt.select("key", "id", "component", F.least("lot", "met").alias("one"), F.greatest("lot", "met").alias("two"))


def _refused(checked: DataFrame) -> DataFrame:
    """Per text the others that it was found not to be linked with."""
    both = F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")), F.struct(F.col("b").alias("id"), F.col("a").alias("other"))))
    return checked.where("not linked").select(both.alias("pair")).groupBy("pair.id").agg(F.collect_set("pair.other").alias("refused"))


def _apart(rows: DataFrame, groups: DataFrame, one: str, other: str) -> DataFrame:
    """Those of ``rows`` whose two texts are in different components."""
    component = lambda c: groups.select(F.col("node").alias(c), F.col("component").alias(f"_{c}"))
    joined = rows.join(component(one), one, "left").join(component(other), other, "left")
    return joined.where(F.coalesce(f"_{one}", one) != F.coalesce(f"_{other}", other)).select(rows.columns)


def _joined(groups: DataFrame, checked: DataFrame) -> DataFrame:
    """``groups`` after joining those that links among the ``checked`` pairs connect."""
    links = checked.where("linked").select("a", "b")
    return groups if links.isEmpty() else connected_components(links.union(groups.select("node", "component")))


def groups_in_blocks(docs: DataFrame, classes: DataFrame, percent: int, runs: Runs = shingles, known: DataFrame | None = None) -> DataFrame:
    """Groups ``node``, ``component`` of all texts that links within blocks connect, however crowded a block is.

    ``classes(id, n_shingles, bits, keys)`` has the parity bits and the
    blocks of different texts, whose ``id`` is a doc_id of ``docs``.
    ``known`` links are taken as they are, and only texts that they leave
    apart are compared.
    """
    sketches, keys = classes.select("id", "n_shingles", "bits"), classes.select("id", F.explode("keys").alias("key"))
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("texts"), F.min("id").alias("first"), F.max("id").alias("last")).where("texts > 1"))
    members = stored(keys.join(_sized(shared.where("texts > 2").select("key", "first")), "key"))
    if known is not None:
        groups = connected_components(known)
        members = stored(members.join(_sized(_apart(members, groups, "id", "first").select("key").distinct()), "key", "left_semi"))
    # Every text of a block meets its first one; where there are only two, that is all.
    pairs = shared.where("texts = 2").select(F.col("first").alias("a"), F.col("last").alias("b"))
    pairs = pairs.union(members.where("id != first").select("first", "id"))
    if known is not None:
        pairs = _apart(pairs, groups, "a", "b")
    pairs = stored(close_pairs(sketches, pairs, percent))
    # No other text can be in a pair, so the documents are read once for all that follows.
    wanted = _sized(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(members.select("id")).distinct())
    texts = stored(docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    checked = stored(confirm_links(texts, pairs, percent, runs))
    groups = connected_components(checked.where("linked").select("a", "b")) if known is None else _joined(groups, checked)
    sketches, most = stored(sketches.join(_sized(members.select("id").distinct()), "id", "left_semi")), TRIES
    while not members.isEmpty():
        lots = _open_lots(members, groups)
        full = lots.join(sketches, "id").join(_refused(checked), "id", "left").repartition("key", "one", "two").sortWithinPartitions("key", "one", "two")
        found = stored(full.mapInPandas(tidy(_compare(percent, most)), "a long, b long, key long, cut boolean"))
        if found.isEmpty():
            break
        confirmed = stored(confirm_links(texts, found.select("a", "b").distinct(), percent, runs))
        groups = _joined(groups, confirmed)
        # Only where close texts were left out, and not every pair was a link, can a link be left.
        open_keys = found.where("cut").select("key").distinct().join(found.join(confirmed.where("not linked"), ["a", "b"], "left_semi"), "key", "left_semi")
        members = stored(members.join(_sized(open_keys), "key", "left_semi"))
        checked, most = checked.union(confirmed), most * MORE_TRIES
    return groups


def join_similar(docs: DataFrame, percent: int = 90) -> DataFrame:
    """Group ``docs(doc_id, text)`` by similarity of their three-word shingles.

    Two texts are linked if the intersection of their shingle sets is at
    least ``percent`` of the union, and no link is missed.  Returns per row
    doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id that
    links reach.  Texts without words are linked with nothing.  Rows without
    a doc_id are left out; rows that repeat one are members of one group.
    Other columns are ignored.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    signed = stored(map_texts(docs, _sketch(percent), "n_shingles long, copy binary, bits binary, keys array<long>"))
    # Texts with equal sets are one class; its smallest doc_id stands for it from here on.
    classes = signed.where("n_shingles > 0").groupBy("copy").agg(F.min("doc_id").alias("id"), *[F.first(c).alias(c) for c in ("n_shingles", "bits", "keys")])
    classes = stored(classes)
    groups = groups_in_blocks(docs, classes, percent)
    named = classes.join(groups, classes["id"] == groups["node"], "left").select("copy", F.coalesce("component", "id").alias("group"))
    return signed.join(named, "copy", "left").select("doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"))
