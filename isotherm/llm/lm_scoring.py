"""Document scores from two language models.

A target model is counted on the texts one wants more of and a background
model on the whole corpus.  Both are interpolated word-pair models over the
same vocabulary, smoothed alike; a document's score is the difference of
its cross-entropies per word, lower for texts that look like the target.

The models hold every word and word pair of the corpus and so grow with it;
no task ever needs them whole.  Documents are dealt into blocks and the keys
of words and pairs into shards.  A block sends each shard the counts of its
own keys, and gets back, in the same order, the counts of the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.texts import word_hashes

# Text bytes per block of documents, and per shard of the models: they bound a task's memory at every corpus size.
BLOCK_BYTES = 8_000_000
SHARD_BYTES = 16_000_000
# Weight of the word-pair estimate; the rest goes to the single word.
PAIR_WEIGHT = 0.6
# Words have even keys and pairs odd ones; this key counts all words together.
ALL_WORDS = np.uint64(0)

COUNTS = "block long, shard long, keys binary, background binary, target binary"
TOTALS = "block long, shard long, background binary, target binary"
SCORES = "doc_id string, n_words long, target_entropy double, background_entropy double"


def _pack(numbers: np.ndarray) -> bytes:
    """Compress whole numbers, all their first bytes ahead of all their second ones, since most are small."""
    return zstandard.compress(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: pd.Series) -> list[np.ndarray]:
    places = (np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T for data in packed)
    return [np.ascontiguousarray(place).view(np.uint64).ravel() for place in places]


class Block:
    """The words of some documents, and how often each word and pair occurs in them.

    ``rows`` holds the documents and, with ``wanted`` set, the ids of those
    that belong to the target.  ``keys`` is sorted by shard, then by key.
    """

    def __init__(self, rows: pd.DataFrame, shards: int):
        self.docs = rows[~rows["wanted"]]
        self.in_target = self.docs["doc_id"].isin(rows["doc_id"][rows["wanted"]]).to_numpy()
        hashes = [word_hashes(text if isinstance(text, str) else None) for text in self.docs["text"]]
        self.lengths = np.fromiter(map(len, hashes), np.int64, len(hashes))
        self.doc = np.repeat(np.arange(len(hashes)), self.lengths)
        words = np.concatenate([*hashes, np.empty(0, np.uint64)])
        # Places of the words that have a predecessor in their document.
        self.second = np.flatnonzero(self.doc[1:] == self.doc[:-1]) + 1
        pairs = words[self.second - 1] * np.uint64(0x9E3779B97F4A7C15) + words[self.second]
        pairs ^= pairs >> np.uint64(29)
        # 56 bits tell keys apart and take less room than 64.
        both = np.concatenate((words & ~np.uint64(256), pairs | np.uint64(256))) >> np.uint64(8)
        keys, at, times = np.unique(both, return_inverse=True, return_counts=True)
        wanted = self.in_target[np.concatenate((self.doc, self.doc[self.second]))]
        keys = np.r_[ALL_WORDS, keys]
        background = np.r_[len(words), times]
        target = np.r_[self.lengths[self.in_target].sum(), np.bincount(at[wanted], minlength=len(times))]
        shard = (keys >> np.uint64(1)) % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        self.keys, self.shard, self.background, self.target = keys[order], shard[order], background[order], target[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        # Where in ``keys`` each word and each pair stands.
        self.words, self.pairs = np.split(place[at + 1], [len(words)])

    def counts(self, block: int) -> pd.DataFrame:
        """One row per shard that has keys of this block."""
        starts = np.flatnonzero(np.r_[True, self.shard[1:] != self.shard[:-1]])
        keys, background, target = (np.split(x, starts[1:]) for x in (self.keys, self.background, self.target))
        out = pd.DataFrame({"block": block, "shard": self.shard[starts].astype(np.int64)})
        # Keys are sorted, so the steps between them are smaller numbers.
        out["keys"] = [_pack(np.diff(part, prepend=ALL_WORDS)) for part in keys]
        return out.assign(background=list(map(_pack, background)), target=list(map(_pack, target)))

    def entropies(self, totals: np.ndarray, vocabulary: int, counted: np.ndarray) -> np.ndarray:
        """Mean bits per word of each document under the model with these ``totals``.

        What a ``counted`` document itself added to the model is taken out first.
        """
        word = totals[self.words] - np.where(counted[self.doc], _times(self.words, self.doc), 0)
        pair = totals[self.pairs] - np.where(counted[self.doc[self.second]], _times(self.pairs, self.doc[self.second]), 0)
        # The key of all words is the first of the first shard.
        total = totals[0] - np.where(counted, self.lengths, 0)
        chance = (word + 1) / (total[self.doc] + vocabulary)
        before = word[self.second - 1]
        chance[self.second] *= 1 - PAIR_WEIGHT
        chance[self.second] += PAIR_WEIGHT * np.minimum(pair, before) / np.maximum(before, 1)
        bits = np.bincount(self.doc, -np.log2(chance), len(self.lengths))
        return np.divide(bits, self.lengths, out=np.full(len(bits), np.nan), where=self.lengths > 0)


def _times(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """How often each key occurs in its own document, at each of its places."""
    if not len(keys):
        return keys
    _, at, times = np.unique(keys * (doc[-1] + 1) + doc, return_inverse=True, return_counts=True)
    return times[at]


def _count(shards: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return Block(rows, shards).counts(key[0])

    return run


def _keys(cells: pd.DataFrame) -> list[np.ndarray]:
    return [np.cumsum(steps, dtype=np.uint64) for steps in _unpack(cells["keys"])]


def _add_up(cells: pd.DataFrame) -> pd.DataFrame:
    """Answer each block's counts with those of all blocks."""
    parts = _keys(cells)
    ends = np.cumsum([len(part) for part in parts])[:-1]
    keys, at = np.unique(np.concatenate(parts), return_inverse=True)
    out = cells[["block", "shard"]].copy()
    for name in ("background", "target"):
        sums = np.bincount(at, np.concatenate(_unpack(cells[name])), len(keys))
        out[name] = [_pack(part) for part in np.split(sums[at], ends)]
    return out


def _count_words(cells: pd.DataFrame) -> pd.DataFrame:
    """How many different words a shard has."""
    words = np.unique(np.concatenate([keys[(keys & np.uint64(1) == 0) & (keys != ALL_WORDS)] for keys in _keys(cells)]))
    return pd.DataFrame({"words": [len(words)]})


def _score(shards: int):
    def run(rows: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        block, totals = Block(rows, shards), totals.sort_values("shard")
        out = pd.DataFrame({"doc_id": block.docs["doc_id"].array, "n_words": block.lengths})
        vocabulary, everyone = max(1, int(totals["vocabulary"].iloc[0])), np.ones(len(out), bool)
        for name, counted in (("target", block.in_target), ("background", everyone)):
            out[f"{name}_entropy"] = block.entropies(np.concatenate(_unpack(totals[name])).astype(np.int64), vocabulary, counted)
        return out

    return run


def entropy_difference(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Score ``docs(doc_id, text)`` by cross-entropy difference, one row per row.

    ``target(doc_id)`` names the documents of the target model; all documents
    are counted for the background.  No document vouches for itself: its own
    words are taken out of the models before it is scored.  A text without words has null
    entropies and score.  A null or unknown doc_id in ``target`` has no
    effect, a repeated one counts once; repeated rows of ``docs`` count and
    are scored each; other columns of both are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, shards = size // BLOCK_BYTES + 1, size // SHARD_BYTES + 1
    # The ids of the target travel with the documents, which spares a join.
    wanted = target.where(F.col("doc_id").isNotNull()).select("doc_id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("wanted"))
    rows = docs.select("doc_id", "text", F.lit(False).alias("wanted")).union(wanted.distinct())
    block = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(blocks))
    dealt = rows.select(block.alias("block"), F.col("doc_id").cast("string").alias("doc_id"), "text", "wanted").groupBy("block")
    counts = dealt.applyInPandas(_count(shards), COUNTS).groupBy("shard")
    # No word is in two shards, so their sum is the whole vocabulary.
    vocabulary = counts.applyInPandas(_count_words, "words long").agg(F.sum("words").alias("vocabulary"))
    totals = counts.applyInPandas(_add_up, TOTALS).crossJoin(F.broadcast(vocabulary))
    scored = dealt.cogroup(totals.groupBy("block")).applyInPandas(_score(shards), SCORES)
    known = lambda c: F.when(F.col("n_words") > 0, F.col(c)).alias(c)
    return scored.select(F.col("doc_id").cast("long").alias("doc_id"), "n_words", known("target_entropy"), known("background_entropy")).withColumn(
        "score", F.col("target_entropy") - F.col("background_entropy")
    )
