"""Drawing documents that look like a target collection.

Documents and target are described by hashed word runs: the checksum of a
run names its bucket.  A document is scanned once, storing the running CRC
at every word border.  The checksum of any run follows from two of these:
shifting the CRC before the run by the run's length and cancelling it from
the CRC at its end leaves the run's own.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.storage import stored
from isotherm.llm.texts import map_texts, tidy
from isotherm.operators.numbering import number_rows

BUCKETS = 10_000
MOST_WORDS = 3
LEAST_WORDS = 20

# A-Z become a-z; what is neither a letter, a digit nor part of a character beyond ASCII becomes a space.
_NORMAL = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def _shift_tables() -> np.ndarray:
    """Per base-256 digit of a length, its value and a byte of the CRC: what the byte becomes after that many zero bytes."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, (byte >> 1) ^ np.uint32(0xEDB88320), byte >> 1)
    one = np.stack([byte, *(np.arange(256, dtype=np.uint32) << (8 * i) for i in range(3))])
    levels = []
    for _ in range(4):
        level = [np.stack([np.arange(256, dtype=np.uint32) << (8 * i) for i in range(4)])]
        for _ in range(256):
            level.append(_shifted(level[-1], one))
        levels.append(np.stack(level[:256]))
        one = level[256]
    return np.stack(levels)


def _shifted(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


_SHIFTS = _shift_tables()


def shift(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRCs after ``length`` more zero bytes, without the checksum's own first and last step."""
    for level, table in enumerate(_SHIFTS):
        digit = (length >> (8 * level)) & 255
        if level and not digit.any():
            continue
        crc = table[digit, 0, crc & 255] ^ table[digit, 1, (crc >> 8) & 255] ^ table[digit, 2, (crc >> 16) & 255] ^ table[digit, 3, crc >> 24]
    return crc


def run_checksums(text: str | None, most: int = MOST_WORDS) -> tuple[int, np.ndarray]:
    """Number of words of ``text`` and the CRC-32 of every run of 1 to ``most`` words, joined by one space."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split()
    if not words:
        return 0, np.empty(0, np.uint32)
    # The normalised document is every word with a space before it.
    ends = np.fromiter(accumulate(words, lambda crc, word: zlib.crc32(word, zlib.crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    inner = ends[:-1] ^ np.uint32(0xFFFFFFFF)
    starts = _SHIFTS[0, 1, 0][(inner ^ 0x20) & 255] ^ (inner >> 8) ^ np.uint32(0xFFFFFFFF)
    sizes = np.r_[0, np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)]
    runs = []
    for n in range(1, min(most, len(words)) + 1):
        length = sizes[n:] - sizes[:-n] - 1
        runs.append(ends[n:] ^ shift(starts[: len(starts) - n + 1], length))
    return len(words), np.concatenate(runs)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            counts += np.bincount(run_checksums(text if isinstance(text, str) else None)[1] % BUCKETS, minlength=BUCKETS)
    held = np.flatnonzero(counts)
    yield pd.DataFrame({"bucket": held, "n": counts[held]})


def bucket_counts(docs: DataFrame) -> list[int]:
    """Word runs per bucket over all texts of ``docs``; every task sums its own first."""
    partial = docs.select("text").mapInPandas(tidy(_count), "bucket long, n long")
    counts = [0] * BUCKETS
    for row in partial.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one run added to every bucket."""
    all_corpus, all_target = float(sum(corpus) + BUCKETS), float(sum(target) + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus, target, strict=True)], np.int64)


def _chance(seed: int, doc_id: str | None) -> int:
    """A document's draw from the Gumbel distribution, in thousandths: the highest sums of weight and draw are a weighted sample."""
    ticket = int(hashlib.sha256(f"{seed}:{doc_id or ''}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((ticket + 0.5) / 4294967296)))


def _weigh(gains: np.ndarray, seed: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words, runs = run_checksums(text if isinstance(text, str) else None)
                weight = int(gains[runs % BUCKETS].sum())
                rows.append((doc_id, words, len(runs), weight, weight + _chance(seed, doc_id)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_features", "weight", "score"])

    return run


def resample_to_target(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of ``docs(doc_id, text)`` so that they resemble the texts of ``target(text)``.

    Returns per row doc_id, ``n_features`` (word runs), ``weight`` (how much
    more its runs belong to the target than to the corpus), ``score``
    (weight plus a seeded draw) and ``rank`` from 1 by falling score for the
    drawn ones, null for the others.  Ties go to the smaller doc_id.  Only
    documents of :data:`LEAST_WORDS` words or more can be drawn; their number
    sets how many are.  A null text has no words.  Rows without a doc_id
    share one draw and rank after others of their score; repeated rows count
    each.  An empty target weighs by the corpus alone.
    """
    docs = docs.select("doc_id", "text")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = stored(map_texts(docs, _weigh(gains, seed), "n_words long, n_features long, weight long, score long"))
    able = F.col("n_words") >= LEAST_WORDS
    drawn = scored.where(able).count() * percent // 100
    numbered = number_rows(scored, able.desc(), F.desc("score"), F.asc_nulls_last("doc_id"), name="place")
    rank = F.when(F.col("place") <= drawn, F.col("place")).alias("rank")
    return numbered.select("doc_id", "n_features", "weight", "score", rank)
