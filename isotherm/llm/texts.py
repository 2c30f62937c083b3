"""Byte-level helpers that the text operators share inside their tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a lockstep scan are this many bytes; a text longer than that spans several rows.
SCAN_WIDTH = 512
# Text bytes handled at once, so that memory does not follow the batch size.
SCAN_BYTES = 4_000_000


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of ``text``, with A-Z lower-cased.

    Words are separated by space, tab, line feed, vertical tab, form feed
    and carriage return, which is how ``bytes.split`` cuts.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def text_groups(texts: Iterable[str | None], limit: int = SCAN_BYTES) -> Iterator[tuple[list[int], list[bytes]]]:
    """Cut a column of texts into groups of about ``limit`` UTF-8 bytes: their positions and bytes."""
    at, group, size = [], [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        at.append(i)
        group.append(data)
        size += len(data)
        if size >= limit:
            yield at, group
            at, group, size = [], [], 0
    if at:
        yield at, group


def scan_rows(texts: list[bytes], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay texts out for a lockstep scan.

    Returns a matrix of byte classes with one column per piece of
    ``SCAN_WIDTH`` bytes, and the text that each column belongs to.  A text's
    pieces are neighbouring columns; every text has at least one.  Short
    pieces are filled up with byte 255, which UTF-8 never uses.
    """
    pieces = [max(1, -(-len(text) // SCAN_WIDTH)) for text in texts]
    filled = b"".join(text.ljust(n * SCAN_WIDTH, b"\xff") for text, n in zip(texts, pieces, strict=True))
    rows = classes[np.frombuffer(filled, np.uint8)].reshape(-1, SCAN_WIDTH)
    return np.ascontiguousarray(rows.T), np.repeat(np.arange(len(texts)), pieces)


def tidy(run):
    """``run``, a function for ``mapInPandas``, followed by handing free memory back to the system.

    A Python worker outlives its task.  Without this it would hold on to the
    task's peak while later stages need the executor's memory.
    """

    def tidied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        # Only the GNU C library needs, and has, this call.
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return tidied


def map_texts(docs: DataFrame, run, columns: str) -> DataFrame:
    """Apply ``run`` to batches of ``docs``, all columns of it; it returns doc_id and ``columns``.

    The doc_id travels as text, because pandas would round large numbers in
    a column that also holds nulls.
    """
    batches = docs.withColumn("doc_id", F.col("doc_id").cast("string"))
    return batches.mapInPandas(tidy(run), f"doc_id string, {columns}").withColumn("doc_id", F.col("doc_id").cast("long"))
