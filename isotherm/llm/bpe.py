"""Byte-pair encoding by dynamic programming over prefixes.

A byte-pair tokenizer merges the neighbouring pair of lowest rank until no
pair can merge.  The same result follows from one pass over the text: for
every prefix there is exactly one token that its encoding ends with.  It is
the token that matches a suffix of the prefix and that may stand after the
last token of what remains; two tokens may stand side by side if merging
their joined text would not cross the border between them.  Suffix matches
come from an automaton over the vocabulary, and following the stored last
tokens backwards from the end gives the ids.

Vocabulary files follow the ``tokenizers`` JSON format with a byte-level
pre-tokenizer.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from isotherm.llm.texts import map_texts

# The byte-level pre-tokenizer's split pattern: contractions, then runs of letters, digits, other signs and white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Where a text may be cut into chunks, and texts for which cutting at every space would be wrong.
SPACE = re.compile(r" (?=\S)")
ODD_SPACE = re.compile(r" (?:\s|$)")
# Pieces and pairs remembered per worker; beyond that the memory starts anew, which only costs time.
REMEMBERED_PIECES = 500_000
REMEMBERED_PAIRS = 1_000_000

ENCODED = "n_tokens long, ids binary, decoded string"
DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def _byte_letters() -> dict[str, int]:
    """The printable letters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the code points from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    rest = [b for b in range(256) if b not in set(printable)]
    return letters | {chr(256 + i): b for i, b in enumerate(rest)}


class _Remembered(dict):
    """Text to its packed ids, filled on demand."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        found = self[piece] = self.encode(piece)
        return found


class PrefixEncoder:
    """Encoder and decoder of one byte-level BPE vocabulary."""

    def __init__(self, spec: dict):
        model, letters = spec["model"], _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.text = [b""] * size
        for token, i in vocab.items():
            self.text[i] = as_bytes(token)
        for token, i in self.special.items():
            self.text[i] = token.encode()
        # rank: when a token is made, earliest first; single bytes are there from the start.
        self.rank = [-1] * size
        self.parts: list[tuple[int, int] | None] = [None] * size
        self.merged: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, made = (vocab[left], vocab[right]), vocab[left + right]
            self.merged.setdefault(pair, rank)
            if self.parts[made] is None:
                self.parts[made], self.rank[made] = pair, rank
        self.suffixes = ahocorasick.Automaton()
        for token, i in vocab.items():
            if self.parts[i] or len(self.text[i]) == 1:
                self.suffixes.add_word(self.text[i].decode("latin-1"), (i, len(self.text[i])))
        self.suffixes.make_automaton()
        self.borders: dict[int, bool] = {}
        self.packed = [i.to_bytes(4, "little") for i in range(size)]
        self.pieces = _Remembered(lambda piece: self.encode_piece(piece.encode("utf-8", "surrogatepass")))
        self.chunks = _Remembered(lambda chunk: self.encode_chunk(" " + chunk))
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def may_follow(self, left: int, right: int) -> bool:
        """Whether ``left right`` stays two tokens when their joined text is encoded.

        Undo the merges of both tokens from the last one back.  At each
        moment the two parts that touch the border could have merged; they
        would have if that merge ranks before the next one that really
        happened on either side.
        """
        key = left * len(self.text) + right
        known = self.borders.get(key)
        if known is None:
            if len(self.borders) >= REMEMBERED_PAIRS:
                self.borders.clear()
            known = self.borders[key] = self._border_holds(left, right)
        return known

    def _border_holds(self, a: int, b: int) -> bool:
        rank, never = self.rank, len(self.merged) + 1
        # The merges that ended the time of the part now at the border: (rank, side). On equal ranks the left one is earlier.
        until_a = until_b = never
        while True:
            crossing = self.merged.get((a, b), never)
            # A merge over the border comes first if it ranks before the left part's next merge, and not after the right part's.
            if crossing < never and crossing < until_a and crossing <= until_b:
                return False
            if rank[a] < 0 and rank[b] < 0:
                return True
            if rank[a] > rank[b] or (rank[a] == rank[b] and rank[a] >= 0):
                until_a, a = rank[a], self.parts[a][1]
            else:
                until_b, b = rank[b], self.parts[b][0]

    def encode_piece(self, piece: bytes) -> bytes:
        """Ids of one pre-tokenizer piece, packed."""
        last: list[int] = [-1] * len(piece)
        holds, width = self.borders.get, len(self.text)
        for end, (token, size) in self.suffixes.iter(piece.decode("latin-1")):
            if last[end] < 0:
                if end < size:
                    last[end] = token
                else:
                    left = last[end - size]
                    fits = holds(left * width + token)
                    if fits or (fits is None and self.may_follow(left, token)):
                        last[end] = token
        ids, end = [], len(piece) - 1
        while end >= 0:
            token = last[end]
            ids.append(self.packed[token])
            end -= len(self.text[token])
        ids.reverse()
        return b"".join(ids)

    def encode_chunk(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, SPLIT.findall(text)))

    def encode_plain(self, text: str) -> bytes:
        """Ids of a text without special tokens.

        A single space before a visible character always starts a piece, so
        the text is cut there and each different chunk is encoded once.
        """
        first, *rest = (SPACE.split(text) if ODD_SPACE.search(text) else text.split(" "))
        return self.encode_chunk(first) + b"".join(map(self.chunks.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.split_special is None or not any(token in text for token in self.special):
            return self.encode_plain(text)
        parts = self.split_special.split(text)
        return b"".join(self.packed[self.special[part]] if i % 2 else self.encode_plain(part) for i, part in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.text.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoder(path: str) -> PrefixEncoder:
    with open(path, encoding="utf-8") as file:
        return PrefixEncoder(json.load(file))


def _batches(path: str, digests: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(path)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = encoder.encode(text) if isinstance(text, str) else b""
                decoded = encoder.decode(ids)
                if digests:
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
                else:
                    rows.append((len(ids) // 4, ids, decoded))
            names = ["n_tokens", "ids_sha256", "decoded_sha256"] if digests else ["n_tokens", "ids", "decoded"]
            out = pd.DataFrame(rows, columns=names)
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return run


def vocabulary_path(folder: str | None = None) -> str:
    """The 50k byte-level vocabulary in ``folder`` (default: the folder that ``TOKENIZER_DIR`` names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, path: str, digests: bool = False) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and decode the ids again, one row per row.

    ``path`` is a vocabulary file that every executor can open.  Returns the
    ids as packed little-endian unsigned 32-bit integers and the decoded
    text, or SHA-256 digests of both.  A null or empty text has no tokens;
    repeated rows and rows without a doc_id are encoded like any other;
    other columns of ``docs`` are ignored.  Strings of special tokens in a
    text become those tokens.
    """
    return map_texts(docs.select("doc_id", "text"), _batches(path, digests), DIGESTS if digests else ENCODED)
