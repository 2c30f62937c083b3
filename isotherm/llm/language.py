"""Language identification by cross-parsing.

A text is parsed greedily into the longest phrases that occur in a sample of
each language.  A text needs few, long phrases from its own language and
many short ones from others; each phrase costs the bits that point to a
place in the sample, so the cheapest language wins.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.texts import map_texts, scan_rows, text_groups

UNKNOWN = "und"
# Bound of the labelled sample: documents per language, and characters taken from each.
SAMPLE_DOCUMENTS = 100
SAMPLE_CHARACTERS = 500

PREDICTED = "lang_pred string, score double"


def suffix_automaton(codes: list[int], width: int) -> np.ndarray:
    """Next state by state and code of the smallest automaton that accepts every substring of ``codes``.

    Codes are smaller than ``width``.  0 means no transition, since none leads back to the first state.
    """
    blank = array("i", bytes(4 * width))
    moves, link, length, last = blank[:], [-1], [0], 0
    for code in codes:
        new, at = len(link), last
        moves.extend(blank)
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and not moves[at * width + code]:
            moves[at * width + code] = new
            at = link[at]
        if at >= 0:
            target = moves[at * width + code]
            if length[at] + 1 != length[target]:
                copy = len(link)
                moves.extend(moves[target * width : (target + 1) * width])
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and moves[at * width + code] == target:
                    moves[at * width + code] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    return np.frombuffer(moves, np.int32).reshape(-1, width)


class PackedMoves(NamedTuple):
    """Transitions of an automaton whose states share one array.

    A state is named by its offset.  Its transition by a code stands at
    offset + code; that place is another state's where ``owner`` says so.
    """

    root: int
    owner: np.ndarray
    after: np.ndarray


def pack_moves(moves: np.ndarray) -> PackedMoves:
    """Lay the rows of ``moves``, which are nearly empty, over each other.

    States with many transitions are placed first, and each later kind fills
    the gaps that are left.
    """
    states, width = moves.shape
    state_of, code_of = np.nonzero(moves)
    counts = np.bincount(state_of, minlength=states)
    codes_of, ends = code_of.tolist(), np.cumsum(counts).tolist()
    offsets = np.zeros(states, np.int64)
    room = 4 * states + 2 * width
    taken, named = bytearray(room), bytearray(room)
    kind = at = -1
    for state in np.argsort(-counts, kind="stable").tolist():
        if counts[state] != kind:
            kind, at = counts[state], -1
        codes = codes_of[ends[state] - int(kind) : ends[state]]
        at += 1
        while named[at] or any(taken[at + code] for code in codes):
            at += 1
            if at + width >= len(taken):
                taken.extend(bytes(room))
                named.extend(bytes(room))
        offsets[state], named[at] = at, 1
        for code in codes:
            taken[at + code] = 1
    owner = np.full(offsets.max() + width, -1, np.int32)
    after = np.zeros(len(owner), np.int32)
    place = offsets[state_of] + code_of
    owner[place], after[place] = offsets[state_of], offsets[moves[state_of, code_of]]
    return PackedMoves(int(offsets[0]), owner, after)


class CrossParser:
    """Parses texts against one suffix automaton per language.

    ``samples`` maps each language to its sample text.  Bytes fall into
    classes: every letter byte of the samples is its own, and white space,
    digits and all other signs are one class each.  A language takes about 40
    bytes of memory per byte of its sample, whatever its alphabet.
    """

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        data = {k: samples[k].lower().encode("utf-8", "surrogatepass") for k in self.languages}
        seen = sorted({b for text in data.values() for b in set(text) if b > 127 or chr(b).isalpha()})
        self.end, space, digit, sign = 0, 1, 2, 3
        self.classes = np.full(256, sign, np.uint8)
        self.classes[[9, 10, 11, 12, 13, 32]] = space
        self.classes[48:58] = digit
        self.classes[255] = self.end
        self.classes[seen] = np.arange(4, 4 + len(seen))
        self.width = 4 + len(seen)
        self.moves = [pack_moves(suffix_automaton(self.classes[np.frombuffer(text, np.uint8)].tolist(), self.width)) for text in data.values()]
        self.bits = np.array([np.log2(max(2, len(text))) for text in data.values()])

    def _restarts(self, moves: PackedMoves) -> np.ndarray:
        """State after the first byte of a new phrase, by class; doubled, plus 1 for the phrase."""
        first = slice(moves.root, moves.root + self.width)
        restart = 2 * np.where(moves.owner[first] == moves.root, moves.after[first], np.int32(moves.root)) + 1
        restart[self.end] = 2 * moves.root
        return restart

    def costs(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each text (row) costs in each language (column)."""
        rows, owner = scan_rows(texts, self.classes)
        out = np.empty((len(texts), len(self.moves)))
        for i, moves in enumerate(self.moves):
            restart = self._restarts(moves)
            state, phrases = np.full(len(owner), moves.root, np.int32), np.ones(len(owner), np.int32)
            for step in rows:
                place = state + step
                moved = np.where(moves.owner[place] == state, 2 * moves.after[place], restart[step])
                phrases += moved & 1
                state = moved >> 1
            out[:, i] = np.bincount(owner, phrases, len(texts)) * self.bits[i]
        return out


def _predict(parser: CrossParser | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame({"doc_id": batch["doc_id"].array, "lang_pred": UNKNOWN, "score": 0.0})
            texts = batch["text"].where(batch["text"].notna(), "")
            known = np.fromiter((any(map(str.isalpha, text)) for text in texts), bool, len(texts))
            if parser and known.any():
                best, score = np.zeros(len(texts), int), np.zeros(len(texts))
                for at, data in text_groups(map(str.lower, texts)):
                    costs = parser.costs(data)
                    ranked = np.sort(costs, axis=1)
                    best[at] = costs.argmin(axis=1)
                    score[at] = 1 - ranked[:, 0] / ranked[:, 1] if len(parser.languages) > 1 else 1.0
                out["lang_pred"] = np.where(known, np.array(parser.languages, object)[best], UNKNOWN)
                out["score"] = np.where(known, score, 0.0)
            yield out

    return run


def language_samples(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS) -> dict[str, str]:
    """Sample text per language from ``labelled(doc_id, text, lang)``.

    Takes at most ``documents`` texts per language, chosen by a hash of
    their doc_id, and ``characters`` characters of each, from a place anywhere
    in the text that a hash of the text chooses; that product bounds what
    reaches the driver.  Rows without a language or a letter are left out.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - characters, F.lit(0)) + 1).cast("int") + 1
    excerpt = F.substring("text", start, F.lit(characters)).alias("text")
    rows = usable.select("doc_id", "lang", excerpt).withColumn("place", F.row_number().over(order)).where(F.col("place") <= documents)
    samples: dict[str, list[tuple[int, str]]] = {}
    for row in rows.select("lang", "place", "text").collect():
        samples.setdefault(row["lang"], []).append((row["place"], row["text"]))
    return {lang: "\n".join(text for _, text in sorted(texts)) for lang, texts in samples.items()}


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict the language of every text of ``docs(doc_id, text)``, one row per row.

    The languages are those of ``labelled(doc_id, text, lang)``.  ``score``
    is the share of bits that the best language saves against the next one.
    A text that is null or has no letter, and every text if nothing is
    labelled, gets ``und`` and score 0; on a tie the first language by name
    wins.  Repeated rows and rows without a doc_id are treated like any
    other; other columns of ``docs`` are ignored.
    """
    samples = language_samples(labelled)
    return map_texts(docs.select("doc_id", "text"), _predict(CrossParser(samples) if samples else None), PREDICTED)


def fold(folds: int = 4) -> Column:
    """Fold number of a document, from a checksum of its doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
