"""Secrets in texts: credentials, access keys and long hexadecimal strings."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from isotherm.llm.automaton import RuleScanner, StartFinder
from isotherm.llm.texts import map_texts, text_groups


class Rule(NamedTuple):
    """A secret is a match of ``head`` and all characters of the set ``more`` behind it.

    It counts if ``least`` characters or more follow from the head's last one
    on, that one included.  Lengths stand here and not in the expressions
    because long counted runs of several rules would multiply the automaton's
    states.
    """

    kind: str
    head: str
    more: str = ""
    least: int = 1


_NAMES = r"(?i:(password|passwd|secret|token|api_?key))"
_VALUE = "[A-Za-z0-9+/_.=-]"
RULES = (
    Rule("assign", _NAMES + r"""["']?\x20*[:=]\x20*["']?""" + _VALUE, _VALUE, 6),
    Rule("access", "AKIA[A-Z0-9]", "[A-Z0-9]", 16),
    Rule("hex", "[0-9a-f]{24}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("git_token", "gh[pousr]_[A-Za-z0-9]", "[A-Za-z0-9]", 36),
)
# The rules whose spans are counted on their own; the others only add spans.
BASE_KINDS = ("assign", "access", "hex")

SPANS = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


@lru_cache(maxsize=1)
def _compiled() -> tuple[RuleScanner, list[StartFinder]]:
    return RuleScanner([r.head + (r.more and r.more + "*") for r in RULES]), [StartFinder(r.head) for r in RULES]


def _matches(data: bytes, ends: np.ndarray, rule: Rule, finder: StartFinder) -> Iterator[tuple[int, int]]:
    """Leftmost matches of one rule that do not overlap, from the places of all bytes that end one.

    Places in a row are one match that grows.  A match that is too short is
    left out, but what it covers is not searched again.
    """
    done = 0
    for run in np.split(ends, np.flatnonzero(np.diff(ends) > 1) + 1) if len(ends) else []:
        end = int(run[-1]) + 1
        begins = ((at, finder.start(data, at + 1, done)) for at in map(int, run))
        at, start = next((found for found in begins if found[1] is not None), (0, None))
        if start is not None:
            done = end
            if end - at >= rule.least:
                yield start, end


def secret_spans(data: bytes, ends: np.ndarray, masks: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, rule number, end) of the secrets in a text, in code points and in order.

    ``ends`` and ``masks`` are what the scanner found in its bytes ``data``.
    """
    finders = _compiled()[1]
    spans = sorted(
        (start, i, end)
        for i, rule in enumerate(RULES)
        for start, end in _matches(data, ends[masks >> i & 1 == 1], rule, finders[i])
    )
    if data.isascii():
        return spans
    places = sorted({0, *(x for start, _, end in spans for x in (start, end))})
    # Every character has one byte that does not continue another.
    leads = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
    point = dict(zip(places, accumulate((int(np.count_nonzero(leads[a:b])) for a, b in pairwise(places)), initial=0), strict=True))
    return [(point[start], i, point[end]) for start, i, end in spans]


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{RULES[i].kind}:{start}:{end}" for start, i, end in spans)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    scanner = _compiled()[0]
    for batch in batches:
        rows = []
        for _, texts in text_groups(batch["text"]):
            owner, ends, masks = scanner.scan(texts)
            for data, (a, b) in zip(texts, pairwise(np.searchsorted(owner, range(len(texts) + 1))), strict=True):
                spans = secret_spans(data, ends[a:b], masks[a:b]) if a < b else []
                base = [s for s in spans if RULES[s[1]].kind in BASE_KINDS]
                counts = [sum(RULES[s[1]].kind == kind for s in base) for kind in BASE_KINDS]
                rows.append((*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
        out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
        out.insert(0, "doc_id", batch["doc_id"].array)
        yield out


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Find the secrets in ``docs(doc_id, text)``, one row per row.

    All rules run as one automaton in a single pass over the bytes of each
    whole text, which tells where secrets end; their beginnings are read
    backwards from there.  ``spans`` lists ``kind:start:end`` in code points (end
    exclusive) by start; ``base_sha256`` is the digest of that list without
    the kinds outside :data:`BASE_KINDS`.  A null or empty text has no spans;
    repeated rows and rows without a doc_id are scanned like any other; other
    columns of ``docs`` are ignored.
    """
    return map_texts(docs.select("doc_id", "text"), _scan, SPANS)
