"""Personal data in texts, and the terms that give it away.

Patterns find e-mail and IP addresses, card and phone numbers.  Hiding them
is not always enough: a rare name beside a phone number identifies its
owner as well as the number does.  So the corpus is searched for terms that
share documents with the same identity again and again and hardly stand in
any others.  An identity is a protected value, or all those that stand in
exactly the same documents.  A term whose documents point to one identity with
at least :data:`DISCLOSURE` probability is a finding of its own wherever it
stands, also in texts without that identity.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.texts import map_texts, tidy
from isotherm.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# Words on either side of a protected value or a term that are its surroundings.
NEAR_WORDS = 6
# A term reveals an identity if a reader of the term would be right this often ...
DISCLOSURE = 0.5
# ... as seen in at least this many different surroundings, so that copies of one text prove nothing.
SURROUNDINGS = 3
# Hashes are looked up by their remainder; a shared one lets more through to the exact comparison, never less.
SLOTS = 1 << 22
# The most frequent terms, which are left out early for identities too rare for them.
COMMON_TERMS = 50_000
# Rows that a task gathers before it hands them on.
ROWS = 100_000

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile("[0-9]")
# The look-behind keeps a long run of digits from being tried at each of its places.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_MARKS = str.maketrans("", "", ".,;:!?()[]\"'")

FOUND = (
    "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, base string, "
    "entities array<long>, protected string"
)
TOGETHER = "doc_id long, identity long, term long, surrounding long"
PLACES = "doc_id long, term long, begin int, end int"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: str) -> bool:
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of the personal data in ``text``, by kind and start."""
    spans = [(0, *span) for span in _emails(text)]
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


def _hash(value: str | bytes) -> int:
    data = value.encode("utf-8", "surrogatepass") if isinstance(value, str) else value
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def _term(word: str) -> str:
    return word.translate(_MARKS).lower()


def _terms(text: str) -> set[bytes]:
    """Distinct terms of a text; bytes are cut at the same white space as words."""
    return set(_term(text).encode("utf-8", "surrogatepass").split())


def _entity(text: str, span: tuple[int, int, int]) -> int:
    return _hash(text[span[1] : span[2]].lower())


def _words(text: str, spans: list[tuple[int, int, int]]) -> tuple[list[tuple[int, int]], list[str], list[tuple[int, int]]]:
    """Bounds and terms of the words, and each span's first word and the one after it.  Words of protected values are no terms."""
    words = [m.span() for m in _WORD.finditer(text)]
    starts, terms, bounds = np.array([w[0] for w in words]), [_term(text[a:b]) for a, b in words], []
    for _, start, end in spans:
        first, last = int(np.searchsorted(starts, start, "right")) - 1, int(np.searchsorted(starts, end, "left"))
        terms[first:last] = [""] * (last - first)
        bounds.append((first, last))
    return words, terms, bounds


def _together(text: str, values: list[int], identities: list[int], documents: list[int], common: dict[int, int]) -> Iterator[tuple[int, int, int]]:
    """Identity, term and surroundings for the terms and recurring identities of one text.

    The surroundings are those of the identity's first value near the term,
    and else the term's own.  ``identities`` and ``documents`` say for each of
    ``values`` which identity it belongs to and in how many documents that
    stands, ``common`` how many documents hold a frequent term; pairs that
    can't reveal are left out.
    """
    known = dict(zip(values, zip(identities, documents, strict=True), strict=True))
    spans = personal_spans(text)
    _, terms, bounds = _words(text, spans)
    places: dict[str, int] = {}
    for i, term in enumerate(terms):
        if term:
            places.setdefault(term, i)
    hashes = {term: _hash(term) for term in places}
    around = lambda first, last: [x for x in (*terms[max(0, first - NEAR_WORDS) : first], *terms[last : last + NEAR_WORDS]) if x]
    near: dict[tuple[int, int], dict[str, int]] = {}
    for span, (first, last) in zip(spans, bounds, strict=True):
        if identity := known.get(_entity(text, span)):
            beside = around(first, last)
            surrounding = _hash(" ".join(beside))
            found = near.setdefault(identity, {})
            for term in beside:
                found.setdefault(term, surrounding)
    own: dict[str, int] = {}
    for (identity, most), beside in near.items():
        for term, key in hashes.items():
            if most < DISCLOSURE * common.get(key, 0):
                continue
            if term not in beside and term not in own:
                own[term] = _hash(" ".join(around(places[term], places[term] + 1)))
            yield identity, key, beside[term] if term in beside else own[term]


def _places(text: str, revealing: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Term, begin and end of every word that may be a revealing term."""
    maybe = {term.decode("utf-8", "surrogatepass"): key for term in _terms(text) if revealing[(key := _hash(term)) % SLOTS]}
    if maybe:
        words, terms, _ = _words(text, personal_spans(text))
        yield from ((maybe[term], *word) for word, term in zip(words, terms, strict=True) if term in maybe)


def _rows(texts: DataFrame, run, columns: str) -> DataFrame:
    """What ``run`` yields for each text of ``texts(doc_id, text, ...)`` and its further columns, after the doc_id."""
    names = [x.split()[0] for x in columns.split(", ")]

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, *values in batch.itertuples(index=False):
                for row in run(*values):
                    rows.append((doc_id, *row))
                    if len(rows) >= ROWS:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
        yield pd.DataFrame(rows, columns=names)

    return texts.where("doc_id is not null and text is not null").mapInPandas(tidy(each), columns)


def _recurring(found: DataFrame) -> DataFrame:
    """The values of each document of ``found(doc_id, entities)`` that recur in others, as three arrays.

    ``values`` holds the values, ``identities`` what each belongs to, and
    ``documents`` how many documents that stands in.  No reader can tell
    values apart that stand in exactly the same documents, so they are one
    identity; without that, a long list of addresses would pair each of them
    with every term of its text.
    """
    values = found.where("doc_id is not null").select("doc_id", F.explode("entities").alias("value")).distinct()
    sets = values.groupBy("value").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("documents"))
    identity = sets.where(F.col("n") >= SURROUNDINGS).select("value", F.xxhash64("documents", "n").alias("identity"), "n")
    listed = values.join(identity, "value").groupBy("doc_id").agg(F.collect_list(F.struct("value", "identity", "n")).alias("x"))
    return listed.select("doc_id", F.col("x.value").alias("values"), F.col("x.identity").alias("identities"), F.col("x.n").alias("documents"))


def _slots(terms: DataFrame) -> np.ndarray:
    """Which remainders the hashes of ``terms(term)`` have."""
    slots, marked = terms.select(F.pmod("term", F.lit(SLOTS)).cast("int").alias("slot")).distinct().toArrow(), np.zeros(SLOTS, bool)
    marked[slots["slot"].to_numpy()] = True
    return marked


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            text = text if isinstance(text, str) else ""
            spans = personal_spans(text)
            counts, base = Counter(kind for kind, _, _ in spans), _joined(spans)
            entities = [_entity(text, span) for span in spans]
            rows.append((*(counts[i] for i in range(4)), hashlib.sha256(base.encode()).hexdigest(), base, entities, text if spans else None))
        out = pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "base", "entities", "protected"])
        out.insert(0, "doc_id", batch["doc_id"].array)
        yield out


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents per term, summed within the task as far as memory allows."""
    counts: Counter[bytes] = Counter()

    def summed() -> pd.DataFrame:
        return pd.DataFrame({"term": list(map(_hash, counts)), "n": list(counts.values())})

    for batch in batches:
        for text in batch["text"]:
            if isinstance(text, str):
                counts.update(_terms(text))
                if len(counts) > 400_000:
                    yield summed()
                    counts.clear()
    yield summed()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data and revealing terms in ``docs(doc_id, text)``, one row per row.

    Returns the number of spans per kind, ``base`` (``kind:start:end`` in code
    points, end exclusive, by kind and start), its digest, and ``spans``:
    the same list followed by the revealing terms.  A null or empty text has
    no spans; a row without a doc_id gets no revealing terms, and repeated
    rows get the same ones; other columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    found = stored(map_texts(docs, _find, FOUND))
    documents = stored(docs.select("text").mapInPandas(_count_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")))
    common = {row["term"]: row["n"] for row in documents.orderBy(F.desc("n"), "term").limit(COMMON_TERMS).collect()}
    protected = found.select("doc_id", F.col("protected").alias("text")).join(_recurring(found), "doc_id")
    pairs = _rows(protected, lambda *row: _together(*row, common), TOGETHER)
    together = pairs.groupBy("term", "identity").agg(
        F.countDistinct("surrounding").alias("surroundings"), F.countDistinct("doc_id").alias("together")
    )
    revealing = stored(
        together.where(F.col("surroundings") >= SURROUNDINGS)
        .join(documents, "term")
        .where(F.col("together") >= DISCLOSURE * F.col("n"))
        .select("term")
        .distinct()
    )
    marked = _slots(revealing)
    places = _rows(docs, lambda text: _places(text, marked), PLACES)
    place = F.struct("begin", "end")
    terms = places.join(revealing, "term").groupBy("doc_id").agg(F.array_sort(F.collect_set(place)).alias("terms"))
    texts = F.transform("terms", lambda x: F.concat_ws(":", F.lit(TERM), x["begin"], x["end"]))
    listed = F.array_join(F.filter(F.concat(F.array("base"), F.coalesce(texts, F.array())), lambda x: x != ""), ",")
    return found.drop("entities", "protected").join(terms, "doc_id", "left").withColumn("spans", listed).drop("terms")


def redact(text: str, spans: str) -> str:
    """``text`` with every listed span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, end, kind in sorted((int(s), int(e), k) for k, s, e in (x.split(":") for x in spans.split(",") if x)):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
