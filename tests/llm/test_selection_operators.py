"""Drawing by likeness, filter audits and the similarity join, against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations, permutations

import pytest

from isotherm.llm import filter_audit, importance, similarity_join


def _runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


# Made-up texts with missing words, signs and several scripts.
ODD_TEXTS = [None, "", "...", "One", "two Words", "Äpfel, ÄPFEL\x00und 3.5 Birnen x", "x" * 70_000 + " y " + "z" * 300, "中文 字 符 _a_ b\tc\nd"]


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_run_checksums(text):
    words, runs = importance.run_checksums(text)
    assert (words, runs.tolist()) == _runs(text)


def _brute_resample(texts, target, percent):
    corpus, wanted = Counter(), Counter()
    for text in texts:
        corpus.update(c % 10_000 for c in _runs(text)[1])
    for text in target:
        wanted.update(c % 10_000 for c in _runs(text)[1])
    total, all_wanted = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (total + 10_000) / ((corpus[b] + 1) * (all_wanted + 10_000))))
    rows = []
    for i, text in enumerate(texts):
        words, runs = _runs(text)
        ticket = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(c % 10_000) for c in runs)
        rows.append([i, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((ticket + 0.5) / 2**32))), words])
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: n for n, r in enumerate(able[: len(able) * percent // 100], start=1)}
    return [(*r[:4], ranks.get(r[0])) for r in rows]


def test_resampling_equals_brute_force(spark, documents):
    draw = random.Random(5)
    texts = [" ".join(draw.choices(["Alpha", "beta", "gamma,", "delta", "3"], k=draw.randint(10, 60))) for _ in range(150)] + ODD_TEXTS
    target = ["alpha beta alpha", None, "delta 3"]
    found = importance.resample_to_target(documents(*texts), spark.createDataFrame([(t,) for t in target], "text string"), 20)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(tuple(r) for r in found.collect()) == _brute_resample(texts, target, 20)


def test_resampling_of_odd_and_empty_tables(odd_documents):
    found = importance.resample_to_target(odd_documents, odd_documents.limit(0), 100).collect()
    assert len(found) == 8 and [r["doc_id"] for r in found if r["rank"]] == [5]
    assert importance.resample_to_target(odd_documents.limit(0), odd_documents).count() == 0


def _brute_audit(rows, labels):
    seen, failing = {}, {}
    for i, text, _ in rows:
        seen.setdefault(text or "", i)
    for i, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failing[i] = (part or "", {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": seen[text] < i,
        })
    out = []
    for part in {p for p, _ in failing.values()}:
        own, steps, total = {i: f for i, (p, f) in failing.items() if p == part}, [], Counter()
        for order in permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, start=1):
                gone = {i for i in left if own[i][name]}
                redundant = sum(own[i][name] for i in own.keys() - left)
                left -= gone
                total[name] += len(gone)
                unique = sum(f[name] and sum(f.values()) == 1 for f in own.values())
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                steps.append((name, (part, "".join(order), step, len(left), len(gone), redundant, unique, *lost)))
        out += [(*row, total[name]) for name, row in steps]
    return sorted(out)


def test_filter_audit_equals_brute_force(spark, documents):
    draw = random.Random(8)
    texts = [" ".join(draw.choices([f"w{i}" for i in range(draw.choice([60, 900]))] + ["LOUD"] * draw.choice([0, 90]), k=draw.choice([40, 120])) + ["#"] * draw.randint(0, 1)) for _ in range(40)]
    texts = [None, "", " \n", *texts, *draw.choices(texts, k=25), "é" * 150_000]
    rows = [(text, draw.choice(["en", "de", None, ""]), "web") for text in texts]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in draw.sample(range(90), 60)}
    table = spark.createDataFrame([(i, *marks) for i, marks in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(documents(*rows), table)
    assert sorted(tuple(r) for r in found.collect()) == _brute_audit([(i, text, part) for i, (text, part, _) in enumerate(rows)], labels)


def test_filter_audit_of_odd_and_empty_tables(spark, odd_documents):
    labels = spark.createDataFrame([(4, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(odd_documents, labels)
    last = found.where("filter_order = 'EDCBA' and step = 1").collect()
    # A null text equals an empty one, and the repeated row is a copy.
    assert [(r["kept"], r["removed"], r["good_lost"]) for r in last] == [(6, 2, 1)]
    assert filter_audit.audit_filters(odd_documents.limit(0), labels).count() == 0


def _brute_links(texts, percent):
    sets, group = [], list(range(len(texts)))
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in range(12):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


@pytest.mark.parametrize("percent, lot", [(90, 1024), (90, 8), (75, 64)])
def test_similarity_join_equals_brute_force(documents, monkeypatch, percent, lot):
    monkeypatch.setattr(similarity_join, "LOT", lot)
    draw = random.Random(percent + lot)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    texts = []
    for size, copies in [(4, 3), (9, 4), (12, 30), (40, 40), (150, 90), (700, 12)]:
        base = [word() for _ in range(size)]
        texts.append(" ".join(base))
        for _ in range(copies):
            copy = list(base)
            for place in draw.sample(range(size), draw.randint(0, max(1, size // 35))):
                copy[place : place + 1] = [word() for _ in range(draw.randint(0, 2))]
            texts.append(" ".join(copy).upper())
    draw.shuffle(texts)
    texts += [None, "", "one", "One", texts[0]]
    found = similarity_join.join_similar(documents(*texts), percent)
    assert sorted(tuple(r) for r in found.collect()) == _brute_links(texts, percent)


def test_similarity_join_finds_links_behind_wrong_guesses(documents, monkeypatch):
    """If groups count as joined after one pair that is no link, the links left out are found later."""
    monkeypatch.setattr(similarity_join, "TRIES", 1)
    monkeypatch.setattr(similarity_join, "MORE_TRIES", 2)
    monkeypatch.setattr(similarity_join, "LEAST_BITS", 64)
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    original, texts = [word() for _ in range(60)], []
    for _ in range(60):
        copy = list(original)
        for place in draw.sample(range(60), 3):
            copy[place] = word()
        texts.append(" ".join(copy))
    found = similarity_join.join_similar(documents(*texts), 80)
    assert sorted(tuple(r) for r in found.collect()) == _brute_links(texts, 80)


def test_sets_within_the_bound_share_a_block():
    for percent in (60, 80, 90, 95):
        bands = similarity_join.Bands(percent)
        for size in range(1, 3000, 7):
            for other in range(size, size * 100 // percent + 1):
                common = set(bands.of(size)) & set(bands.of(other))
                differing = (size + other) * (100 - percent) // (100 + percent)
                assert any(bands.blocks(band) > differing for band in common)


def test_similarity_join_of_odd_and_empty_tables(odd_documents):
    found = similarity_join.join_similar(odd_documents).collect()
    assert len(found) == 7 and all(r["component_id"] == r["doc_id"] for r in found)
    assert similarity_join.join_similar(odd_documents.limit(0)).count() == 0
