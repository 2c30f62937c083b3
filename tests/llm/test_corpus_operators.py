"""Operators that compare documents with each other, against brute force."""

from __future__ import annotations

import random
import time
from collections import Counter
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from isotherm.llm import line_dedup, mixing, near_dedup, similarity_join, vector_forest
from isotherm.llm.components import connected_components
from isotherm.llm.storage import stored


def _shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {path.name for folder in folders for path in Path(folder).rglob("shuffle_*")}


def test_stored_steps_delete_the_shuffle_files_of_earlier_ones(spark):
    before, rows = _shuffle_files(spark), spark.range(1000).selectExpr("id % 10 as k")
    rows = stored(rows.groupBy("k").count())
    first = _shuffle_files(spark) - before
    for _ in range(2):
        rows = stored(rows.groupBy("k").agg(F.sum("count").alias("count")))
    until = time.time() + 20
    while (left := _shuffle_files(spark) & first) and time.time() < until:
        time.sleep(0.1)
    assert first and not left
    assert sorted(map(tuple, rows.collect())) == [(k, 100) for k in range(10)]


def _sized(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, size long, members array<string>")


def test_targets_share_the_excess():
    assert mixing.targets_by_weight({"a": 10, "b": 90}, {"a": 1, "b": 1}) == {"a": 30.0, "b": 70.0}


def test_plan_is_the_cheapest_of_all_that_take_most():
    draw = random.Random(9)
    choices = [("a",), ("b",), ("a", "b"), ("c",), ("c", "d")]
    for _ in range(60):
        sizes = {pattern: draw.randint(0, 3) for pattern in draw.sample(choices, 3)}
        targets = {source: draw.randint(0, 6) for pattern in sizes for source in pattern}

        def worth(taken):
            """Words taken and what their repeats cost, or nothing if the sources can't hold them."""
            for group in product([0, 1], repeat=len(targets)):
                inside = {s for s, chosen in zip(targets, group, strict=True) if chosen}
                if sum(t for p, t in taken.items() if inside.issuperset(p)) > sum(targets[s] for s in inside):
                    return None
            repeats = (divmod(t, sizes[p]) if sizes[p] else (0, 0) for p, t in taken.items())
            cost = sum(sizes[p] * sum(k * k for k in range(whole)) + rest * whole**2 for p, (whole, rest) in zip(taken, repeats, strict=True))
            return sum(taken.values()), -cost

        every = (dict(zip(sizes, t, strict=True)) for t in product(*(range(3 * n + 1) for n in sizes.values())))
        assert worth(mixing.plan_patterns(sizes, targets)) == max(filter(None, map(worth, every)))


def test_many_sources_without_overlap_are_planned_apart():
    sizes = {(i,): i for i in range(20_000)}
    assert mixing.plan_patterns(sizes, {i: 2 * i for i in range(20_000)}) == {(i,): 2 * i for i in range(20_000)}
    chain = {(i, i + 1): 1 for i in range(50)} | {(100,): 1}
    assert sorted(map(len, mixing._connected(chain))) == [1, 50]


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(6)
    rows = [(i, draw.randint(0, 40), [draw.choice(["a", "b", "c", None])]) for i in range(3000)]
    found = mixing.mix_sources(_sized(spark, rows)).collect()
    taken, target = Counter(), {}
    for row in found:
        assert row["taken"] <= 3 * row["size"] and (row["size"] == 0 or row["taken"] % row["size"] == 0)
        taken[row["members"][0]] += row["taken"]
        target[row["members"][0]] = row["targets"][0]
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)
    assert {tuple(r)[0::5] for r in mixing.mix_sources(_sized(spark, rows)).collect()} == {tuple(r)[0::5] for r in found}


@pytest.mark.parametrize("seed", range(3))
def test_a_very_long_document_leaves_no_gap(spark, seed):
    rows = [(i, 10, ["a"]) for i in range(4000)] + [(i, 12_000, ["a"]) for i in range(4000, 4004)] + [(5000, 40_000, ["b"])]
    found = mixing.mix_sources(_sized(spark, rows), {"a": 5, "b": 3}, seed).where("members[0] = 'a'").collect()
    assert abs(sum(r["taken"] for r in found) - found[0]["targets"][0]) <= 10


def test_overlapping_sources_share_documents(spark):
    rows = [(i, 10, ["a", "b"] if i < 50 else ["b"]) for i in range(100)]
    found = mixing.mix_sources(_sized(spark, rows), {"a": 1, "b": 1}).collect()
    assert sum(r["taken"] for r in found) == 1500
    assert mixing.mix_sources(_sized(spark, [(1, 0, None), (None, None, [])])).count() == 2
    assert mixing.mix_sources(_sized(spark, [])).count() == 0


def _brute_lines(texts, least):
    """Remove every line in a run of `least` words or more that was seen before."""
    seen, out = set(), []
    for text in texts:
        lines, gone = [x for x in (text or "").split("\n") if x.strip()], set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if len(" ".join(lines[a:b]).split()) >= least:
                    run = tuple(lines[a:b])
                    gone |= set(range(a, b)) if run in seen else set()
                    seen.add(run)
        out.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text)
    return out


@pytest.mark.parametrize("least", [1, 4, 9])
def test_line_dedup_equals_brute_force(documents, least):
    draw = random.Random(least)
    texts = ["\n".join(draw.choices(["a", "b b", "c c c", "d", "", "e e"], k=draw.randint(0, 12))) for _ in range(40)] + [None]
    rows = line_dedup.dedup_lines(documents(*texts), least).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == _brute_lines(texts, least)


def test_line_dedup_keeps_odd_rows(odd_documents):
    found = line_dedup.dedup_lines(odd_documents)
    assert found.columns == [*odd_documents.columns, "removed_lines"]
    assert found.count() == 8 and {r["removed_lines"] for r in found.collect()} == {0}


def test_components(spark):
    draw = random.Random(9)
    links = [(draw.randint(0, 300), draw.randint(0, 300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 440)]
    group = {x: x for link in links for x in link}
    for _ in range(60):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {x: found.get(x, x) for x in group} == group


def _brute_groups(texts, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if (sets[a] & sets[b]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in range(12):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicates_equal_brute_force(documents):
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(draw.choice([3, 60, 150]))]
        texts.append(" ".join(base))
        for _ in range(draw.choice([0, 2, 30])):
            copy = list(base)
            copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy).upper())
    draw.shuffle(texts)
    texts += [None, "", texts[0]]
    rows = near_dedup.near_duplicates(documents(*texts), 85).orderBy("doc_id").collect()
    assert [r["component_id"] for r in rows] == _brute_groups(texts, 85)
    assert all(r["kept"] == (r["component_id"] == r["doc_id"]) for r in rows)


def test_near_duplicates_find_twins_in_a_crowd(documents):
    """Hundreds of texts that are nearly similar enough to each other hide the one that is."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    original, texts = [word() for _ in range(100)], []

    def changed(text, times):
        copy = list(text)
        for place in draw.sample(range(5, 95), times):
            copy[place] = word()
        return copy

    for _ in range(250):
        one = changed(original, 3)
        texts += [" ".join(one), " ".join(changed(one, 4))]
    draw.shuffle(texts)
    rows = near_dedup.near_duplicates(documents(*texts), 65).orderBy("doc_id").collect()
    assert [r["component_id"] for r in rows] == _brute_groups(texts, 65)


def test_near_duplicates_compare_a_crowd_once(documents, monkeypatch):
    """Texts that seem close in their sketches, but are not, need no second search once all were confirmed."""
    searches, open_lots = [], similarity_join._open_lots
    monkeypatch.setattr(similarity_join, "_open_lots", lambda *args: searches.append(1) or open_lots(*args))
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    original, texts = [word() for _ in range(1154)], []
    for i in range(30):
        copy = list(original)
        # Two copies differ in 60 runs of words; linked ones of this size differ in 58 at most.
        for place in range(30 * i + 10, 30 * i + 40, 10):
            copy[place] = word()
        texts.append(" ".join(copy))
    rows = near_dedup.near_duplicates(documents(*texts), 95).orderBy("doc_id").collect()
    assert [r["component_id"] for r in rows] == _brute_groups(texts, 95) == list(range(30))
    assert len(searches) == 1


def test_near_duplicates_link_a_group_across_partitions(spark, documents):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    original = [word() for _ in range(200)]
    texts = [" ".join(original)]
    for _ in range(600):
        copy = list(original)
        for place in draw.sample(range(5, 195), 3):
            copy[place] = word()
        texts.append(" ".join(copy))
    settings = {"spark.sql.shuffle.partitions": "72", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = near_dedup.near_duplicates(documents(*texts), 80).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r["component_id"] for r in rows} == {0}


def test_near_duplicates_of_odd_and_empty_tables(odd_documents):
    assert near_dedup.near_duplicates(odd_documents).count() == 7
    assert near_dedup.near_duplicates(odd_documents.limit(0)).count() == 0


def test_nearest_vectors(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((1200, 16))
    vectors[600:700] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_forest.nearest_vectors(table, table.where("vec_id % 20 = 0")).collect()
    units, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    for query in range(0, 1200, 20):
        score = units @ units[query]
        score[query] = -2
        best = np.lexsort((np.arange(1200), -score.round(9)))[:5]
        own = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [rank for rank, _ in own] == [1, 2, 3, 4, 5]
        hits += len({v for _, v in own} & set(best.tolist()))
    assert hits >= 0.9 * 300
    assert sorted(r["vec_id"] for r in found if r["query_id"] == 0) == [600, 601, 602, 603, 604]
    assert vector_forest.nearest_vectors(table.limit(0), table).count() == 0


@pytest.mark.parametrize("size", [2, 6, 32])
def test_nearest_vectors_of_small_tables(spark, size):
    vectors = np.random.default_rng(size).standard_normal((size, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vector_forest.nearest_vectors(table, table).collect()
    for query in range(size):
        assert sorted(r["rank"] for r in found if r["query_id"] == query) == list(range(1, min(5, size - 1) + 1))


def test_pipeline_keeps_clean_documents(spark, documents, scratch):
    draw = random.Random(12)
    text = lambda: " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(80))
    rows = [text() for _ in range(30)]
    near = rows[3].split()
    near[40] = "changed"
    docs = documents(*rows, rows[5], " ".join(near), "1234 5678", None)
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(30))
    encoded = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in encoded.collect()} == set(range(30))


def test_pipeline_drops_near_copies_that_are_no_neighbours(spark, documents, scratch, monkeypatch):
    # No signature agrees in more bytes than it has, so neighbours give no pair.
    monkeypatch.setattr(near_dedup, "_least_agreement", lambda percent: near_dedup.HASHES + 1)
    draw = random.Random(14)
    texts = [["".join(draw.choices("abcdefghij", k=5)) for _ in range(80)] for _ in range(12)]
    copies = [[*words[:40], "changed", *words[41:]] for words in texts[:8]]
    docs = documents(*map(" ".join, texts + copies))
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_one_of_similar(spark, docs, scratch).collect()) == list(range(12))


def _stages(spark, docs, folder, number):
    for _, stage in corpus_pipeline.STAGES[:number]:
        docs = stage(spark, docs, folder)
    return docs


def test_pipeline_without_labels_keeps_every_language(spark, documents, scratch):
    docs = documents(("some words in a language", None, "web"), ("слова на другом языке", None, "web"), ("12 34 !", None, "web"))
    assert sorted(r["doc_id"] for r in _stages(spark, docs, scratch, 1).collect()) == [0, 1]


def test_pipeline_keeps_rows_without_an_id(spark, documents, scratch):
    draw = random.Random(4)
    texts = [" ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(60)) for _ in range(8)]
    docs = documents(*texts).selectExpr("if(doc_id < 3, null, doc_id) as doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert {r["text"] for r in _stages(spark, docs, scratch, 4).collect()} == set(texts)
    assert len([r for r in corpus_pipeline.run(spark, scratch).collect() if r["doc_id"] is None]) == 3


def test_pipeline_keeps_one_of_repeated_rows(spark, documents, scratch):
    docs = documents("one two three four five six", "seven eight nine ten eleven twelve")
    docs = docs.union(docs.where("doc_id = 1"))
    assert sorted(r["doc_id"] for r in _stages(spark, docs, scratch, 3).collect()) == [0, 1]


def test_pipeline_of_odd_and_empty_tables(spark, odd_documents, scratch):
    docs = odd_documents.selectExpr("*", "1 as removed_lines", "'x' as size", "2 as taken", "3 as component", "4 as __time")
    kept = _stages(spark, docs, scratch, 4)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, 4, 5, 6}
    assert _stages(spark, docs.limit(0), scratch, 5).count() == 0
