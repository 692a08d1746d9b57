import random
from itertools import combinations

import numpy as np
import pytest

from cinecat.llm.near_dedup import drop_near_duplicates, linked_groups, near_duplicates, super_minhash


def _set(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if len(words) < width:
        return {tuple(words)} - {()}
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def _brute_force(docs, width):
    sets = {i: _set(t, width) for i, t in docs}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def _made_up_docs():
    """Invented texts: families of edited copies, exact copies, short and empty ones."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    docs = [None, "", " \t\n", "one", "ONE", "one two", "one two three four", "été Été", "a b c d e f g"]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(20, 150))
        for _ in range(rng.randint(1, 25)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            docs.append(" ".join(copy))
    docs.append("x " * 30_000)
    return list(enumerate(docs))


@pytest.mark.parametrize("width", [4, 5])
def test_groups_equal_brute_force(spark, width):
    docs = _made_up_docs()
    df = spark.createDataFrame([(i, t, "extra") for i, t in docs], "doc_id long, text string, band string")
    found = near_duplicates(df, width=width).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert {tuple(r) for r in found} == _brute_force(docs, width)


def test_large_groups_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("cinecat.llm.near_dedup.BLOCK_SHINGLES", 500)
    docs = _made_up_docs()
    df = spark.createDataFrame(docs, "doc_id long, text string")
    found = near_duplicates(df).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert {tuple(r) for r in found} == _brute_force(docs, 5)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, "b"), (2, text + " more", "a"), (2, text + " more", "a"), (None, text, None), (9, "else", None), (None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, key string")
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[4], rows[5]], key=str)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 60_000).astype(np.uint64)
    errors = []
    for size in (5, 40, 600):
        for i in range(40):
            own = pool[i * 1000 : i * 1000 + size]
            other = np.concatenate([own[: size * 3 // 4], pool[50_000 : 50_000 + size // 4]])
            a, b = super_minhash([np.unique(own), np.unique(other)], 125)
            errors.append((a == b).mean() - len(np.intersect1d(own, other)) / len(np.union1d(own, other)))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.05


def test_linked_groups_of_nothing():
    assert linked_groups([], 80).tolist() == []


def test_linked_groups_equal_brute_force():
    rng = np.random.default_rng(5)
    for percent in (50, 80, 100):
        base = [np.unique(rng.integers(0, 60, rng.integers(1, 30)).astype(np.uint64)) for _ in range(25)]
        sets = base + [np.unique(np.append(s[rng.random(len(s)) < 0.95], np.uint64(rng.integers(0, 60)))) for s in base * 6]
        sets = [np.zeros(0, np.uint64), *sets]
        texts = [set(s.tolist()) for s in sets]
        group = list(range(len(sets)))
        for a, b in combinations(range(1, len(sets)), 2):
            if 100 * len(texts[a] & texts[b]) >= percent * len(texts[a] | texts[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
        assert linked_groups(sets, percent).tolist() == [-1, *group[1:]]


def test_a_crowd_of_loosely_alike_sets_is_not_compared_pair_by_pair():
    # Every set shares 14 of its 20 shingles with all others; each has one close copy.
    n = 100_000
    own = np.arange(100, 100 + 6 * n, dtype=np.uint64).reshape(n, 6)
    sets = list(np.hstack([np.tile(np.arange(14, dtype=np.uint64), (n, 1)), own]))
    copies = [s.copy() for s in sets]
    for i, s in enumerate(copies):
        s[-1] = 10**9 + i
    assert linked_groups(sets + copies, 80).tolist() == list(range(n)) * 2
