"""Names spelled alike, influence of actors, and master records, each against a plain computation."""

import collections
import itertools
import os
import random
import re
import unicodedata

import numpy as np
import pytest

from cinecat.operators.spelling import similar_texts
from cinecat.plans.master_records import catalog_master_run_job
from cinecat.plans.people import actor_influence_job, person_name_variants_job
from cinecat.schema import TITLE_COLUMNS
from cinecat.sources.storage import read_table


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _close(names):
    pairs = ((a, b) for a, b in itertools.combinations(sorted(names, key=str.encode), 2) if abs(len(a) - len(b)) <= 2)
    return {(a, b, d) for a, b in pairs if (d := _distance(a, b)) <= 2}


def test_close_texts_of_all_lengths(spark):
    rng, texts = random.Random(2), {"", "a", "ab", "xyz", "é", "𝄞a"}
    for length in [3, 8, 20, 46, 47, 48, 49, 50, 51, 90, 400] * 4:
        text = "".join(rng.choice("abé ") for _ in range(length))
        texts.add(text)
        for _ in range(4):
            near = list(text)
            for _ in range(rng.randrange(1, 4)):
                at = rng.randrange(len(near) + 1)
                near[at : at + rng.randrange(2)] = rng.choice(["", "z", "𝄞"])
            texts.add("".join(near))
    found = similar_texts(spark.createDataFrame([(t,) for t in texts] * 2 + [(None,)], "text string"))
    assert {tuple(r) for r in found.collect()} == _close(texts)


def _plain(text):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", text or "").lower().strip())


@pytest.fixture(params=["sf0.001", "odd"])
def catalog(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    return path, [r.asDict() for r in read_table(spark, path, "catalog").collect()]


def test_name_variants(spark, catalog):
    path, rows = catalog
    titles = collections.defaultdict(set)
    for r in rows:
        for name in re.split("[,|]", f"{r['Director'] or ''},{r['Cast'] or ''}"):
            if name.strip() != "\\N" and _plain(name):
                titles[_plain(name)].add(r["ID"])
    number = {name: len(ids - {None}) for name, ids in titles.items()}
    expected = {(a, b, d, number[a], number[b]) for a, b, d in _close(number)}
    found = person_name_variants_job(spark, path).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_influence_solves_the_equations(spark, catalog):
    path, rows = catalog
    casts = [sorted({n.strip() for n in re.split("[,|]", c[4] or "")} - {"", "\\N"}) for c in {tuple(r[c] for c in TITLE_COLUMNS) for r in rows}]
    actors = {name: i for i, name in enumerate(sorted({n for cast in casts for n in cast}))}
    bonds = np.zeros((len(actors),) * 2)
    for cast in casts:
        for a, b in itertools.permutations(cast, 2):
            bonds[actors[a], actors[b]] += 1
    exact = np.linalg.solve(np.eye(len(actors)) - 0.85 * bonds / np.maximum(bonds.sum(axis=0), 1), np.full(len(actors), 0.15))
    found = actor_influence_job(spark, path).collect()
    assert {r["actor"] for r in found} == actors.keys() and len(found) == len(actors)
    for r in found:
        i = actors[r["actor"]]
        assert r["partners"] == np.count_nonzero(bonds[i]) and r["influence"] == pytest.approx(exact[i], rel=1e-4)


def test_master_records(spark, scratch, catalog):
    path, rows = catalog
    records = {tuple(r[c] for c in TITLE_COLUMNS) for r in rows if r["ID"] is not None}
    work = {r[0]: r[0] for r in records}

    def find(x):
        while work[x] != x:
            x = work[x]
        return x

    keys = {}
    for r in records:
        for director in (r[3] or "").split(","):
            key = (_plain(r[2]), _plain(r[1]), _plain(director))
            if all(key):
                low, high = sorted((find(keys.setdefault(key, r[0])), find(r[0])), key=str.encode)
                work[high] = low
    members = collections.defaultdict(list)
    for r in records:
        members[find(r[0])].append(r)
    expected = set()
    for master, found in members.items():
        values = []
        for column in list(zip(*found, strict=True))[1:]:
            counts = collections.Counter(v for v in column if v is not None)
            values.append(min(counts, key=lambda v: (-counts[v], v.encode())) if counts else None)
        expected.add((master, tuple(sorted({r[0] for r in found}, key=str.encode)), *values))
    found = catalog_master_run_job(spark, path, f"{scratch}/out").collect()
    assert {(r[0], tuple(r[1]), *r[2:]) for r in found} == expected and len(found) == len(expected)
    assert dict(map(tuple, spark.read.parquet(f"{scratch}/out/ids").collect())) == {i: find(i) for i in work}
