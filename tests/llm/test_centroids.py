import hashlib
import math

import numpy as np
import pytest

from cinecat.llm.centroids import Centroids, clustered_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def _clusters(rows):
    kept = {}
    for vec_id, vector, *_ in rows:
        if vector and len(vector) == 64 and all(x is not None and math.isfinite(x) for x in vector):
            kept.setdefault(vec_id, []).append([math.floor(64 * float(np.float32(x))) for x in vector])
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    points = [(i, v) for i in order for v in sorted(kept[i])]
    centroids = [v for _, v in points[:16]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(3):
        members = {}
        for _, v in points:
            members.setdefault(nearest(v)[1], []).append(v)
        for k, vectors in members.items():
            centroids[k] = [sum(column) // len(vectors) for column in zip(*vectors, strict=True)]
    found = [(i, *nearest(v)) for i, v in points]
    inertia = {k: sum(d for _, d, j in found if j == k) for *_, k in found}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, inertia[k], sum(inertia.values()), digest[k]) for i, d, k in found)


def _vectors(n, spread=1.0):
    rng = np.random.default_rng(n)
    centers = rng.normal(size=(7, 64))
    return [(i, (centers[i % 7] + spread * rng.normal(size=64)).tolist(), 1, "x") for i in range(n)]


@pytest.mark.parametrize(
    "rows",
    [
        _vectors(400),
        _vectors(60, 0.0),  # seven different vectors only, so centroids tie and some stay empty
        _vectors(5),
        _vectors(40)
        + [(900, None, 1, "x"), (901, [], 1, "x"), (902, [0.5] * 63, 1, "x"), (903, [0.5] * 65, 1, "x"), (904, [None] + [0.5] * 63, 1, "x")]
        + [(905, [float("nan")] + [0.5] * 63, 1, "x"), (906, [float("-inf")] + [0.5] * 63, 1, "x"), (907, [-1000.25] * 64, None, None)] * 2,
    ],
)
def test_equals_plain_clustering(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    assert sorted(map(tuple, clustered_embeddings(spark, scratch).collect())) == _clusters(rows)


def test_search_is_exact_and_skips_most_distances():
    rng = np.random.default_rng(3)
    centers = rng.integers(-60, 60, (200, 1)) + rng.integers(-9, 9, (200, 64))
    x = centers[rng.integers(0, 200, 3000)] + rng.integers(-3, 4, (3000, 64))
    cluster, distance, computed = Centroids(centers).nearest(x)
    full = ((x[:, None, :] - centers) ** 2).sum(axis=2)
    assert (cluster == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()
    assert computed < 0.1 * full.size


def test_no_usable_vector(spark, scratch):
    spark.createDataFrame([(1, None, 1, "x"), (2, [1.0], 1, "x")], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    assert clustered_embeddings(spark, scratch).count() == 0
