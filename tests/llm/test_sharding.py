import random
from collections import Counter
from math import comb
from zlib import crc32

from cinecat.llm import sharding
from cinecat.llm.sharding import communication_matrix, hypergeometric, sharded_documents, shuffle_into_shards


def test_draws_follow_the_hypergeometric_distribution():
    rng, n = random.Random(1), 40_000
    for good, bad, draws in ((7, 5, 6), (3, 20, 9), (30, 4, 12)):
        seen = Counter(hypergeometric(rng, good, bad, draws) for _ in range(n))
        for k in range(draws + 1):
            share = comb(good, k) * comb(bad, draws - k) / comb(good + bad, draws)
            assert abs(seen[k] / n - share) < 0.012
    assert hypergeometric(rng, 0, 5, 3) == 0 and hypergeometric(rng, 5, 0, 3) == 3


def test_matrix_keeps_both_margins():
    sources, targets = [10**9, 0, 17, 5 * 10**8], [3 * 10**8] * 5 + [17]
    matrix = communication_matrix(random.Random(2), sources, targets)
    assert [sum(r) for r in matrix] == sources and [sum(c) for c in zip(*matrix, strict=True)] == targets


def test_shards_are_exact_and_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr("cinecat.llm.sharding.BLOCK_ROWS", 20)
    rows = [(i % 900, None if i % 7 else "t", "x") for i in range(1003)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5)
    out = shuffle_into_shards(df, 10)
    assert out.columns == ["doc_id", "text", "shard", "slot"]
    found = out.collect()
    assert Counter((r[0], r[1]) for r in found) == Counter(r[:2] for r in rows)
    slots = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(10)}
    assert sorted(map(len, slots.values())) == [100] * 7 + [101] * 3
    assert all(v == list(range(len(v))) for v in slots.values())


def test_every_row_may_land_anywhere(spark):
    df = spark.range(4, numPartitions=2)
    seen = Counter()
    for seed in range(40):
        seen.update((r["id"], r["shard"], r["slot"]) for r in shuffle_into_shards(df, 2, seed).collect())
    assert len(seen) == 16 and max(seen.values()) < 25


def test_shards_hold_whole_documents(spark, sf001, monkeypatch):
    dealt = []
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda *args: dealt.append(shuffle_into_shards(*args)) or dealt[0])
    found = sharded_documents(spark, sf001, 7).collect()
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert dealt[0].columns == [*docs.columns, "shard", "slot"]
    texts = Counter((r["doc_id"], len((r["text"] or "").encode()) + 16, crc32((r["text"] or "").encode())) for r in docs.collect())
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == texts


def test_fewer_rows_than_shards(spark):
    assert shuffle_into_shards(spark.range(0), 3).count() == 0
    assert sorted(r["shard"] for r in shuffle_into_shards(spark.range(2), 3).collect()) == [0, 1]
