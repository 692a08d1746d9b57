from collections import Counter

import pytest

from cinecat.llm import mixing
from cinecat.llm.mixing import _block_takes, draw_takes, mix_into_shards, mix_sources, mixed_documents, source_targets


def test_targets_are_shared_by_weight_up_to_a_limit():
    sources = source_targets({"b": 100, None: 1000, "a": 10, "c": 890})
    assert [s.name for s in sources] == ["a", "b", "c", None]
    assert [round(s.target, 6) for s in sources] == [30, 300, pytest.approx(1670 / 6), pytest.approx(1670 * 5 / 6)]
    assert source_targets({}) == [] and source_targets({"a": 0})[0].target == 0


def test_each_pass_takes_every_block_once(spark):
    sources = source_targets({"a": 128 * 37, "b": 128 * 512, "c": 5})
    uses = Counter()
    for r in _block_takes(spark, sources, 7, 1).collect():
        uses[r["source"], len(r["takes"])] += 1
    for i, s in enumerate(sources):
        full, rest = divmod(s.takes, s.blocks)
        assert uses[i, full + 1] == rest and (not full or uses[i, full] == s.blocks - rest)


def test_shards_hold_the_blocks_that_they_drew(spark):
    lengths = {"a": [700, 1, 90, 2000], "b": [300, 0, 5000], None: [40]}
    rows = []
    for source, sizes in lengths.items():
        at = 0
        for n in sizes:
            rows.append((" ".join(f"w{i}" for i in range(at, at + n)), source))
            at += n
    docs = spark.createDataFrame(rows, "text string, source string").coalesce(1)
    blocks = {}
    for r in mix_into_shards(docs, 5, 3).orderBy("from").collect():
        blocks.setdefault((r["shard"], r["source"], r["take"]), []).extend(int(w[1:]) for w in r["text"].split(" "))
    sources = source_targets({s: sum(n) for s, n in lengths.items()})
    drawn = Counter()
    for shard, i, _, n in draw_takes(sources, 5, 3):
        drawn[shard, sources[i].name] += n
    assert Counter((shard, source) for shard, source, _ in blocks) == drawn
    for (_, source, _), words in blocks.items():
        first, size = min(words), sum(lengths[source])
        assert first % 128 == 0 and sorted(words) == list(range(first, min(first + 128, size)))


def test_sources_meet_their_targets(spark, data_root):
    rows = mixed_documents(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").count()
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    targets, taken = {}, Counter()
    for r in rows:
        key = r["source_size"], r["target"]
        targets[key] = r["target"]
        taken[key] += r["taken"]
    assert all(abs(taken[k] - t) <= 0.02 * t + 128 for k, t in targets.items())
    assert sorted(map(tuple, mixed_documents(spark, f"{data_root}/sf0.01").collect())) == sorted(map(tuple, rows))


def test_taken_words_are_counted_in_the_mix(spark, sf001, monkeypatch):
    build = mixing._taken_blocks
    assert any(r["taken"] for r in mixed_documents(spark, sf001).collect())
    monkeypatch.setattr(mixing, "_taken_blocks", lambda *args: build(*args).limit(0))
    rows = mixed_documents(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count() and not any(r["taken"] for r in rows)


def test_documents_taken_whole_keep_their_text(spark):
    rows = [(1, "a  b\nc", "s", 1), (2, None, "s", 1), (3, "", None, 1), (4, "w " * 5000, None, 1), (5, "x y", "t", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, row int")
    out = mix_sources(df)
    assert out.columns == df.columns
    texts = {i: [r["text"] for r in out.collect() if r["doc_id"] == i] for i in range(1, 6)}
    assert texts[2] == texts[3] == [] and set(texts[1]) == {"a  b\nc"}
    assert all(set(t.split()) == {"w"} for t in texts[4]) and texts[4]
    assert mix_sources(df.limit(0)).count() == 0
