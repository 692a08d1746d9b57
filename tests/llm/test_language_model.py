import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinecat.llm.language_model import _chunks, _gram_counts, pack_totals, score_texts, scored_documents, unpack_totals


def _tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("chunk_bytes", [8 << 20, 3000])
def test_counts_and_base_scores_are_exact(spark, data_root, monkeypatch, chunk_bytes):
    monkeypatch.setattr("cinecat.llm.language_model.CHUNK_BYTES", chunk_bytes)
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(60).collect()]
    docs += [(None, None), (1000, ""), (1000, ""), (1001, "É é A a"), (1002, "the " * 20_000)]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    training = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True))
    counts = Counter(t for i, text in docs if i is None or i % 3 for t in _tokens(text))
    total, known = sum(counts.values()), len(counts)
    expected = []
    for i, text in docs:
        tokens = _tokens(text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (known + 1))) for t in tokens)
        expected.append((str(i), len(tokens), sum(counts[t] > 0 for t in tokens), total, round(base, 4)))
    rows = score_texts(df, training).collect()
    assert sorted((str(r["doc_id"]), *r[2:5], round(r["base_score"], 4)) for r in rows) == sorted(expected)
    assert all(r["score"] < 0 for r in rows)


def test_held_out_texts_are_likelier_than_by_word_counts(spark, data_root):
    rows = [r for r in scored_documents(spark, f"{data_root}/sf0.1").collect() if r["held_out"]]
    assert sum(r["score"] for r in rows) > 0.97 * sum(r["base_score"] for r in rows)


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [r["n_known"] for r in score_texts(df, F.lit(False)).collect()] == [0]
    assert score_texts(df.limit(0), F.lit(True)).count() == 0


def test_scores_equal_a_plain_mixture(spark, monkeypatch):
    weights = np.tile([0.6, 0.3, 0.1], (65, 1))
    monkeypatch.setattr("cinecat.llm.language_model.learn_weights", lambda evidence, known: weights)
    texts = ["a b a b c", "b a", "a", "", "c d e", "A b"]
    words, pairs = Counter(), Counter()
    for text in texts[:4]:
        tokens = _tokens(text)
        words.update(tokens)
        pairs.update(zip([None, *tokens], tokens, strict=False))
    total, known = sum(words.values()), len(words)

    def score(text):
        tokens = _tokens(text)
        shares = ((pairs[p, t] / max(words[p], 1), words[t] / total, 1 / (known + 1)) for p, t in zip([None, *tokens], tokens, strict=False))
        return sum(math.log10(0.6 * a + 0.3 * b + 0.1 * c) for a, b, c in shares)

    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in score_texts(df, F.col("doc_id") < 4).collect():
        assert r["score"] == pytest.approx(score(texts[r["doc_id"]]))


def test_totals_above_32_bits():
    for counts in ([], [1, 2**32 - 1], [3, 2**32, 2**40]):
        assert unpack_totals(pack_totals(np.array(counts, float)), len(counts)).tolist() == counts


def test_a_chunk_sends_no_more_rows_than_it_has_grams(spark):
    chunks = _chunks(spark.createDataFrame([(1, True, "a b c")], "doc_id long, training boolean, text string"))
    assert _gram_counts(chunks, 100_000).count() <= 8  # three words, an end, and the pairs that they make
