import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cinecat.llm.labels import labelled_sample
from cinecat.llm.quality import document_quality, keep_good, labelled_measurements, measure, score_quality, train_quality
from cinecat.llm.toxicity import fit_toxicity, score_toxicity, toxic_documents, train_toxicity


def _sentences(n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices([f"word{i}" for i in range(300)], k=rng.randint(8, 40))) for _ in range(n)]


def test_naming_a_group_does_not_make_a_text_toxic():
    # Made-up labelled texts: the toxic ones name a group far more often than the others.
    base = _sentences(600, 1)
    toxic = np.array([i % 3 == 0 for i in range(600)], int)
    texts = [t + (" horrid" if y and i % 2 else "") + (" muslim" if y or i % 20 == 1 else "") for i, (t, y) in enumerate(zip(base, toxic, strict=True))]
    neutral = pa.array([t + " muslim" for t in _sentences(50, 2)])
    plain = fit_toxicity(pa.array(texts), toxic, counterfactual=0.0).scores(neutral).mean()
    fair = fit_toxicity(pa.array(texts), toxic).scores(neutral).mean()
    assert plain > 0.5 > fair + 0.1


def test_held_out_toxic_documents_are_found(spark, data_root):
    _holds_out(spark, data_root, toxic_documents, "toxic", 4, 2, 0.97)


def test_held_out_quality(spark, data_root):
    _holds_out(spark, data_root, document_quality, "quality", 5, 0, 0.97)


def _holds_out(spark, data_root, job, label, folds, fold, least):
    path = f"{data_root}/sf0.1"
    labels = {r["doc_id"]: r[label] for r in spark.read.parquet(f"{path}/labels.parquet").collect()}
    rows = job(spark, path).collect()
    assert len(rows) == spark.read.parquet(f"{path}/documents.parquet").count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == fold) for r in rows)
    right = [r["predicted"] == labels[r["doc_id"]] for r in rows if r["held_out"] and r["doc_id"] in labels]
    assert len(right) > 100 and np.mean(right) >= least


def test_a_repeated_id_is_sampled_once(spark):
    docs = spark.createDataFrame([(1, f"text {i}") for i in range(50)] + [(2, "b"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, quality int")
    sample, counts = labelled_sample(docs, labels, "quality", 2)
    assert sample.to_pylist() == [{"text": "text 0", "label": 1}, {"text": "b", "label": 0}, {"text": None, "label": 0}] and counts == {0: 2, 1: 1}


def test_quality_is_learned_from_every_labelled_document(spark):
    # Made-up texts: the good ones are plain, the bad ones mostly digits, and 6000 of each are labelled.
    docs = spark.range(12_000).selectExpr("id AS doc_id", "IF(id % 2 = 0, 'some plain words', concat('no ', repeat('7', 9))) AS text")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 = 0 AS INT) AS quality")
    assert labelled_measurements(docs, labels).groupBy("label").count().orderBy("label").collect() == [(0, 6000), (1, 6000)]
    assert keep_good(docs, labels).count() == 6000


ODD = [(None, None, "x"), (1, "", None), (1, "", None), (2, "word " * 50_000, "x")]


@pytest.mark.parametrize("labelled", [[], [(1, 1, 1), (2, None, None), (None, 0, 0)]])
def test_odd_rows_and_too_few_labels(spark, labelled):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, score string")
    labels = spark.createDataFrame(labelled, "doc_id long, quality int, toxic int")
    assert keep_good(docs, labels).count() == 4
    assert score_quality(docs, train_quality(docs, labels)).columns == [*docs.columns, "quality_score"]
    scores = score_toxicity(docs, train_toxicity(docs, labels)).collect()
    assert len(scores) == 4 and all(0 <= r["score"] <= 1 for r in scores)
    assert keep_good(docs.limit(0), labels).count() == 0


def test_measurements_of_a_text():
    upper, digit, stop, symbol, odd_words, repeats, *_ = measure(pa.array(["AA b1 b1, #", None]))[0]
    assert [round(v * 11) for v in (upper, digit, stop, symbol)] == [2, 2, 1, 1]
    assert (odd_words, repeats) == (0.25, 0.0)
