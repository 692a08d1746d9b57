import hashlib
import random

from pyspark.sql import functions as F

from cinecat.llm.fingerprints import fingerprint, fingerprinted_documents, likeness

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, print string, key int"


def _shingles(text, width=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _jaccard(a, b):
    a, b = _shingles(a), _shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def _texts(n, seed=1):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.choice([6, 30, 200, 1500]))) for _ in range(n)]


def test_likeness_estimates_the_overlap_at_every_length(spark):
    rng, pairs = random.Random(5), []
    for text in _texts(300):
        words = text.split()
        kept = rng.randrange(len(words) + 1)
        pairs.append((text, " ".join(words[:kept] + [f"x{i}" for i in range(len(words) - kept)])))
    prints = spark.createDataFrame(pairs, "a string, b string").select("a", "b", fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y"))
    errors = {}
    for a, b, found in prints.select("a", "b", likeness("x", "y")).collect():
        errors.setdefault(len(a.split()), []).append(found - _jaccard(a, b))
    assert len(errors) == 4
    for found in errors.values():
        assert abs(sum(found) / len(found)) < 0.03  # no bias
        assert (sum(e * e for e in found) / len(found)) ** 0.5 < 0.05


def test_fingerprints_and_edits(spark, scratch):
    texts = [*_texts(40), "", None, " \n", "one", "One", "two words", "É" * 9, "a b c d e", "A b\tc d E", "z " * 30_000, "same text here", "same text here"]
    rows = [(7 * i, text, "en", "s", 0, "x", i) for i, text in enumerate(texts)]
    rows = [*rows, rows[3], rows[3], (7, "another text of this id", None, None, None, None, None), (None, "no id", None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    found = fingerprinted_documents(spark, scratch).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found}
    for i, text in enumerate(texts[:-1]):
        if i in (0, 1):
            continue  # 7 stands for two documents
        text, follower, r = text or "", texts[i + 1] or "", by_id[7 * i]
        half = len(text) // 2
        edited = text[: len(text) - half] + follower[:half]
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(r["near_edited"] - _jaccard(text, edited)) < 0.15
        assert abs(r["near_next"] - _jaccard(text, follower)) < 0.15
    prints = {}
    for r in found:
        text = rows[r["doc_id"] // 7][1] if r["doc_id"] not in (7, None) else r["fingerprint"]
        prints.setdefault(" ".join((text or "").lower().split()), set()).add(r["fingerprint"])
    assert all(len(p) == 1 for p in prints.values())
    assert {len(r["fingerprint"]) for r in found} == {256}
    last = by_id[None]["edited_sha256"]
    assert last == hashlib.sha256(("no " + (texts[0] or "")[:2]).encode()).hexdigest()


def test_one_document_follows_itself_and_none_is_empty(spark, scratch):
    spark.createDataFrame([(1, "a b c", None, None, None, None, None)], SCHEMA).write.parquet(f"{scratch}/one/documents.parquet")
    (r,) = fingerprinted_documents(spark, f"{scratch}/one").collect()
    assert r["near_next"] == 1 and r["edited_sha256"] == hashlib.sha256(b"a ba ").hexdigest()
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/none/documents.parquet")
    assert fingerprinted_documents(spark, f"{scratch}/none").count() == 0
