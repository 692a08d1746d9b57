import random
from collections import Counter

from pyspark.sql import functions as F

from cinecat.llm import decontamination
from cinecat.llm.decontamination import contaminated_texts, drop_contaminated
from cinecat.llm.rows import text_key


def _shingles(text):
    words = (text or "").lower().split()
    return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []


def _brute_force(docs, items):
    """Every window of an item's length in every document."""
    found = set()
    for doc_id, text in docs:
        shingles = _shingles(text)
        for item_id, item in items:
            wanted = Counter(_shingles(item))
            n = min(wanted.total(), len(shingles))
            for i in range(len(shingles) - n + 1) if n else ():
                bag = Counter(shingles[i : i + n])
                if (bag & wanted).total() >= 0.8 * (bag | wanted).total():
                    found.add((doc_id, item_id))
                    break
    return found


def test_finds_what_brute_force_finds(spark):
    # Invented words; documents hold whole, edited and cut items.
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([5, 9, 20, 20, 45])))) for i in range(30)] + [(90, "too short"), (91, None), (92, "a a a a a a a a")]
    docs = [(-1, None), (-2, ""), (-3, "a " * 5_000), (-4, items[3][1].upper()), (-5, " Too\nshort"), (-6, "this is too short to tell")]
    for i in range(150):
        passage = rng.choice(items[:30])[1].split()
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            passage[rng.choice([0, -1, rng.randrange(len(passage))])] = "new"
        docs.append((i, " \n".join([*rng.choices(vocabulary, k=rng.randint(0, 60)), *passage, *rng.choices(vocabulary, k=rng.randint(0, 60))])))
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, key string")
    found = contaminated_texts(df, spark.createDataFrame(items, "item_id long, text string"))
    by_doc = df.select("doc_id", text_key(F.col("text")).alias("key")).join(found, "key").select("doc_id", "item_id")
    expected = _brute_force(docs, items)
    assert {tuple(r) for r in by_doc.collect()} == expected and len(expected) > 100
    clean = drop_contaminated(df, spark.createDataFrame(items, "item_id long, text string"))
    assert clean.columns == df.columns
    assert sorted(r["doc_id"] for r in clean.collect()) == sorted({i for i, _ in docs} - {i for i, _ in expected})


def test_items_meet_only_texts_that_have_their_rare_shingles(spark):
    # Invented items that all begin with the same words.
    opening = " ".join(f"o{i}" for i in range(12))
    items = spark.createDataFrame([(i, opening + "".join(f" i{i}_{k}" for k in range(20))) for i in range(50)], "item long, text string")
    shingles = items.select("item", decontamination._shingles(5).alias("shingles"))
    leading = decontamination._item_shingles(shingles, 0.8).where("leads")
    of_opening = spark.createDataFrame([(opening,)], "text string").select(F.explode(decontamination._shingles(5)).alias("shingle"))
    assert leading.count() == 50 * 6
    assert leading.join(of_opening, "shingle").count() == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert drop_contaminated(docs, items).count() == 1
    assert drop_contaminated(docs.limit(0), items).count() == 0
