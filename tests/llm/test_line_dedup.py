import random

from cinecat.llm.line_dedup import drop_repeated_lines


def _brute_force(docs):
    seen, removed = [], set()
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is None, d[0])):
        for number, line in enumerate((text or "").split("\n")):
            words = line.lower().split()
            own = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
            if own and any(100 * len(own & s) >= 80 * len(own | s) for s in seen):
                removed.add((doc_id, number))
            if own:
                seen.append(own)
    return removed


def test_removes_what_brute_force_removes(spark):
    # Invented lines: a few originals, copied with up to three changed words.
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    originals = [rng.choices(vocabulary, k=rng.choice([1, 3, 4, 6, 9, 20, 60, 60, 90])) for _ in range(25)]
    docs = [(None, None), (-1, ""), (-2, "\n\n"), (-3, "a " * 20_000), (-4, "a " * 20_000 + "\n")]
    for i in range(120):
        lines = []
        for _ in range(rng.randint(1, 8)):
            line = list(rng.choice(originals)) if rng.random() < 0.7 else rng.choices(vocabulary, k=20)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                line[rng.randrange(len(line))] = rng.choice(vocabulary)
            lines.append(" ".join(line))
        docs.append((i, "\n".join(lines)))
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, lines string").repartition(3)
    out = drop_repeated_lines(df)
    assert out.columns == [*df.columns, "removed_lines"]
    rows, texts = out.collect(), dict(docs)
    removed = {(r["doc_id"], n) for r in rows for n in r["removed_lines"]}
    assert removed == _brute_force(docs) and len(removed) > 100
    for r in rows:
        lines = (texts[r["doc_id"]] or "").split("\n")
        assert (r["text"] or "") == "\n".join(line for n, line in enumerate(lines) if n not in r["removed_lines"])


def test_short_lines_go_by_all_their_words(spark):
    df = spark.createDataFrame([(1, "All rights reserved.\n\nx"), (2, "all  rights reserved.\n\nrights reserved.\nx y")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in drop_repeated_lines(df).collect()} == {1: "All rights reserved.\n\nx", 2: "\nrights reserved.\nx y"}


def test_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a b c d e\nx")] * 2 + [(2, "a b c d e\ny")], "doc_id long, text string")
    assert sorted(r["text"] for r in drop_repeated_lines(df).collect()) == ["a b c d e\nx", "a b c d e\nx", "y"]
    assert drop_repeated_lines(df.limit(0)).count() == 0
