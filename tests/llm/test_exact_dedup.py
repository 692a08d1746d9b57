import hashlib

import pytest

from cinecat.llm import exact_dedup
from cinecat.llm.exact_dedup import exact_duplicates

ROWS = [
    (5, "a b", "x"), (4, "ab", "x"), (3, " a\tb\n", "x"), (2, "a\r b\x0b ", "x"), (1, "a b", None), (None, "ab", "x"),
    (7, None, "x"), (6, "", "x"), (8, " ", "x"), (9, "same", "x"), (9, "same", "x"), (10, "AB", "x"), (11, "z " * 60_000, "x"), (12, "z" * 60_000, "x"),
]


def _expected(rows):
    groups = {}
    for doc_id, text, _ in rows:
        content = "".join(c for c in text or "" if c not in " \t\n\v\f\r")
        groups.setdefault(content, []).append((-len(text or ""), doc_id is None, doc_id))
    found = []
    for content, members in groups.items():
        best, digest = min(members), hashlib.sha256(content.encode()).hexdigest()
        stays = members.index(best)
        found += [(m[2], best[2], len(members), i == stays, digest) for i, m in enumerate(members)]
    return sorted(found, key=str)


@pytest.mark.parametrize("table_bytes", [64 << 20, 500])
def test_groups_of_equal_texts(spark, monkeypatch, table_bytes):
    # With tables of 500 bytes, most contents take several rounds to find a place.
    monkeypatch.setattr("cinecat.llm.exact_dedup.TABLE_BYTES", table_bytes)
    rows = ROWS + [(100 + i, f"text {i % 37}", "x") for i in range(300)]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, length string"))
    assert sorted(map(tuple, found.collect()), key=str) == _expected(rows)


def test_rounds_do_not_grow_with_the_rows(spark, monkeypatch):
    rounds, write = [], exact_dedup.materialize
    monkeypatch.setattr(exact_dedup, "TABLE_BYTES", 40_000)
    monkeypatch.setattr(exact_dedup, "materialize", lambda df, label: rounds.append(label) or write(df, label))
    taken = []
    for n in (2_000, 20_000):  # some 0.6 and 6 MB in tables of 40 kB
        rounds.clear()
        found = exact_duplicates(spark.range(n).selectExpr("id AS doc_id", "repeat(string(id div 2), 20) AS text"))
        assert found.where("group_size = 2").count() == n
        taken.append(rounds.count("exact-dedup"))
    assert taken[1] <= taken[0] + 1 <= 3


def test_a_large_group_can_be_split(spark):
    # A window after the join would need all rows of a text in one task.
    found = exact_duplicates(spark.createDataFrame(ROWS, "doc_id long, text string, length string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Window" not in plan


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
