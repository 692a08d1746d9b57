import hashlib
import zlib

import pytest

from cinecat.llm.manifest import verified_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, tree int"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars):
    fields = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return _h(*("-" if v is None else f"{len(v.encode())}:{v}" for v in fields))


def _tree(leaves):
    """The root of some digests, and for each the levels of siblings before and after it."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for i, place in enumerate(at):
            run, digit = runs[place // 16], place % 16
            paths[i].append((run[:digit], run[digit + 1 :]))
            at[i] = place // 16
        nodes = [_h(*run) for run in runs]
    return nodes[0], paths


def _expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[3], []).append((r[0] is not None, r[0] or 0, _leaf(*r[:5]), r))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([leaf for *_, leaf, _ in sorted(groups[s], key=lambda x: x[:3])]) for s in names]
    root, upper = _tree([subroot for subroot, _ in trees])
    found = []
    for name, (subroot, paths), above in zip(names, trees, upper, strict=True):
        for (*_, leaf, r), path in zip(sorted(groups[name], key=lambda x: x[:3]), paths, strict=True):
            text = r[1]
            if text and r[0] is not None and zlib.crc32(str(r[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = _leaf(r[0], text, *r[2:5])
            for before, after in path + above:
                folded = _h(*before, folded, *after)
            found.append((r[0], leaf, subroot, root, _h(*(d for b, a in path + above for d in b + a)), folded, folded == root))
    return sorted(found, key=str)


def _rows(sizes):
    rows, doc_id = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            rows.append((doc_id, f"Text É {doc_id}", "en", source, 5, "x", 1))
            doc_id += 3
    return rows


@pytest.mark.parametrize(
    "rows",
    [
        _rows({None: 1, "": 2, "a": 16, "B": 17, "é": 300}),
        _rows({"a": 1}),
        _rows({"a": 33}),
        _rows({f"s{i}": 1 for i in range(18)}),
        [(None, None, None, None, None, None, None)] * 2 + [(5, "Same", None, "s", 4, None, None)] * 40 + [(5, "Other", "en", "s", 5, None, None), (10, "", "en", "s", 0, None, None)],
    ],
)
def test_equals_a_plain_tree(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    found = verified_documents(spark, scratch).collect()
    assert sorted(map(tuple, found), key=str) == _expected(rows)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert verified_documents(spark, scratch).count() == 0
