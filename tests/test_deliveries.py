"""Delivery parsing, upsert, change classification, version history and line
quarantine, checked against plain-Python versions built on the csv module."""

import csv
import os

import pandas as pd
import pytest

from cinecat.plans import deliveries
from cinecat.schema import TITLE_COLUMNS, TITLE_HEADER
from cinecat.sources.storage import read_table
from tests.reference import assert_same, normalized, spark_rows


def _py_fields(line):
    return next(csv.reader([line[:-1] if line.endswith("\r") else line]))


def _py_records(lines: pd.DataFrame) -> list[dict]:
    distinct = lines.drop_duplicates(["file_name", "line_no"])
    out = []
    for r in distinct.itertuples():
        body = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 or body.strip() == "":
            continue
        fields = (_py_fields(r.line) + [None] * 12)[:12]
        rec = {c: (v if v != "" else None) for c, v in zip(TITLE_COLUMNS, fields)}
        rec.update(file_name=r.file_name, delivered_at=r.delivered_at, line_no=r.line_no)
        out.append(rec)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    lines = read_table(spark, path, "catalog_lines")
    catalog = read_table(spark, path, "catalog")
    pdf = lines.toPandas()
    return lines, catalog, pdf, catalog.toPandas()


def _latest(recs):
    best = {}
    for r in recs:
        if r["ID"] is None:
            continue
        key = (r["delivered_at"], r["file_name"], r["line_no"])
        if r["ID"] not in best or key > best[r["ID"]][0]:
            best[r["ID"]] = (key, r)
    return {k: v[1] for k, v in best.items()}


def test_parse_matches_python_csv(tables):
    lines, _, pdf, _ = tables
    expected = [tuple(r[c] for c in TITLE_COLUMNS) + (r["file_name"], r["line_no"]) for r in _py_records(pdf)]
    got = deliveries.delivered_records(lines).select(*TITLE_COLUMNS, "file_name", "line_no")
    assert_same(spark_rows(got), normalized(expected))


def test_upsert_matches_python(tables):
    lines, catalog, pdf, cat = tables
    winners = _latest(_py_records(pdf))
    kept = [tuple(None if pd.isna(v) else v for v in row) for row in cat[TITLE_COLUMNS].itertuples(index=False)
            if pd.isna(row[0]) or row[0] not in winners]
    expected = kept + [tuple(r[c] for c in TITLE_COLUMNS) for r in winners.values()]
    result = deliveries.upsert(catalog, lines)
    assert_same(spark_rows(result), normalized(expected))
    # Applying the same deliveries again changes nothing.
    assert_same(spark_rows(deliveries.upsert(result, lines)), normalized(expected))


def test_changes_match_python(tables):
    lines, catalog, pdf, cat = tables
    winners = _latest(_py_records(pdf))
    rows = [tuple(None if pd.isna(v) else v for v in row) for row in cat[TITLE_COLUMNS].itertuples(index=False)]
    by_id = {}
    for row in rows:
        by_id.setdefault(row[0], set()).add(row)
    expected = []
    for i, r in winners.items():
        rec = tuple(r[c] for c in TITLE_COLUMNS)
        change = "new" if i not in by_id else ("unchanged" if rec in by_id[i] else "changed")
        expected.append((i, change, r["delivered_at"]))
    got = spark_rows(deliveries.delivery_changes(catalog, lines))
    assert_same([(a, b, c) for a, b, c in got], normalized(expected))


def test_history_matches_python(tables):
    lines, _, pdf, _ = tables
    recs = [r for r in _py_records(pdf) if r["ID"] is not None]
    recs.sort(key=lambda r: (r["ID"], r["delivered_at"], r["file_name"], r["line_no"]))
    expected = []
    by_id = {}
    for r in recs:
        by_id.setdefault(r["ID"], []).append(r)
    for versions in by_id.values():
        starts = []
        prev = None
        for r in versions:
            rec = tuple(r[c] for c in TITLE_COLUMNS)
            if rec != prev:
                starts.append((rec, r["delivered_at"]))
            prev = rec
        for k, (rec, t) in enumerate(starts):
            nxt = starts[k + 1][1] if k + 1 < len(starts) else None
            expected.append(rec + (t, nxt, nxt is None))
    assert_same(spark_rows(deliveries.history(lines)), normalized(expected))


def test_quarantine_matches_python(tables):
    lines, _, pdf, _ = tables
    expected = []
    for r in pdf.drop_duplicates(["file_name", "line_no"]).itertuples():
        body = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1:
            reason = None if body.lstrip("\ufeff") == TITLE_HEADER else "bad_header"
        elif body == "":
            reason = "blank"
        else:
            fields = _py_fields(r.line)
            if len(fields) < 12:
                reason = "too_few_fields"
            elif len(fields) > 12:
                reason = "too_many_fields"
            elif fields[0] == "":
                reason = "missing_id"
            else:
                reason = None
        if reason:
            expected.append((r.file_name, r.line_no, reason))
    assert_same(spark_rows(deliveries.quarantine_lines(lines)), normalized(expected))


def test_file_report_matches_python(tables):
    lines, catalog, pdf, cat = tables
    from collections import Counter

    known = {i for i in cat["ID"] if isinstance(i, str)}
    distinct = pdf.drop_duplicates(["file_name", "line_no"])
    quarantined = Counter()
    for r in distinct.itertuples():
        body = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1:
            bad = body.lstrip("\ufeff") != TITLE_HEADER
        elif body == "":
            bad = True
        else:
            fields = _py_fields(r.line)
            bad = len(fields) != 12 or fields[0] == ""
        quarantined[r.file_name] += bad
    recs = [r for r in _py_records(pdf) if r["ID"] is not None]
    expected = []
    for name, group in distinct.groupby("file_name"):
        ids = Counter(r["ID"] for r in recs if r["file_name"] == name)
        expected.append((
            name,
            group["delivered_at"].max().to_pydatetime().replace(tzinfo=None),
            int((group["line_no"] > 1).sum()),
            quarantined[name],
            sum(ids.values()),
            len(ids),
            sum(1 for i in ids if i not in known),
            sum(1 for i in ids if i in known),
        ))
    assert_same(spark_rows(deliveries.file_report(catalog, lines)), normalized(expected))
