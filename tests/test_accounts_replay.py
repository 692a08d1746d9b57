"""Password change replay and audit, checked against a plain-Python replay."""

import datetime
import hashlib
import os

import pandas as pd
import pytest

from cinecat.plans import accounts, logins
from cinecat.schema import ACCOUNT_SCHEMA, PASSWORD_CHANGE_SCHEMA
from cinecat.sources.storage import read_table
from tests.reference import assert_same, normalized, spark_rows


def py_digest(text):
    if text is None:
        return None
    return "".join(str(b - 256 if b > 127 else b) for b in hashlib.md5(text.encode("utf-8")).digest())


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    acc = read_table(spark, path, "accounts")
    ch = read_table(spark, path, "password_changes")
    return acc, ch, acc.toPandas(), ch.toPandas()


def _replay(acc, ch):
    changes = ch.drop_duplicates(["change_id"]).sort_values(["requested_at", "change_id"])
    by_user = {}
    for c in changes.itertuples():
        by_user.setdefault(c.username, []).append(c)
    final, applied_ids = [], set()
    for a in acc.itertuples():
        pw, n = _none(a.password), 0
        for c in by_user.get(a.username, []):
            if _none(c.new_secret) is not None and py_digest(c.old_secret) == pw:
                pw, n = py_digest(c.new_secret), n + 1
                applied_ids.add(c.change_id)
        final.append((_none(a.name), _none(a.type), a.username, pw, n))
    return final, applied_ids, changes


def test_sequence_matches_python(tables):
    acc, ch, pacc, pch = tables
    expected, _, _ = _replay(pacc, pch)
    assert_same(spark_rows(accounts.replay_changes(acc, ch)), normalized(expected))


def test_audit_matches_python(tables):
    acc, ch, pacc, pch = tables
    _, applied, changes = _replay(pacc, pch)
    known = set(pacc["username"])
    expected = []
    for c in changes.itertuples():
        if c.username not in known:
            outcome = "unknown_user"
        elif _none(c.new_secret) is None:
            outcome = "no_new_secret"
        elif c.change_id in applied:
            outcome = "applied"
        else:
            outcome = "wrong_secret"
        expected.append((c.change_id, c.username, c.requested_at.to_pydatetime().replace(tzinfo=None), outcome))
    got = [(a, b, c, d) for a, b, c, d in spark_rows(accounts.audit_changes(acc, ch))]
    assert_same(got, normalized(expected))


def test_digest_vectors(spark):
    # The three vectors agree with hashlib over UTF-8 bytes.
    df = spark.createDataFrame([("abc",), ("",), ("é",), (None,)], "s string")
    got = [r[0] for r in df.select(accounts.signed_md5("s")).collect()]
    assert got == [
        "-112180-10460-4679-80-42-1066312540-31127114",
        "-4429-116-39-1130-784-23-1289-104-20-866126",
        "102-35-51-105-49-34-85-78-10-5-118-103-10175-57111",
        None,
    ]
    assert got[:3] == [py_digest("abc"), py_digest(""), py_digest("é")]


def test_merge_is_idempotent(spark, data_root):
    path = os.path.join(data_root, "odd")
    acc, su = read_table(spark, path, "accounts"), read_table(spark, path, "signups")
    once = accounts.merge_signups(acc, su)
    twice = accounts.merge_signups(once, su)
    assert_same(spark_rows(twice), spark_rows(once))


def _point_in_time(attempts, acc, ch):
    """{attempt_id: roles of the accounts whose password at that time the attempt gives}"""
    changes = ch.drop_duplicates(["change_id"]).sort_values(["requested_at", "change_id"])
    by_user, rows = {}, {}
    for c in changes.itertuples():
        by_user.setdefault(c.username, []).append(c)
    for a in acc.itertuples():
        rows.setdefault(a.username, []).append(a)
    found = {}
    for t in attempts.drop_duplicates(["attempt_id"]).itertuples():
        roles = found.setdefault(t.attempt_id, set())
        for a in rows.get(t.username, []) if _none(t.secret) is not None else []:
            pw = _none(a.password)
            for c in by_user.get(a.username, []):
                if c.requested_at <= t.attempted_at and _none(c.new_secret) is not None and py_digest(c.old_secret) == pw:
                    pw = py_digest(c.new_secret)
            if a.type in ("User", "Admin") and py_digest(t.secret) == pw:
                roles.add(a.type)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outcomes_by_the_password_in_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    att, acc, ch = (read_table(spark, path, t) for t in ("login_attempts", "accounts", "password_changes"))
    patt, pacc = att.toPandas(), acc.toPandas()
    found = _point_in_time(patt, pacc, ch.toPandas())
    got = {r["attempt_id"]: r["outcome"] for r in logins.outcomes_point_in_time(att, acc, ch).collect()}
    assert got == {i: next(iter(r)) if len(r) == 1 else "Rejected" for i, r in found.items()}

    last = {}
    for t in patt.itertuples():
        if found[t.attempt_id]:
            last[t.username] = max(last.get(t.username, t.attempted_at), t.attempted_at)
    oldest = patt["attempted_at"].max() - pd.Timedelta(days=90)
    users = set(pacc[pacc["type"].isin(["User", "Admin"])]["username"])
    expected = [(u, last[u].to_pydatetime().replace(tzinfo=None) if u in last else None) for u in users if u not in last or last[u] < oldest]
    assert_same(spark_rows(logins.dormant_accounts(att, acc, ch)), normalized(expected))


def test_one_username_with_a_long_chain(spark):
    # Made-up secrets: each change builds on the one before, and every tenth keeps the password as it is.
    n = 20_000
    secrets = [f"s{i - i // 10}" for i in range(n + 1)]
    start = datetime.datetime(2025, 1, 1)
    rows = [(i, "ann", secrets[i], secrets[i + 1], start + datetime.timedelta(seconds=i // 3)) for i in range(n)]
    ch = spark.createDataFrame(rows, PASSWORD_CHANGE_SCHEMA)
    acc = spark.createDataFrame(
        [("A", "User", "ann", py_digest("s0")), ("B", "Admin", "ann", py_digest("other")), (None, None, "bob", None)], ACCOUNT_SCHEMA
    )
    got = {r["name"]: (r["password"], r["applied"]) for r in accounts.replay_changes(acc, ch).collect()}
    assert got == {"A": (py_digest(secrets[n]), n), "B": (py_digest("other"), 0), None: (None, 0)}
    outcomes = accounts.audit_changes(acc, ch).groupBy("outcome").count().collect()
    assert [tuple(r) for r in outcomes] == [("applied", n)]
