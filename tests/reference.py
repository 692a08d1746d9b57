"""Comparing job results with reference SQL run by DuckDB over the same tables."""

import collections
import datetime
import decimal
import glob
import os

import duckdb


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows):
    return [tuple(_norm(x) for x in r) for r in rows]


def sql_rows(con, sql):
    return normalized(con.execute(sql).fetchall())


def spark_rows(df):
    return normalized(df.collect())


def assert_same(actual, expected, ordered=False):
    if ordered:
        assert actual == expected
        return
    a, e = collections.Counter(actual), collections.Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert not missing and not extra, f"missing={missing} extra={extra} (sizes {len(actual)} vs {len(expected)})"
