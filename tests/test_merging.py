"""Deliveries merged into the catalog table, genre counts kept through them, and logins that come out of order."""

import collections
import csv
import datetime as dt
import os

import pytest

from cinecat.plans.genre_counts import genre_counts_per_delivery_job, take_in_files
from cinecat.schema import ACCOUNT_SCHEMA, LOGIN_ATTEMPT_SCHEMA, TITLE_COLUMNS, TITLE_SCHEMA
from cinecat.sources.storage import read_table
from cinecat.streaming.logins import logged_attempts, run_brute_force_alerts, run_hourly_outcomes


def _title(title_id, name):
    return (title_id, "Movie", name, *[None] * 9)


def _genres(text):
    return {g.strip() for g in (text or "").replace("|", ",").split(",")} - {""}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_genre_counts_equal_a_recount_after_every_file(spark, data_root, scratch, tables):
    path = os.path.join(data_root, tables)
    found = {tuple(r) for r in genre_counts_per_delivery_job(spark, path, f"{scratch}/one").collect()}
    catalog = collections.defaultdict(list)
    for i, r in enumerate(read_table(spark, path, "catalog").collect()):
        catalog[r["ID"] if r["ID"] is not None else i].append(r["Genre"])
    files = collections.defaultdict(dict)
    arrived = {}
    for r in read_table(spark, path, "catalog_lines").collect():
        files[r["file_name"]][r["line_no"]] = r["line"]
        arrived[r["file_name"]] = min(arrived.get(r["file_name"], r["delivered_at"]), r["delivered_at"])

    def count():
        return collections.Counter(g for rows in catalog.values() for genres in rows for g in _genres(genres))

    expected, counts = set(), count()
    for name in sorted(files, key=lambda f: (arrived[f], f)):
        for no in sorted(files[name]):
            fields = next(csv.reader([files[name][no].removesuffix("\r")]), [])
            if no > 1 and len(fields) == len(TITLE_COLUMNS) and fields[0]:
                catalog[fields[0]] = [fields[10]]
        after = count()
        expected |= {(name, g, after[g], after[g] - counts[g]) for g in after.keys() | counts.keys() if after[g] != counts[g]}
        counts = after
    assert found == expected
    tables = [sorted(map(str, spark.read.parquet(f"{scratch}/one/{t}").collect())) for t in ("catalog", "genre_counts")]
    assert dict(spark.read.parquet(f"{scratch}/one/genre_counts").collect()) == +counts
    merged = spark.read.schema(TITLE_SCHEMA).parquet(f"{scratch}/one/catalog")
    take_in_files(merged, read_table(spark, path, "catalog_lines"), f"{scratch}/two")
    assert tables == [sorted(map(str, spark.read.parquet(f"{scratch}/two/{t}").collect())) for t in ("catalog", "genre_counts")]


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_attempts_count_in_any_order(spark, scratch, files_per_batch):
    start, accounts = dt.datetime(2025, 3, 10, 8), spark.createDataFrame([], ACCOUNT_SCHEMA)

    def attempt(i, minutes, delay=1):
        made = start + dt.timedelta(minutes=minutes)
        return (i, "kim", "made-up", made, made + dt.timedelta(minutes=delay))

    # One clock runs a day ahead; older attempts come after it, one again and one too late.
    files = [[attempt(0, 60 * 24)], [attempt(i, 1) for i in range(1, 13)], [attempt(i, 2) for i in range(12, 21)], [attempt(30, 5, 115)]]
    for rows in files:
        spark.createDataFrame(rows, LOGIN_ATTEMPT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    hours = run_hourly_outcomes(spark, f"{scratch}/in", accounts, f"{scratch}/log", f"{scratch}/a", files_per_batch)
    assert sorted(r["attempts"] for r in hours.collect()) == [1, 20]
    assert [r["attempt_id"] for r in logged_attempts(spark, f"{scratch}/log", late=True).collect()] == [30]
    alerts = run_brute_force_alerts(spark, f"{scratch}/in", accounts, f"{scratch}/alerts", f"{scratch}/b", files_per_batch=files_per_batch)
    assert [(r["username"], r["rejected"]) for r in alerts.collect()] == [("kim", 20)]
