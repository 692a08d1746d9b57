"""Requests that arrive out of order, logs that can't be read, and very long CSV fields."""

import csv
import datetime as dt
import os

import pytest

from cinecat.plans import logins
from cinecat.schema import ACCOUNT_SCHEMA, LOGIN_ATTEMPT_SCHEMA, SIGNUP_SCHEMA
from cinecat.sources.csv import csv_field_count
from cinecat.streaming.accounts import create_account_table, read_account_table, run_signup_append


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_requests_far_out_of_order_all_arrive(spark, scratch, files_per_batch):
    for i, day in enumerate([10, 11, 1, 10]):  # the last file repeats the first request
        request = (i % 3, "n", f"user{i % 3}", "made-up", dt.datetime(2025, 3, day))
        spark.createDataFrame([request], SIGNUP_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    create_account_table(spark.createDataFrame([], ACCOUNT_SCHEMA), f"{scratch}/table")
    rows = run_signup_append(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/progress", files_per_batch)
    assert sorted(r["username"] for r in rows.collect()) == ["user0", "user1", "user2"]


def test_an_unreadable_change_log_is_an_error(spark, scratch):
    create_account_table(spark.createDataFrame([("n", "User", "u", "1")], ACCOUNT_SCHEMA), scratch)
    assert read_account_table(spark, scratch).count() == 1
    os.mkdir(f"{scratch}/changes")
    with open(f"{scratch}/changes/part-0.parquet", "w") as f:
        f.write("deliberately corrupted, not Parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_account_table(spark, scratch).collect()


def test_fields_of_long_and_unclosed_quotes(spark):
    lines = [f's1,"{"x, " * 30_000}",b', f's1,"{'""' * 5_000},",b', 's1,Movie,"Unclosed,b,c', 'a,"",b', '"a ""b"", c",d', 'a,b"c,d', ","]
    found = spark.createDataFrame([(x,) for x in lines], "line string").select(csv_field_count("line").alias("n")).collect()
    assert [r["n"] for r in found] == [len(next(csv.reader([x]))) for x in lines]


def test_a_login_computes_its_digest_once(spark):
    # Made-up credentials; an empty stored password is matched by no secret, not even a missing one.
    accounts = spark.createDataFrame([("Kim", "User", "kim", ""), ("Lee", "User", "lee", None)], ACCOUNT_SCHEMA)
    attempts = spark.createDataFrame([(i, name, secret, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1)) for i, (name, secret) in enumerate([("kim", None), ("kim", ""), ("lee", None)])], LOGIN_ATTEMPT_SCHEMA)
    classified = logins.classified_attempts(attempts, accounts)
    assert {r["outcome"] for r in classified.collect()} == {"Rejected"}
    plan = logins.daily_active(classified)._jdf.queryExecution().optimizedPlan().toString()
    assert "md5" in plan and not [line for line in plan.splitlines() if "Filter" in line and "md5" in line]
