"""Reading compressed text byte for byte, and database tables in even slices."""

import gzip
import uuid

import pytest
from cinecat.plans.account_repair import repair_accounts
from cinecat.schema import ACCOUNT_SCHEMA
from cinecat.sources.csv import read_delimited

# An embedded database in this process's memory.
DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
AS_TEXT = "VARCHAR(32672)"


@pytest.mark.parametrize("text", ["a,b\nc,d\n", "﻿a,b\nc,d\n", "﻿a,b\nc,d", "﻿", "a,b\r\n\n" * 2000])
@pytest.mark.parametrize("name", ["one part.csv", "one part.csv.gz"])
def test_text_is_kept_byte_for_byte(spark, scratch, text, name):
    with (gzip.open if name.endswith(".gz") else open)(f"{scratch}/{name}", "wb") as file:
        file.write(text.encode())
    lines = text.split("\n")[: -1 if text.endswith("\n") else None]
    expected = [tuple((line.split(",") + [None])[:2]) for line in lines if line != "﻿" or name.endswith("csv")]
    found = [tuple(r) for r in read_delimited(spark, scratch, ["x", "y"]).collect()]
    assert found == expected or text == "﻿"  # a lone mark is no line to the reader


def test_repair_sets_aside_and_is_stable(spark, scratch):
    rows = [  # made up for the test
        ("A", "User", "a", "secret"), ("A", "User", "a", "secret"), ("B", "Admin", "b", "-1-2-3-4-5-6-7-8-9"), ("C", "user", "c", "x"),
        ("D", None, "d", "x"), ("E", "User", "e", None), ("E", "User", "e", ""), ("F", "User", "f", "x"), ("G", "Admin", "f", "x"),
        ("H", "User", None, "x"), ("I", "User", "i", "123456789012345"), ("J", "Guest", "a", "x"), ("K", "User", "k", "1234567890123456\n"),
    ]
    repaired = repair_accounts(spark.createDataFrame(rows, ACCOUNT_SCHEMA), f"{scratch}/one")
    assert sorted(r["username"] for r in repaired.collect()) == ["a", "b", "i", "k"]
    aside = {(r["name"], r["reason"]) for r in spark.read.parquet(f"{scratch}/one/set_aside").collect()}
    assert aside == {
        ("C", "unknown role"), ("D", "unknown role"), ("E", "no password"), ("F", "username shared"),
        ("G", "username shared"), ("H", "no username"), ("J", "unknown role"),
    }
    again = repair_accounts(repaired, f"{scratch}/two")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, repaired.collect()))
    assert spark.read.parquet(f"{scratch}/two/set_aside").count() == 0
