"""The typed catalog, a whole delivery run, and listings on CSV files and managed tables."""

import datetime

from cinecat.plans import catalog_typed, deliveries, titles
from cinecat.schema import CATALOG_LINE_SCHEMA, TITLE_COLUMNS, TITLE_HEADER, TITLE_SCHEMA
from cinecat.sources import tables
from cinecat.sources.storage import read_table
from tests.reference import assert_same, spark_rows


def _title(**fields):
    return tuple(fields.get(c) for c in TITLE_COLUMNS)


def test_typed_catalog_reads_each_field(spark):
    clean = _title(ID="s1", Type=" tv show", Title="\tA b ", Director="X, Y,,X", Cast="P|Q, \\N", Date_Added=" March 3, 2021",
                   release_year="2020.0", Rating="7.5", Duration="2 Seasons", Genre="Drama|Crime", Description=" d ")
    dirty = _title(ID="s2", Type="Film", Title=" ", Date_Added="February 30, 2021", release_year="99999999999", Rating=" NR ", Duration="98 min")
    rows = {r["ID"]: r for r in catalog_typed.typed_catalog(spark.createDataFrame([clean, clean, dirty], TITLE_SCHEMA)).collect()}
    assert tuple(rows["s1"]) == ("s1", "TV Show", "A b", ["X", "Y"], ["P", "Q"], [], datetime.date(2021, 3, 3), 2020, 7.5, None,
                                 None, 2, ["Drama", "Crime"], " d ")
    assert tuple(rows["s2"]) == ("s2", None, None, [], [], [], None, None, None, "NR", 98, None, [], None)


def test_delivery_run_writes_three_tables_and_repeats(spark, scratch):
    catalog = spark.createDataFrame([_title(ID="s1", release_year="2019"), _title(ID="s1", release_year="2018"), _title(release_year="2018")], TITLE_SCHEMA)
    noon = datetime.datetime(2025, 1, 1, 12)
    texts = [TITLE_HEADER, "s1,,,,,,,2020,,,,", "s2,,,,,,,2020,,,,\r", ",,,,,,,2021,,,,", "s3,a", "", "s4,,,,,,,2021,,,,,"]
    lines = spark.createDataFrame([("a.csv", noon, i + 1, t) for i, t in enumerate(texts)], CATALOG_LINE_SCHEMA)
    counts = deliveries.take_in_deliveries(catalog, lines, f"{scratch}/one")
    assert_same(spark_rows(counts), [("2020", 2), ("2018", 1)])
    assert_same(spark_rows(spark.read.parquet(f"{scratch}/one/quarantine")), [
        ("a.csv", 4, "missing_id"), ("a.csv", 5, "too_few_fields"), ("a.csv", 6, "blank"), ("a.csv", 7, "too_many_fields")])
    merged = spark.read.parquet(f"{scratch}/one/catalog")
    again = deliveries.take_in_deliveries(merged, lines, f"{scratch}/two")
    assert_same(spark_rows(again), spark_rows(counts))
    assert_same(spark_rows(spark.read.parquet(f"{scratch}/two/catalog")), spark_rows(merged))


def test_listings_run_on_csv_files_and_managed_tables(spark, sf001, scratch):
    rows = read_table(spark, sf001, "catalog").where("Title like '%Harbor%' and Title = trim(Title)")
    tables.refresh_table(rows, "cinecat.listed")
    expected = spark_rows(titles.title_search_job(spark, "cinecat.listed"))
    assert expected
    rows.write.options(header=True, quoteAll=False, escape='"').csv(f"{scratch}/delivered")
    assert_same(spark_rows(titles.title_search_job(spark, f"{scratch}/delivered/*.csv")), expected)
