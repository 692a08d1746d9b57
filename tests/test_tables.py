"""Managed tables, JSON exports and partitioned copies round-trip exactly."""

import os
import uuid

import pytest

from cinecat.plans import catalog_tables, catalog_quality, titles
from cinecat.sources import tables
from cinecat.sources.storage import read_table
from tests.reference import assert_same, spark_rows


@pytest.fixture(scope="module")
def catalog(spark, data_root):
    return read_table(spark, os.path.join(data_root, "odd"), "catalog")


def test_refresh_twice_keeps_rows(spark, catalog):
    name = f"cinecat_test.refresh_{uuid.uuid4().hex[:6]}"
    first = spark_rows(tables.refresh_table(catalog, name))
    second = spark_rows(tables.refresh_table(catalog, name))
    assert_same(first, spark_rows(catalog))
    assert_same(second, first)
    assert spark.catalog.tableExists(name)


def test_append_twice_keeps_every_copy(spark, catalog):
    name = f"cinecat_test.appends_{uuid.uuid4().hex[:6]}"
    got = spark_rows(catalog_tables.append_twice(catalog, name))
    assert_same(got, spark_rows(catalog) * 2)


def test_json_export_round_trip(spark, catalog, scratch):
    folder = os.path.join(scratch, "json")
    assert_same(spark_rows(catalog_tables.export_catalog_json(catalog, folder)), spark_rows(catalog))
    assert_same(spark_rows(catalog_tables.export_catalog_json(catalog, folder)), spark_rows(catalog))


def test_partitioned_copy_keeps_text_and_prunes(spark, catalog, scratch):
    folder = os.path.join(scratch, "by_year")
    back = catalog_tables.write_by_year(catalog, folder)
    assert_same(spark_rows(back.drop("year_part")), spark_rows(catalog))
    plan = back.where("year_part = 2020")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year_part" in plan


def test_released_between_over_table(spark, data_root):
    path = os.path.join(data_root, "odd")
    got = titles.titles_released_between_job(spark, path, 2015, 2020, table="cinecat_test.ranges")
    expected = titles.released_between(read_table(spark, path, "catalog"), 2015, 2020)
    assert_same(spark_rows(got), spark_rows(expected))


def test_quarantine_tables_split(spark, data_root, scratch):
    path = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "checked")
    got = catalog_quality.catalog_validation_quarantine_job(spark, path, out)
    n = read_table(spark, path, "catalog").count()
    assert got.count() == n
    assert os.path.isdir(os.path.join(out, "accepted")) and os.path.isdir(os.path.join(out, "quarantined"))


def test_plans_push_filters_and_prune_columns(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    plan = titles.title_search_job(spark, path)._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(Title,Harbor)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    counts = titles.releases_per_year(titles.catalog(spark, path))
    assert "ReadSchema: struct<release_year:string>" in counts._jdf.queryExecution().executedPlan().toString()


def test_refresh_ignores_leftover_folders_of_earlier_sessions(spark, catalog):
    # A folder left by an earlier session's table, unknown to this session's catalog.
    warehouse = spark.conf.get("spark.sql.warehouse.dir").replace("file:", "")
    leftover = os.path.join(warehouse, "leftover_ns.db", "catalog")
    os.makedirs(leftover, exist_ok=True)
    with open(os.path.join(leftover, "part-00000.txt"), "w") as f:
        f.write("stale")
    got = tables.refresh_table(catalog, "leftover_ns.catalog")
    assert_same(spark_rows(got), spark_rows(catalog))
    assert os.path.exists(os.path.join(leftover, "part-00000.txt"))


def test_delimited_text_table(spark, scratch):
    from pyspark.sql import functions as F

    name = f"cinecat_test.text_{uuid.uuid4().hex[:6]}"
    tables.create_table(
        spark, name, source="csv", sep="|", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    )
    rows = spark.range(3).select(*[F.concat(F.lit(f" {c} "), F.col("id").cast("string")).alias(c) for c in tables.TITLE_SCHEMA.fieldNames()])
    tables.append_rows(rows, name)
    assert_same(spark_rows(spark.table(name)), spark_rows(rows))
    files = [f for f in os.listdir(spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()[1].replace("file:", "")) if f.startswith("part-")]
    assert files
