"""The command-line runner writes a job's result."""

import os

from cinecat.__main__ import main
from cinecat.plans import titles
from tests.reference import assert_same, spark_rows


def test_runner_writes_the_job_result(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "search")
    main(["titles.title_search_job", tables_dir, out, "--arg", "term=Harbor"])
    expected = titles.title_search_job(spark, tables_dir, term="Harbor")
    assert_same(spark_rows(spark.read.parquet(out)), spark_rows(expected))
