"""Run one job and write its result.

    python -m cinecat titles.title_search_job /data/tables /data/out/title_search --format parquet

The job is named by its module under ``cinecat.plans`` and its function; it is
called with the session and the folder holding the Parquet tables, and its
result is written to the output folder as Parquet, JSON lines or CSV. The
folder must not exist unless ``--replace`` is given. Extra ``--arg name=value`` pairs are passed to the job as keyword
arguments (integers are converted).
"""

import argparse
import importlib

from pyspark.sql import SparkSession


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cinecat", description="Run a cinecat job and write its result.")
    parser.add_argument("job", help="module.function under cinecat.plans, e.g. titles.title_search_job")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", help="output folder; must not exist unless --replace")
    parser.add_argument("--replace", action="store_true", help="replace the output folder if it exists")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--arg", action="append", default=[], help="keyword argument name=value for the job")
    args = parser.parse_args(argv)

    module_name, function_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"cinecat.plans.{module_name}"), function_name)
    kwargs = dict(pair.split("=", 1) for pair in args.arg)
    spark = SparkSession.builder.appName(f"cinecat {args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **{k: _value(v) for k, v in kwargs.items()})
    writer = result.write.mode("overwrite" if args.replace else "errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.out)


if __name__ == "__main__":
    main()
