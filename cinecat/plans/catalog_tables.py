"""Loading the catalog into managed tables and files: full refresh, repeated
appends, delivered CSV and positional text files, JSON export and a
year-partitioned columnar copy."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinecat.functions.numbers import year_as_int
from cinecat.plans.reference_sql import year_int
from cinecat.schema import TITLE_COLUMNS, TITLE_SCHEMA
from cinecat.sources import files, tables
from cinecat.sources.csv import read_csv, read_delimited
from cinecat.sources.storage import new_folder, read_table

PARTITIONED_SCHEMA = T.StructType(TITLE_SCHEMA.fields + [T.StructField("year_part", T.IntegerType(), True)])


def append_twice(df: DataFrame, table: str) -> DataFrame:
    """Create the table if missing and append the rows two times, keeping every copy."""
    tables.create_table(df.sparkSession, table)
    tables.append_rows(df, table)
    tables.append_rows(df, table)
    return df.sparkSession.table(table)


def load_csv_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Replace a managed table with every record of the delivered CSV files under ``path``.

    The namespace is created if missing; input files are left in place.
    """
    tables.create_table(spark, table)
    return tables.refresh_table(read_csv(spark, path), table)


def load_text_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Append the delivered files under ``path``, read as positional comma-delimited text,
    to a managed table created if missing. Input files are left in place."""
    return tables.load_table(read_delimited(spark, path), table)


def export_catalog_json(df: DataFrame, folder: str) -> DataFrame:
    """Replace ``folder`` with the rows as JSON lines and read them back with the schema."""
    files.export_json(df.select(*TITLE_COLUMNS), folder)
    return files.read_json(df.sparkSession, folder, TITLE_SCHEMA)


def write_by_year(df: DataFrame, folder: str) -> DataFrame:
    """Write a Parquet copy partitioned by the integer reading of release_year and read it back."""
    with_part = df.select(*TITLE_COLUMNS, year_as_int("release_year").alias("year_part"))
    files.write_partitioned(with_part, folder, "year_part")
    return files.read_partitioned(df.sparkSession, folder, PARTITIONED_SCHEMA)


# ---------------------------------------------------------------- jobs


def catalog_table_refresh_job(spark: SparkSession, tables_dir: str, table: str = "cinecat.catalog") -> DataFrame:
    """Fully refresh the managed catalog table and read it by name."""
    return tables.refresh_table(read_table(spark, tables_dir, "catalog"), table)


def catalog_append_load_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Append the catalog twice to a managed table (a new one unless named)."""
    table = table or f"cinecat.catalog_appends_{uuid.uuid4().hex[:8]}"
    return append_twice(read_table(spark, tables_dir, "catalog"), table)


def catalog_json_export_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the catalog as JSON lines and read it back."""
    out_dir = out_dir or new_folder(spark, "catalog-json")
    return export_catalog_json(read_table(spark, tables_dir, "catalog"), out_dir)


def catalog_partitioned_write_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalog partitioned by integer release year and read it back."""
    out_dir = out_dir or new_folder(spark, "catalog-by-year")
    return write_by_year(read_table(spark, tables_dir, "catalog"), out_dir)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CATALOG_TABLE_REFRESH_SQL = "SELECT * FROM catalog"
CATALOG_APPEND_LOAD_SQL = "SELECT * FROM catalog UNION ALL SELECT * FROM catalog"
CATALOG_JSON_EXPORT_SQL = "SELECT * FROM catalog"
CATALOG_PARTITIONED_WRITE_SQL = f"SELECT *, {year_int('release_year')} AS year_part FROM catalog"
