"""Catalog quality: row validation with quarantine, exact de-duplication,
repeated IDs and titles that recur under several IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinecat.functions.text import normalize_title, trim_spaces
from cinecat.schema import TITLE_COLUMNS, TITLE_SCHEMA
from cinecat.sources.storage import new_folder, read_table

# The two Type texts the listing queries understand.
VALID_TYPES = ["Movie", "TV Show"]


def _catalog(spark, tables_dir):
    return read_table(spark, tables_dir, "catalog")


def _blank(c: str):
    return F.col(c).isNull() | (trim_spaces(c) == "")


def validation_reason(df: DataFrame):
    """The first rule a row breaks, or NULL when it passes them all."""
    return (
        F.when(_blank("ID"), "missing_id")
        .when(~F.col("Type").isin(*VALID_TYPES) | F.col("Type").isNull(), "bad_type")
        .when(~F.col("release_year").rlike(r"^[0-9]{4}\z") | F.col("release_year").isNull(), "bad_year")
        .when(_blank("Title"), "missing_title")
    )


def validate(df: DataFrame) -> DataFrame:
    """Every row with ``status`` 'accepted' or 'quarantined' and the ``reason``."""
    reason = validation_reason(df)
    return df.select(
        *TITLE_COLUMNS,
        F.when(reason.isNull(), "accepted").otherwise("quarantined").alias("status"),
        reason.alias("reason"),
    )


def dedup(df: DataFrame) -> DataFrame:
    """One row per distinct record; NULL equals NULL, text compared exactly."""
    return df.select(*TITLE_COLUMNS).distinct()


def duplicate_ids(df: DataFrame) -> DataFrame:
    """IDs carried by two or more rows, with row and distinct-version counts.

    Versions are counted by first collapsing identical records (map-side
    partial counts), then grouping by ID.
    """
    versions = df.where(F.col("ID").isNotNull()).groupBy(*TITLE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("ID")
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("version_count"))
        .where(F.col("row_count") >= 2)
    )


def duplicate_titles(df: DataFrame) -> DataFrame:
    """Normalized titles (NFC, lower case, collapsed spaces) of one year carried by several IDs."""
    keyed = df.select(
        normalize_title("Title").alias("norm_title"), trim_spaces("release_year").alias("release_year"), "ID"
    ).where(F.col("ID").isNotNull() & F.col("norm_title").isNotNull() & (F.col("norm_title") != ""))
    ids = keyed.distinct()
    return (
        ids.groupBy("norm_title", "release_year")
        .agg(F.count(F.lit(1)).alias("id_count"), F.array_sort(F.collect_list("ID")).alias("ids"))
        .where(F.col("id_count") >= 2)
    )


# ---------------------------------------------------------------- jobs

VALIDATED_SCHEMA = T.StructType(
    TITLE_SCHEMA.fields
    + [T.StructField("status", T.StringType(), True), T.StructField("reason", T.StringType(), True)]
)


def catalog_validation_quarantine_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the catalog into an accepted table and a quarantine table with reasons.

    The tables are ``accepted`` and ``quarantined`` under ``out_dir``. The result
    is both read back together.
    """
    out_dir = out_dir or new_folder(spark, "catalog-validation")
    checked = validate(_catalog(spark, tables_dir))
    tables = {status: f"{out_dir.rstrip('/')}/{status}" for status in ("accepted", "quarantined")}
    for status, folder in tables.items():
        checked.where(F.col("status") == status).write.mode("errorifexists").parquet(folder)
    return spark.read.schema(VALIDATED_SCHEMA).parquet(*tables.values())


def catalog_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove exact repeated rows."""
    return dedup(_catalog(spark, tables_dir))


def catalog_duplicate_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report IDs carried by more than one row."""
    return duplicate_ids(_catalog(spark, tables_dir))


def duplicate_title_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that recur under several IDs once case, spacing and Unicode form are set aside."""
    return duplicate_titles(_catalog(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CATALOG_DEDUP_SQL = "SELECT DISTINCT * FROM catalog"
CATALOG_DUPLICATE_IDS_SQL = (
    "WITH v AS (SELECT *, count(*) AS n FROM catalog WHERE ID IS NOT NULL GROUP BY ALL) "
    "SELECT ID, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS version_count FROM v GROUP BY ID HAVING sum(n) >= 2"
)
CATALOG_VALIDATION_SQL = (
    "SELECT * EXCLUDE (reason), CASE WHEN reason IS NULL THEN 'accepted' ELSE 'quarantined' END AS status, "
    "reason FROM ("
    "SELECT *, CASE WHEN ID IS NULL OR trim(ID) = '' THEN 'missing_id' "
    "WHEN Type IS NULL OR Type NOT IN ('Movie', 'TV Show') THEN 'bad_type' "
    "WHEN release_year IS NULL OR NOT regexp_full_match(release_year, '[0-9]{4}') THEN 'bad_year' "
    "WHEN Title IS NULL OR trim(Title) = '' THEN 'missing_title' END AS reason FROM catalog)"
)
DUPLICATE_TITLE_REPORT_SQL = (
    "WITH k AS (SELECT DISTINCT regexp_replace(trim(lower(nfc_normalize(Title))), '\\s+', ' ', 'g') AS norm_title, "
    "trim(release_year) AS release_year, ID FROM catalog WHERE ID IS NOT NULL AND Title IS NOT NULL) "
    "SELECT norm_title, release_year, count(*) AS id_count, list_sort(list(ID)) AS ids FROM k "
    "WHERE norm_title <> '' GROUP BY norm_title, release_year HAVING count(*) >= 2"
)
