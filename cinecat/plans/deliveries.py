"""Catalog deliveries: CSV files that arrive over time and update the catalog.

The delivery log holds every delivered line (``file_name, delivered_at,
line_no, line``). Lines are parsed in place with Spark's CSV parser, so a
delivery of any size is parsed in parallel without staging files.
A later record of an ID supersedes an earlier one: greatest delivered_at,
then file_name, then line_no.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinecat.operators.versions import latest_per_key, version_history
from cinecat.plans.titles import releases_per_year
from cinecat.schema import TITLE_COLUMNS, TITLE_HEADER, TITLE_SCHEMA
from cinecat.sources.csv import csv_field_count, delivered_records, first_csv_field, strip_line_end
from cinecat.sources.storage import new_folder, read_table

DELIVERY_ORDER = ["delivered_at", "file_name", "line_no"]


def records_with_id(lines: DataFrame) -> DataFrame:
    """Parsed delivered records that carry an ID."""
    return delivered_records(lines).where(F.col("ID").isNotNull())


def latest_records(lines: DataFrame) -> DataFrame:
    """The winning delivered record of every ID (twelve columns plus its delivered_at)."""
    recs = records_with_id(lines)
    return latest_per_key(recs, "ID", [F.col(c) for c in DELIVERY_ORDER])


def upsert(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalog rows whose ID was not delivered (NULL IDs included), plus each delivered ID's latest record.

    Applying the same deliveries again gives the same table.
    """
    winners = latest_records(lines).select(*TITLE_COLUMNS)
    kept = catalog.select(*TITLE_COLUMNS).join(winners.select("ID"), "ID", "left_anti")
    return kept.select(*TITLE_COLUMNS).unionByName(winners)


def delivery_changes(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """'new', 'changed' or 'unchanged' for every delivered ID against the current catalog.

    Only catalog rows of delivered IDs matter: the catalog is inner-joined to
    the delivered records (which Spark broadcasts when they are small, so the
    catalog is not shuffled), each pair is compared column by column (NULL
    equal to NULL), and the flags are folded per ID; repeated catalog rows do
    not change a maximum, so the catalog needs no de-duplication.
    """
    winners = latest_records(lines)
    cur = catalog.select(*[F.col(c).alias(f"_c_{c}") for c in TITLE_COLUMNS])
    same = F.lit(True)
    for c in TITLE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_c_{c}"))
    matched = (
        winners.join(cur, winners["ID"] == cur["_c_ID"], "inner")
        .groupBy(F.col("ID").alias("_m_ID"))
        .agg(F.max(same).alias("equal"))
    )
    flagged = winners.join(matched, winners["ID"] == matched["_m_ID"], "left")
    change = F.when(F.col("_m_ID").isNull(), "new").when(F.col("equal"), "unchanged").otherwise("changed")
    return flagged.select("ID", change.alias("change"), "delivered_at")


def history(lines: DataFrame) -> DataFrame:
    """Validity history per delivered ID: one row per version with valid_from, valid_to, is_current."""
    recs = records_with_id(lines)
    day = F.floor(F.unix_seconds("delivered_at") / 86400)
    hist = version_history(recs, "ID", [F.col(c) for c in DELIVERY_ORDER], TITLE_COLUMNS, "delivered_at", bucket=day)
    return hist.select(*TITLE_COLUMNS, "valid_from", "valid_to", "is_current")


def line_fault() -> Column:
    """Why a delivered line is malformed; NULL for a good one.

    Line 1 must be the header (a byte-order mark and a line-ending carriage
    return are ignored); other lines must not be blank and must hold twelve
    CSV fields with a non-empty first field.
    """
    bare = strip_line_end(F.col("line"))
    header_ok = F.regexp_replace(bare, "^\ufeff", "") == F.lit(TITLE_HEADER)
    fields = csv_field_count(F.col("line"))
    return (
        F.when(F.col("line_no") == 1, F.when(~header_ok, "bad_header"))
        .when(bare == "", "blank")
        .when(fields < len(TITLE_COLUMNS), "too_few_fields")
        .when(fields > len(TITLE_COLUMNS), "too_many_fields")
        .when(first_csv_field(F.col("line")) == "", "missing_id")
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Malformed delivered lines with the reason they are set aside (see ``line_fault``)."""
    distinct = lines.dropDuplicates(["file_name", "line_no"])
    return distinct.select("file_name", "line_no", line_fault().alias("reason")).where(F.col("reason").isNotNull())


def take_in_deliveries(catalog: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Take in delivered files in one run and return the renewed rows per release year.

    Writes three tables under ``out_dir``: ``quarantine`` (bad data lines with their
    reason), ``catalog`` (the good lines merged in) and ``release_counts``. Taking the
    same files in again, on the merged catalog, gives the same tables.
    """
    spark = catalog.sparkSession
    data = lines.where(F.col("line_no") > 1)
    quarantine_lines(data).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    upsert(catalog, data.where(line_fault().isNull())).write.mode("errorifexists").parquet(f"{out_dir}/catalog")
    counts = releases_per_year(spark.read.schema(TITLE_SCHEMA).parquet(f"{out_dir}/catalog"))
    counts.write.mode("errorifexists").parquet(f"{out_dir}/release_counts")
    return spark.read.parquet(f"{out_dir}/release_counts")


def file_report(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per delivered file: when it landed, its data lines, malformed
    lines, records with an ID, distinct IDs, and how many of those IDs are new
    to the catalog or already in it."""
    distinct = lines.dropDuplicates(["file_name", "line_no"])
    landed = distinct.groupBy("file_name").agg(
        F.max("delivered_at").alias("delivered_at"),
        F.count(F.when(F.col("line_no") > 1, 1)).alias("data_lines"),
    )
    malformed = quarantine_lines(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("malformed_lines"))
    known = catalog.select("ID").where(F.col("ID").isNotNull()).distinct().select("ID", F.lit(True).alias("known"))
    recs = records_with_id(lines).select("file_name", "ID")
    per_file_ids = recs.groupBy("file_name", "ID").agg(F.count(F.lit(1)).alias("records")).join(known, "ID", "left")
    ids = per_file_ids.groupBy("file_name").agg(
        F.sum("records").alias("records_with_id"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count(F.when(F.col("known").isNull(), 1)).alias("new_ids"),
        F.count(F.when(F.col("known"), 1)).alias("existing_ids"),
    )
    zero = F.lit(0).cast("long")
    return (
        landed.join(malformed, "file_name", "left")
        .join(ids, "file_name", "left")
        .select(
            "file_name",
            "delivered_at",
            "data_lines",
            F.coalesce("malformed_lines", zero).alias("malformed_lines"),
            F.coalesce("records_with_id", zero).alias("records_with_id"),
            F.coalesce("distinct_ids", zero).alias("distinct_ids"),
            F.coalesce("new_ids", zero).alias("new_ids"),
            F.coalesce("existing_ids", zero).alias("existing_ids"),
        )
    )


# ---------------------------------------------------------------- jobs


def _inputs(spark, tables_dir):
    return read_table(spark, tables_dir, "catalog"), read_table(spark, tables_dir, "catalog_lines")


def catalog_delivery_upsert_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge delivered files into the catalog; writes the merged catalog table."""
    out_dir = out_dir or new_folder(spark, "catalog-upserted")
    upsert(*_inputs(spark, tables_dir)).write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(TITLE_SCHEMA).parquet(out_dir)


def catalog_delivery_run_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set bad delivered lines aside, merge the good ones into the catalog and renew the per-year counts."""
    catalog, lines = read_table(spark, tables_dir, "catalog"), read_table(spark, tables_dir, "catalog_lines")
    return take_in_deliveries(catalog, lines, out_dir or new_folder(spark, "delivery-run"))


def catalog_delivery_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every delivered ID as new, changed or unchanged."""
    return delivery_changes(*_inputs(spark, tables_dir))


HISTORY_SCHEMA = T.StructType(
    TITLE_SCHEMA.fields
    + [
        T.StructField("valid_from", T.TimestampType(), True),
        T.StructField("valid_to", T.TimestampType(), True),
        T.StructField("is_current", T.BooleanType(), True),
    ]
)


def catalog_version_history_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the validity history of every delivered title."""
    out_dir = out_dir or new_folder(spark, "catalog-history")
    history(read_table(spark, tables_dir, "catalog_lines")).write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(HISTORY_SCHEMA).parquet(out_dir)


def catalog_file_quarantine_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set malformed delivered lines aside in their own table, with the reason."""
    out_dir = out_dir or new_folder(spark, "catalog-line-quarantine")
    quarantine_lines(read_table(spark, tables_dir, "catalog_lines")).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def delivery_file_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: data lines, malformed lines, records, and new versus known IDs."""
    return file_report(*_inputs(spark, tables_dir))
