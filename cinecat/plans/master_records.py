"""One master record for each film or show, made of all the records that describe it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecat.functions.text import normalize_title
from cinecat.operators.components import connected_components
from cinecat.schema import TITLE_COLUMNS
from cinecat.sources.storage import materialize, new_folder, read_table

_OTHERS = [c for c in TITLE_COLUMNS if c != "ID"]


def master_ids(records: DataFrame) -> DataFrame:
    """(ID, master_id) of every ID: the smallest ID of the same work.

    IDs are one work if records of them share title, type and a director, compared
    without case, spacing and Unicode form, or if they are linked through others. Each
    such key links its IDs to the smallest one of them, so a common key costs as much
    as it has records. IDs that no key links are left out of the search.
    """
    keys = records.select("ID", normalize_title("Title").alias("title"), normalize_title("Type").alias("type"), F.explode(F.split("Director", ",")).alias("director"))
    keys = keys.withColumn("director", normalize_title("director")).where("title <> '' AND type <> '' AND director <> ''")
    keys = keys.select("ID", F.sha2(F.concat_ws("\n", "title", "type", "director"), 256).alias("key")).distinct()
    keys = materialize(keys, "work-keys")
    smallest = keys.groupBy("key").agg(F.min("ID").alias("u"))
    links = keys.join(smallest, "key").where("u <> ID").select("u", F.col("ID").alias("v")).distinct()
    linked = connected_components(links).select(F.col("node").alias("ID"), F.col("component").alias("linked"))
    return records.select("ID").distinct().join(linked, "ID", "left").select("ID", F.coalesce("linked", "ID").alias("master_id"))


def master_records(records: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per work: its smallest ID, all its IDs, and each other column's most frequent value.

    Nulls don't count; of equally frequent values the smallest in binary order is taken.
    Works with one record, the usual case, are taken as they are.
    """
    known = materialize(records.join(ids, "ID"), "work-records")
    works = ids.groupBy("master_id").agg(F.sort_array(F.collect_set("ID")).alias("ids"))
    several = known.groupBy("master_id").count().where("count > 1").select("master_id")
    single = known.join(several, "master_id", "left_anti").select("master_id", *_OTHERS)
    values = known.join(several, "master_id").select("master_id", F.posexplode(F.array(*_OTHERS)).alias("column", "value"))
    counts = values.groupBy("master_id", "column", "value").agg(F.count("value").alias("n"))
    chosen = counts.groupBy("master_id", "column").agg(F.min(F.struct(-F.col("n"), "value"))["value"].alias("value"))
    merged = chosen.groupBy("master_id").agg(*(F.max(F.when(F.col("column") == i, F.col("value"))).alias(c) for i, c in enumerate(_OTHERS)))
    return works.join(single.unionByName(merged), "master_id").select(F.col("master_id").alias("ID"), "ids", *_OTHERS)


def catalog_master_run_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one master record per work, and the table that leads from every catalog ID to its master ID."""
    out_dir = out_dir or new_folder(spark, "catalog-master")
    records = read_table(spark, tables_dir, "catalog").where("ID IS NOT NULL").select(*TITLE_COLUMNS).distinct()
    master_ids(records).write.mode("errorifexists").parquet(f"{out_dir}/ids")
    master_records(records, spark.read.parquet(f"{out_dir}/ids")).write.mode("errorifexists").parquet(f"{out_dir}/catalog")
    return spark.read.parquet(f"{out_dir}/catalog")
