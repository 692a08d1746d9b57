"""Titles per genre, kept current through every delivered file without counting the catalog again."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinecat.functions.text import split_members
from cinecat.operators.versions import latest_per_key
from cinecat.plans.deliveries import line_fault
from cinecat.schema import TITLE_COLUMNS
from cinecat.sources.csv import delivered_records
from cinecat.sources.storage import materialize, new_folder, read_table


def file_records(lines: DataFrame) -> DataFrame:
    """The records that each delivered file leaves in the catalog: per file and ID the last well-formed one.

    ``arrival`` orders the files: by when their first line arrived, then by name.
    """
    files = lines.groupBy("file_name").agg(F.min("delivered_at").alias("arrived"))
    good = delivered_records(lines.where((F.col("line_no") > 1) & line_fault().isNull()))
    last = good.groupBy("file_name", "ID").agg(F.max(F.struct("line_no", F.struct(*TITLE_COLUMNS).alias("record"))).alias("last"))
    arrival = F.struct("arrived", "file_name").alias("arrival")
    return last.join(files, "file_name").select(arrival, "last.record.*")


def genre_changes(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """(arrival, genre, change): by how much each file changes the number of catalog rows of a genre.

    A record adds its own genres and takes away those of what it replaces: the ID's
    record from the file before, or all of its rows in the catalog.
    """
    genres = split_members("Genre")
    per_id = Window.partitionBy("ID").orderBy("arrival")
    states = records.select("arrival", "ID", genres.alias("genres")).withColumn("before", F.lag("genres").over(per_id))
    states = materialize(states.withColumn("first", F.row_number().over(per_id) == 1), "genre-states")
    added = states.select("arrival", F.explode("genres").alias("genre"), F.lit(1).alias("change"))
    replaced = states.select("arrival", F.explode("before").alias("genre"), F.lit(-1).alias("change"))
    rows = catalog.select("ID", F.explode(genres).alias("genre"))
    of_catalog = rows.join(states.where("first").select("ID", "arrival"), "ID").select("arrival", "genre", F.lit(-1).alias("change"))
    signed = added.unionByName(replaced).unionByName(of_catalog)
    return signed.groupBy("arrival", "genre").agg(F.sum("change").alias("change")).where("change <> 0")


def take_in_files(catalog: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Merge delivered files into the catalog one after the other; returns what each changed per genre.

    Writes the tables ``catalog`` (merged) and ``genre_counts`` (every genre's current
    number of rows) under ``out_dir``. Taking the same files in again, on the merged
    catalog, gives the same tables. Returns ``file_name, genre, title_count, change``,
    where title_count is the number after the file.
    """
    spark = catalog.sparkSession
    records = materialize(file_records(lines), "file-records")
    changes = materialize(genre_changes(catalog, records), "genre-changes")
    winners = latest_per_key(records, "ID", [F.col("arrival")]).select(*TITLE_COLUMNS)
    kept = catalog.select(*TITLE_COLUMNS).join(winners.select("ID"), "ID", "left_anti").select(*TITLE_COLUMNS)
    kept.unionByName(winners).write.mode("errorifexists").parquet(f"{out_dir}/catalog")
    start = catalog.select(F.explode(split_members("Genre")).alias("genre")).groupBy("genre").agg(F.count(F.lit(1)).alias("title_count"))
    start = materialize(start, "genre-start")
    counts = start.unionByName(changes.select("genre", F.col("change").alias("title_count")))
    counts = counts.groupBy("genre").agg(F.sum("title_count").alias("title_count")).where("title_count > 0")
    counts.write.mode("errorifexists").parquet(f"{out_dir}/genre_counts")
    so_far = Window.partitionBy("genre").orderBy("arrival")
    number = F.coalesce("title_count", F.lit(0)) + F.sum("change").over(so_far)
    return changes.join(start, "genre", "left").select("arrival.file_name", "genre", number.alias("title_count"), "change")


def genre_counts_per_delivery_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the number of titles per genre current through every delivered file, and show what each changed."""
    catalog, lines = read_table(spark, tables_dir, "catalog"), read_table(spark, tables_dir, "catalog_lines")
    return take_in_files(catalog, lines, out_dir or new_folder(spark, "genre-counts"))
