"""The text catalog as one clean table of numbers, dates and lists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecat.functions.dates import added_date
from cinecat.functions.numbers import RATING_PATTERN, rating_number, year_as_int
from cinecat.sources import tables
from cinecat.sources.storage import read_table


def _trimmed(column) -> Column:
    """Text without spaces, tabs and line breaks at both ends."""
    return F.btrim(F.col(column) if isinstance(column, str) else column, F.lit(" \t\r\n"))


def _parts(column: str, separators: str) -> Column:
    """The trimmed parts of a list, each once, without empty ones and ``\\N``; NULL gives an empty list."""
    parts = F.transform(F.split(column, separators, -1), _trimmed)
    wanted = F.array_distinct(F.array_remove(F.array_remove(parts, ""), "\\N"))
    return F.coalesce(wanted, F.array().cast("array<string>"))


def _number(column: str, pattern: str) -> Column:
    return F.regexp_extract(_trimmed(column), pattern, 1).try_cast("int")


def typed_catalog(catalog: DataFrame) -> DataFrame:
    """One row per distinct catalog row, with every field read as what it means.

    A text that hasn't the form of its type gives NULL, so a dirty row is kept with
    what can be read of it. ``score`` holds numeric ratings, ``rating_label`` all others.
    """
    kind, title, rating = F.lower(_trimmed("Type")), _trimmed("Title"), _trimmed("Rating")
    return catalog.distinct().select(
        "ID",
        F.when(kind == "movie", "Movie").when(kind == "tv show", "TV Show").alias("kind"),
        F.when(title != "", title).alias("title"),
        _parts("Director", ",").alias("directors"),
        _parts("Cast", "[,|]").alias("cast"),
        _parts("Country", ",").alias("countries"),
        added_date(_trimmed("Date_Added")).alias("added_on"),
        year_as_int(_trimmed("release_year")).alias("release_year"),
        rating_number(rating).alias("score"),
        F.when((rating != "") & ~rating.rlike(RATING_PATTERN), rating).alias("rating_label"),
        _number("Duration", r"^(\d+) min\z").alias("minutes"),
        _number("Duration", r"^(\d+) Seasons?\z").alias("seasons"),
        _parts("Genre", "[,|]").alias("genres"),
        F.col("Description").alias("description"),
    )


def catalog_typed_table_job(spark: SparkSession, tables_dir: str, table: str = "cinecat.typed_catalog") -> DataFrame:
    """Replace the typed catalog table and read it by name; a second run leaves the same table."""
    typed = typed_catalog(read_table(spark, tables_dir, "catalog"))
    return tables.refresh_table(typed, table, typed.schema)
