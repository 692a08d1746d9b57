"""The catalog listing queries: by year and type, by rating, per-year counts,
genre shares, type/year/genre listings, year ranges, title and director search.

Every column of the catalog is text, and the queries compare it as text unless
they say otherwise: '10' < '7' as a rating, and ' 2020' is not '2020'.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinecat.functions.numbers import percent_half_up, rating_number, year_as_int
from cinecat.functions.text import like_contains, split_members
from cinecat.operators.basic import greater_than, in_range, preview, sort_desc
from cinecat.plans.reference_sql import percent, year_int
from cinecat.sources import files, tables
from cinecat.sources.csv import read_csv
from cinecat.sources.storage import new_folder, read_table

BY_YEAR_COLUMNS = ["ID", "Title", "Type", "release_year", "Genre"]
RATED_COLUMNS = ["ID", "Title", "Rating", "Genre"]
TYPE_YEAR_GENRE_COLUMNS = ["Title", "Director", "Type", "Cast", "release_year", "Genre"]
RANGE_COLUMNS = ["ID", "Title", "Director", "Cast", "release_year", "Genre"]
TITLE_SEARCH_COLUMNS = ["Title", "Type", "release_year", "Genre", "Description"]
DIRECTOR_SEARCH_COLUMNS = ["Title", "Type", "Director", "release_year", "Genre", "Description"]


def _string_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def catalog(spark: SparkSession, source: str) -> DataFrame:
    """The catalog that a listing runs on.

    ``source`` is a folder of Parquet tables, CSV files (a path or pattern ending in
    ``.csv`` or ``.csv.gz``), or the name of a managed table.
    """
    if source.endswith((".csv", ".csv.gz")):
        return read_csv(spark, source)
    if re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", source) and spark.catalog.tableExists(source):
        return spark.table(source)
    return read_table(spark, source, "catalog")


# ---------------------------------------------------------------- listings


def by_year_and_type(df: DataFrame, year, kind: str) -> DataFrame:
    """Titles whose release_year is exactly the text of ``year`` and whose Type is ``kind``."""
    return df.where((F.col("release_year") == F.lit(str(year))) & (F.col("Type") == F.lit(kind))).select(
        *BY_YEAR_COLUMNS
    )


def rated_above(df: DataFrame, rating, compare: str = "text") -> DataFrame:
    """Titles rated strictly above ``rating``.

    ``compare="text"`` compares in binary text order, so '7.5', '8' and 'NR'
    pass while '10' does not. ``compare="numeric"`` reads the rating as a number
    and leaves labels out.
    """
    if compare == "text":
        cond = greater_than("Rating", rating)
    elif compare == "numeric":
        # The NULL test is redundant for the result but lets the scan skip row groups.
        cond = F.col("Rating").isNotNull() & (rating_number("Rating") > F.lit(float(rating)))
    else:
        raise ValueError("compare must be 'text' or 'numeric'")
    return df.where(cond).select(*RATED_COLUMNS)


def releases_per_year(df: DataFrame) -> DataFrame:
    """Rows per release_year text, largest count first, ties by year text with NULL last."""
    counts = df.groupBy(F.col("release_year").alias("ReleaseYear")).agg(F.count(F.lit(1)).alias("CountPerYear"))
    return sort_desc(counts, "CountPerYear", "ReleaseYear")


def genre_percentage(df: DataFrame, year: int, genre: str, base: str = "genre") -> DataFrame:
    """Share of titled rows of ``year`` among rows whose Genre contains ``genre``.

    ``base="genre"``: of all rows whose Genre contains the text, the percentage
    that have a Title and whose release_year reads as ``year``.
    ``base="year"``: of all rows whose year reads as ``year``, the percentage
    that have a Title and a Genre containing the text. Rounded half up to 2
    places; NULL without base rows. One scan, one aggregate.
    """
    year_match = year_as_int("release_year") == F.lit(int(year))
    genre_match = F.col("Genre").contains(F.lit(genre))
    titled = F.col("Title").isNotNull()
    if base == "genre":
        base_rows, hit = df.where(genre_match), year_match & titled
    elif base == "year":
        base_rows, hit = df.where(year_match), genre_match & titled
    else:
        raise ValueError("base must be 'genre' or 'year'")
    counts = base_rows.agg(F.count(F.when(hit, 1)).alias("n"), F.count(F.lit(1)).alias("d"))
    return counts.select(percent_half_up("n", "d").alias("Percentage"))


def by_type_year_genre(df: DataFrame, kind: str, year, genre: str, match: str = "exact") -> DataFrame:
    """Titles of one type and year text with a genre.

    ``match="exact"`` needs the whole Genre text to equal ``genre``;
    ``match="member"`` needs ``genre`` among its comma- or pipe-separated members.
    """
    if match == "exact":
        genre_ok = F.col("Genre") == F.lit(genre)
    elif match == "member":
        genre_ok = F.array_contains(split_members("Genre"), genre)
    else:
        raise ValueError("match must be 'exact' or 'member'")
    cond = (F.col("Type") == F.lit(kind)) & (F.col("release_year") == F.lit(str(year))) & genre_ok
    return df.where(cond).select(*TYPE_YEAR_GENRE_COLUMNS)


def released_between(df: DataFrame, first, last) -> DataFrame:
    """Titles whose release_year text lies in the inclusive text range [first, last]."""
    return df.where(in_range("release_year", first, last)).select(*RANGE_COLUMNS)


def search_title(df: DataFrame, term: str) -> DataFrame:
    """Titles matching the pattern '%term%' (case-sensitive; '%' and '_' are wildcards)."""
    return df.where(like_contains("Title", term)).select(*TITLE_SEARCH_COLUMNS)


def search_director(df: DataFrame, term: str) -> DataFrame:
    """Titles whose Director matches the pattern '%term%'."""
    return df.where(like_contains("Director", term)).select(*DIRECTOR_SEARCH_COLUMNS)


def search_titles_batch(df: DataFrame, terms: list[str]) -> DataFrame:
    """Many title searches in one scan: one row per (term, matching row).

    Each row is tested against every term in generated code and exploded into
    the terms it matches, so the catalog is read once however many terms there are.
    """
    hits = F.array(*[F.when(like_contains("Title", t), F.lit(t)) for t in terms]).cast("array<string>")
    matched = df.select(F.filter(hits, lambda h: h.isNotNull()).alias("_terms"), "ID", "Title")
    return matched.where(F.size("_terms") > 0).select(F.explode("_terms").alias("term"), "ID", "Title")


def row_counts(df: DataFrame) -> DataFrame:
    """One row: all rows and rows with a non-NULL Title ('' counts as present)."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.count("Title").alias("titled_count"))


def top_years_preview(df: DataFrame, n: int = 20, width: int = 20) -> DataFrame:
    """The first ``n`` per-year counts as a console preview shows them."""
    return preview(releases_per_year(df), n, width)


# ---------------------------------------------------------------- jobs


def _export_and_read(df: DataFrame, out_dir: str, columns) -> DataFrame:
    files.export_json(df, out_dir)
    return files.read_json(df.sparkSession, out_dir, _string_schema(columns))


def titles_by_year_type_export_job(
    spark: SparkSession, tables_dir: str, year: int = 2020, kind: str = "Movie", out_dir: str | None = None
) -> DataFrame:
    """List one year's titles of one type and export them as JSON lines; returns the export read back."""
    out_dir = out_dir or new_folder(spark, "titles-by-year-type")
    return _export_and_read(by_year_and_type(catalog(spark, tables_dir), year, kind), out_dir, BY_YEAR_COLUMNS)


def titles_rated_above_export_job(
    spark: SparkSession, tables_dir: str, rating=7, out_dir: str | None = None
) -> DataFrame:
    """List titles rated above a threshold (text order) and export them as JSON lines."""
    out_dir = out_dir or new_folder(spark, "titles-rated-above")
    return _export_and_read(rated_above(catalog(spark, tables_dir), rating, "text"), out_dir, RATED_COLUMNS)


def titles_rated_above_numeric_job(spark: SparkSession, tables_dir: str, rating=7) -> DataFrame:
    """List titles whose rating, read as a number, is above a threshold."""
    return rated_above(catalog(spark, tables_dir), rating, "numeric")


def releases_per_year_export_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count rows per year text, largest first, export the ordered counts as JSON lines.

    The small ordered result is read back from the export and ordered again, so
    the catalog is scanned once.
    """
    out_dir = out_dir or new_folder(spark, "releases-per-year")
    files.export_json(releases_per_year(catalog(spark, tables_dir)), out_dir)
    schema = T.StructType(
        [T.StructField("ReleaseYear", T.StringType(), True), T.StructField("CountPerYear", T.LongType(), True)]
    )
    return sort_desc(files.read_json(spark, out_dir, schema), "CountPerYear", "ReleaseYear")


def genre_year_share_job(spark: SparkSession, tables_dir: str, year: int = 2020, genre: str = "Drama") -> DataFrame:
    """Percentage of rows containing a genre text that are from a year and have a title."""
    return genre_percentage(catalog(spark, tables_dir), year, genre, base="genre")


def genre_year_share_of_year_job(
    spark: SparkSession, tables_dir: str, year: int = 2020, genre: str = "Drama"
) -> DataFrame:
    """Percentage of a year's rows that have a title and contain a genre text."""
    return genre_percentage(catalog(spark, tables_dir), year, genre, base="year")


def titles_by_type_year_genre_job(
    spark: SparkSession, tables_dir: str, kind: str = "Movie", year=2020, genre: str = "Drama"
) -> DataFrame:
    """Titles of a type and year whose whole Genre equals a genre."""
    return by_type_year_genre(catalog(spark, tables_dir), kind, year, genre, match="exact")


def titles_by_type_year_genre_member_job(
    spark: SparkSession, tables_dir: str, kind: str = "Movie", year=2020, genre: str = "Drama"
) -> DataFrame:
    """Titles of a type and year that list a genre among their genres."""
    return by_type_year_genre(catalog(spark, tables_dir), kind, year, genre, match="member")


def titles_released_between_job(
    spark: SparkSession,
    tables_dir: str,
    first=2015,
    last=2020,
    table: str = "cinecat.catalog_for_ranges",
) -> DataFrame:
    """Refresh the managed catalog table, then list titles in an inclusive year-text range."""
    tables.refresh_table(catalog(spark, tables_dir), table)
    return released_between(spark.table(table), first, last)


def title_search_job(spark: SparkSession, tables_dir: str, term: str = "Harbor") -> DataFrame:
    """Search titles by a pattern term."""
    return search_title(catalog(spark, tables_dir), term)


def director_search_job(spark: SparkSession, tables_dir: str, term: str = "Venkman") -> DataFrame:
    """Search titles by a pattern term in the Director text."""
    return search_director(catalog(spark, tables_dir), term)


# The search terms of the batch search job: a plain word, a composed accented
# word, a literal-looking percent, a letter with an apostrophe, and an underscore.
BATCH_TERMS = ["Harbor", "Café", "100%", "O'", "_"]


def title_keyword_search_batch_job(spark: SparkSession, tables_dir: str, terms=None) -> DataFrame:
    """Run many title searches at once."""
    return search_titles_batch(catalog(spark, tables_dir), list(BATCH_TERMS if terms is None else terms))


def catalog_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count all rows and rows with a Title."""
    return row_counts(catalog(spark, tables_dir))


def top_release_years_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty per-year counts, cut as a console preview shows them."""
    return top_years_preview(catalog(spark, tables_dir))


# A sample parameterized query over the registered catalog view.
VIEW_QUERY = (
    "SELECT Type, count(*) AS titles, count(Title) AS titled "
    "FROM catalog_view WHERE release_year BETWEEN :first AND :last GROUP BY Type"
)


def named_view_query_job(
    spark: SparkSession, tables_dir: str, sql: str = VIEW_QUERY, args: dict | None = None
) -> DataFrame:
    """Register the catalog as a session view and run parameterized SQL over it."""
    params = args if args is not None else {"first": "2015", "last": "2020"}
    return tables.query_view(catalog(spark, tables_dir), "catalog_view", sql, params)


def catalog_report_run_job(
    spark: SparkSession,
    tables_dir: str,
    year: int = 2020,
    kind: str = "Movie",
    rating=7,
    genre: str = "Drama",
    first=2015,
    last=2020,
    out_root: str | None = None,
) -> DataFrame:
    """Run the administrator's listings with the given parameters and export each one.

    Each listing goes to its own folder under ``out_root``. Returns one row per
    listing: report, folder, and the number of rows read back from the export.
    """
    out_root = out_root or new_folder(spark, "report-run")
    df = catalog(spark, tables_dir)
    reports = {
        "by_year_and_type": by_year_and_type(df, year, kind),
        "rated_above": rated_above(df, rating, "text"),
        "releases_per_year": releases_per_year(df),
        "genre_percentage": genre_percentage(df, year, genre),
        "by_type_year_genre": by_type_year_genre(df, kind, year, genre),
        "released_between": released_between(df, first, last),
    }
    rows = []
    for name, result in reports.items():
        folder = f"{out_root}/{name}"
        files.export_json(result, folder)
        rows.append((name, folder))
    summary = None
    for name, folder in rows:
        back = spark.read.text(folder).agg(F.count(F.lit(1)).alias("rows"))
        part = back.select(F.lit(name).alias("report"), F.lit(folder).alias("folder"), "rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary


# ---------------------------------------------------------------- reference SQL (DuckDB)

TITLES_BY_YEAR_TYPE_SQL = (
    "SELECT ID, Title, Type, release_year, Genre FROM catalog WHERE release_year = '2020' AND Type = 'Movie'"
)
TITLES_RATED_ABOVE_SQL = "SELECT ID, Title, Rating, Genre FROM catalog WHERE Rating > '7'"
TITLES_RATED_ABOVE_NUMERIC_SQL = (
    "SELECT ID, Title, Rating, Genre FROM catalog "
    "WHERE TRY_CAST(regexp_extract(Rating, '^\\s*([+-]?\\d+(\\.\\d+)?)\\s*$', 1) AS DOUBLE) > 7"
)
RELEASES_PER_YEAR_SQL = (
    "SELECT release_year AS ReleaseYear, count(*) AS CountPerYear FROM catalog GROUP BY 1 "
    "ORDER BY CountPerYear DESC, ReleaseYear ASC NULLS LAST"
)
GENRE_YEAR_SHARE_SQL = (
    "WITH b AS (SELECT * FROM catalog WHERE contains(Genre, 'Drama')), "
    f"c AS (SELECT count(*) FILTER (WHERE Title IS NOT NULL AND {year_int('release_year')} = 2020) AS n, "
    "count(*) AS d FROM b) "
    f"SELECT {percent('n', 'd')} AS Percentage FROM c"
)
GENRE_YEAR_SHARE_OF_YEAR_SQL = (
    f"WITH b AS (SELECT * FROM catalog WHERE {year_int('release_year')} = 2020), "
    "c AS (SELECT count(*) FILTER (WHERE Title IS NOT NULL AND contains(Genre, 'Drama')) AS n, "
    "count(*) AS d FROM b) "
    f"SELECT {percent('n', 'd')} AS Percentage FROM c"
)
TITLES_BY_TYPE_YEAR_GENRE_SQL = (
    'SELECT Title, Director, Type, "Cast", release_year, Genre FROM catalog '
    "WHERE Type = 'Movie' AND release_year = '2020' AND Genre = 'Drama'"
)
TITLES_BY_TYPE_YEAR_GENRE_MEMBER_SQL = (
    'SELECT Title, Director, Type, "Cast", release_year, Genre FROM catalog '
    "WHERE Type = 'Movie' AND release_year = '2020' "
    "AND list_contains(list_transform(regexp_split_to_array(Genre, '[,|]'), lambda x: trim(x)), 'Drama')"
)
TITLES_RELEASED_BETWEEN_SQL = (
    'SELECT ID, Title, Director, "Cast", release_year, Genre FROM catalog '
    "WHERE release_year BETWEEN '2015' AND '2020'"
)
TITLE_SEARCH_SQL = "SELECT Title, Type, release_year, Genre, Description FROM catalog WHERE Title LIKE '%Harbor%'"
DIRECTOR_SEARCH_SQL = (
    "SELECT Title, Type, Director, release_year, Genre, Description FROM catalog WHERE Director LIKE '%Venkman%'"
)
TITLE_KEYWORD_SEARCH_BATCH_SQL = (
    "SELECT t.term, c.ID, c.Title FROM catalog c JOIN (VALUES ('Harbor', '%Harbor%'), ('Café', '%Café%'), "
    "('100%', '%100%%'), ('O''', '%O''%'), ('_', '%_%')) AS t(term, pat) ON c.Title LIKE t.pat"
)
CATALOG_ROW_COUNTS_SQL = "SELECT count(*) AS row_count, count(Title) AS titled_count FROM catalog"
TOP_RELEASE_YEARS_PREVIEW_SQL = (
    "WITH c AS (SELECT release_year, count(*) AS n FROM catalog GROUP BY 1 "
    "ORDER BY n DESC, release_year ASC NULLS LAST LIMIT 20) "
    "SELECT CASE WHEN release_year IS NULL THEN 'NULL' WHEN length(release_year) > 20 "
    "THEN substr(release_year, 1, 17) || '...' ELSE release_year END AS ReleaseYear, "
    "CAST(n AS VARCHAR) AS CountPerYear FROM c ORDER BY n DESC, release_year ASC NULLS LAST"
)
NAMED_VIEW_QUERY_SQL = (
    "SELECT Type, count(*) AS titles, count(Title) AS titled FROM catalog "
    "WHERE release_year BETWEEN '2015' AND '2020' GROUP BY Type"
)
