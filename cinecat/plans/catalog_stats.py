"""Counts and distributions over the catalog: per year, type, genre, director,
cast member, country, rating band, duration and month added, plus column
profiles and the best-rated titles of each genre.

Multi-valued columns (Genre, Director, Cast, Country) are split into members
with ``split_members``; a member repeated within one row counts once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinecat.functions.dates import added_date
from cinecat.functions.numbers import percent_half_up, rating_band, rating_number, year_as_int
from cinecat.functions.text import split_members, trim_spaces
from cinecat.operators.topk import top_k_per_group
from cinecat.plans.reference_sql import members, percent, rating_num, year_int
from cinecat.schema import TITLE_COLUMNS
from cinecat.sources.storage import read_table


def _catalog(spark, tables_dir):
    return read_table(spark, tables_dir, "catalog")


def releases_per_year_by_type(df: DataFrame) -> DataFrame:
    """Rows per (release_year text, Type text); NULL is a group in either column."""
    return df.groupBy("release_year", "Type").agg(F.count(F.lit(1)).alias("title_count"))


def releases_per_year_normalized(df: DataFrame) -> DataFrame:
    """Rows per year read as an integer, so ' 2020' and '2020.0' count as 2020; ordered."""
    counts = df.groupBy(year_as_int("release_year").alias("release_year")).agg(
        F.count(F.lit(1)).alias("title_count")
    )
    return counts.orderBy(F.col("title_count").desc(), F.col("release_year").asc_nulls_last())


def member_counts(df: DataFrame, column: str, name: str, separators: str, drop=()) -> DataFrame:
    """Rows listing each member of a multi-valued column (members counted once per row)."""
    members = df.select(F.explode(split_members(column, separators, drop)).alias(name))
    return members.groupBy(name).agg(F.count(F.lit(1)).alias("title_count"))


def genre_member_counts(df: DataFrame) -> DataFrame:
    return member_counts(df, "Genre", "genre", ",|")


def director_title_counts(df: DataFrame) -> DataFrame:
    return member_counts(df, "Director", "director", ",")


def cast_appearances(df: DataFrame) -> DataFrame:
    return member_counts(df, "Cast", "actor", ",|", drop=("\\N",))


def country_title_counts(df: DataFrame) -> DataFrame:
    return member_counts(df, "Country", "country", ",")


def genre_year_share_matrix(df: DataFrame) -> DataFrame:
    """For each genre member and year, titled rows and their share of the genre's rows.

    One shuffle aggregates (genre, year); the genre totals are then a window
    over those few aggregated rows.
    """
    exploded = df.select(
        F.explode(split_members("Genre")).alias("genre"),
        year_as_int("release_year").alias("release_year"),
        F.col("Title").isNotNull().alias("titled"),
    )
    per_year = exploded.groupBy("genre", "release_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("titled"), 1)).alias("titled_count"),
    )
    base = F.sum("rows").over(Window.partitionBy("genre"))
    return (
        per_year.select("genre", "release_year", "titled_count", base.alias("base"))
        .where(F.col("release_year").isNotNull() & (F.col("titled_count") > 0))
        .select("release_year", "genre", "titled_count", percent_half_up("titled_count", "base").alias("percentage"))
    )


def rating_distribution(df: DataFrame) -> DataFrame:
    """Rows per rating band: the integer part of numeric ratings, else the trimmed label."""
    band = rating_band("Rating")
    group = F.when(band.isNotNull(), band).otherwise(trim_spaces("Rating"))
    return df.groupBy(group.alias("rating_group"), band.isNotNull().alias("is_score")).agg(
        F.count(F.lit(1)).alias("title_count")
    ).select("rating_group", "title_count", "is_score")


def duration_stats_by_type(df: DataFrame) -> DataFrame:
    """Mean minutes of movies and mean seasons of shows, in one pass and two rows."""
    kind = F.lower(trim_spaces("Type"))
    minutes = F.regexp_extract("Duration", r"^(\d+) min\z", 1).try_cast("double")
    seasons = F.regexp_extract("Duration", r"^(\d+) Seasons?\z", 1).try_cast("double")
    movie, show = kind == "movie", kind == "tv show"
    movie_value = F.when(movie & F.col("Duration").rlike(r"^\d+ min\z"), minutes)
    show_value = F.when(show & F.col("Duration").rlike(r"^\d+ Seasons?\z"), seasons)
    one = df.agg(
        F.count(F.when(movie, 1)).alias("m_n"),
        F.count(movie_value).alias("m_v"),
        F.avg(movie_value).alias("m_mean"),
        F.count(F.when(show, 1)).alias("s_n"),
        F.count(show_value).alias("s_v"),
        F.avg(show_value).alias("s_mean"),
    )
    return one.select(
        F.inline(
            F.array(
                F.struct(F.lit("Movie").alias("kind"), F.col("m_n").alias("title_count"),
                         F.col("m_v").alias("valued_count"), F.col("m_mean").alias("mean_value")),
                F.struct(F.lit("TV Show").alias("kind"), F.col("s_n").alias("title_count"),
                         F.col("s_v").alias("valued_count"), F.col("s_mean").alias("mean_value")),
            )
        )
    )


def titles_added_per_month(df: DataFrame) -> DataFrame:
    """Rows per calendar month of Date_Added, reading ISO and 'March 30, 2021' dates."""
    month = F.trunc(added_date("Date_Added"), "month")
    return (
        df.select(month.alias("month"))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("titles_added"))
    )


def column_profile(df: DataFrame, columns=TITLE_COLUMNS) -> DataFrame:
    """Per column: NULLs, empty or blank texts, distinct non-NULL values, longest value.

    The table is unpivoted to (column, value) and aggregated twice; the first
    aggregate collapses repeated values map-side, so distinct counts stay exact
    without gathering any column's values in one task.
    """
    long = df.unpivot([], list(columns), "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
        F.coalesce(F.sum(F.when(trim_spaces("value") == "", F.col("n"))), F.lit(0)).cast("long").alias("empty_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )


def top_rated_per_genre(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-rated distinct rows of every genre member.

    Ties break by ID, then Title, then the remaining columns, ascending with
    NULL last. That order covers every column, so distinct rows never tie and
    exact copies share a dense rank: keeping dense ranks 1..k per genre (which
    Spark applies in every task before the shuffle) and then dropping copies
    gives the top ``k`` distinct rows without shuffling the whole catalog.
    """
    rows = df.select(
        "*", F.explode(split_members("Genre")).alias("_member"), rating_number("Rating").alias("_score")
    ).where(F.col("_score").isNotNull())
    rest = [c for c in TITLE_COLUMNS if c not in ("ID", "Title")]
    order = [F.col("_score").desc(), F.col("ID").asc_nulls_last(), F.col("Title").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in rest
    ]
    ranked = rows.withColumn("_rank", F.dense_rank().over(Window.partitionBy("_member").orderBy(*order)))
    candidates = ranked.where(F.col("_rank") <= k).drop("_rank").distinct()
    top = top_k_per_group(candidates, "_member", order, k)
    return top.select(
        F.col("_member").alias("genre"), F.col("rank").cast("int").alias("rank"), "ID", "Title", F.col("_score").alias("rating")
    )


# ---------------------------------------------------------------- jobs


def releases_per_year_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows per release_year text and Type text."""
    return releases_per_year_by_type(_catalog(spark, tables_dir))


def releases_per_year_normalized_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows per release year read as an integer."""
    return releases_per_year_normalized(_catalog(spark, tables_dir))


def genre_member_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows per individual genre."""
    return genre_member_counts(_catalog(spark, tables_dir))


def genre_year_share_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titled rows per genre and year, and their share of the genre's rows."""
    return genre_year_share_matrix(_catalog(spark, tables_dir))


def director_title_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows per credited director."""
    return director_title_counts(_catalog(spark, tables_dir))


def cast_appearances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows per cast member."""
    return cast_appearances(_catalog(spark, tables_dir))


def country_title_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows per production country."""
    return country_title_counts(_catalog(spark, tables_dir))


def rating_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows per rating band or label."""
    return rating_distribution(_catalog(spark, tables_dir))


def duration_stats_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average minutes of movies and seasons of shows."""
    return duration_stats_by_type(_catalog(spark, tables_dir))


def titles_added_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count titles added per calendar month."""
    return titles_added_per_month(_catalog(spark, tables_dir))


def catalog_column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile every catalog column."""
    return column_profile(_catalog(spark, tables_dir))


def top_rated_per_genre_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The five best-rated titles of every genre."""
    return top_rated_per_genre(_catalog(spark, tables_dir), k)


# ---------------------------------------------------------------- reference SQL (DuckDB)

RELEASES_PER_YEAR_BY_TYPE_SQL = "SELECT release_year, Type, count(*) AS title_count FROM catalog GROUP BY ALL"
RELEASES_PER_YEAR_NORMALIZED_SQL = (
    f"SELECT {year_int('release_year')} AS release_year, count(*) AS title_count FROM catalog GROUP BY 1 "
    "ORDER BY title_count DESC, release_year ASC NULLS LAST"
)


def _member_count_sql(column: str, name: str, seps: str, drop: str | None = None) -> str:
    return (
        f"SELECT {name}, count(*) AS title_count FROM "
        f"(SELECT unnest({members(column, seps, drop)}) AS {name} FROM catalog) GROUP BY 1"
    )


GENRE_MEMBER_COUNTS_SQL = _member_count_sql("Genre", "genre", "[,|]")
DIRECTOR_TITLE_COUNTS_SQL = _member_count_sql("Director", "director", ",")
CAST_APPEARANCES_SQL = _member_count_sql('"Cast"', "actor", "[,|]", "\\N")
COUNTRY_TITLE_COUNTS_SQL = _member_count_sql("Country", "country", ",")
GENRE_YEAR_SHARE_MATRIX_SQL = (
    f"WITH e AS (SELECT unnest({members('Genre')}) AS g, {year_int('release_year')} AS y, "
    "Title IS NOT NULL AS t FROM catalog), "
    "b AS (SELECT g, count(*) AS base FROM e GROUP BY g), "
    "c AS (SELECT y, g, count(*) FILTER (WHERE t) AS titled_count FROM e WHERE y IS NOT NULL GROUP BY y, g) "
    f"SELECT y AS release_year, c.g AS genre, titled_count, {percent('titled_count', 'base')} AS percentage "
    "FROM c JOIN b ON c.g = b.g WHERE titled_count > 0"
)
RATING_DISTRIBUTION_SQL = (
    "WITH r AS (SELECT CASE WHEN regexp_full_match(Rating, '\\s*[+-]?\\d+(\\.\\d+)?\\s*') "
    "THEN CAST(TRY_CAST(regexp_extract(Rating, '^\\s*([+-]?\\d+)', 1) AS BIGINT) AS VARCHAR) END AS band, "
    "Rating FROM catalog) "
    "SELECT coalesce(band, trim(Rating)) AS rating_group, count(*) AS title_count, band IS NOT NULL AS is_score "
    "FROM r GROUP BY 1, 3"
)
DURATION_STATS_BY_TYPE_SQL = (
    "WITH d AS (SELECT lower(trim(Type)) AS k, "
    "CASE WHEN regexp_full_match(Duration, '\\d+ min') THEN CAST(regexp_extract(Duration, '^(\\d+)', 1) AS DOUBLE) END AS mins, "
    "CASE WHEN regexp_full_match(Duration, '\\d+ Seasons?') THEN CAST(regexp_extract(Duration, '^(\\d+)', 1) AS DOUBLE) END AS seasons "
    "FROM catalog) "
    "SELECT 'Movie' AS kind, count(*) FILTER (WHERE k = 'movie') AS title_count, "
    "count(mins) FILTER (WHERE k = 'movie') AS valued_count, avg(mins) FILTER (WHERE k = 'movie') AS mean_value FROM d "
    "UNION ALL SELECT 'TV Show', count(*) FILTER (WHERE k = 'tv show'), count(seasons) FILTER (WHERE k = 'tv show'), "
    "avg(seasons) FILTER (WHERE k = 'tv show') FROM d"
)
_MONTH_NAMES = "January|February|March|April|May|June|July|August|September|October|November|December"
TITLES_ADDED_PER_MONTH_SQL = (
    "WITH d AS (SELECT trim(Date_Added) AS t FROM catalog), "
    "p AS (SELECT CASE WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(t AS DATE) "
    f"WHEN regexp_full_match(t, '({_MONTH_NAMES}) [1-9]\\d?, \\d{{4}}') "
    "THEN CAST(try_strptime(t, '%B %d, %Y') AS DATE) END AS dt FROM d) "
    "SELECT CAST(date_trunc('month', dt) AS DATE) AS month, count(*) AS titles_added FROM p "
    "WHERE dt IS NOT NULL GROUP BY 1"
)
CATALOG_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE trim(\"{c}\") = '') AS empty_count, count(DISTINCT \"{c}\") AS distinct_count, "
    f"CAST(max(length(\"{c}\")) AS INTEGER) AS max_length FROM catalog"
    for c in TITLE_COLUMNS
)
TOP_RATED_PER_GENRE_SQL = (
    f"WITH d AS (SELECT DISTINCT * FROM catalog), e AS (SELECT *, unnest({members('Genre')}) AS g, "
    f"{rating_num('Rating')} AS num FROM d), "
    "r AS (SELECT g, ID, Title, num, row_number() OVER (PARTITION BY g ORDER BY num DESC, ID ASC NULLS LAST, "
    "Title ASC NULLS LAST, Type ASC NULLS LAST, Director ASC NULLS LAST, \"Cast\" ASC NULLS LAST, "
    "Country ASC NULLS LAST, Date_Added ASC NULLS LAST, release_year ASC NULLS LAST, Rating ASC NULLS LAST, "
    "Duration ASC NULLS LAST, Genre ASC NULLS LAST, Description ASC NULLS LAST) AS rk FROM e WHERE num IS NOT NULL) "
    "SELECT g AS genre, CAST(rk AS INTEGER) AS rank, ID, Title, num AS rating FROM r WHERE rk <= 5"
)
