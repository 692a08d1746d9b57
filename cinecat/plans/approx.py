"""Approximate aggregates: distinct counts by HyperLogLog sketches, quantiles
by Greenwald-Khanna summaries, and frequent usernames. Each keeps a bounded
sketch per group, merged map-side, so no group's values are gathered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecat.functions.numbers import rating_number
from cinecat.functions.text import split_members, trim_spaces
from cinecat.plans.logins import utc_day
from cinecat.plans.reference_sql import members
from cinecat.sources.storage import read_table


def distinct_estimate(col: str, lg_k: int = 16):
    """Estimated number of distinct non-NULL values of ``col`` in a group.

    A DataSketches HLL sketch with 2^lg_k buckets: relative standard error about
    1.04 / 2^(lg_k/2) (0.4% for 16), exact while a group holds few values. The
    sketch is one binary value per group, cheap to merge across tasks. A group
    with no values estimates 0.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0).cast("long"))


def daily_distinct_users(attempts: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct typed usernames per UTC day."""
    return attempts.groupBy(utc_day("attempted_at").alias("day")).agg(
        distinct_estimate("username", lg_k).alias("users")
    )


def distinct_directors_per_year(catalog: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct credited directors per trimmed release_year text.

    ``explode_outer`` keeps a year whose rows credit nobody (its estimate is 0),
    so one scan and one aggregate cover every year.
    """
    credits = catalog.select(
        trim_spaces("release_year").alias("release_year"),
        F.explode_outer(split_members("Director", ",")).alias("director"),
    ).where(F.col("release_year").isNotNull())
    return credits.groupBy("release_year").agg(distinct_estimate("director", lg_k).alias("directors"))


def rating_quantiles_by_genre(catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per genre member: exact n, approximate median and 90th percentile rating.

    ``percentile_approx`` with ``accuracy`` a has rank error at most n / a.
    """
    rated = catalog.select(
        F.explode(split_members("Genre")).alias("genre"), rating_number("Rating").alias("r")
    ).where(F.col("r").isNotNull())
    q = F.percentile_approx("r", [0.5, 0.9], accuracy)
    return (
        rated.groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("genre", "n", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90"))
    )


def frequent_usernames(attempts: DataFrame, share: float = 0.01) -> DataFrame:
    """Usernames carrying at least ``share`` of all attempt rows, with their counts.

    Per-username counts aggregate partially in every task, so the shuffle holds
    one row per (task, username), and the threshold is a scalar subquery over
    the total; the counts are exact, which is within any estimate's bounds.
    """
    total = attempts.agg(F.count(F.lit(1)).alias("n"))
    counts = attempts.where(F.col("username").isNotNull()).groupBy("username").agg(F.count(F.lit(1)).alias("attempts"))
    return counts.where(F.col("attempts") >= F.lit(share) * total.scalar())


def approx_daily_distinct_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct usernames trying to log in per day."""
    return daily_distinct_users(read_table(spark, tables_dir, "login_attempts"))


def approx_distinct_directors_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct directors per release year."""
    return distinct_directors_per_year(read_table(spark, tables_dir, "catalog"))


def approx_rating_quantiles_by_genre_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile rating per genre."""
    return rating_quantiles_by_genre(read_table(spark, tables_dir, "catalog"))


def approx_top_usernames_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usernames carrying at least one percent of all login attempts."""
    return frequent_usernames(read_table(spark, tables_dir, "login_attempts"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Exact counts: the estimates above must come within their error bounds of these.

DAILY_DISTINCT_USERS_EXACT_SQL = (
    "SELECT CAST(timezone('UTC', attempted_at) AS DATE) AS day, count(DISTINCT username) AS users "
    "FROM login_attempts GROUP BY 1"
)
DISTINCT_DIRECTORS_PER_YEAR_EXACT_SQL = (
    "SELECT y AS release_year, count(DISTINCT d) AS directors FROM (SELECT trim(release_year) AS y, "
    f"unnest(CASE WHEN coalesce(len({members('Director', ',')}), 0) = 0 THEN [NULL] "
    f"ELSE {members('Director', ',')} END) AS d "
    "FROM catalog WHERE release_year IS NOT NULL) GROUP BY 1"
)
FREQUENT_USERNAMES_SQL = (
    "SELECT username, count(*) AS attempts FROM login_attempts WHERE username IS NOT NULL GROUP BY username "
    "HAVING count(*) >= 0.01 * (SELECT count(*) FROM login_attempts)"
)
