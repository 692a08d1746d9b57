"""What the history of logins tells about an account: whether its password was guessed,
and whether its owner comes back."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinecat.plans.logins import CLASSIFIED_SQL, REJECTED, classified_attempts
from cinecat.sources.storage import materialize, read_table

NEEDED = ["attempt_id", "username", "secret", "attempted_at"]


def guessed_passwords(classified: DataFrame, least: int = 5, minutes: int = 10) -> DataFrame:
    """Accepted attempts that follow at least ``least`` rejected ones on the same username.

    Rejected attempts count if they were made before the accepted one, and at most
    ``minutes`` before. Time is cut into pieces of that length; what an attempt looks
    back on lies in its own piece and the one before. So every rejected attempt is
    put into its own piece and the next, and a username that receives a large share
    of all attempts is spread over as many groups as it has pieces.
    Returns ``attempt_id, username, attempted_at, rejected_before``.
    """
    span = minutes * 60_000_000
    rejected = F.col("outcome") == REJECTED
    made = F.unix_micros("attempted_at")
    piece = F.floor(made / span)
    timed = classified.where(F.col("username").isNotNull()).select(
        "attempt_id",
        "username",
        "attempted_at",
        made.alias("made"),
        rejected.alias("rejected"),
        F.explode(F.when(rejected, F.array(piece, piece + 1)).otherwise(F.array(piece))).alias("piece"),
    )
    before = Window.partitionBy("username", "piece").orderBy("made").rangeBetween(-span, -1)
    counted = timed.withColumn("rejected_before", F.count(F.when(F.col("rejected"), 1)).over(before))
    return counted.where(~F.col("rejected") & (F.col("rejected_before") >= least)).select(
        "attempt_id", "username", "attempted_at", "rejected_before"
    )


def retention(classified: DataFrame) -> DataFrame:
    """Per month of first login and later month: how many of those accounts logged in, and their share.

    Months are UTC. Logins are reduced to one row per username and month before
    anything is compared, so a busy account weighs no more than its months.
    """
    # Months are counted from the epoch's day, so the session's time zone plays no part.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("attempted_at") / 86400).cast("int"))
    active = classified.where(F.col("outcome") != REJECTED).select("username", F.trunc(day, "month").alias("month")).distinct()
    active = materialize(active, "active-months")
    first = active.groupBy("username").agg(F.min("month").alias("first_month"))
    counts = (
        active.join(first, "username")
        .groupBy("first_month", F.months_between("month", "first_month").cast("int").alias("months_later"))
        .agg(F.count(F.lit(1)).alias("active_accounts"))
    )
    # All of a month's accounts are active in their first month.
    all_of_month = F.first("active_accounts").over(Window.partitionBy("first_month").orderBy("months_later"))
    return counts.withColumn("share", F.col("active_accounts") / all_of_month)


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classified_attempts(read_table(spark, tables_dir, "login_attempts"), read_table(spark, tables_dir, "accounts"), NEEDED)


def guessed_password_logins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins that probably used a guessed password, so that their accounts can be locked."""
    return guessed_passwords(_classified(spark, tables_dir))


def login_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many accounts come back in each month after their first login."""
    return retention(_classified(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

GUESSED_PASSWORD_LOGINS_SQL = (
    CLASSIFIED_SQL + ", a AS (SELECT * FROM c WHERE outcome <> 'Rejected'), r AS (SELECT * FROM c WHERE outcome = 'Rejected') "
    "SELECT a.attempt_id, a.username, timezone('UTC', a.attempted_at) AS attempted_at, count(*) AS rejected_before "
    "FROM a JOIN r ON a.username = r.username AND r.attempted_at < a.attempted_at "
    "AND r.attempted_at >= a.attempted_at - INTERVAL 10 MINUTE GROUP BY 1, 2, 3 HAVING count(*) >= 5"
)
LOGIN_RETENTION_SQL = (
    CLASSIFIED_SQL + ", m AS (SELECT DISTINCT username, date_trunc('month', timezone('UTC', attempted_at)) AS month FROM c "
    "WHERE outcome <> 'Rejected'), f AS (SELECT username, min(month) AS first_month FROM m GROUP BY username), "
    "n AS (SELECT first_month, count(*) AS n FROM f GROUP BY first_month) "
    "SELECT CAST(f.first_month AS DATE) AS first_month, CAST(date_diff('month', f.first_month, month) AS INTEGER) AS months_later, "
    "count(*) AS active_accounts, count(*) / any_value(n.n) AS share "
    "FROM m JOIN f USING (username) JOIN n ON n.first_month = f.first_month GROUP BY 1, 2"
)
