"""Login attempt analytics: classification against the account table, outcome
counts, streaks of failures, brute-force windows, activity and lateness.

An attempt is accepted as 'User' or 'Admin' when an account row has exactly
its username, a password equal to the digest of its secret, and that role;
the matching rows must agree. Anything else is 'Rejected', including NULL
usernames or secrets. A retransmitted attempt repeats the whole row under the
same attempt_id and counts once.

Day and hour buckets are computed from epoch seconds, so they are UTC buckets
whatever the session time zone.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinecat.functions.digest import signed_md5
from cinecat.plans.accounts import passwords_in_force
from cinecat.plans.reference_sql import digest
from cinecat.schema import ROLES
from cinecat.sources.storage import materialize, read_table

REJECTED = "Rejected"


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts) / 86400).cast("int"))


def utc_floor(ts, seconds: int) -> Column:
    """Start of the UTC bucket of ``seconds`` seconds holding a timestamp (aligned to the epoch)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(col) / seconds) * seconds)


def credentials(accounts: DataFrame) -> DataFrame:
    """Accepted credentials: one row per (username, password digest) of a known role.

    ``records`` counts the distinct (type, name) pairs behind the credential and
    ``types`` the distinct roles; ``type`` and ``name`` are meaningful when they are 1.
    """
    valid = (
        accounts.where(F.col("type").isin(*ROLES) & F.col("password").isNotNull() & F.col("username").isNotNull())
        .select("username", "password", "type", "name")
        .distinct()
    )
    return valid.groupBy("username", "password").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("type").alias("types"),
        F.min("type").alias("type"),
        F.min("name").alias("name"),
    )


def same_digest(given: str, stored: str) -> Column:
    """Whether a computed digest equals a stored one, which isn't null.

    Compared as structs, which are never null. Otherwise an inner join first filters out
    null digests, and that filter computes the MD5 again for each byte of the digest.
    """
    return F.struct(F.col(given).alias("digest")) == F.struct(F.col(stored).alias("digest"))


def classify(attempts: DataFrame, accounts: DataFrame, agree_on_name: bool = False) -> DataFrame:
    """Add ``outcome`` (and ``name``) to each attempt row.

    The attempt's secret is digested and equi-joined to the credentials on
    (username, digest). The credential side is one row per key, so the join
    never multiplies attempts; Spark broadcasts it when its size is known to be
    small and shuffles both sides otherwise.
    """
    creds = credentials(accounts)
    probe = attempts.withColumn("_digest", signed_md5("secret"))
    joined = probe.join(
        creds.select(
            F.col("username").alias("_u"), F.col("password").alias("_p"), "records", "types",
            F.col("type").alias("_type"), F.col("name").alias("_name"),
        ),
        (F.col("username") == F.col("_u")) & same_digest("_digest", "_p"),
        "left",
    )
    agree = (F.col("records") == 1) if agree_on_name else (F.col("types") == 1)
    accepted = F.col("_u").isNotNull() & agree
    return joined.select(
        *attempts.columns,
        F.when(accepted, F.col("_name")).alias("name"),
        F.when(accepted, F.col("_type")).otherwise(F.lit(REJECTED)).alias("outcome"),
    )


ATTEMPT_COLUMNS = ["attempt_id", "username", "secret", "attempted_at", "received_at"]


def distinct_attempts(attempts: DataFrame, columns=ATTEMPT_COLUMNS) -> DataFrame:
    """One row per attempt_id, keeping only the needed columns.

    A retransmitted attempt repeats the whole row, so any copy will do. The
    columns are pruned first, and copies are dropped within each task before
    the shuffle on attempt_id, which spreads evenly whatever the usernames.
    """
    return attempts.select(*columns).dropDuplicates(["attempt_id"])


def classified_attempts(attempts: DataFrame, accounts: DataFrame, columns=ATTEMPT_COLUMNS) -> DataFrame:
    """Distinct attempts with their outcome. Duplicates go before the digest and join."""
    return classify(distinct_attempts(attempts, columns), accounts)


# ---------------------------------------------------------------- queries


def login_classification(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every attempt row (retransmits included) with the matched name and outcome."""
    return classify(attempts, accounts, agree_on_name=True).select("attempt_id", "username", "name", "outcome")


def classify_attempts(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """attempt_id, username, name and outcome ('User', 'Admin' or 'Rejected') per attempt row."""
    return login_classification(attempts, accounts)


def outcomes_per_user(classified: DataFrame) -> DataFrame:
    """Per typed username: attempts, accepted and rejected."""
    rejected = F.col("outcome") == REJECTED
    return (
        classified.where(F.col("username").isNotNull())
        .groupBy("username")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count(F.when(~rejected, 1)).alias("accepted"),
            F.count(F.when(rejected, 1)).alias("rejected"),
        )
    )


def outcomes_hourly(classified: DataFrame) -> DataFrame:
    """Attempts per UTC hour of attempt time and outcome."""
    return classified.groupBy(utc_floor("attempted_at", 3600).alias("hour_start"), "outcome").agg(
        F.count(F.lit(1)).alias("attempts")
    )


def brute_force_windows(classified: DataFrame, threshold: int = 20, minutes: int = 10) -> DataFrame:
    """(username, window) pairs with at least ``threshold`` rejected attempts in a
    ``minutes``-long window aligned to the hour. Partial counts per task absorb a
    username that receives a large share of all attempts."""
    win = F.window("attempted_at", f"{minutes} minutes")
    return (
        classified.where((F.col("outcome") == REJECTED) & F.col("username").isNotNull())
        .groupBy("username", win.alias("w"))
        .agg(F.count(F.lit(1)).alias("rejected"))
        .where(F.col("rejected") >= threshold)
        .select("username", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rejected")
    )


def failed_streaks(classified: DataFrame, min_length: int = 5, segment_seconds: int = 600) -> DataFrame:
    """Maximal runs of consecutive rejected attempts per username, of at least ``min_length``.

    Attempts are ordered by (attempted_at, attempt_id). Runs are found within
    segments of ``segment_seconds`` first, so that no username's history, nor a
    busy day of it, is sorted in one task. Those that touch a segment's edges, two
    at most, are then stitched across the username's segments.
    """
    attempts = classified.where(F.col("username").isNotNull()).select(
        "username",
        F.struct("attempted_at", "attempt_id").alias("at"),
        (F.col("outcome") != REJECTED).cast("int").alias("ok"),
        F.floor(F.unix_seconds("attempted_at") / segment_seconds).alias("segment"),
    )
    whole = Window.partitionBy("username", "segment")
    so_far = whole.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    failed = F.when(F.col("ok") == 0, F.col("at"))
    # An accepted attempt opens the run after it, so every segment has a last run, if only one without failures.
    runs = (
        attempts.withColumn("run", F.sum("ok").over(so_far))
        .withColumn("last_run", F.sum("ok").over(whole))
        .groupBy("username", "segment", "run")
        .agg(F.min(failed).alias("first"), F.max(failed).alias("last"), F.count(failed).alias("failures"), F.max("last_run").alias("last_run"))
    )
    runs = materialize(runs, "login-runs")
    at_edge = (F.col("run") == 0) | (F.col("run") == F.col("last_run"))
    # Accepted attempts part the segments' edges: a run goes on from the segment before only if it is its segment's first.
    parts = ((F.col("run") == F.col("last_run")) & (F.col("run") > 0)).cast("int")
    before = Window.partitionBy("username").orderBy("segment").rangeBetween(Window.unboundedPreceding, -1)
    streak = F.coalesce(F.sum(parts).over(before), F.lit(0)) + parts
    stitched = (
        runs.where(at_edge)
        .withColumn("streak", streak)
        .groupBy("username", "streak")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("failures").alias("failures"))
    )
    inner = runs.where(~at_edge).select("username", "first", "last", "failures")
    return (
        inner.unionByName(stitched.drop("streak"))
        .where(F.col("failures") >= max(min_length, 1))
        .select(
            "username",
            F.col("first.attempted_at").alias("first_attempt_at"),
            F.col("last.attempted_at").alias("last_attempt_at"),
            "failures",
        )
    )


def top_usernames(attempts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` usernames with most distinct attempts and their share of all attempts.

    Counts are grouped with NULL usernames as a group of their own, so the
    total is a sum over the same small aggregate rather than a second scan.
    """
    distinct = distinct_attempts(attempts, ["attempt_id", "username"])
    per_name = distinct.groupBy("username").agg(F.count(F.lit(1)).alias("attempts"))
    total = per_name.agg(F.sum("attempts").alias("n"))
    counts = per_name.where(F.col("username").isNotNull())
    top = counts.orderBy(F.col("attempts").desc(), F.col("username").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("attempts").desc(), F.col("username").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "username", "attempts", (F.col("attempts") / total.scalar()).alias("share")
    )


def daily_active(classified: DataFrame) -> DataFrame:
    """Per UTC day: distinct usernames with at least one accepted attempt."""
    return (
        classified.where(F.col("outcome") != REJECTED)
        .groupBy(utc_day("attempted_at").alias("day"))
        .agg(F.countDistinct("username").alias("active_accounts"))
    )


def late_attempts(attempts: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Per UTC day of attempt: attempts, late arrivals and the greatest delay in seconds."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("attempted_at")
    return (
        distinct_attempts(attempts, ["attempt_id", "attempted_at", "received_at"])
        .groupBy(utc_day("attempted_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count(F.when(delay_us > late_after_seconds * 1_000_000, 1)).alias("late"),
            F.max(F.floor(delay_us / 1_000_000)).cast("long").alias("max_delay_seconds"),
        )
    )


def risk_scores(classified: DataFrame) -> DataFrame:
    """Score each attempt for how unusual it is for its account (0 = usual, 1 = alarming).

    Three signals, each from a grouped aggregate joined back on its key:
    the rejected attempts of the same username in the same ten-minute window
    (bursts of guessing), how rare the attempt's UTC hour of day is for the
    username, and whether the attempt itself was rejected.
    """
    base = materialize(
        classified.select(
            "attempt_id", "username", "attempted_at", "outcome",
            utc_floor("attempted_at", 600).alias("slot"),
            F.floor(F.unix_seconds("attempted_at") % 86400 / 3600).cast("int").alias("hour_of_day"),
        ),
        "login-risk-base",
    )
    burst = (
        base.where(F.col("outcome") == REJECTED)
        .groupBy("username", "slot")
        .agg(F.count(F.lit(1)).alias("burst_rejects"))
    )
    per_hour = base.groupBy("username", "hour_of_day").agg(F.count(F.lit(1)).alias("at_hour"))
    per_user = base.groupBy("username").agg(F.count(F.lit(1)).alias("total"))
    scored = (
        base.join(burst, ["username", "slot"], "left")
        .join(per_hour, ["username", "hour_of_day"], "left")
        .join(per_user, "username", "left")
    )
    bursts = F.coalesce(F.col("burst_rejects"), F.lit(0))
    hour_share = F.coalesce(F.col("at_hour") / F.col("total"), F.lit(0.0))
    burst_signal = F.least(F.lit(1.0), bursts / 20.0)
    rarity = 1.0 - hour_share
    failed = (F.col("outcome") == REJECTED).cast("double")
    score = F.round(0.5 * burst_signal + 0.2 * rarity + 0.3 * failed, 4)
    return scored.select(
        "attempt_id", "username", "attempted_at", "outcome",
        bursts.cast("long").alias("burst_rejects"), F.round(hour_share, 4).alias("hour_share"),
        score.alias("risk_score"),
    )


def _with_password_in_force(attempts: DataFrame, accounts: DataFrame, changes: DataFrame, how: str) -> DataFrame:
    """Join attempts to the accounts whose password at that moment they give; adds the account's ``type``."""
    in_force = passwords_in_force(accounts, changes).where("password IS NOT NULL").withColumnRenamed("username", "_username")
    match = (
        (F.col("username") == F.col("_username"))
        & same_digest("_digest", "password")
        & (F.col("since").isNull() | (F.col("since") <= F.col("attempted_at")))
        & (F.col("until").isNull() | (F.col("attempted_at") < F.col("until")))
    )
    given = attempts.select("attempt_id", "username", "attempted_at", signed_md5("secret").alias("_digest"))
    return given.join(in_force, match, how)


def outcomes_point_in_time(attempts: DataFrame, accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """The outcome of each distinct attempt by the password in force when it was made.

    Repeated attempts and several matching accounts fold in one aggregate by attempt.
    """
    matched = _with_password_in_force(attempts, accounts, changes, "left")
    roles = matched.groupBy("attempt_id", "username", "attempted_at").agg(
        F.min("type").alias("low"), F.max("type").alias("high")
    )
    outcome = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(F.lit(REJECTED))
    return roles.select("attempt_id", "username", "attempted_at", outcome.alias("outcome"))


def dormant_accounts(attempts: DataFrame, accounts: DataFrame, changes: DataFrame, days: int = 90) -> DataFrame:
    """Usernames of known roles without a login in the ``days`` up to the latest attempt, and their last login.

    A login gives the password in force at its time. ``last_login_at`` is NULL for accounts never used.
    """
    latest = attempts.agg(F.unix_micros(F.max("attempted_at"))).first()[0]
    logins = _with_password_in_force(attempts, accounts, changes, "inner")
    last = logins.groupBy("username").agg(F.max("attempted_at").alias("last_login_at"))
    users = accounts.where(F.col("type").isin(*ROLES)).select("username").distinct()
    oldest = F.timestamp_micros(F.lit(None if latest is None else latest - days * 86_400_000_000).cast("long"))
    return users.join(last, "username", "left").where(F.col("last_login_at").isNull() | (F.col("last_login_at") < oldest))


# ---------------------------------------------------------------- jobs


def _inputs(spark, tables_dir):
    return read_table(spark, tables_dir, "login_attempts"), read_table(spark, tables_dir, "accounts")


def login_classification_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every login attempt User, Admin or Rejected."""
    return login_classification(*_inputs(spark, tables_dir))


def login_outcomes_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected attempts per typed username."""
    return outcomes_per_user(classified_attempts(*_inputs(spark, tables_dir)))


def login_outcomes_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts per hour and outcome."""
    return outcomes_hourly(classified_attempts(*_inputs(spark, tables_dir)))


def failed_login_streaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of five or more consecutive rejected attempts per username."""
    return failed_streaks(classified_attempts(*_inputs(spark, tables_dir)))


def brute_force_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usernames with twenty or more rejected attempts in one ten-minute window."""
    return brute_force_windows(classified_attempts(*_inputs(spark, tables_dir)))


def top_attempted_usernames_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most attempted usernames with their share of all attempts."""
    return top_usernames(read_table(spark, tables_dir, "login_attempts"))


def daily_active_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accounts with an accepted login per day."""
    return daily_active(classified_attempts(*_inputs(spark, tables_dir)))


def late_attempt_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-arriving attempts per day."""
    return late_attempts(read_table(spark, tables_dir, "login_attempts"))


def login_risk_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A risk score for every distinct login attempt."""
    return risk_scores(classified_attempts(*_inputs(spark, tables_dir)))


def login_outcomes_point_in_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every attempt by the password in force when it was made."""
    tables = (read_table(spark, tables_dir, t) for t in ("login_attempts", "accounts", "password_changes"))
    return outcomes_point_in_time(*tables)


def dormant_accounts_job(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Accounts that nobody has logged in to for ``days`` days."""
    tables = (read_table(spark, tables_dir, t) for t in ("login_attempts", "accounts", "password_changes"))
    return dormant_accounts(*tables, days)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CREDENTIALS_SQL = (
    "cred AS (SELECT username, password, count(*) AS records, count(DISTINCT type) AS types, "
    "min(type) AS type, min(name) AS name FROM (SELECT DISTINCT username, password, type, name FROM accounts "
    "WHERE type IN ('User', 'Admin') AND password IS NOT NULL AND username IS NOT NULL) GROUP BY username, password)"
)
CLASSIFIED_SQL = (
    f"WITH {_CREDENTIALS_SQL}, d AS (SELECT DISTINCT * FROM login_attempts), "
    f"c AS (SELECT d.*, CASE WHEN cred.types = 1 THEN cred.type ELSE 'Rejected' END AS outcome "
    f"FROM d LEFT JOIN cred ON d.username = cred.username AND {digest('d.secret')} = cred.password) "
)
LOGIN_CLASSIFICATION_SQL = (
    f"WITH {_CREDENTIALS_SQL} SELECT a.attempt_id, a.username, CASE WHEN cred.records = 1 THEN cred.name END AS name, "
    "CASE WHEN cred.records = 1 THEN cred.type ELSE 'Rejected' END AS outcome FROM login_attempts a "
    f"LEFT JOIN cred ON a.username = cred.username AND {digest('a.secret')} = cred.password"
)
LOGIN_OUTCOMES_PER_USER_SQL = (
    CLASSIFIED_SQL + "SELECT username, count(*) AS attempts, count(*) FILTER (WHERE outcome <> 'Rejected') AS accepted, "
    "count(*) FILTER (WHERE outcome = 'Rejected') AS rejected FROM c WHERE username IS NOT NULL GROUP BY username"
)
LOGIN_OUTCOMES_HOURLY_SQL = (
    CLASSIFIED_SQL + "SELECT date_trunc('hour', timezone('UTC', attempted_at)) AS hour_start, outcome, "
    "count(*) AS attempts FROM c GROUP BY 1, 2"
)
FAILED_LOGIN_STREAKS_SQL = (
    CLASSIFIED_SQL + ", o AS (SELECT username, attempted_at, outcome = 'Rejected' AS rej, "
    "row_number() OVER (PARTITION BY username ORDER BY attempted_at, attempt_id) - "
    "row_number() OVER (PARTITION BY username, outcome = 'Rejected' ORDER BY attempted_at, attempt_id) AS grp "
    "FROM c WHERE username IS NOT NULL) "
    "SELECT username, timezone('UTC', min(attempted_at)) AS first_attempt_at, "
    "timezone('UTC', max(attempted_at)) AS last_attempt_at, count(*) AS failures "
    "FROM o WHERE rej GROUP BY username, grp HAVING count(*) >= 5"
)
BRUTE_FORCE_WINDOWS_SQL = (
    CLASSIFIED_SQL + ", w AS (SELECT username, timezone('UTC', to_timestamp(floor(epoch(attempted_at) / 600) * 600)) AS ws "
    "FROM c WHERE outcome = 'Rejected' AND username IS NOT NULL) "
    "SELECT username, ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, count(*) AS rejected "
    "FROM w GROUP BY username, ws HAVING count(*) >= 20"
)
TOP_ATTEMPTED_USERNAMES_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM login_attempts), "
    "c AS (SELECT username, count(*) AS attempts FROM d WHERE username IS NOT NULL GROUP BY username) "
    "SELECT CAST(row_number() OVER (ORDER BY attempts DESC, username) AS INTEGER) AS rank, username, attempts, "
    "attempts / (SELECT count(*) FROM d) AS share FROM c ORDER BY attempts DESC, username LIMIT 10"
)
DAILY_ACTIVE_ACCOUNTS_SQL = (
    CLASSIFIED_SQL + "SELECT CAST(timezone('UTC', attempted_at) AS DATE) AS day, "
    "count(DISTINCT username) AS active_accounts FROM c WHERE outcome <> 'Rejected' GROUP BY 1"
)
LATE_ATTEMPT_REPORT_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM login_attempts) "
    "SELECT CAST(timezone('UTC', attempted_at) AS DATE) AS day, count(*) AS attempts, "
    "count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(attempted_at) > 600000000) AS late, "
    "max((epoch_us(received_at) - epoch_us(attempted_at)) // 1000000) AS max_delay_seconds FROM d GROUP BY 1"
)
