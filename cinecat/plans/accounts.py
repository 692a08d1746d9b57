"""Account table jobs: digests, sign-ups, lookups, validation, conflicts and
password changes, all as whole-table joins and aggregates.

Usernames always compare exactly: case-sensitive, white space significant.
Passwords are stored as the signed-decimal MD5 digest (``signed_md5``).
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinecat.functions.digest import signed_md5
from cinecat.operators.chains import chain_ends, jumps, reached
from cinecat.plans.reference_sql import digest
from cinecat.schema import ACCOUNT_COLUMNS, ACCOUNT_SCHEMA, ROLES
from cinecat.sources.storage import materialize, new_folder, read_table


def digest_column(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target`` holding the digest of ``source`` (NULL stays NULL)."""
    return df.withColumn(target, signed_md5(source))


def secret_digests(signups: DataFrame) -> DataFrame:
    """signup_id, username and the digest of each request's secret; repeated rows kept."""
    return signups.select("signup_id", "username", signed_md5("secret").alias("password"))


def signup_rows(signups: DataFrame) -> DataFrame:
    """Sign-up requests as account rows: role 'User', secret digested, names as given."""
    return signups.select("name", F.lit("User").alias("type"), "username", signed_md5("secret").alias("password"))


def append_accounts(accounts: DataFrame, signups: DataFrame) -> DataFrame:
    """Every account row plus one User row per sign-up request; no duplicate check."""
    return accounts.select(*ACCOUNT_COLUMNS).unionByName(signup_rows(signups))


def merge_signups(accounts: DataFrame, signups: DataFrame) -> DataFrame:
    """Add one User account per sign-up username not yet taken; the latest request wins.

    Latest means greatest submitted_at, then greatest signup_id. Running it
    again with the result as ``accounts`` adds nothing.
    """
    # Usernames both asked for and taken, found by a semi-join against the
    # requests (the small side), so the account table is not shuffled.
    asked = signups.select("username").distinct()
    taken = accounts.select("username").join(asked, "username", "left_semi").distinct()
    fresh = signups.join(taken, "username", "left_anti")
    latest = fresh.groupBy("username").agg(
        F.max(F.struct("submitted_at", "signup_id", "name", "secret")).alias("w")
    )
    new_rows = latest.select(
        F.col("w.name").alias("name"), F.lit("User").alias("type"), "username", signed_md5("w.secret").alias("password")
    )
    return accounts.select(*ACCOUNT_COLUMNS).unionByName(new_rows)


def lookup_accounts(accounts: DataFrame, keys: DataFrame) -> DataFrame:
    """username and stored password of every account row named by some key.

    A semi-join: a key repeated many times still yields each account row once.
    """
    return accounts.join(keys.select("username"), "username", "left_semi").select("username", "password")


def validate_accounts(accounts: DataFrame) -> DataFrame:
    """Flags per account row: a known role, a digest-shaped password, a shared username."""
    records = accounts.select(*ACCOUNT_COLUMNS).distinct()
    shared = (
        records.groupBy("username")
        .agg(F.count(F.lit(1)).alias("records"))
        .where(F.col("records") > 1)
        .select("username", F.lit(True).alias("shared"))
    )
    digest_ok = F.col("password").rlike(r"^[0-9-]+\z") & (F.length("password") >= 16)
    return accounts.join(shared, "username", "left").select(
        "name",
        "type",
        "username",
        F.coalesce(F.col("type").isin(*ROLES), F.lit(False)).alias("role_ok"),
        F.coalesce(digest_ok, F.lit(False)).alias("digest_ok"),
        F.coalesce(F.col("shared"), F.lit(False)).alias("shared_username"),
    )


def signup_conflicts(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Requests whose username an account already has, or another request also asks for."""
    requests = signups.dropDuplicates(["signup_id"]).select("signup_id", "username")
    per_name = requests.groupBy("username").agg(F.count(F.lit(1)).alias("asks"))
    # Only account usernames someone asks for matter: a semi-join against the
    # requests (the small side) keeps the account table from being shuffled.
    existing = (
        accounts.select("username")
        .join(per_name.select("username"), "username", "left_semi")
        .distinct()
        .select("username", F.lit(True).alias("exists"))
    )
    joined = requests.join(per_name, "username").join(existing, "username", "left")
    conflict = F.when(F.col("exists"), "existing_account").when(F.col("asks") > 1, "repeated_request")
    return joined.select("signup_id", "username", conflict.alias("conflict")).where(F.col("conflict").isNotNull())


def role_counts(accounts: DataFrame) -> DataFrame:
    """Rows and distinct usernames per role text (NULL a group of its own)."""
    return accounts.groupBy("type").agg(
        F.count(F.lit(1)).alias("account_rows"), F.countDistinct("username").alias("usernames")
    )


# ---------------------------------------------------------------- password changes


def _changes(changes: DataFrame) -> DataFrame:
    """Distinct change requests with the digests of their old and new secrets."""
    return changes.dropDuplicates(["change_id"]).select(
        "change_id",
        "username",
        "requested_at",
        "new_secret",
        signed_md5("old_secret").alias("old_digest"),
        signed_md5("new_secret").alias("new_digest"),
    )


def apply_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """One guarded pass: a stored digest changes only where a request's old secret matches it.

    Per account row the earliest matching request (requested_at, then
    change_id) with a non-NULL new secret applies. Only stored passwords are
    compared, so a change building on another change in the same pass does not
    apply. Account rows keep their multiplicity.
    """
    candidates = (
        _changes(changes)
        .where(F.col("new_secret").isNotNull())
        .groupBy("username", "old_digest")
        .agg(F.min(F.struct("requested_at", "change_id", "new_digest")).alias("first"))
    )
    joined = accounts.join(
        candidates,
        (accounts["username"] == candidates["username"]) & (accounts["password"] == candidates["old_digest"]),
        "left",
    )
    return joined.select(
        accounts["name"],
        accounts["type"],
        accounts["username"],
        F.coalesce(F.col("first.new_digest"), accounts["password"]).alias("password"),
    )


def linked_changes(changes: DataFrame) -> DataFrame:
    """Each distinct change that can apply, with the one that follows it if it does.

    A change applies when its old digest is the current password. After it, the
    next to apply is the first later change of the username whose old digest is
    this one's new digest. So one pass over each (username, digest) in time order
    finds all followers, and a username's changes spread over its digests.
    Returns ``change_id, username, requested_at, old_digest, new_digest`` and
    ``follower`` (its change_id and requested_at, or NULL).
    """
    able = _changes(changes).where(F.col("new_secret").isNotNull() & F.col("old_digest").isNotNull())
    sides = F.array(
        F.struct(F.col("old_digest").alias("digest"), F.lit(False).alias("sets")),
        F.struct(F.col("new_digest").alias("digest"), F.lit(True).alias("sets")),
    )
    rows = able.drop("new_secret").withColumn("side", F.explode(sides)).select("*", "side.*").drop("side")
    # Latest first: the last row seen that needs this digest is the next one in time.
    # A change that keeps its password comes before itself here, so it doesn't follow itself.
    latest_first = Window.partitionBy("username", "digest").orderBy(
        F.desc("requested_at"), F.desc("change_id"), F.desc("sets")
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    needs = F.when(~F.col("sets"), F.struct("change_id", "requested_at"))
    followed = rows.withColumn("follower", F.last(needs, ignorenulls=True).over(latest_first))
    return materialize(followed.where("sets").drop("digest", "sets"), "linked-changes")


def _first_changes(accounts: DataFrame, linked: DataFrame) -> DataFrame:
    """``username, password, first``: the first change to apply to each stored password that one applies to."""
    return (
        linked.select("username", F.col("old_digest").alias("password"), "requested_at", "change_id")
        .join(accounts.select("username", "password"), ["username", "password"], "left_semi")
        .groupBy("username", "password")
        .agg(F.min(F.struct("requested_at", "change_id")).alias("first"))
    )


def _change_jumps(linked: DataFrame) -> list[DataFrame]:
    followed = linked.where(F.col("follower").isNotNull())
    return jumps(followed.select(F.col("change_id").alias("node"), F.col("follower.change_id").alias("next")))


def replay_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Final password of every account row after replaying its username's changes in order.

    ``applied`` counts the changes that applied to the row. The time grows in
    proportion to the changes, however many one username has.
    """
    linked = linked_changes(changes)
    starts = _first_changes(accounts, linked).select("username", "password", F.col("first.change_id").alias("node"))
    final = linked.select(F.col("change_id").alias("last"), "new_digest")
    ends = chain_ends(starts, _change_jumps(linked)).join(final, "last")
    return accounts.select(*ACCOUNT_COLUMNS).join(ends, ["username", "password"], "left").select(
        "name",
        "type",
        "username",
        F.coalesce("new_digest", "password").alias("password"),
        F.coalesce(F.col("steps") + 1, F.lit(0)).cast("int").alias("applied"),
    )


def passwords_in_force(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Every password that an account row of a known role ever had, and when.

    Returns ``username, type, password, since, until``: in force from ``since``
    (NULL: from the start) up to, but not including, ``until`` (NULL: to the end).
    """
    valid = accounts.where(F.col("type").isin(*ROLES) & F.col("password").isNotNull())
    stored = valid.select("username", "type", "password").distinct()
    linked = linked_changes(changes)
    stored = stored.join(_first_changes(stored, linked), ["username", "password"], "left")
    starts = stored.where(F.col("first").isNotNull()).select(F.col("first.change_id").alias("node"), "type")
    applied = reached(starts, _change_jumps(linked)).join(linked.withColumnRenamed("change_id", "node"), "node")
    never = F.lit(None).cast("timestamp")
    return stored.select(
        "username", "type", "password", never.alias("since"), F.col("first.requested_at").alias("until")
    ).unionByName(
        applied.select(
            "username",
            "type",
            F.col("new_digest").alias("password"),
            F.col("requested_at").alias("since"),
            F.col("follower.requested_at").alias("until"),
        )
    )


def audit_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Outcome of each distinct change request when all are replayed in time order."""
    linked = linked_changes(changes)
    starts = _first_changes(accounts, linked).select(F.col("first.change_id").alias("node"))
    applied = reached(starts, _change_jumps(linked)).select(
        F.col("node").alias("change_id"), F.lit(True).alias("applied")
    )
    requests = changes.dropDuplicates(["change_id"]).select("change_id", "username", "requested_at", "new_secret")
    known = (
        accounts.select("username")
        .join(requests.select("username"), "username", "left_semi")
        .distinct()
        .select("username", F.lit(True).alias("known"))
    )
    joined = requests.join(known, "username", "left").join(applied, "change_id", "left")
    outcome = (
        F.when(F.col("known").isNull(), "unknown_user")
        .when(F.col("new_secret").isNull(), "no_new_secret")
        .when(F.col("applied"), "applied")
        .otherwise("wrong_secret")
    )
    return joined.select("change_id", "username", "requested_at", outcome.alias("outcome"))


# ---------------------------------------------------------------- jobs


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def secret_digest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest the raw secrets of sign-up requests."""
    return secret_digests(read_table(spark, tables_dir, "signups"))


def account_signup_append_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append every sign-up to the account table as a User account; writes the new table."""
    out_dir = out_dir or new_folder(spark, "accounts-appended")
    merged = append_accounts(read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "signups"))
    return _write_and_read(merged, out_dir)


def account_signup_merge_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add sign-ups for untaken usernames only; writes the merged account table."""
    out_dir = out_dir or new_folder(spark, "accounts-merged")
    merged = merge_signups(read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "signups"))
    return _write_and_read(merged, out_dir)


def account_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored digests of the accounts named by the password change requests."""
    return lookup_accounts(read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "password_changes"))


def account_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag unknown roles, unusable digests and shared usernames."""
    return validate_accounts(read_table(spark, tables_dir, "accounts"))


def signup_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-up requests whose username is taken or asked for twice."""
    return signup_conflicts(read_table(spark, tables_dir, "signups"), read_table(spark, tables_dir, "accounts"))


def accounts_role_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct usernames per role text."""
    return role_counts(read_table(spark, tables_dir, "accounts"))


def password_change_apply_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply password changes in one guarded pass; the result goes to a new table."""
    out_dir = out_dir or new_folder(spark, "accounts-changed")
    result = apply_changes(read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "password_changes"))
    return _write_and_read(result, out_dir)


def password_change_sequence_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay all password changes in time order; writes the final account table."""
    out_dir = out_dir or new_folder(spark, "accounts-replayed")
    result = replay_changes(read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "password_changes"))
    return _write_and_read(result, out_dir)


def password_change_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome of every password change request under replay."""
    return audit_changes(read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "password_changes"))


def account_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account table with its four string columns."""
    return spark.read.schema(ACCOUNT_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/accounts.parquet")


# ---------------------------------------------------------------- reference SQL (DuckDB)

SECRET_DIGEST_SQL = f"SELECT signup_id, username, {digest('secret')} AS password FROM signups"
ACCOUNT_SIGNUP_APPEND_SQL = (
    "SELECT name, type, username, password FROM accounts UNION ALL "
    f"SELECT name, 'User', username, {digest('secret')} FROM signups"
)
ACCOUNT_SIGNUP_MERGE_SQL = (
    "WITH f AS (SELECT DISTINCT * FROM signups WHERE username NOT IN (SELECT username FROM accounts)), "
    "w AS (SELECT *, row_number() OVER (PARTITION BY username ORDER BY submitted_at DESC, signup_id DESC) AS rk FROM f) "
    "SELECT name, type, username, password FROM accounts UNION ALL "
    f"SELECT name, 'User', username, {digest('secret')} FROM w WHERE rk = 1"
)
ACCOUNT_LOOKUP_SQL = (
    "SELECT username, password FROM accounts WHERE username IN (SELECT username FROM password_changes)"
)
ACCOUNT_VALIDATION_SQL = (
    "WITH s AS (SELECT username FROM (SELECT DISTINCT * FROM accounts) GROUP BY username HAVING count(*) > 1) "
    "SELECT name, type, username, coalesce(type IN ('User', 'Admin'), false) AS role_ok, "
    "coalesce(regexp_full_match(password, '[0-9-]+') AND length(password) >= 16, false) AS digest_ok, "
    "username IN (SELECT username FROM s) AS shared_username FROM accounts"
)
SIGNUP_CONFLICTS_SQL = (
    "WITH r AS (SELECT DISTINCT signup_id, username FROM signups), "
    "n AS (SELECT username, count(*) AS asks FROM r GROUP BY username) "
    "SELECT signup_id, r.username, CASE WHEN r.username IN (SELECT username FROM accounts) THEN 'existing_account' "
    "WHEN asks > 1 THEN 'repeated_request' END AS conflict FROM r JOIN n ON r.username = n.username "
    "WHERE r.username IN (SELECT username FROM accounts) OR asks > 1"
)
ACCOUNTS_ROLE_COUNTS_SQL = (
    "SELECT type, count(*) AS account_rows, count(DISTINCT username) AS usernames FROM accounts GROUP BY type"
)
PASSWORD_CHANGE_APPLY_SQL = (
    f"WITH c AS (SELECT DISTINCT change_id, username, requested_at, {digest('old_secret')} AS old_d, "
    f"{digest('new_secret')} AS new_d FROM password_changes WHERE new_secret IS NOT NULL), "
    "w AS (SELECT *, row_number() OVER (PARTITION BY username, old_d ORDER BY requested_at, change_id) AS rk FROM c) "
    "SELECT a.name, a.type, a.username, coalesce(w.new_d, a.password) AS password FROM accounts a "
    "LEFT JOIN w ON a.username = w.username AND a.password = w.old_d AND w.rk = 1"
)

_REPLAY_SQL = (
    "WITH RECURSIVE acc AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM accounts), "
    "ch AS (SELECT DISTINCT change_id, username, old_secret, new_secret, requested_at FROM password_changes), "
    "steps AS MATERIALIZED (SELECT username, change_id, "
    "row_number() OVER (PARTITION BY username ORDER BY requested_at, change_id) AS k, "
    f"{digest('old_secret')} AS od, {digest('new_secret')} AS nd, new_secret IS NOT NULL AS has_new FROM ch), "
    "walk(rid, k, pw, applied, hit_id) AS (SELECT rid, 0, password, 0, CAST(NULL AS BIGINT) FROM acc "
    "UNION ALL SELECT w.rid, w.k + 1, "
    "CASE WHEN s.has_new AND s.od = w.pw THEN s.nd ELSE w.pw END, "
    "w.applied + CASE WHEN s.has_new AND s.od = w.pw THEN 1 ELSE 0 END, "
    "CASE WHEN s.has_new AND s.od = w.pw THEN s.change_id END "
    "FROM walk w JOIN acc a ON a.rid = w.rid JOIN steps s ON s.username = a.username AND s.k = w.k + 1) "
)
PASSWORD_CHANGE_SEQUENCE_SQL = (
    _REPLAY_SQL
    + ", last AS (SELECT rid, pw, applied FROM walk QUALIFY row_number() OVER (PARTITION BY rid ORDER BY k DESC) = 1) "
    "SELECT a.name, a.type, a.username, l.pw AS password, CAST(l.applied AS INTEGER) AS applied "
    "FROM acc a JOIN last l ON a.rid = l.rid"
)
PASSWORD_CHANGE_AUDIT_SQL = (
    _REPLAY_SQL
    + ", hits AS (SELECT DISTINCT hit_id FROM walk WHERE hit_id IS NOT NULL) "
    "SELECT change_id, username, timezone('UTC', requested_at) AS requested_at, "
    "CASE WHEN username NOT IN (SELECT username FROM accounts) THEN 'unknown_user' "
    "WHEN new_secret IS NULL THEN 'no_new_secret' "
    "WHEN change_id IN (SELECT hit_id FROM hits) THEN 'applied' ELSE 'wrong_secret' END AS outcome "
    "FROM (SELECT DISTINCT change_id, username, new_secret, requested_at FROM password_changes)"
)
