"""Turning the account table into one that logins can rely on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecat.functions.digest import signed_md5
from cinecat.plans.accounts import account_table
from cinecat.plans.reference_sql import digest
from cinecat.schema import ACCOUNT_COLUMNS, ACCOUNT_SCHEMA, ROLES
from cinecat.sources.storage import materialize, new_folder

#: A stored digest: sixteen signed numbers without separators.
DIGEST_TEXT = r"\A[0-9-]{16,}\z"


def judge_accounts(accounts: DataFrame) -> DataFrame:
    """Every account row with a digested password and ``reason``, null where it can be relied on.

    Reasons: ``unknown role``, ``no password``, and ``username shared`` where usable rows
    that differ have the same username. A raw secret as password is digested; the row
    set aside for another reason keeps what it had. Rows that are equal after that
    count as one when usernames are compared.
    """
    fault = (
        F.when(~F.coalesce(F.col("type").isin(*ROLES), F.lit(False)), "unknown role")
        .when(F.coalesce(F.col("password"), F.lit("")) == "", "no password")
    )
    digested = F.when(F.col("password").rlike(DIGEST_TEXT), F.col("password")).otherwise(signed_md5("password"))
    rows = accounts.select(*ACCOUNT_COLUMNS, fault.alias("fault"))
    rows = rows.withColumn("password", F.when(F.col("fault").isNull(), digested).otherwise(F.col("password")))
    # Counts per username are partial aggregates, so a username on very many rows needs no task of its own.
    shared = rows.where("fault IS NULL").select(*ACCOUNT_COLUMNS).distinct().groupBy("username").count().where("count > 1")
    shared = shared.select(F.col("username").alias("shared_username"))
    joined = rows.join(shared, F.col("fault").isNull() & F.col("username").eqNullSafe(F.col("shared_username")), "left")
    without_name = F.when(F.col("username").isNull(), "no username")
    is_shared = F.when(F.col("shared_username").isNotNull(), "username shared")
    return joined.select(*ACCOUNT_COLUMNS, F.coalesce("fault", without_name, is_shared).alias("reason"))


def repair_accounts(accounts: DataFrame, out_dir: str) -> DataFrame:
    """Write the tables ``accounts`` and ``set_aside`` under ``out_dir``; returns the repaired accounts.

    ``accounts`` has one row per username; ``set_aside`` has every other row with its
    reason. Run on its own output, the repair changes nothing.
    """
    judged = materialize(judge_accounts(accounts), "judged-accounts")
    judged.where("reason IS NOT NULL").write.mode("errorifexists").parquet(f"{out_dir}/set_aside")
    judged.where("reason IS NULL").select(*ACCOUNT_COLUMNS).distinct().write.mode("errorifexists").parquet(f"{out_dir}/accounts")
    return accounts.sparkSession.read.schema(ACCOUNT_SCHEMA).parquet(f"{out_dir}/accounts")


def accounts_repair_run_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write an account table with one row per username, a known role and a digested password; set the rest aside."""
    return repair_accounts(account_table(spark, tables_dir), out_dir or new_folder(spark, "accounts-repaired"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ACCOUNTS_REPAIR_SQL = (
    "WITH u AS (SELECT DISTINCT name, type, username, CASE WHEN regexp_full_match(password, '[0-9-]{16,}') THEN password "
    f"ELSE {digest('password')} END AS password FROM accounts WHERE type IN ('User', 'Admin') AND password <> '') "
    "SELECT name, type, username, password FROM u WHERE username IS NOT NULL "
    "QUALIFY count(*) OVER (PARTITION BY username) = 1"
)
