"""Streaming account jobs: sign-ups appended as accounts, and password changes
applied as they arrive.

An account table here is a folder with a ``base`` snapshot and the rows the
streams add (``appended``) or the change requests they log (``changes``);
``read_account_table`` gives its current rows.

The streams log every request that arrives, however late, and a repeated request
is left out when the table is read. So no request depends on how far the stream
has got, and the streams keep no state.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cinecat.plans.accounts import replay_changes, signup_rows
from cinecat.schema import ACCOUNT_COLUMNS, ACCOUNT_SCHEMA, PASSWORD_CHANGE_SCHEMA, SIGNUP_SCHEMA
from cinecat.streaming.runner import file_sink, file_stream, run_available


def create_account_table(accounts: DataFrame, root: str) -> None:
    """Write the base snapshot of an account table."""
    accounts.select(*ACCOUNT_COLUMNS).write.mode("errorifexists").parquet(f"{root}/base")


def _read_or_empty(spark: SparkSession, path: str, schema):
    """The table at ``path``, or an empty one where no request has been logged yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_account_table(spark: SparkSession, root: str) -> DataFrame:
    """Current account rows: the base with logged password changes replayed, plus appended rows."""
    base = spark.read.schema(ACCOUNT_SCHEMA).parquet(f"{root}/base")
    changes = _read_or_empty(spark, f"{root}/changes", PASSWORD_CHANGE_SCHEMA).dropDuplicates(["change_id"])
    current = replay_changes(base, changes).select(*ACCOUNT_COLUMNS)
    signups = _read_or_empty(spark, f"{root}/appended", SIGNUP_SCHEMA).dropDuplicates(["signup_id"])
    return current.unionByName(signup_rows(signups))


def run_signup_append(
    spark: SparkSession, source_dir: str, root: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append each arriving request once to the account table as a User account."""
    run_available(file_sink(file_stream(spark, source_dir, SIGNUP_SCHEMA, files_per_batch), f"{root}/appended", checkpoint_dir))
    return read_account_table(spark, root)


def run_password_changes(
    spark: SparkSession, source_dir: str, root: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Log each arriving change request once; the account table applies them in time order.

    Each request is checked against the password left by the requests before
    it, so the table reads as if every request had been applied on arrival.
    """
    run_available(file_sink(file_stream(spark, source_dir, PASSWORD_CHANGE_SCHEMA, files_per_batch), f"{root}/changes", checkpoint_dir))
    return read_account_table(spark, root)


def compact(spark: SparkSession, root: str, new_root: str) -> DataFrame:
    """Fold the logged changes and appended rows of an account table into a new
    base snapshot at ``new_root`` (a scheduled batch step); streams then continue
    against ``new_root`` with fresh checkpoints."""
    create_account_table(read_account_table(spark, root), new_root)
    return read_account_table(spark, new_root)
