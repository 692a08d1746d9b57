"""Streaming login jobs: classification, hourly outcome counts with a side
output for late attempts, and brute-force alerts.

The streams log what they judged, and repeats are left out when a log is read. So
they keep no state, and no attempt is lost because others were ahead of it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecat.plans.logins import REJECTED, brute_force_windows, classify, outcomes_hourly, utc_floor
from cinecat.schema import LOGIN_ATTEMPT_SCHEMA
from cinecat.streaming.runner import file_sink, file_stream, run_available


def attempt_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Login attempts landing as Parquet files, oldest file first."""
    return (
        spark.readStream.schema(LOGIN_ATTEMPT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def classify_stream(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every received attempt with its outcome, retransmitted ones included."""
    real = attempts.where(F.col("attempt_id").isNotNull())
    return classify(real, accounts, agree_on_name=True).select("attempt_id", "username", "name", "outcome", "attempted_at")


def run_classification(
    spark: SparkSession, source_dir: str, accounts: DataFrame, output_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Log each new attempt's outcome in ``output_dir``; returns one row per attempt.

    A retransmitted attempt is left out when the log is read, so none is lost by
    arriving late, and the stream keeps no state.
    """
    attempts = file_stream(spark, source_dir, LOGIN_ATTEMPT_SCHEMA, files_per_batch)
    run_available(file_sink(classify_stream(attempts, accounts), output_dir, checkpoint_dir))
    return spark.read.parquet(output_dir).dropDuplicates(["attempt_id"])


def _end(seconds: int):
    """End of the attempt's span of ``seconds``, aligned to the hour."""
    return utc_floor("attempted_at", seconds) + F.make_dt_interval(secs=F.lit(seconds))


def run_hourly_outcomes(
    spark: SparkSession, source_dir: str, accounts: DataFrame, log_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Judge each new attempt once and log it in ``log_dir``; returns the hourly counts so far.

    An attempt that arrives an hour or more after its hour ended is late: it goes to
    the log's folder ``late=true`` and isn't counted. That goes by the attempt's own
    two times alone, so attempts count whatever order their files come in.
    """
    attempts = classify(file_stream(spark, source_dir, LOGIN_ATTEMPT_SCHEMA, files_per_batch), accounts)
    late = F.col("received_at") >= _end(3600) + F.expr("INTERVAL 1 HOUR")
    logged = attempts.select("attempt_id", "username", "attempted_at", "received_at", "outcome", late.alias("late"))
    writer = logged.writeStream.partitionBy("late").option("checkpointLocation", checkpoint_dir)
    run_available(writer.format("parquet").option("path", log_dir))
    return outcomes_hourly(logged_attempts(spark, log_dir, late=False))


def logged_attempts(spark: SparkSession, log_dir: str, late: bool) -> DataFrame:
    """The late attempts of a log, or those in time; a retransmitted one is left out here."""
    return spark.read.parquet(log_dir).where(F.col("late") == late).dropDuplicates(["attempt_id"])


def run_brute_force_alerts(
    spark: SparkSession, source_dir: str, accounts: DataFrame, log_dir: str, checkpoint_dir: str, threshold: int = 20, files_per_batch: int | None = None
) -> DataFrame:
    """Log each new rejected attempt; returns one alert per username and ten-minute window with at least ``threshold``.

    An alert is there as soon as its window has enough attempts, not when the window
    closes. Attempts that arrive thirty minutes or more after their window's end don't count.
    """
    attempts = file_stream(spark, source_dir, LOGIN_ATTEMPT_SCHEMA, files_per_batch)
    in_time = F.col("received_at") < _end(600) + F.expr("INTERVAL 30 MINUTES")
    rejected = classify(attempts.where(in_time & F.col("username").isNotNull()), accounts).where(F.col("outcome") == REJECTED)
    run_available(file_sink(rejected.select("attempt_id", "username", "attempted_at", "outcome"), log_dir, checkpoint_dir))
    return brute_force_windows(spark.read.parquet(log_dir).dropDuplicates(["attempt_id"]), threshold)
