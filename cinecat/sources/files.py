"""JSON-lines exports and partitioned Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def export_json(df: DataFrame, path: str) -> None:
    """Write the whole result as JSON lines, replacing the folder. NULL fields are left out."""
    df.write.mode("overwrite").option("encoding", "UTF-8").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines back with an explicit schema; an absent key gives NULL."""
    return spark.read.schema(schema).json(path)


def write_partitioned(df: DataFrame, path: str, partition_column: str) -> None:
    """Write a new Parquet table with one folder per value of ``partition_column`` (NULL its own).

    Rows of one value are brought together, so the number of files follows the
    size of the table and not the number of tasks. Adaptive execution splits a
    value that holds much of the table over several tasks.
    """
    df.hint("rebalance", partition_column).write.mode("errorifexists").partitionBy(partition_column).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet table with an explicit schema (partition column last)."""
    return spark.read.schema(schema).parquet(path)
