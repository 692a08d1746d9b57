"""Top-k rows per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of every group under ``order`` and number them 1..k.

    Spark plans the rank filter as a group-limited window, so each task keeps at
    most ``k`` rows per group before the shuffle and a hot group costs no more
    than a small one.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
