"""Rows with an identity of their own, for jobs that decide on rows and then act on them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinecat.sources.storage import materialize


def kept_rows(df: DataFrame, label: str) -> DataFrame:
    """Fix the rows of ``df`` and number them: ``row`` long, ``record`` with the columns of ``df``.

    The rows are written once to the session's checkpoint folder, so their
    numbers stay the same when an executor is lost and its work is done again.
    The upper bits of a number are the partition that wrote it (see
    ``row_partition``), the lower ones count from 0 in its order.
    """
    return materialize(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("record")), label)


def row_partition() -> Column:
    """The partition that wrote a row of ``kept_rows``."""
    return F.expr("shiftright(row, 33)")


def row_place() -> Column:
    """A row's place, from 0, in the partition that wrote it."""
    return F.expr("row & 8589934591")


def placed_rows(df: DataFrame, group: str, order: list[str], label: str) -> DataFrame:
    """Give each row its place in its group, from 0 and without gaps, in the given order.

    Returns (``record``, ``place``, ``size``, ``first``): the columns of ``df``, the
    place, the group's number of rows, and a number of the group that ascends with
    ``group``, nulls first. A large group is sorted and numbered by many tasks:
    places go on from its rows in the partitions before. Each partition's rows of a
    group are one key in the join, so no key grows with the group.
    """
    rows = kept_rows(df.orderBy(group, *order), label)
    keyed = rows.withColumn("group", F.col(f"record.{group}")).withColumn("part", row_partition())
    parts = keyed.groupBy("group", "part").agg(F.count("*").alias("n"), F.min("row").alias("begin"))
    whole = Window.partitionBy("group")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("group").alias("of_group"),
        F.col("part").alias("of_part"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("begin")).alias("shift"),
        F.sum("n").over(whole).alias("size"),
        F.min("begin").over(whole).alias("first"),
    )
    joined = keyed.join(parts, (F.col("part") == F.col("of_part")) & F.col("group").eqNullSafe(F.col("of_group")))
    return materialize(joined.select("record", (F.col("row") + F.col("shift")).alias("place"), "size", "first"), label)


def with_results(columns: list[str], results: dict[str, Column]) -> list[Column]:
    """The fields ``columns`` of ``record``, then the results.

    A result takes the place of an input column of the same name.
    """
    taken = {name.lower() for name in results}
    return [F.col("record").getField(c).alias(c) for c in columns if c.lower() not in taken] + [
        value.alias(name) for name, value in results.items()
    ]


def text_key(text: Column) -> Column:
    """128 bits that stand for a text in joins; a null text counts as the empty one."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
