"""Following links from row to row, however long the chain.

Each node links to at most one next node, without cycles. Doubling the length of
the jumps in every round follows a chain of n links in about log2(n) joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecat.sources.storage import materialize


def jumps(links: DataFrame) -> list[DataFrame]:
    """Tables (node, next) of each node's 1st, 2nd, 4th, 8th ... successor, where it has one.

    ``links`` holds (node, next). Every table is written, so lineage stays one round long.
    """
    levels = []
    level = materialize(links.select("node", "next"), "jumps")
    while not level.isEmpty():
        levels.append(level)
        onward = level.select(F.col("node").alias("next"), F.col("next").alias("after"))
        level = materialize(level.join(onward, "next").select("node", F.col("after").alias("next")), "jumps")
    return levels


def chain_ends(starts: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add to each row of ``starts`` the ``last`` node of the chain from its ``node``, and the ``steps`` to it."""
    columns = starts.columns
    at = starts.withColumns({"last": F.col("node"), "steps": F.lit(0).cast("long")})
    for power, level in reversed(list(enumerate(levels))):
        hop = level.select(F.col("node").alias("last"), "next")
        taken = F.when(F.col("next").isNotNull(), F.lit(2**power)).otherwise(F.lit(0))
        at = at.join(hop, "last", "left").select(
            *columns, F.coalesce("next", "last").alias("last"), (F.col("steps") + taken).alias("steps")
        )
    return at


def reached(starts: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """All nodes on the chains from the ``node`` of ``starts``, with its other columns; each distinct row once."""
    others = [c for c in starts.columns if c != "node"]
    found = starts.distinct()
    for level in levels:
        nodes = F.explode(F.array_compact(F.array("node", "next"))).alias("node")
        found = found.join(level, "node", "left").select(nodes, *others).distinct()
    return found
