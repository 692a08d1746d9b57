"""A uniform random shuffle into shards of exact sizes, by a communication matrix.

How many rows of each partition go to each block of the result is drawn first:
the counts of a uniform random permutation follow the multivariate hypergeometric
distribution, whatever the rows are (Sanders, 1998). Partitions then order their
own rows at random and deal them out by these counts, the rows are exchanged, and
each block orders what it received at random. Row data takes part in one exchange,
and no task holds more than a block.
"""

import random
from math import ceil, exp, lgamma

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinecat.llm.rows import kept_rows, row_partition, row_place, with_results
from cinecat.sources.storage import materialize, read_table

#: Rows of a shard that one task puts in order, as long as there are at most MOST_PARTS blocks.
BLOCK_ROWS = 100_000
#: Bounds either side of the communication matrix, which is sent to all tasks: 32 MB at most.
MOST_PARTS = 2048


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` from an urn without replacement are good: inversion, outward from the mode."""
    least, most = max(0, draws - bad), min(draws, good)
    mode = min(max((draws + 1) * (good + 1) // (good + bad + 2), least), most)
    logs = [lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) for n, k in ((good, mode), (bad, draws - mode), (good + bad, draws))]
    up, down, left = mode, mode, rng.random()
    above = below = exp(logs[0] + logs[1] - logs[2])
    left -= above
    while left > 0 and (up < most or down > least):
        if up < most:
            above *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up, left = up + 1, left - above
            if left <= 0:
                return up
        if down > least:
            below *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down, left = down - 1, left - below
            if left <= 0:
                return down
    return mode


def communication_matrix(rng: random.Random, sources: list[int], targets: list[int]) -> list[list[int]]:
    """Rows that each source sends to each target, as in a uniform random permutation. Both lists have the same sum."""
    room, matrix = list(targets), []
    for rows in sources:
        total, sent = sum(room), []
        for i, free in enumerate(room):
            total -= free
            sent.append(hypergeometric(rng, free, total, rows))
            rows -= sent[-1]
            room[i] -= sent[-1]
        matrix.append(sent)
    return matrix


def _even(total: int, parts: int) -> list[int]:
    return [total // parts + (i < total % parts) for i in range(parts)]


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Put every row into one of ``shards`` shards, uniformly at random.

    Returns the columns of ``docs``, then ``shard``, from 0, and ``slot``, the
    row's place in its shard, without gaps from 0; these two take the place of
    input columns of their names. The shards' row counts differ by one at most.
    Rows are never looked at, so nulls, copies and long texts need no care.
    """
    shuffled = docs.coalesce(MOST_PARTS).withColumn("__order", F.rand(seed)).sortWithinPartitions("__order").drop("__order")
    rows = kept_rows(shuffled, "shard-rows")
    sources = sorted(map(tuple, rows.groupBy(row_partition().alias("source")).count().collect()))
    sizes = _even(sum(n for _, n in sources), shards)
    blocks = [
        (shard, size)
        for shard, rows_there in enumerate(sizes)
        for size in _even(rows_there, min(max(1, ceil(sizes[0] / BLOCK_ROWS)), max(1, MOST_PARTS // shards)))
    ]
    starts, at = [], {}
    for shard, size in blocks:
        starts.append(at.get(shard, 0))
        at[shard] = starts[-1] + size
    matrix = communication_matrix(random.Random(seed), [n for _, n in sources], [size for _, size in blocks])
    ends = [(source, [sum(sent[: i + 1]) for i in range(len(sent))]) for (source, _), sent in zip(sources, matrix, strict=True)]
    routes = F.broadcast(docs.sparkSession.createDataFrame(ends, "source long, ends array<long>"))
    dealt = (
        rows.join(routes, row_partition() == F.col("source"))
        .withColumn("place", row_place())
        .withColumn("block", F.size(F.filter("ends", lambda end: end <= F.col("place"))))
        .select("record", "block", F.rand(seed + 1).alias("order"))
    )
    within = F.row_number().over(Window.partitionBy("block").orderBy("order")) - 1

    def of_block(values: list[int]) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), F.col("block") + 1)

    return dealt.select(
        *with_results(
            docs.columns,
            {"shard": of_block([s for s, _ in blocks]).cast("int"), "slot": of_block(starts).cast("long") + within},
        )
    )


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Write all documents to shards of equal row counts; returns each row's place there and what identifies it."""
    dealt = materialize(shuffle_into_shards(read_table(spark, tables_dir, "documents"), shards), "shards")
    text = F.coalesce("text", F.lit(""))
    return dealt.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
