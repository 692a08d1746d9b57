"""Pairs of texts that differ in two characters or fewer, without comparing all pairs.

Two short texts that close become equal when up to two characters are left out of
each. So each is indexed by all that is left of it then, and texts that share such a
remainder are candidates. Of a long text that would be too many. It is cut in three
parts instead; two edits leave one of them untouched, and the other text has it at
nearly the same place. The exact distance decides on all candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts up to this length are indexed by remainders: some 1,100 at most, about 90 for a usual name.
SHORT = 48


def _one_left_out(text: Column) -> Column:
    """The text without each of its characters in turn."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    )
    return F.when(F.length(text) > 0, shorter).otherwise(F.array().cast("array<string>"))


def _remainders(text: Column) -> Column:
    one = F.array_distinct(_one_left_out(text))
    return F.array_distinct(F.concat(F.array(text), one, F.flatten(F.transform(one, _one_left_out))))


def _parts(length: str, at: str) -> str:
    """SQL for (text length, part, content) of the three parts of a text of ``length``, read from ``text`` at an offset."""
    start, end = f"(i * {length} div 3)", f"((i + 1) * {length} div 3)"
    return f"xxhash64({length}, i, substring(text, int({start} + {at} + 1), int({end} - {start})))"


def similar_texts(texts: DataFrame) -> DataFrame:
    """All pairs of different values of ``text`` within an edit distance of two.

    Edits insert, delete or replace one code point. Returns ``a, b, distance``, where
    a comes before b in binary order. Nulls have no distance. Candidates meet by
    64-bit hashes of what they share; none is lost by that.
    """
    texts = texts.select("text").where(F.col("text").isNotNull()).distinct().withColumn("n", F.length("text"))
    short = texts.where(F.col("n") <= SHORT).select("text", F.explode(F.transform(_remainders(F.col("text")), lambda r: F.xxhash64(r))).alias("key"))
    # A text just below the limit can be close to one just above it.
    long = texts.where(F.col("n") > SHORT - 2)
    indexed = long.select("text", F.explode(F.expr(f"transform(sequence(0, 2), i -> {_parts('n', '0')})")).alias("key"))
    probes = (
        f"flatten(flatten(transform(sequence(n - 2, n + 2), m -> transform(sequence(0, 2), i -> transform("
        f"filter(sequence(-2, 2), d -> i * m div 3 + d >= 0), d -> {_parts('m', 'd')})))))"
    )
    probing = long.select("text", F.explode(F.array_distinct(F.expr(probes))).alias("key"))

    def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.withColumnRenamed("text", "a").join(right.withColumnRenamed("text", "b"), "key").where("a < b").select("a", "b")

    both = pairs(short, short).unionByName(pairs(indexed, probing)).distinct()
    return both.withColumn("distance", F.levenshtein("a", "b")).where("distance <= 2")
