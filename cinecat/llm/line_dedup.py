"""Lines that repeat across documents, removed by an exact set-similarity join.

A line is the set of its word shingles; one with fewer words than a shingle has its
whole sequence of words as its only one. With all shingles in one order, rarest
first, two sets of a given similarity must share one of their first few shingles,
at places that leave room for enough others (Chaudhuri et al., 2006; Xiao et al.,
2008). So lines are joined on few and rare shingles, filtered by place and length,
and then compared in full.

Equal lines are one from the start. Of the lines that share a shingle, all are
first compared with the earliest; most copies of a common line end there, and only
what is left is compared with every earlier line.
"""

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinecat.llm.words import WHITE_SPACE, Words, join_hashes, mix, text_runs
from cinecat.sources.storage import materialize, read_table

#: Shingles are counted in 2**16 slots, by the first bits of their hashes. A slot with at least this share of all is common.
SLOT_BITS, COMMON = 16, 1e-4
_BELOW = np.uint64(64 - SLOT_BITS)
#: Words of 64 bits in a line's sketch, a power of two. Sketches tell apart lines of up to some 500 words; longer ones are compared in full.
SKETCH_WORDS = 4
_LINE_FEED = 10


def _line_shingles(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The shingles of every line that has words, run by run.

    A line of fewer than ``width`` words has its whole sequence as its one shingle.
    Yields each line's text and number, where its shingles begin (with one entry
    more than there are lines), and all shingles in order, repeated ones included.
    """
    for begin, data, offsets in text_runs(texts):
        breaks = np.flatnonzero(data == _LINE_FEED) + 1
        starts = np.union1d(offsets[:-1], breaks[breaks < len(data)]) if len(data) else offsets[:0]
        words = Words(data, np.append(starts, len(data)), WHITE_SPACE)
        counts = np.diff(words.first)
        joined = join_hashes(np.append(words.hashes, np.zeros(width - 1, np.uint64)), width)
        for n in range(1, width):
            at = words.first[:-1][counts == n]
            joined[at] = join_hashes(words.hashes[at[:, None] + np.arange(n)].ravel(), n)[::n]
        lines = np.flatnonzero(counts)
        if len(lines):
            starts = starts[lines]
            owner = np.searchsorted(offsets, starts, "right") - 1
            number = np.searchsorted(breaks, starts, "right") - np.searchsorted(breaks, offsets[owner], "right")
            sizes = np.maximum(counts[lines] - width + 1, 1)
            first = np.append(0, np.cumsum(sizes))
            yield begin + owner, number, first, joined[np.arange(first[-1]) + np.repeat(words.first[lines] - first[:-1], sizes)]


def _distinct(first: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's distinct shingles in ascending order, and where they begin."""
    lines = len(first) - 1
    line = np.repeat(np.arange(lines, dtype=np.min_scalar_type(lines)), np.diff(first))
    order = np.argsort(shingles)
    order = order[np.argsort(line[order], kind="stable")]
    line, shingles = line[order], shingles[order]
    fresh = np.append(True, (shingles[1:] != shingles[:-1]) | (line[1:] != line[:-1]))
    return np.append(0, np.cumsum(np.add.reduceat(fresh, first[:-1], dtype=np.int64))), shingles[fresh]


def _lists(first: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))


def _rarity(docs: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Each slot's rank by the number of shingles in it, rarest first, and the rank from which slots are common.

    A frequent shingle lifts its slot above all others, so few and small counters are
    enough to put the shingles of all texts in order. Any fixed order gives the same results.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for *_, found in _line_shingles(batch["text"], width):
                counts += np.bincount((found >> _BELOW).astype(np.int64), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["slot", "n"])

    counted = docs.select("text").mapInArrow(count, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    rank = np.empty(len(counts), np.uint64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return rank, int((counts < max(1, COMMON * counts.sum())).sum())


def _lines(docs: DataFrame, width: int, percent: int, rank: np.ndarray) -> DataFrame:
    """Every line's document and number, fingerprint and size of its set, and the shingles to join it on.

    The bits of a shingle that name its slot are replaced by the slot's rank, so
    ascending order is the order of rarity, and different shingles stay different.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch["id"].to_numpy(), batch["tag"].to_numpy()
            for text, number, first, s in _line_shingles(batch["text"], width):
                s = rank[(s >> _BELOW).astype(np.int64)] << _BELOW | s & ((np.uint64(1) << _BELOW) - np.uint64(1))
                first, s = _distinct(first, s)
                sizes = np.diff(first)
                # A different set has a shingle more or less, so small sets are similar enough to equal ones only, and join on none.
                joined = np.where(100 * sizes >= percent * (sizes + 1), sizes + -percent * sizes // 100 + 1, 0)
                place = np.arange(len(s)) - np.repeat(first[:-1], sizes)
                columns = {
                    "id": pa.array(ids[text]),
                    "line": pa.array(number << 32 | tags[text]),
                    "a": pa.array(np.add.reduceat(mix(s), first[:-1]).view(np.int64)),
                    "b": pa.array(np.add.reduceat(mix(~s), first[:-1]).view(np.int64)),
                    "size": pa.array(sizes),
                    "first": _lists(np.append(0, np.cumsum(joined)), s[place < np.repeat(joined, sizes)]),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return materialize(docs.mapInArrow(profile, "id bigint, line bigint, a bigint, b bigint, size bigint, first array<bigint>"), "lines")


def _shared_shingles(lines: DataFrame, first_common: int) -> DataFrame:
    """The rows (shingle, node, size, place) of all different lines whose shingle is another's too.

    Most shingles are some line's alone and end here, in the sort that brings
    equal ones together. A common one would crowd a task; it goes past the sort,
    as it is shared anyway.
    """
    nodes = lines.groupBy("a", "b").agg(F.min(F.struct("id", "line", "size", "first")).alias("node"))
    rows = nodes.select("node.id", "node.line", "node.size", F.posexplode("node.first").alias("place", "shingle"))
    equal = Window.partitionBy("shingle").orderBy("id", "line")
    others = F.coalesce(F.lag("id").over(equal), F.lead("id").over(equal))
    common = F.shiftrightunsigned("shingle", 64 - SLOT_BITS) >= first_common
    rare = rows.where(~common).withColumn("other", others).where("other is not null").drop("other")
    shared = rare.unionByName(rows.where(common))
    return materialize(shared.select("shingle", F.struct("id", "line").alias("node"), "size", "place"), "line-shingles")


def _sketches(first: np.ndarray, shingles: np.ndarray) -> pa.Array:
    """Each line's bitmap, in ``SKETCH_WORDS`` words: every shingle flips the bit that its hash names.

    Two sets differ in at least as many shingles as their bitmaps in bits (Sandes
    et al., 2020), so a pair with too many different bits needs no comparison.
    """
    word, bit = shingles >> np.uint64(6) & np.uint64(SKETCH_WORDS - 1), np.uint64(1) << (shingles & np.uint64(63))
    words = [np.bitwise_xor.reduceat(np.where(word == i, bit, np.uint64(0)), first[:-1]) for i in range(SKETCH_WORDS)]
    return _lists(np.arange(len(first)) * SKETCH_WORDS, np.stack(words, 1).ravel())


def _full_sets(docs: DataFrame, places: DataFrame, width: int) -> DataFrame:
    """(node, shingles, sketch) of the given lines, read again from their texts."""
    wanted = places.groupBy("id", F.expr("line & 4294967295").alias("tag")).agg(F.collect_set(F.shiftright("line", 32)).alias("wanted"))

    names = ["id", "line", "shingles", "sketch"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags, lists = batch["id"].to_numpy(), batch["tag"].to_numpy(), batch["wanted"]
            wanted = np.repeat(np.arange(len(ids)), pc.list_value_length(lists).to_numpy()) << 32 | lists.flatten().to_numpy()
            for text, number, first, s in _line_shingles(batch["text"], width):
                chosen = np.isin(text << 32 | number, wanted)
                if chosen.any():
                    sizes = np.diff(first)
                    first, s = _distinct(np.append(0, np.cumsum(sizes[chosen])), s[np.repeat(chosen, sizes)])
                    line = number[chosen] << 32 | tags[text[chosen]]
                    yield pa.RecordBatch.from_arrays([pa.array(ids[text[chosen]]), pa.array(line), _lists(first, s), _sketches(first, s)], names)

    once = docs.groupBy("id", "tag").agg(F.first("text").alias("text"))
    found = once.join(wanted.hint("merge"), ["id", "tag"]).mapInArrow(read, "id bigint, line bigint, shingles array<bigint>, sketch array<bigint>")
    return materialize(found.select(F.struct("id", "line").alias("node"), "shingles", "sketch"), "line-sets")


def _later(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The later line of each pair that is similar enough."""
    both = pairs.distinct().join(sets.select(F.col("node").alias("early"), F.col("shingles").alias("x")), "early")
    both = both.join(sets.select(F.col("node").alias("late"), F.col("shingles").alias("y")), "late")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select(F.col("late").alias("node")).distinct()


def _joinable(percent: int) -> Column:
    """Whether two lines can be similar enough, if the shingle they are joined on is the first that they share.

    Goes by their sizes, by the shingle's places, and by how far their sketches differ.
    """
    size = (F.col("size") + F.col("early_size")) * percent
    room = F.least(F.col("size") - F.col("place"), F.col("early_size") - F.col("early_place"))
    differ = reduce(add, [F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("early_sketch")[i])) for i in range(SKETCH_WORDS)])
    return (
        (100 * F.least("size", "early_size") >= percent * F.greatest("size", "early_size"))
        & (room * (100 + percent) >= size)
        & (differ * (100 + percent) <= (F.col("size") + F.col("early_size")) * (100 - percent))
    )


def repeated_lines(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """(id, tag, lines): the numbers, from 0, of the lines to remove from each document that has some."""
    percent = round(100 * similarity)
    rank, first_common = _rarity(docs, width)
    lines = _lines(docs, width, percent, rank)
    shared = _shared_shingles(lines, first_common)
    sets = _full_sets(docs, shared.select("node.*").distinct(), width)
    candidates = materialize(shared.join(sets.select("node", "sketch"), "node"), "line-candidates")
    columns = ["node", "size", "place", "sketch"]
    first = candidates.groupBy("shingle").agg(F.min(F.struct(*columns)).alias("early"))
    star = candidates.join(first, "shingle").select(*columns, F.col("early.node").alias("early"), *(F.col(f"early.{c}").alias(f"early_{c}") for c in columns[1:]))
    found = materialize(_later(star.where((F.col("early") < F.col("node")) & _joinable(percent)).select("early", F.col("node").alias("late")), sets, percent), "line-copies")
    left = candidates.join(found, "node", "left_anti")
    early = candidates.select(F.col("shingle").alias("early_shingle"), F.col("node").alias("early"), *(F.col(c).alias(f"early_{c}") for c in columns[1:]))
    rest = left.join(early, (F.col("shingle") == F.col("early_shingle")) & (F.col("early") < F.col("node")) & _joinable(percent))
    more = materialize(_later(rest.select("early", F.col("node").alias("late")), sets, percent), "line-copies")
    found = found.unionByName(more).withColumn("copy", F.lit(True))
    nodes = lines.groupBy("a", "b").agg(F.min(F.struct("id", "line")).alias("node"))
    judged = nodes.join(found, "node", "left").select("a", "b", "node", "copy")
    removed = lines.drop("first").join(judged, ["a", "b"]).where(F.col("copy") | (F.struct("id", "line") != F.col("node")))
    numbers = F.sort_array(F.collect_set(F.shiftright("line", 32))).alias("lines")
    return materialize(removed.groupBy("id", F.expr("line & 4294967295").alias("tag")).agg(numbers), "repeated-lines")


def drop_repeated_lines(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Remove every line that is nearly the same as an earlier one.

    ``docs`` has ``doc_id`` and ``text``; lines end at line feeds, and go by
    doc_id (none last), then by their order. A line is removed if an earlier line
    has at least ``similarity`` with it, over shingles of ``width`` words; a shorter
    line is removed if an earlier one has the same words. Blank lines stay. Rows that repeat an id and a text are one document, and lose the
    same lines. Returns the columns of ``docs`` with the remaining text, and
    ``removed_lines``, their numbers from 0, in place of a column of that name.
    """
    text = F.coalesce("text", F.lit(""))
    keys = F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.expr("xxhash64(coalesce(text, '')) & 4294967295").alias("tag")
    removed = repeated_lines(docs.select(*keys, text.alias("text")), width, similarity)
    columns = [c for c in docs.columns if c.lower() != "removed_lines"]
    keyed = docs.select(*keys, F.struct(*columns).alias("record"))
    joined = keyed.join(removed.hint("merge"), ["id", "tag"], "left")
    rest = F.expr("array_join(filter(split(record.text, '\\n', -1), (line, i) -> NOT array_contains(lines, bigint(i))), '\\n')")
    return joined.select(
        *(F.when(F.col("lines").isNull(), F.col("record.text")).otherwise(rest).alias(c) if c == "text" else F.col("record").getField(c).alias(c) for c in columns),
        F.coalesce("lines", F.array().cast("array<bigint>")).alias("removed_lines"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, each without the lines that an earlier one has."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
