"""Mixing sources to target weights, in blocks of fixed length.

The words of each source are packed into blocks. Output shards draw how many
blocks they take from each source (a multinomial draw from what the targets leave,
so that the totals come out as planned), and a source's takes are numbered through.
A pseudorandom permutation of the source's block numbers, a new one for each pass
over the source, says which block a take gets, and a join by block number brings
takes and documents together. The mix comes as the shards' blocks, or as documents
for work that needs these.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinecat.llm.rows import kept_rows, row_partition, with_results
from cinecat.sources.storage import materialize, read_table

#: Words of a block.
BLOCK_WORDS = 128
#: Takes that one row of the plan stands for, before they are numbered one by one.
CHUNK = 65_536
_WORD = r"[^\x20\x09-\x0D]+"


@dataclass
class Source:
    """One source: its name, its size in words, and the words that the mix should take from it."""

    name: str | None
    size: int
    target: float = 0.0

    @property
    def blocks(self) -> int:
        return -(-self.size // BLOCK_WORDS)

    @property
    def takes(self) -> int:
        """Blocks to take: the target in blocks, as the last block of a source is shorter."""
        return round(self.target / self.size * self.blocks) if self.size else 0


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> list[Source]:
    """Share the words of all sources by weight, ``most`` times a source's own at most.

    Sources go by code point, null last, and have the weights in turn. What is
    above a source's limit is shared again by weight among the others.
    """
    sources = [Source(name, sizes[name]) for name in sorted(sizes, key=lambda n: (n is None, n or ""))]
    weight = {id(s): weights[i % len(weights)] for i, s in enumerate(sources)}
    left, free = float(sum(sizes.values())), list(sources)
    while free:
        unit = left / sum(weight[id(s)] for s in free)
        full = [s for s in free if unit * weight[id(s)] > most * s.size]
        for s in full or free:
            s.target = most * s.size if full else unit * weight[id(s)]
            left -= s.target
        free = [s for s in free if s not in full] if full else []
    return sources


def draw_takes(sources: list[Source], shards: int, seed: int) -> list[tuple[int, int, int, int]]:
    """(shard, source, first take, takes): each shard's multinomial draw of its share of the takes."""
    rng, left = np.random.default_rng(seed), np.array([s.takes for s in sources], np.int64)
    total, drawn = int(left.sum()), []
    for shard in range(shards):
        room = total // shards + (shard < total % shards)
        while room:
            counts = np.minimum(rng.multinomial(room, left / left.sum()), left)
            for i in np.flatnonzero(counts):
                drawn.append((shard, int(i), int(sources[i].takes - left[i]), int(counts[i])))
            left -= counts
            room -= int(counts.sum())
    return drawn


def _block_takes(spark: SparkSession, sources: list[Source], shards: int, seed: int) -> DataFrame:
    """(source, block, takes): the shard and number of every take of each block that the mix takes at all."""
    plan = [(shard, i, first, n, sources[i].blocks, (1 << (sources[i].blocks.bit_length() - 1)) - 1) for shard, i, first, n in draw_takes(sources, shards, seed)]
    takes = (
        spark.createDataFrame(plan, "shard int, source int, first long, n long, blocks long, mask long")
        .withColumn("from", F.explode(F.expr(f"sequence(0L, n - 1, {CHUNK}L)")))
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "source", "from", "first")
        .withColumn("take", F.explode(F.expr(f"sequence(first + from, first + least(from + {CHUNK}, n) - 1)")))
        .select("shard", "source", "take", "blocks", "mask", F.expr("take div blocks").alias("pass"), F.expr("take % blocks").alias("place"))
    )
    # Each key permutes the places below the largest power of two (an odd factor, then a sum), and rotates all of them.
    keys = F.transform(F.array(*map(F.lit, range(4))), lambda step: F.xxhash64(F.lit(seed), step, "source", "pass"))
    takes = takes.withColumn("keys", keys).withColumn(
        "place",
        F.expr(
            "aggregate(keys, place, (at, key) -> (pmod(shiftright(key, 8), blocks)"
            " + IF(at <= mask, (at * ((key & 1048574) + 1) + (key & 4294967295)) & mask, at)) % blocks)"
        ),
    )
    return takes.groupBy("source", F.col("place").alias("block")).agg(F.collect_list(F.struct("shard", "take")).alias("takes"))


def mix_plan(rows: DataFrame, shards: int = 64, seed: int = 0) -> tuple[DataFrame, list[Source]]:
    """Which words of which rows the mix takes.

    ``rows`` has ``row`` from ``kept_rows``, ``name`` (the source) and ``size`` in
    words. Returns (row, pieces) for rows with words, where a piece is (from, words,
    uses, takes) with the (shard, take) of each use, and the sources.
    """
    spark = rows.sparkSession
    sources = source_targets({r["name"]: r["size"] for r in rows.groupBy("name").agg(F.sum("size").alias("size")).collect()})
    names = spark.createDataFrame([(i, s.name) for i, s in enumerate(sources)], "source int, name string")
    sized = rows.where("size > 0").join(F.broadcast(names), rows["name"].eqNullSafe(names["name"])).select(
        "row", "source", "size", row_partition().alias("part")
    )
    # Where a row's words begin in its source: the partitions before its own, then the rows before it there.
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    here = Window.partitionBy("source", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("start", F.coalesce(F.sum("size").over(here), F.lit(0))).join(parts, ["source", "part"])
    pieces = (
        placed.withColumn("start", F.col("start") + F.col("base"))
        .withColumn("block", F.explode(F.expr(f"sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS})")))
        .select(
            "row",
            "source",
            "block",
            F.expr(f"greatest(block * {BLOCK_WORDS}, start) - start").alias("from"),
            F.expr(f"least((block + 1) * {BLOCK_WORDS}, start + size) - start").alias("to"),
        )
    )
    takes = _block_takes(spark, sources, shards, seed)
    uses = F.when(F.col("takes").isNull(), 0).otherwise(F.size("takes"))
    piece = F.struct("from", (F.col("to") - F.col("from")).alias("words"), uses.alias("uses"), "takes")
    taken = pieces.join(takes.hint("merge"), ["source", "block"], "left").groupBy("row").agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
    return taken, sources


def _word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def _sized(rows: DataFrame, *columns: str) -> DataFrame:
    """(row, name, size) of ``kept_rows``, as ``mix_plan`` reads them several times, and further columns of the record."""
    sizes = rows.select("row", F.col("record.source").alias("name"), _word_count("record.text").alias("size"), *(f"record.{c}" for c in columns))
    return materialize(sizes, "mix-sizes")


def _taken_texts(rows: DataFrame, taken: DataFrame, columns: list[str]) -> DataFrame:
    """(row, record): the documents of the mix, each with the row that it is taken from."""
    used = taken.withColumn("copies", F.expr("array_max(transform(pieces, p -> p.uses))")).where("copies > 0")
    copies = rows.join(used.hint("merge"), "row").withColumn("copy", F.explode(F.expr("sequence(1L, copies)")))
    words = F.when(F.expr("exists(pieces, p -> p.uses < copy)"), F.regexp_extract_all("record.text", F.lit(_WORD), F.lit(0)))
    # All pieces but the first and last have the length of a block, so a word's place tells its piece.
    piece = f"pieces[(i + {BLOCK_WORDS} - pieces[0].words) div {BLOCK_WORDS}]"
    part = f"array_join(filter(words, (w, i) -> {piece}.uses >= copy), ' ')"
    text = F.coalesce(F.expr(part), F.col("record.text"))  # without words, all of the text is taken
    record = F.struct(*with_results([c for c in columns if c != "text"], {"text": text}))
    return copies.withColumn("words", words).select("row", record.alias("record"))


def _piece(words: Column, piece: Column) -> Column:
    places = F.sequence(piece["from"], piece["from"] + piece["words"] - 1)
    text = F.array_join(F.transform(places, lambda i: F.get(words, i.cast("int"))), " ")
    return F.struct(piece["from"].alias("from"), piece["takes"].alias("takes"), text.alias("text"))


def _taken_blocks(rows: DataFrame, taken: DataFrame) -> DataFrame:
    """(row, shard, source, take, from, text): what each take has of each row, ``from`` counting the row's words before it."""
    used = taken.where("exists(pieces, p -> p.uses > 0)")
    # The words are bound as the one element of an array, so that they are found once for all pieces.
    words = F.array(F.regexp_extract_all("record.text", F.lit(_WORD), F.lit(0)))
    cut = F.transform(words, lambda w: F.transform(F.filter("pieces", lambda p: p["uses"] > 0), lambda p: _piece(w, p)))
    return (
        rows.join(used.hint("merge"), "row")
        .select("row", "record.source", F.explode(cut[0]).alias("piece"))
        .select("row", "source", "piece.*")
        .select("row", "source", "from", "text", F.inline("takes"))
    )


def mix_into_shards(docs: DataFrame, shards: int = 64, seed: int = 0) -> DataFrame:
    """The mix as training blocks: (shard, source, take, from, text).

    A block is a take of a source, in the shard that drew it, and has 128 words
    (the last of a source may have fewer). It has a row for each document that it
    spans. Documents without words have no share in the mix.
    """
    rows = kept_rows(docs, "mix-rows")
    taken, _ = mix_plan(_sized(rows), shards, seed)
    return _taken_blocks(rows, taken).select("shard", "source", "take", "from", "text")


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix as documents: a row for each time that a document, or a part of it, is taken.

    ``docs`` has ``text`` and ``source``; all columns are returned. A document of
    which every block is taken keeps its text as it is; otherwise the words taken
    are joined by spaces. Documents without words have no share in the mix.
    """
    rows = kept_rows(docs, "mix-rows")
    taken, _ = mix_plan(_sized(rows))
    return _taken_texts(rows, taken, docs.columns).select("record.*").select(*docs.columns)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the shards' blocks of all documents; returns each document's size and how many of its words are in the mix."""
    docs = read_table(spark, tables_dir, "documents")
    rows = kept_rows(docs, "mix-rows")
    sized = _sized(rows, "doc_id")
    taken, sources = mix_plan(sized)
    mix = materialize(_taken_blocks(rows, taken), "mix")
    found = mix.groupBy("row").agg(F.sum(_word_count("text")).alias("taken"))
    totals = spark.createDataFrame([(s.name, s.size, s.target) for s in sources], "name string, source_size long, target double")
    return (
        sized.join(F.broadcast(totals), sized["name"].eqNullSafe(totals["name"]))
        .join(found, "row", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )
