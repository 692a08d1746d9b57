"""Documents that contain passages of a benchmark.

Windows of an item's own length are compared with the items by SimHash: similar
multisets of word shingles have fingerprints that differ in few bits. Fingerprints
are cut into one block more than the bits that may differ, so any two within that
distance agree in a block, and a join by block finds them all. The windows' exact
weighted similarity then decides.

A window is compared only with items that it can be similar to. Such an item has
most of its shingles in the window, so at least one of any few; those that the
fewest items have are taken. More items therefore cost more work only where texts
have something of them, and phrases that many items share lead nowhere.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinecat.llm.rows import text_key
from cinecat.sources.storage import materialize, read_table

#: Blocks of a 64-bit fingerprint: 20 of three bits and one of four. Fingerprints differing in fewer bits share one.
BLOCKS = 21
#: Shingles of all items up to which they are sent to every task (24 bytes each); more are joined by sorting.
MOST_BROADCAST = 1_000_000


def _shingles(width: int) -> Column:
    """Hashes of every ``width`` consecutive words of ``text``, in order; a shorter text has one for all its words.

    The words are bound as the one element of an array: named in the inner
    function, the expression would be worked out again for every shingle. (And
    ``slice`` copies the whole array each time, so single words are picked.)
    """
    words = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))

    def each(w: Column) -> Column:
        starts = F.when(F.size(w) >= width, F.sequence(F.lit(0), F.size(w) - width))
        hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(width))))
        return F.coalesce(hashes, F.when(F.size(w) > 0, F.array(F.xxhash64(w))), F.array().cast("array<bigint>"))

    return F.element_at(F.transform(F.array(words), each), 1)


def _fingerprint(shingles: str) -> Column:
    """SimHash of an array of hashes: each bit as in the majority, repeated shingles counting each time."""
    return F.expr(
        f"aggregate(sequence(0, 63), 0L, (bits, b) -> bits | shiftleft(IF(2 * aggregate({shingles}, 0,"
        f" (n, h) -> n + int(shiftright(h, b) & 1)) > size({shingles}), 1L, 0L), b))"
    )


def _blocks(bits: str) -> Column:
    """(number, value) of each block of a fingerprint."""
    return F.explode(F.expr(f"transform(sequence(0, {BLOCKS - 1}), b -> struct(b, shiftrightunsigned({bits}, 3 * b) & IF(b = {BLOCKS - 1}, 15, 7)))"))


def _weighted_similarity(a: str, b: str) -> Column:
    """Jaccard similarity of two arrays as multisets."""
    common = f"aggregate(array_distinct({a}), 0, (n, h) -> n + least(size(filter({a}, x -> x = h)), size(filter({b}, x -> x = h))))"
    return F.expr(f"{common} / (size({a}) + size({b}) - {common})")


def _item_shingles(items: DataFrame, similarity: float) -> DataFrame:
    """(item, size, at, shingle, leads): every shingle of the items; the rarest lead from a text to the item.

    A similar window has ``similarity`` of the item's shingles at least, so it
    lacks fewer than there are leading ones.
    """
    each = items.select("item", F.size("shingles").alias("size"), F.posexplode("shingles").alias("at", "shingle"))
    common = each.groupBy("shingle").agg(F.count_distinct("item").alias("items"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("items", "shingle", "at"))
    lacking = F.col("size") - F.ceil(F.col("size") * similarity - 1e-9)
    return each.join(common, "shingle").select("item", "size", "at", "shingle", (rank <= lacking + 1).alias("leads"))


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """The texts of ``docs`` that contain an item of ``benchmark`` (``item_id``, ``text``), or nearly so.

    An item is found where a window of as many words has at least ``similarity``
    with it, over shingles of ``width`` words; letters' case doesn't count. An item
    with fewer words than a shingle is found in texts that consist of it alone, as
    such short phrases stand in many clean texts too. Items without words, and null
    ones, are not looked for. Returns ``key`` (see ``text_key``), ``item_id`` and
    the best ``similarity`` of each pair.
    """
    items = benchmark.select(F.monotonically_increasing_id().alias("item"), "item_id", _shingles(width).alias("shingles"))
    items = materialize(items.where("size(shingles) > 0"), "benchmark-items").withColumn("bits", _fingerprint("shingles"))
    wanted = materialize(_item_shingles(items, similarity), "benchmark-shingles")
    few = wanted.count() <= MOST_BROADCAST

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if few else df.hint("merge")

    texts = docs.select(text_key(F.col("text")).alias("key"), "text")
    places = texts.select("key", _shingles(width).alias("all")).select("key", F.size("all").alias("length"), F.posexplode("all").alias("place", "shingle"))
    shared = materialize(places.join(small(wanted.select("shingle").distinct()), "shingle").distinct(), "benchmark-places")
    pairs = shared.join(small(wanted.where("leads").select("shingle", "item").distinct()), "shingle").select("key", "item").distinct()
    start = F.greatest(F.lit(0), F.least(F.col("place") - F.col("at"), F.col("length") - F.col("size")))
    windows = shared.join(pairs, "key").join(small(wanted.drop("leads")), ["item", "shingle"]).groupBy("key", start.alias("start"), "size")
    windows = windows.agg(F.collect_set("item").alias("items"))
    # The texts around are read again, for the few that have such places; found texts grow with all, so both sides are sorted.
    at = materialize(windows.groupBy(F.col("key").alias("of")).agg(F.collect_list(F.struct("start", "size", "items")).alias("windows")), "benchmark-windows")
    found = texts.join(at.hint("merge"), F.col("key") == F.col("of")).dropDuplicates(["key"])
    window = "transform(sequence(w.start, least(w.start + w.size, size(shingles)) - 1), i -> shingles[i])"
    cut = F.expr(f"transform(windows, w -> struct(w.items, {window} AS window))")
    prints = (
        found.select("key", "windows", _shingles(width).alias("shingles"))
        .select("key", F.explode(cut).alias("cut"))
        .select("key", "cut.*")
        .withColumn("print", _fingerprint("window"))
        .select("key", "window", "print", F.explode("items").alias("item"))
    )
    near = (
        prints.withColumn("block", _blocks("print"))
        .join(items.withColumn("block", _blocks("bits")), ["item", "block"])
        .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("print"))) < BLOCKS)
        .select("key", "item_id", "window", "shingles")
        .distinct()
    )
    return (
        near.withColumn("similarity", _weighted_similarity("window", "shingles"))
        .where(F.col("similarity") >= similarity)
        .groupBy("key", "item_id")
        .agg(F.max("similarity").alias("similarity"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents without a passage of the benchmark, with the columns they came with."""
    found = materialize(contaminated_texts(docs, benchmark, width, similarity).select("key").distinct(), "contaminated")
    keyed = docs.select(F.struct("*").alias("record"), text_key(F.col("text")).alias("text_key"))
    clean = keyed.join(found, F.col("text_key") == F.col("key"), "left_anti")
    return clean.select(*(F.col("record").getField(c).alias(c) for c in docs.columns))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, with the benchmark items that it contains."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    found = contaminated_texts(docs, benchmark).groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("items"), F.max("similarity").alias("most")
    )
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("key"))
    return keyed.join(found, "key", "left").select(
        "doc_id",
        F.col("items").isNotNull().alias("contaminated"),
        F.coalesce("items", F.array().cast("array<bigint>")).alias("item_ids"),
        F.coalesce("most", F.lit(0.0)).alias("similarity"),
    )
