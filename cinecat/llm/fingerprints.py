"""Short fingerprints of texts whose likeness estimates how many word shingles two texts share.

One-permutation MinHash: every shingle is hashed once, the range of hashes is cut
into bins, and each bin keeps its smallest. Two texts agree in a bin as often as
their sets of shingles overlap (Jaccard similarity). A bin without a shingle borrows
from another one, which it looks for in an order of its own (optimal densification;
Shrivastava, 2017), so short texts are as comparable as long ones. Only the lowest
bits of each bin are stored (Li and König, 2010), and the agreement by chance that
this adds is taken out again.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecat.llm.rows import placed_rows
from cinecat.sources.storage import materialize, read_table

#: Bins of a fingerprint, the bits stored of each, and the bits of a hash below those that name its bin.
BINS, BITS, _BELOW = 256, 4, 48
#: Bins that an empty one tries at random before it looks through all that are filled.
TRIES = 8
_PER_WORD = 64 // BITS


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often and deep it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _shingles(text: Column, width: int) -> Column:
    """Hashes of every ``width`` consecutive words; of all words if there are fewer; none without words."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))

    def each(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - width)
        return (
            F.when(F.size(w) >= width, F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(width)))))
            .when(F.size(w) > 0, F.array(F.xxhash64(w)))
            .otherwise(F.array().cast("array<bigint>"))
        )

    return _bind(words, each)


def _smallest(hashes: Column) -> Column:
    """The smallest hash of each bin, null for an empty bin.

    A marker above all of its hashes stands in each bin, so the first value of a
    bin in the sorted array is what is wanted. Markers are odd, hashes are made even.
    """
    even = F.transform(hashes, lambda h: F.shiftrightunsigned(h, 64 - 8 - _BELOW).bitwiseAND(-2))
    markers = F.sequence(F.lit((1 << _BELOW) - 1), F.lit((BINS << _BELOW) - 1), F.lit(1 << _BELOW))

    def first(values: Column) -> Column:
        begins = F.filter(values, lambda v, i: (i == 0) | (F.shiftright(v, _BELOW) != F.shiftright(F.get(values, i - 1), _BELOW)))
        return F.transform(begins, lambda v: F.when(v % 2 == 0, v))

    return _bind(F.sort_array(F.concat(even, markers)), first)


def _densified(bins: Column) -> Column:
    """The bins with each empty one filled from another; as they are if all are empty."""

    def borrow(held: Column, filled: Column) -> Column:
        def value(v: Column, i: Column) -> Column:
            tries = (F.get(held, F.xxhash64(i, F.lit(t)).bitwiseAND(BINS - 1).cast("int")) for t in range(TRIES))
            nearest = F.array_min(F.transform(filled, lambda x: F.struct(F.xxhash64(F.shiftright(x, _BELOW), i).alias("rank"), x.alias("x"))))
            return F.coalesce(v, *tries, nearest["x"])

        return F.transform(held, value)

    return _bind(bins, lambda held: _bind(F.filter(held, lambda v: v.isNotNull()), lambda filled: borrow(held, filled)))


def fingerprint(text: Column, width: int = 5) -> Column:
    """The fingerprint of a text as packed 64-bit numbers, over shingles of ``width`` words.

    Letters' case doesn't count. Shorter texts are one shingle. All texts without
    words, null ones included, have the fingerprint of zeros.
    """
    bins = _densified(_smallest(_shingles(text, width)))

    def packed(values: Column) -> Column:
        # Hashed with the bin's number: what several bins borrowed from one must not agree by chance in all of them at once.
        low = F.transform(values, lambda v, i: F.when(v.isNull(), 0).otherwise(F.xxhash64(v, i).bitwiseAND((1 << BITS) - 1)))
        return _bind(
            low,
            lambda b: F.transform(
                F.sequence(F.lit(1), F.lit(BINS), F.lit(_PER_WORD)),
                lambda at: F.aggregate(F.slice(b, at, F.lit(_PER_WORD)), F.lit(0).cast("long"), lambda n, v: F.shiftleft(n, BITS).bitwiseOR(v)),
            ),
        )

    return packed(bins)


def likeness(a: str, b: str) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common, from 0 to 1."""

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for step in (1, 2):  # each group of four bits is folded into its lowest
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
        return F.bit_count(bits.bitwiseAND(0x1111111111111111))

    agree = 1 - F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda n, d: n + d) / BINS
    chance = 2.0**-BITS
    return F.greatest(F.lit(0.0), (agree - chance) / (1 - chance))


def as_text(print_: str) -> Column:
    """A fingerprint in hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(print_, lambda n: F.lpad(F.lower(F.hex(n)), 16, "0")), "")


def _with_next(docs: DataFrame) -> DataFrame:
    """Each different document with the next one's key and fingerprint, the first one's after the last.

    Documents go by id, without one last, then by key.
    """
    prints = docs.select("key", "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), fingerprint(F.col("text")).alias("print"))
    prints = materialize(prints, "fingerprints").dropDuplicates(["key"])
    placed = placed_rows(prints.select(F.lit(0).alias("all"), F.col("doc_id").isNull().alias("no_id"), "*"), "all", ["no_id", "doc_id", "key"], "fingerprint-order")
    follower = placed.select(F.col("place").alias("next"), F.col("record.key").alias("next_key"), F.col("record.print").alias("next_print"))
    following = placed.withColumn("next", (F.col("place") + 1) % F.col("size")).join(follower, "next")
    return materialize(following.select("record.key", "record.doc_id", "record.n_chars", "record.print", "next_key", "next_print"), "fingerprint-pairs")


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, and again after an edit, to see that the likeness follows the text.

    The edit puts the beginning of the next document in place of a text's second
    half. Rows that repeat an id and a text are one document, and have equal results.
    """
    docs = read_table(spark, tables_dir, "documents")
    key = F.struct(F.xxhash64("doc_id", "text").alias("a"), F.xxhash64(F.lit(1), "doc_id", "text").alias("b"))
    texts = docs.select(key.alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = _with_next(docs.select(key.alias("key"), "doc_id", "text")).withColumn("half", F.floor(F.col("n_chars") / 2).cast("int"))
    # Texts are exchanged by their key once; both joins read that exchange.
    given = ["doc_id", "n_chars", "half", "print", "next_print"]
    begins = texts.withColumnRenamed("key", "next_key").join(pairs.hint("merge"), "next_key")
    begins = begins.groupBy("key").agg(F.first(F.struct(*given, F.substring("text", F.lit(1), F.col("half")).alias("begin"))).alias("edit"))
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - F.col("half")), F.col("begin"))
    both = texts.join(begins.hint("merge"), "key").select("text", "edit.*").select(*given, edited.alias("edited"))
    prints = both.withColumn("edited_print", fingerprint(F.col("edited")))
    return prints.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text("print").alias("fingerprint"),
        as_text("edited_print").alias("edited_fingerprint"),
        likeness("print", "edited_print").alias("near_edited"),
        likeness("print", "next_print").alias("near_next"),
    )
