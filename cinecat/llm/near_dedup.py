"""Near-duplicate documents by SuperMinHash signatures.

Documents are compared as sets of word shingles. SuperMinHash (Ertl, 2017) gives
every shingle a random permutation of the signature's places and walks it one
rank at a time over all shingles; once every place of a document is filled,
later ranks cannot lower any of them, so the walk stops early. Bands of places
propose candidates, the full shingle sets confirm them, and linked documents
form groups by their reachability.

Work at scale: documents with the same set are one node from the start, so
copies cost one aggregation. A band's documents link to the smallest of them
instead of to each other. The connected candidates then meet in one task, which
searches their links breadth first and so looks at few pairs of a dense group;
candidate groups too large for one task are dealt out in pairs of blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecat.llm.rows import text_key
from cinecat.llm.words import join_hashes, mix, shingles, word_runs
from cinecat.operators.components import connected_components
from cinecat.sources.storage import materialize, read_table

#: Bands of a signature and places in each: documents at similarity 0.8 share a band in all but 1 of 20,000 cases.
BANDS, PLACES = 25, 5
#: Shingles of candidates that one task compares at a time (8 bytes each).
BLOCK_SHINGLES = 4_000_000

_UNSET = np.uint64(0xFFFFFFFFFFFFFFFF)


def super_minhash(sets: list[np.ndarray], places: int) -> np.ndarray:
    """SuperMinHash signatures of sets of 64-bit hashes: one row of ``places`` values per set.

    Two sets agree in a place with the probability of their Jaccard similarity.
    An empty set has the largest value everywhere.
    """
    signatures = np.full((len(sets), places), _UNSET)
    flat = signatures.reshape(-1)
    elements = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = None  # each element's permutation, needed from the second rank on
    for rank in range(places):
        draw = mix(elements + np.uint64((rank + 1) * 0xD1B54A32D192ED03 % 2**64))
        pick = rank + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(places - rank)).astype(np.int64)
        if rank == 0:
            place, first = pick, pick
        else:
            if order is None:
                order = np.tile(np.arange(places, dtype=np.uint16), (len(elements), 1))
                each = np.arange(len(elements))
                order[each, first] = 0
                order[:, 0] = first
            each = np.arange(len(elements))
            place = order[each, pick].astype(np.int64)
            order[each, pick] = order[:, rank]
            order[:, rank] = place
        np.minimum.at(flat, owners * places + place, (np.uint64(rank) << np.uint64(32)) | (draw >> np.uint64(32)))
        unfilled = (signatures == _UNSET).any(axis=1)[owners]
        if not unfilled.any():
            break
        if not unfilled.all():
            elements, owners = elements[unfilled], owners[unfilled]
            first = first[unfilled] if order is None else None
            order = None if order is None else order[unfilled]
    return signatures


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one run after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label sets so that those reachable over links share a label.

    Sets are linked when their intersection is at least ``percent`` hundredths
    of their union. With all shingles in one order, the rarest first, linked sets
    have one in common among their first few: a set is compared only with those
    that such a shingle leads to, so a crowd of loosely alike sets stays cheap.
    Sets reached already are left out, which loses no label: a link between two
    of them joins nothing new.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    labels = np.full(len(sets), -1)
    _, codes, counts = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)
    codes = np.argsort(np.argsort(counts, kind="stable"))[codes]  # numbered by rarity
    owners = np.repeat(np.arange(len(sets)), sizes)
    codes = codes[np.lexsort((codes, owners))]
    starts = np.cumsum(sizes) - sizes
    firsts = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
    # For every shingle, the sets that have it among their first ones; reached sets are taken out as they are met.
    leading = codes[_ranges(starts, firsts)]
    holders = np.repeat(np.arange(len(sets)), firsts)[np.argsort(leading, kind="stable")]
    held = np.bincount(leading, minlength=len(counts))
    begins = np.cumsum(held) - held
    member = np.zeros(len(counts), np.int32)
    for start in np.flatnonzero(sizes).tolist():
        if labels[start] >= 0:
            continue
        labels[start] = start
        queue = [start]
        while queue:
            at = queue.pop()
            own = codes[starts[at] : starts[at] + sizes[at]]
            keys = own[: firsts[at]]
            met = holders[_ranges(begins[keys], held[keys])]
            new = labels[met] < 0
            if not new.all():
                held[keys] = np.bincount(np.repeat(np.arange(len(keys)), held[keys])[new], minlength=len(keys))
                holders[_ranges(begins[keys], held[keys])] = met[new]
            others = np.unique(met[new])
            if len(others):
                member[own] = 1
                common = np.add.reduceat(member[codes[_ranges(starts[others], sizes[others])]], np.cumsum(sizes[others]) - sizes[others])
                member[own] = 0
                linked = others[100 * common >= percent * (sizes[at] + sizes[others] - common)]
                labels[linked] = start
                queue.extend(linked.tolist())
    return labels


def _profiles(docs: DataFrame, width: int) -> DataFrame:
    """Per document: size and fingerprint of its shingle set, and its band hashes."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, words in word_runs(batch["text"]):
                sets = shingles(words, width)
                places = super_minhash(sets, BANDS * PLACES).reshape(-1, PLACES)
                band = np.tile(np.arange(BANDS, dtype=np.uint64), len(sets))
                bands = mix(np.ascontiguousarray(join_rows(places)) + band)
                rows = batch.slice(begin, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"],
                        rows["key"],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.array(np.array([mix(~s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(bands.view(np.int64))
                        ),
                    ],
                    ["doc_id", "key", "n_shingles", "set_a", "set_b", "bands"],
                )

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        profile, f"doc_id {ids}, key struct<a:bigint,b:bigint>, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"
    )


def join_rows(places: np.ndarray) -> np.ndarray:
    """One hash per row of a matrix of hashes."""
    return join_hashes(places.reshape(-1), places.shape[1])[:: places.shape[1]]


def _confirmed(candidates: DataFrame, width: int, percent: int) -> DataFrame:
    """Search each group's links. Takes (block, node, text); returns (node, linked): the first node it was reached from."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            names = np.array(list(group), np.int64)
            labels = linked_groups(list(group.values()), percent)
            return pa.RecordBatch.from_arrays([pa.array(names), pa.array(names[labels])], ["node", "linked"])

        block, group = None, {}
        for batch in batches:
            blocks, nodes = batch["block"].to_pylist(), batch["node"].to_pylist()
            for begin, words in word_runs(batch["text"]):
                for i, s in enumerate(shingles(words, width), begin):
                    if blocks[i] != block:
                        if group:
                            yield found()
                        block, group = blocks[i], {}
                    group[nodes[i]] = s
        if group:
            yield found()

    return candidates.repartition("block").sortWithinPartitions("block").mapInArrow(search, "node bigint, linked bigint")


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets are alike.

    ``docs`` has ``doc_id`` and ``text``; further columns are not looked at.
    Words are runs of bytes other than white space, A-Z counting as a-z. A
    document's set holds its distinct shingles of ``width`` words; a shorter text
    has its whole sequence as its one shingle. A null text or one without words
    has an empty set and is linked with nothing.

    Returns one row per document: ``doc_id``; ``key``, which stands for its text;
    ``n_shingles``; ``component_id``, the smallest doc_id reachable over links;
    and ``kept``, true where that is the document itself. Rows that repeat an id
    and a text get the same result. A row without an id joins its group, and is
    kept only where no row of the group has an id.
    """
    percent = round(100 * similarity)
    texts = docs.select("doc_id", text_key(F.col("text")).alias("key"), "text")
    rows = materialize(
        _profiles(texts, width).withColumn("row", F.monotonically_increasing_id()), "near-dedup-profiles"
    )
    # Documents with the same set are one node, named by its first row.
    nodes = rows.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("row").alias("node"),
        F.min("doc_id").alias("smallest"),
        F.min_by(F.struct("doc_id", "key", "n_shingles", "bands"), "row").alias("head"),
    )
    nodes = materialize(nodes, "near-dedup-nodes")
    bands = nodes.select("node", F.explode("head.bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("u"), F.count("*").alias("n")).where("n > 1")
    edges = bands.join(shared, "band").where("node != u").select("u", F.col("node").alias("v")).distinct()
    groups = materialize(
        connected_components(edges).join(nodes.select("node", "head.doc_id", "head.key", "head.n_shingles"), "node"),
        "near-dedup-candidates",
    )
    # Blocks of a group: one if the group fits a task, else a block for every two parts of it.
    parts = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    part = F.expr("pmod(xxhash64(node), parts)")
    candidates = (
        groups.join(parts, "component")
        .withColumn("other", F.explode(F.expr("sequence(0, greatest(parts - 1, 0))")))
        .select(
            "node",
            "doc_id",
            "key",
            F.struct("component", F.least(part, "other").alias("a"), F.greatest(part, "other").alias("b")).alias("block"),
        )
    )
    # The candidates grow with the documents, so this is a sort-merge join at every size.
    with_text = candidates.hint("merge").alias("c").join(
        texts.alias("t"), (F.col("c.key") == F.col("t.key")) & F.col("c.doc_id").eqNullSafe(F.col("t.doc_id"))
    )
    links = _confirmed(
        with_text.select(F.xxhash64("c.block.component", "c.block.a", "c.block.b").alias("block"), "c.node", "t.text"), width, percent
    )
    links = materialize(links, "near-dedup-links")
    if parts.where("parts > 1").isEmpty():
        labels = links.select("node", F.col("linked").alias("component"))
    else:
        labels = connected_components(links.select(F.col("linked").alias("u"), F.col("node").alias("v")))
    labelled = nodes.select("set_a", "set_b", "node", "smallest").join(labels, "node", "left").select(
        "set_a", "set_b", "smallest", F.coalesce("component", "node").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("smallest").alias("component_id"))
    found = labelled.join(smallest, "component").select("set_a", "set_b", "component_id", F.lit(True).alias("linked"))
    component = F.when(F.col("linked") & (F.col("n_shingles") > 0), F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.join(found, ["set_a", "set_b"], "left").select(
        "doc_id",
        "key",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest doc_id.

    Of rows that repeat an id and a text one stays. All columns are returned as they came.
    """
    columns = docs.columns
    staying = near_duplicates(docs, width, similarity).where("kept").select("doc_id", "key").distinct()
    keyed = docs.select(F.struct("*").alias("record"), F.col("doc_id").alias("id"), text_key(F.col("text")).alias("text_key"))
    kept = keyed.join(staying.hint("merge"), (F.col("text_key") == F.col("key")) & F.col("id").eqNullSafe(F.col("doc_id")), "left_semi")
    return kept.dropDuplicates(["id", "text_key"]).select(*(F.col("record").getField(c).alias(c) for c in columns))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, over shingles of four words at a similarity of 0.8."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates(docs, width=4).drop("key")
