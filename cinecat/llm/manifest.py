"""A Merkle manifest of a dataset: one root that stands for every row, and a proof for each.

Each group of rows is a tree, and the groups' roots form a tree of their own. Every
node of a tree is stored once, as a record that leads from its digest to its
children's. To prove a row, one descends from the root by the digits of the row's
place, collects the children that are not on the way, and reverses what was
collected. Whoever has the row and the collected digests can compute the root anew.

Rows that share the first digits of their places go down together and part at the
last node, so the growing paths move once per run of rows, not once per row.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecat.llm.rows import placed_rows
from cinecat.sources.storage import materialize, read_table

#: A node has 16 children at most, so a place is read one hexadecimal digit at a time.
_DIGIT_BITS = 4
_NO_PATH = "CAST(array() AS array<struct<before: string, after: string>>)"


@dataclass
class Trees:
    """Trees over the rows of a table.

    ``levels``: for each level above the rows, (digest, children) of its distinct
    nodes; a child is a struct with its ``digest``, on the first level a whole row.
    ``roots``: (tree, height, digest), trees numbered in the order of their groups.
    ``single``: (tree, record) of the rows that are a tree's only one, and so its root.
    """

    levels: list[DataFrame]
    roots: DataFrame
    single: DataFrame


def record_digest(*values: Column) -> Column:
    """SHA-256 of the values' lengths in bytes and the values as text, so no two different records read the same."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def build_trees(rows: DataFrame, group: str, order: list[str]) -> Trees:
    """One tree for each value of ``group``, over its rows' column ``digest`` in the given order.

    Nulls are a group, and come first. Rows that are equal in all of ``order``
    should have equal digests, or the order among them is open.
    """
    nodes = placed_rows(rows, group, order, "manifest-leaves").withColumnRenamed("first", "tree")
    nodes = nodes.withColumn("height", F.when(F.col("size") > 1, F.length(F.hex(F.col("size") - 1))).otherwise(0))
    single = nodes.where("height = 0").select("tree", "record")
    roots = single.select("tree", F.lit(0).alias("height"), "record.digest")
    nodes = nodes.where("height > 0")
    levels: list[DataFrame] = []
    for level in range(1, (nodes.agg(F.max("height")).first()[0] or 0) + 1):
        child = F.struct("place", F.col("record") if level == 1 else F.struct("digest").alias("record"))
        runs = nodes.groupBy("tree", "height", F.shiftright("place", _DIGIT_BITS).alias("run")).agg(F.array_sort(F.collect_list(child)).alias("nodes"))
        runs = runs.select("tree", "height", F.col("run").alias("place"), F.col("nodes.record").alias("children"))
        parents = materialize(runs.withColumn("digest", F.sha2(F.array_join("children.digest", ""), 256)), "manifest-level")
        levels.append(parents.groupBy("digest").agg(F.first("children").alias("children")))
        roots = roots.unionByName(parents.where(F.col("height") == level).select("tree", "height", "digest"))
        nodes = parents.where(F.col("height") > level).select("tree", "height", "place", "digest")
    return Trees(levels, roots, single)


def descend(trees: Trees, starts: DataFrame) -> DataFrame:
    """Every row of the trees as ``record``, with the way to it from the root.

    ``starts`` has ``tree`` and ``path``, the way to the tree's own root, and may
    have more columns, which are returned. A path holds, from the top down, the
    digests ``before`` and ``after`` the chosen child of each node.
    """
    given = [c for c in starts.columns if c not in ("tree", "path")]
    roots = starts.join(trees.roots, "tree")
    at = None
    for level in range(len(trees.levels), 0, -1):
        begun = roots.where(F.col("height") == level).select("digest", "path", *given)
        at = begun if at is None else at.unionByName(begun)
        found = at.join(trees.levels[level - 1], "digest").select("path", *given, "children.digest", F.posexplode("children").alias("digit", "child"))
        siblings = F.struct(
            F.array_join(F.slice("digest", F.lit(1), F.col("digit")), "").alias("before"),
            F.array_join(F.slice("digest", F.col("digit") + 2, F.lit(1 << _DIGIT_BITS)), "").alias("after"),
        )
        at = found.select(F.concat("path", F.array(siblings)).alias("path"), *given, F.col("child").alias("record") if level == 1 else F.col("child.digest"))
    single = starts.join(trees.single, "tree").drop("tree")
    return single if at is None else at.unionByName(single)


def proof_digest(path: str) -> Column:
    """SHA-256 of the digests that prove a row, from its own siblings up to the root's children."""
    return F.sha2(F.array_join(F.transform(F.reverse(path), lambda s: F.concat(s.before, s.after)), ""), 256)


def folded_root(digest: Column, path: str) -> Column:
    """The root that a row's digest leads to with the digests of its path."""
    return F.aggregate(F.reverse(path), digest, lambda d, s: F.sha2(F.concat(s.before, d, s.after), 256))


def prove_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Every row, as ``record``, with its group's root ``subroot``, the dataset's ``root``, and the ``path`` between root and row.

    ``rows`` has ``digest`` (see ``record_digest``). Repeated rows are rows of
    their own, each with its own path. An empty table has no root.
    """
    trees = build_trees(rows, group, order)
    subroots = materialize(trees.roots.select("tree", "digest", F.lit(0).alias("all")), "manifest-subroots")
    top = build_trees(subroots, "all", ["tree"])
    root = top.roots.select(F.col("tree"), F.col("digest").alias("root"), F.expr(_NO_PATH).alias("path"))
    starts = descend(top, root).select("record.tree", F.col("record.digest").alias("subroot"), "root", "path")
    return descend(trees, materialize(starts, "manifest-starts"))


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document, and test that the proofs notice tampering.

    A fifth of the documents, chosen by id, is checked with a text in lower case.
    Where that changes the text, the proof must fail.
    """
    docs = read_table(spark, tables_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    lowered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate("text", upper, upper.lower())).otherwise(F.col("text"))
    digests = docs.select(
        "source",
        "doc_id",
        record_digest(*map(F.col, fields), F.col("text")).alias("digest"),
        record_digest(*map(F.col, fields), lowered).alias("seen"),
    )
    proven = prove_rows(materialize(digests, "manifest-digests"), "source", ["doc_id", "digest"])
    found = proven.select(
        "record.doc_id",
        F.col("record.digest").alias("leaf"),
        "subroot",
        "root",
        proof_digest("path").alias("proof_sha256"),
        folded_root(F.col("record.seen"), "path").alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
