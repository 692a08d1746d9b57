"""Connected components of an undirected graph given as an edge list.

The alternating large-star / small-star method (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) labels every node with the
smallest node of its component in O(log n) rounds. Each round is a grouped
shuffle; no round emits all pairs of a group, only edges to the group's minimum,
so a node with a huge neighbourhood costs linear work.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecat.sources.storage import materialize


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("u") != F.col("v")).select(
        F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = both.groupBy("u").agg(F.min("v").alias("m"))
    star = both.join(mins, "u").select(
        F.col("u"), F.col("v"), F.least(F.col("u"), F.col("m")).alias("m")
    )
    out = star.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _canonical(out)


def _small_star(edges: DataFrame) -> DataFrame:
    # Edges are canonical (u < v): every node links to its smaller neighbours.
    down = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    mins = down.groupBy("u").agg(F.min("v").alias("m"))
    star = down.join(mins, "u").select("u", "v", F.least("u", "m").alias("m"))
    out = star.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        star.select(F.col("u"), F.col("m").alias("v"))
    )
    return _canonical(out)


def _fingerprint(edges: DataFrame):
    """Edge count and the sum of 64-bit edge hashes: equal sets have equal fingerprints."""
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``edges`` has columns ``u, v`` of one sortable type; self-loops (u == v) add
    lone nodes. Rounds go on until one changes nothing, so the labels are final.
    Returns ``node, component``. Every round is written as a Parquet table
    under the session's shared checkpoint folder, so lineage stays one round
    long and a lost executor recomputes at most one round. A round is compared
    with the one before by a cheap fingerprint, and exactly only when the
    fingerprints agree.
    """
    edges = materialize(edges.select("u", "v"), "components-edges")
    nodes = edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node"))).distinct()
    current = materialize(_canonical(edges), "components-round")
    mark = _fingerprint(current)
    unchanged = False
    while not unchanged:
        nxt = materialize(_small_star(_large_star(current)), "components-round")
        nxt_mark = _fingerprint(nxt)
        unchanged = (
            nxt_mark == mark
            and nxt.exceptAll(current).limit(1).count() == 0
            and current.exceptAll(nxt).limit(1).count() == 0
        )
        current, mark = nxt, nxt_mark
    # After convergence every edge is (component minimum, member).
    labels = current.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.least(F.coalesce(F.col("component"), F.col("node")), F.col("node")).alias("component")
    )
