"""Centroid clustering with an exact search for the nearest centroid.

Two vectors are at least as far apart as their means and their deviations from
them say (equal-average equal-variance nearest neighbor search; Lee and Chen, 1994).
So centroids are sorted by mean, and a vector tries them outward from its own mean.
A side ends at the first centroid whose mean alone is too far off; on the way,
centroids whose deviation is too different are passed over. Distances are computed in
full for the others, in whole numbers, so equal distances are told from close ones.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecat.sources.storage import materialize, read_table

#: Components of a vector are whole numbers below this bound, so squared distances of 64 of them fit 64 bits.
MOST = 1 << 24
#: Vectors that are searched for at once.
RUN = 4096
#: Allowance for the rounding of the bounds, which are computed in floating point.
_EXACT = 1 - 1e-9


def _profile(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's mean and length of its deviation from it, both times the square root of the width."""
    x = x.astype(np.float64)
    total = x.sum(axis=1) / np.sqrt(x.shape[1])
    return total, np.sqrt(np.maximum((x * x).sum(axis=1) - total * total, 0))


class Centroids:
    """Centroids, sorted by mean for the search."""

    def __init__(self, centroids: np.ndarray):
        mean, deviation = _profile(centroids)
        self.number = np.argsort(mean, kind="stable")
        self.vectors, self.mean, self.deviation = centroids[self.number], mean[self.number], deviation[self.number]

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """For each vector the nearest centroid, the smallest number among equals, and its squared distance.

        Also returns how many distances were computed.
        """
        mean, deviation = _profile(x)
        cluster, best = np.full(len(x), len(self.number)), np.full(len(x), np.iinfo(np.int64).max)
        active = np.arange(len(x))
        above = np.searchsorted(self.mean, mean)
        below, computed = above - 1, 0
        ends = np.concatenate([[-np.inf], self.mean, [np.inf]])
        while len(active):
            down, up = mean[active] - ends[below[active] + 1], ends[above[active] + 1] - mean[active]
            near = np.minimum(down, up)
            going = np.isfinite(near) & (near * near * _EXACT - 1 <= best[active])
            active, down, up, near = active[going], down[going], up[going], near[going]
            goes_up = up < down
            at = np.where(goes_up, above[active], below[active])
            above[active] += goes_up
            below[active] -= ~goes_up
            apart = self.deviation[at] - deviation[active]
            alike = (near * near + apart * apart) * _EXACT - 1 <= best[active]
            rows, at = active[alike], at[alike]
            differ = x[rows] - self.vectors[at]
            distance = np.einsum("ij,ij->i", differ, differ)
            computed += len(rows)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (self.number[at] < cluster[rows]))
            cluster[rows[closer]], best[rows[closer]] = self.number[at[closer]], distance[closer]
        return cluster, best, computed


def _matrix(vectors: pa.Array) -> np.ndarray:
    """The lists of an Arrow column, all of one length, as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(id, cluster, distance) of every vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(centroids)
        for batch in batches:
            for at in range(0, batch.num_rows, RUN):
                run = batch.slice(at, RUN)
                cluster, distance, _ = search.nearest(_matrix(run["vector"]))
                yield pa.RecordBatch.from_arrays([run["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return vectors.mapInArrow(assign, f"id {vectors.schema['id'].dataType.simpleString()}, cluster int, distance bigint")


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after a round: the mean of their vectors, rounded down. One without vectors stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, width = Centroids(centroids), centroids.shape[1]
        sums = np.zeros((len(centroids), width + 1), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, RUN):
                x = _matrix(batch["vector"].slice(at, RUN))
                cluster, *_ = search.nearest(x)
                order = np.argsort(cluster, kind="stable")
                found, first = np.unique(cluster[order], return_index=True)
                sums[found, :width] += np.add.reduceat(x[order], first)
                sums[:, width] += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(sums[:, width])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(used, width + 1).astype(np.int32)),
                pa.array(np.tile(np.arange(width + 1, dtype=np.int32), len(used))),
                pa.array(sums[used].ravel()),
            ],
            ["cluster", "component", "total"],
        )

    parts = vectors.select("vector").mapInArrow(add, "cluster int, component int, total bigint")
    totals: dict[int, dict[int, int]] = {}
    for r in parts.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals.setdefault(r["cluster"], {})[r["component"]] = int(r["total"])
    moved = centroids.copy()
    for cluster, sums in totals.items():
        moved[cluster] = [sums[i] // sums[centroids.shape[1]] for i in range(centroids.shape[1])]
    return moved


def whole_vectors(vectors: DataFrame, width: int = 64, scale: int = 64) -> DataFrame:
    """(id, vector): ``vectors`` with components in whole steps of 1/``scale``, rounded down.

    Leaves out vectors that are null, have another number of components than
    ``width``, or have one that is null, not finite or ``MOST`` steps or more from zero.
    """
    steps = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    # Null for a missing component; NaN is above every number.
    usable = (F.size("vector") == width) & F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < MOST, F.lit(False)))
    return vectors.where(usable).select("id", steps.cast("array<int>").alias("vector"))


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Assign every vector to the nearest of ``clusters`` centroids, which have moved ``rounds`` times.

    ``vectors`` is what ``whole_vectors`` returns. The centroids begin as the vectors
    whose ids hash lowest with the seed; with fewer vectors there are fewer
    clusters, and repeated vectors may begin as several. Returns (id, cluster,
    distance), with squared distances in steps, and (cluster, centroid).
    """
    spark = vectors.sparkSession
    vectors = materialize(vectors, "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(order, "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], f"id {vectors.schema['id'].dataType.simpleString()}, cluster int, distance long"), spark.createDataFrame([], "cluster int, centroid array<long>")
    centroids = np.array([r["vector"] for r in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    return _assigned(vectors, centroids), spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all embeddings; returns each one's cluster and distance, and how tight the clusters are."""
    embeddings = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    assigned, centroids = cluster_vectors(whole_vectors(embeddings))
    assigned = materialize(assigned, "clusters")
    tightness = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = assigned.agg(F.sum("distance")).first()[0]
    digests = centroids.select("cluster", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    # One row a cluster, so these tables are small whatever the number of vectors.
    by_cluster = tightness.join(digests, "cluster").withColumn("inertia", F.lit(inertia).cast("long"))
    return assigned.join(F.broadcast(by_cluster), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
