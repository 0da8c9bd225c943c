"""Clustering around centroids in whole numbers, with distances pruned by Ptolemy's inequality.

Components are scaled and rounded down to integers, so sums, means and squared
distances are exact and do not depend on how rows are spread over tasks.  The
first centroids are also the pivots.  Each vector's distances to them are
computed once and stored beside it.  For a vector x, a centroid c and a pair
of pivots p and s, Ptolemy's inequality gives

    d(x, c) >= |d(x, p) d(c, s) - d(x, s) d(c, p)| / d(p, s),

which costs two products instead of a whole distance.  Every centroid is
bounded through pairs of the pivot it started from and the pivots farthest
from that one.  Bounds are rounded down by more than the arithmetic can err;
the centroids whose bound does not rule them out are compared exactly.

Only vectors with exactly `size` components, none of them null or non-finite,
take part; others give no row.  Nor do those with a component of 2^27 or more
after scaling, whose squared distances would not fit into a long.  Rows that
repeat an id are vectors of their own.  A table with fewer usable vectors than
`k` has as many clusters as vectors, and one without any gives no rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iocpulse.session import scratch_folder

SIZE, CLUSTERS, ROUNDS, SCALE = 64, 16, 3, 64
LARGEST = 1 << 27
# Pivot pairs that bound each centroid, and the relative error that their arithmetic stays well below.
PARTNERS, MARGIN = 3, 1e-14


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows of `a` and of `b`."""
    return np.stack([((a - row) ** 2).sum(1) for row in b], 1)


class PivotBounds:
    """Nearest centroids, ruling most out by their distances to the pivots."""

    def __init__(self, pivots: np.ndarray, centroids: np.ndarray):
        self.centroids = centroids
        apart = np.sqrt(squared(pivots, pivots))
        moved = np.sqrt(squared(centroids, pivots))
        far = np.argsort(-apart, axis=1)[:, :PARTNERS]
        self.pairs = [(c, s, moved[c, s] / apart[c, s], moved[c, c] / apart[c, s])
                      for c in range(len(pivots)) for s in far[c] if apart[c, s] > 0]

    def lower(self, to_pivots: np.ndarray) -> np.ndarray:
        """Lower bounds of the squared distances, from exact squared distances to the pivots."""
        near = np.sqrt(to_pivots)
        bound = np.zeros(near.shape)
        for c, s, by_partner, by_own in self.pairs:
            a, b = near[:, c] * by_partner, near[:, s] * by_own
            np.maximum(bound[:, c], np.abs(a - b) - MARGIN * (a + b), out=bound[:, c])
        return bound * bound * (1 - MARGIN)

    def nearest(self, vectors: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, the smallest on a tie, and the exact squared distance."""
        bound, rows = self.lower(to_pivots), np.arange(len(vectors))
        guess = bound.argmin(1)
        distance = np.full(bound.shape, np.iinfo(np.int64).max)
        distance[rows, guess] = ((vectors - self.centroids[guess]) ** 2).sum(1)
        open_ = bound <= distance[rows, guess][:, None]
        open_[rows, guess] = False
        for c in range(len(self.centroids)):
            left = np.flatnonzero(open_[:, c])
            distance[left, c] = ((vectors[left] - self.centroids[c]) ** 2).sum(1)
        best = distance.argmin(1)
        return best, distance[rows, best]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _with_pivots(pivots: np.ndarray):
    """Adds each vector's squared distances to the pivots."""

    def run(batches):
        for batch in batches:
            near = squared(_matrix(batch.column("vector"), pivots.shape[1]), pivots)
            bounds = pa.array(np.arange(0, near.size + 1, len(pivots), dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.ListArray.from_arrays(bounds, pa.array(near.ravel()))],
                ["id", "vector", "near"])

    return run


def _assigned(bounds: PivotBounds, pivots: int):
    def run(batches):
        for batch in batches:
            best, distance = bounds.nearest(_matrix(batch.column("vector"), bounds.centroids.shape[1]), _matrix(batch.column("near"), pivots))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(best.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return run


def _cluster_sums(bounds: PivotBounds, pivots: int):
    """Number and componentwise sum of each cluster's vectors within one partition."""

    def run(batches):
        k, size = bounds.centroids.shape
        total = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("vector"), size)
            best, _ = bounds.nearest(vectors, _matrix(batch.column("near"), pivots))
            for c in np.unique(best):
                total[c] += [(best == c).sum(), *vectors[best == c].sum(0)]
        cluster, at = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster.astype(np.int32)), pa.array(at.astype(np.int32)), pa.array(total[cluster, at])], ["cluster", "at", "total"])

    return run


def cluster_vectors(embeddings: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", size: int = SIZE,
                    k: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """One row per usable vector: id, cluster, distance (squared), cluster_inertia, inertia, centroid_sha256.

    The first centroids are the `k` vectors with the smallest SHA-256 of
    '1:<id>'.  Each round assigns all vectors and moves every non-empty
    centroid to the mean of its vectors, rounded down; after the last round
    the vectors are assigned once more.  A round sends k x size sums to the
    driver, whatever the number of vectors.
    """
    spark, folder = embeddings.sparkSession, scratch_folder(embeddings.sparkSession, "centroids")
    scaled = F.transform(F.col(vector), lambda x: x.cast("double") * scale)
    rows = embeddings.where(F.size(vector) == size).select(F.col(vec_id).alias("id"), scaled.alias("scaled"))
    fits = F.forall("scaled", lambda x: x.isNotNull() & ~F.isnan(x) & (x >= -LARGEST) & (x < LARGEST))
    usable = rows.where(fits).select("id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("vector"))
    kind = embeddings.select(vec_id).schema[0].dataType.simpleString()
    result = f"{vec_id} {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"

    by_hash = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(by_hash, "vector").limit(k).collect()
    if not first:
        return spark.createDataFrame([], result)
    pivots = np.array([r.vector for r in first], np.int64)
    usable.mapInArrow(_with_pivots(pivots), f"id {kind}, vector array<int>, near array<long>").write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")

    centroids = pivots.copy()
    for _ in range(rounds):
        sums = (vectors.mapInArrow(_cluster_sums(PivotBounds(pivots, centroids), len(pivots)), "cluster int, at int, total long")
                .groupBy("cluster", "at").agg(F.sum("total").alias("total")).collect())
        total = np.zeros((len(centroids), size + 1), np.int64)
        for r in sums:
            total[r["cluster"], r["at"]] = r["total"]
        filled = total[:, 0] > 0
        centroids[filled] = total[filled, 1:] // total[filled, :1]

    (vectors.mapInArrow(_assigned(PivotBounds(pivots, centroids), len(pivots)), f"id {kind}, cluster int, distance long")
     .write.parquet(f"{folder}/assigned"))
    assigned = spark.read.parquet(f"{folder}/assigned")
    inertia = {r["cluster"]: r["n"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    known = spark.createDataFrame([(c, n, sum(inertia.values()), digest[c]) for c, n in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select(
        F.col("id").alias(vec_id), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
