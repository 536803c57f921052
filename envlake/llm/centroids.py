"""Exact k-means clusters of vectors turned into integers.

Every vector finds its nearest centroid by an equal-average equal-variance search. Centroids lie sorted by the sum
of their components. A search starts at the vector's own sum and moves outward; the squared distance of a centroid is
at least (difference of sums)^2 / dimensions, so the first centroid whose sum is too far away ends the search, and at
least that plus (difference of deviations)^2, which rejects single centroids. What is left is compared in whole
numbers. Rows stay in their tasks: a round gathers one sum per cluster and component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS, CLUSTERS, ROUNDS, SCALE, SEED = 64, 40, 5, 256, "2"
LARGEST = 1 << 27  # of a scaled component; squared distances then fit a 64-bit integer
_SLACK = 1e-9      # bounds are floating point; a centroid is rejected only if it is further away than rounding explains


class Centroids:
    """Integer centroids in the order of their sums, and the search for the nearest one."""

    def __init__(self, values: list[list[int]]):
        values = np.array(values, np.int64)
        self.numbers = np.argsort(values.sum(1), kind="stable")
        self.values = values[self.numbers]
        self.sums, self.deviations = _shape(self.values)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number and squared distance of each row's nearest centroid; of equally near ones the smallest number."""
        k, d = self.values.shape
        sums, deviations = _shape(vectors)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), k)
        at = np.arange(len(vectors))
        while len(at):
            low, high = below[at], above[at]
            down = np.where(low >= 0, sums[at] - self.sums[low], np.inf)
            up = np.where(high < k, self.sums[np.minimum(high, k - 1)] - sums[at], np.inf)
            gap = np.minimum(down, up)
            going = gap * gap * (1 - _SLACK) <= d * best[at].astype(float)
            at, low, high, down, up, gap = (a[going] for a in (at, low, high, down, up, gap))
            near = np.isfinite(gap)
            at, low, high, down, up, gap = (a[near] for a in (at, low, high, down, up, gap))
            lower = down <= up
            candidate = np.where(lower, low, high)
            below[at[lower]] -= 1
            above[at[~lower]] += 1
            ours, theirs = deviations[at], self.deviations[candidate]
            apart = np.maximum(np.abs(ours - theirs) - _SLACK * (ours + theirs) - 1e-6, 0)
            close = (gap * gap / d + apart * apart) * (1 - _SLACK) <= best[at]
            rows, candidate = at[close], candidate[close]
            distance = ((vectors[rows] - self.values[candidate]) ** 2).sum(1)
            found = self.numbers[candidate]
            better = (distance < best[rows]) | ((distance == best[rows]) & (found < number[rows]))
            best[rows[better]], number[rows[better]] = distance[better], found[better]
        return number, best


def _shape(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's sum, and the length of what remains of it without its mean."""
    sums = values.sum(1).astype(float)
    return sums, np.sqrt(((values - (sums / values.shape[1])[:, None]) ** 2).sum(1))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def scaled_vectors(rows: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """(id, vector): each complete, finite vector as whole numbers floor(scale * component); others are left out."""
    kept = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    id_type = kept.schema["id"].dataType.simpleString()

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch["vector"]), dimensions), False))
            values = _matrix(batch["vector"], dimensions).astype(float)  # a null component becomes NaN
            finite = np.isfinite(values).all(1)
            whole = np.floor(scale * values[finite])
            if whole.size and np.abs(whole).max() > LARGEST:
                raise ValueError(f"components times {scale} exceed {LARGEST}: distances would not fit 64 bits")
            ends = np.arange(len(whole) + 1, dtype=np.int32) * dimensions
            vectors = pa.ListArray.from_arrays(ends, whole.astype(np.int32).ravel())
            yield pa.record_batch([batch["id"].filter(pa.array(finite)), vectors], ["id", "vector"])

    return kept.mapInArrow(scaled, f"id {id_type}, vector array<int>")


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid moved to the mean of its vectors, rounded down; one without vectors stays."""
    k, d = len(centroids), len(centroids[0])

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, sums, counts = Centroids(centroids), np.zeros((k, d), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            values = _matrix(batch["vector"], d).astype(np.int64)
            number, _ = search.nearest(values)
            np.add.at(sums, number, values)
            counts += np.bincount(number, minlength=k)
        yield pa.record_batch([pa.array(np.arange(k, dtype=np.int32)), pa.array(counts), pa.array(list(sums))],
                              ["cluster", "members", "sums"])

    parts = vectors.select("vector").mapInArrow(totals, "cluster int, members bigint, sums array<bigint>")
    exact = F.sum(F.col("total").cast("decimal(38,0)"))
    rows = (parts.where("members > 0").select("cluster", "members", F.posexplode("sums").alias("place", "total"))
            .groupBy("cluster", "place").agg(exact.alias("total"), F.sum("members").alias("members")).collect())
    moved = [list(c) for c in centroids]
    for row in rows:  # clusters times dimensions
        moved[row["cluster"]][row["place"]] = int(row["total"]) // row["members"]
    return moved


def cluster_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dimensions: int = DIMENSIONS,
                    clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, seed: str = SEED) -> DataFrame:
    """Assign every vector to one of `clusters` centroids, moved `rounds` times to the mean of their vectors.

    Centroids start as the vectors with the smallest SHA-256 of '<seed>:<id>'. Returns the id, cluster, distance
    (squared), cluster_inertia and inertia (distances summed over the cluster and over all vectors) and
    centroid_sha256 (of the centroid's components, comma-joined).

    Vectors that are null, of another length, or hold null or non-finite components give no row. A row without an id
    is clustered but never a first centroid. Repeated rows each count. With fewer vectors than `clusters` every vector
    starts a centroid, and an empty table gives no rows. Components too large for exact 64-bit distances stop the job.
    """
    vectors = scaled_vectors(rows, id_col, vector_col, dimensions, scale).checkpoint()
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.where(F.col("id").isNotNull()).orderBy(order, "vector").limit(clusters).select("vector").collect()
    centroids = [list(row["vector"]) for row in first]
    for _ in range(rounds if centroids else 0):
        centroids = _moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(centroids) if centroids else None
        for batch in batches:
            if search and len(batch):
                number, distance = search.nearest(_matrix(batch["vector"], dimensions).astype(np.int64))
                yield pa.record_batch([batch["id"], pa.array(number.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    id_type = vectors.schema["id"].dataType.simpleString()
    assigned = vectors.mapInArrow(assign, f"id {id_type}, cluster int, distance bigint").checkpoint()
    inertia = {r["cluster"]: int(r["inertia"]) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    digests = [(c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c in inertia]
    described = rows.sparkSession.createDataFrame(digests, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(described), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
