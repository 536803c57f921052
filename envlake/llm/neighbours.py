"""Approximate nearest neighbours by inner product, through learned partitions.

On a bounded sample the nearest-neighbour graph is built and halved again and again along its slowest mode
(the second eigenvector of the random walk on it), which gives equal partitions that cut few neighbours
apart. A small classifier then learns where a vector's neighbours lie. It puts every row of the table into
one partition and sends each query to its most probable partitions, where all rows are compared exactly.
The number of partitions searched is the smallest that finds the wanted share of the sample's neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envlake.session import ensure_checkpoint_dir

NEAREST = 20
SAMPLE = 8192
#: Partitions of the table, whatever its size: the candidates kept for a query do not grow with the table.
PARTITIONS = 32
RECALL = 0.97
#: Queries that a task holds at once; rows stream past them.
BLOCK = 4096
BLOCK_KEYS = ["part", "row_block", "query_block"]
MAX_TASKS = 20_000


@dataclass
class Router:
    """A classifier with one hidden layer, from a vector to the log-probabilities of its partitions."""

    layers: list[tuple[np.ndarray, np.ndarray]]
    searched: int

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        (w1, b1), (w2, b2) = self.layers
        return np.maximum(_unit(vectors) @ w1 + b1, 0) @ w2 + b2

    @property
    def partitions(self) -> int:
        return len(self.layers[1][1])


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.maximum(np.abs(vectors).max(1, keepdims=True, initial=0), 1e-300)
    vectors = vectors / largest  # first, so that the squares of huge components stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _halves(near: np.ndarray, members: np.ndarray, rng: np.random.Generator, steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Split members of a neighbour graph into equal halves along the graph's slowest mode."""
    place = np.full(len(near), -1)
    place[members] = np.arange(len(members))
    a = np.repeat(np.arange(len(members)), near.shape[1])
    b = place[near[members]].ravel()
    a, b = a[b >= 0], b[b >= 0]
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    degree = np.bincount(a, minlength=len(members)) + 1.0
    x = rng.normal(size=len(members))
    for _ in range(steps):
        x -= (x * degree).sum() / degree.sum()
        x = (x + (np.bincount(a, x[b], len(members)) + x) / degree) / 2
        x /= np.linalg.norm(x) + 1e-300
    order = np.argsort(x, kind="stable")
    return members[order[:len(order) // 2]], members[order[len(order) // 2:]]


def fit(sample: np.ndarray, partitions: int, nearest: int = NEAREST, recall: float = RECALL, epochs: int = 30,
        hidden: int = 128, seed: int = 3) -> Router:
    """Partition the sample's neighbour graph into `partitions` (a power of two) parts and learn the routing."""
    rng = np.random.default_rng(seed)
    k = max(1, min(nearest, len(sample) - 1))
    near = np.zeros((len(sample), k), np.int64)
    for low in range(0, len(sample), 1024):
        likeness = sample[low:low + 1024] @ sample.T
        likeness[np.arange(len(likeness)), np.arange(low, low + len(likeness))] = -np.inf
        near[low:low + 1024] = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
    parts = [np.arange(len(sample))]
    while len(parts) < partitions:
        parts = [half for part in parts for half in _halves(near, part, rng)]
    label = np.zeros(len(sample), np.int64)
    for number, part in enumerate(parts):
        label[part] = number
    target = np.zeros((len(sample), partitions))
    np.add.at(target, (np.repeat(np.arange(len(sample)), k), label[near].ravel()), 0.5 / k)
    target[np.arange(len(sample)), label] += 0.5
    x = _unit(sample)
    params = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden),
              rng.normal(0, (1 / hidden) ** 0.5, (hidden, partitions)), np.zeros(partitions)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for epoch in range(epochs if partitions > 1 else 0):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            step += 1
            inner = np.maximum(x[rows] @ params[0] + params[1], 0)
            logits = inner @ params[2] + params[3]
            error = np.exp(logits - logits.max(1, keepdims=True))
            error = (error / error.sum(1, keepdims=True) - target[rows]) / len(rows)
            back = (error @ params[2].T) * (inner > 0)
            for p, (m, v), g in zip(params, moments, (x[rows].T @ back, back.sum(0), inner.T @ error, error.sum(0))):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.005 * (1 - epoch / epochs) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    router = Router([(params[0], params[1]), (params[2], params[3])], 1)
    scores = router.scores(sample)
    rank = np.argsort(np.argsort(-scores, axis=1), axis=1)
    needed = np.sort(rank[np.repeat(np.arange(len(sample)), k), scores.argmax(1)[near].ravel()])
    router.searched = int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1
    return router


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1)


class _Nearest:
    """The nearest rows so far of a block of queries, while rows stream past in order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, nearest: int):
        self.ids, self.vectors = ids, vectors
        self.found = np.zeros((len(ids), nearest), np.int64)
        self.score = np.full((len(ids), nearest), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        points = np.ascontiguousarray(vectors.T)
        for low in range(0, len(self.ids), 64):
            some = slice(low, low + 64)
            score = np.zeros((len(self.ids[some]), len(ids)))
            for column, point in zip(self.vectors[some].T, points):  # one order of sums: equal vectors tie
                score += column[:, None] * point
            score[self.ids[some, None] == ids] = -np.inf
            closer = np.flatnonzero((score > self.score[some, -1:]).any(0))  # a later id loses a tie
            scores = np.concatenate([self.score[some], score[:, closer]], 1)
            found = np.concatenate([self.found[some], np.broadcast_to(ids[closer], (len(score), len(closer)))], 1)
            best = np.argsort(-scores, axis=1, kind="stable")[:, :self.score.shape[1]]
            self.score[some], self.found[some] = np.take_along_axis(scores, best, 1), np.take_along_axis(found, best, 1)

    def result(self) -> pa.RecordBatch:
        query, place = np.nonzero(self.score > -np.inf)
        return pa.RecordBatch.from_pydict({"query_id": self.ids[query], "vec_id": self.found[query, place], "score": self.score[query, place]})


def _search(nearest: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted blocks, each with its queries before its rows: a task holds one block's queries and one batch of rows."""
        block, asked, state = None, [], None
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in [*BLOCK_KEYS, "is_row"]], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(batch)]):
                *key, is_row = keys[low].tolist()
                if key != block:
                    if state:
                        yield state.result()
                    block, asked, state = key, [], None
                ids, vectors = batch.column("id").to_numpy()[low:high], _matrix(batch.column("vector").slice(low, high - low))
                if not is_row:
                    asked.append((ids, vectors))
                elif asked:
                    state = state or _Nearest(*map(np.concatenate, zip(*asked)), nearest)
                    state.add(ids, vectors)
        if state:
            yield state.result()
    return search


def nearest_neighbours(embeddings: DataFrame, is_query: Column, nearest: int = NEAREST, sample: int = SAMPLE,
                       partitions: int = PARTITIONS) -> DataFrame:
    """The `nearest` rows found for each row where `is_query` holds: query_id, rank, vec_id, score.

    Score is the inner product in double precision; ties go to the smaller vec_id. Every other row is a
    candidate. A query gets fewer rows only if there are fewer candidates. Vectors that are null, zero, or
    have null or non-finite components take no part, nor do null ids or vectors of another length than most.
    An id that occurs twice counts once, with the smallest of its vectors. An empty table gives no rows.
    """
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    rows = (embeddings.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
            .withColumn("asked", F.coalesce(is_query, F.lit(False)))
            .groupBy("vec_id").agg(F.min("embedding").alias("vector"), F.max("asked").alias("asked")))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (length["n"] if length else 0)).checkpoint()
    few = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow()["vector"].combine_chunks()
    partitions = 1 << max(1, min(partitions, len(few) // 64)).bit_length() - 1
    router = fit(_matrix(few), partitions, nearest) if partitions > 1 else Router(
        [(np.zeros((length["n"] if length else 1, 1)), np.zeros(1)), (np.zeros((1, 1)), np.zeros(1))], 1)
    shared = spark.sparkContext.broadcast(router)  # vector length and partitions times the hidden units

    @F.arrow_udf("int")
    def home(vectors: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(_matrix(vectors)).argmax(1) if len(vectors) else [], pa.int32())

    placed = rows.withColumn("part", home("vector")).checkpoint()
    sizes = np.zeros(router.partitions, np.int64)
    for row in placed.groupBy("part").count().collect():
        sizes[row["part"]] = row["count"]

    @F.arrow_udf("array<int>")
    def route(vectors: pa.Array) -> pa.Array:
        """The most probable partitions: as many as are searched, or until they hold enough rows."""
        order = np.argsort(-shared.value.scores(_matrix(vectors)), axis=1, kind="stable") if len(vectors) else np.zeros((0, 1), int)
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        taken = (np.arange(order.shape[1]) < shared.value.searched) | (before <= nearest)
        return pa.array([parts[some].tolist() for parts, some in zip(order, taken)], pa.list_(pa.int32()))

    queries = placed.where("asked").select(F.col("vec_id").alias("query_id"), "vector", F.explode(route("vector")).alias("part")).checkpoint()
    asked = np.zeros(router.partitions, np.int64)
    for row in queries.groupBy("part").count().collect():
        asked[row["part"]] = row["count"]
    # a partition much larger than the others, such as one with many equal vectors, is split
    row_blocks = np.maximum(1, -(-sizes * len(sizes) // max(1, 2 * sizes.sum())))
    query_blocks = np.maximum(1, -(-asked // BLOCK))
    of_part = lambda counts: F.array(*[F.lit(int(n)) for n in counts])[F.col("part")]
    one = lambda counts: F.pmod(F.xxhash64("id"), of_part(counts)).cast("int")
    every = lambda counts: F.explode(F.sequence(F.lit(0), of_part(counts) - 1))
    left = placed.withColumnRenamed("vec_id", "id").select(
        "part", one(row_blocks).alias("row_block"), every(query_blocks).alias("query_block"), F.lit(1).alias("is_row"), "id", "vector")
    right = queries.withColumnRenamed("query_id", "id").select(
        "part", every(row_blocks).alias("row_block"), one(query_blocks).alias("query_block"), F.lit(0).alias("is_row"), "id", "vector")
    tasks = int(min((row_blocks * query_blocks).sum(), MAX_TASKS))
    found = (left.unionByName(right).repartition(tasks, *BLOCK_KEYS).sortWithinPartitions(*BLOCK_KEYS, "is_row", "id")
             .mapInArrow(_search(nearest), "query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
