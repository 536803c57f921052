"""Shards of near equal bytes by longest-processing-time scheduling, with equal texts kept together.

Groups of equal texts are taken from the largest to the smallest, each going to the least loaded shard.
Groups of one size are interchangeable, so the schedule only needs how many groups there are of each size:
that table reaches the driver, where a heap of shard loads turns it into runs of groups per shard. It has
at most as many rows as there are different sizes (the square root of twice the corpus bytes). The groups
themselves are numbered within their size on the executors.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 16
_SPREAD = 64


def schedule(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """Runs (size, first, last, shard) for (size, number of groups): group `first`..`last` of a size go to a shard.

    Once loads differ by no more than the size at hand, the least loaded shards take one group each in turn,
    so whole turns are dealt at once.
    """
    heap = [(0, shard) for shard in range(shards)]
    runs = []
    for size, count in sorted(sizes, reverse=True):
        given = dict.fromkeys(range(shards), 0)
        left = count
        while left:
            spread = max(heap)[0] - heap[0][0]
            if left >= shards and spread <= size:
                turns = left // shards
                heap = [(load + turns * size, shard) for load, shard in heap]
                given = {shard: n + turns for shard, n in given.items()}
                left -= turns * shards
                continue
            load, shard = heap[0]
            second = min(heap[1:3], default=(load, shard))[0]
            n = min(left, max(1, -(-(second - load) // size)))  # until it is no longer the least loaded
            heapq.heapreplace(heap, (load + n * size, shard))
            given[shard] += n
            left -= n
        first = 0
        for shard, n in given.items():
            if n:
                runs.append((size, first, first + n - 1, shard))
                first += n
    return runs


def numbered(rows: DataFrame, key: Column, name: str) -> DataFrame:
    """Number the rows of each key from 0 without gaps, however many rows a key has.

    Rows are numbered within _SPREAD or more hashed slices of a key, then each slice is shifted by the rows
    of the slices before it. `rows` needs a column `slice`, and must not change between two readings.
    """
    rows = rows.withColumn("number_key", key)
    counts = rows.groupBy("number_key", "slice").count()
    before = Window.partitionBy("number_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("number_key", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    within = F.row_number().over(Window.partitionBy("number_key", "slice").orderBy("tie")) - 1
    return (rows.withColumn("within", within).join(shifts, ["number_key", "slice"])
            .withColumn(name, F.col("shift") + F.col("within")).drop("number_key", "within", "shift"))


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A shard and a slot in it for every document, with shard bytes near equal and equal texts together.

    Returns doc_id, size (bytes of the text plus 1), text_crc32, law, shard, slot (0 to the shard's rows
    less 1) and grown_shard (null: only key-based shards can grow in place). Null texts count as one group
    of rows of size 1, apart from empty texts. Repeated rows stay repeated; an empty table gives no rows. Texts are told apart by their
    length and 128 bits of hashes; only these travel.
    """
    thin = documents.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32("text").alias("text_crc32"), F.xxhash64(F.col("text").isNull(), "text").alias("h1"),
        F.xxhash64(F.lit(1), F.reverse(F.substring("text", 1, 64)), "text").alias("h2"),
        F.monotonically_increasing_id().alias("tie")).checkpoint()
    sizes = thin.groupBy("h1", "h2", "size").count().select(
        "h1", "h2", (F.col("size") * F.col("count")).alias("group_size"), F.pmod("h1", F.lit(_SPREAD)).alias("slice"),
        F.struct("h1", "h2").alias("tie")).checkpoint()
    table = sizes.groupBy("group_size").count().toArrow()
    dealt = np.array(schedule(list(zip(*(column.to_pylist() for column in table.columns))), shards), np.int64).reshape(-1, 4)
    runs = documents.sparkSession.createDataFrame(pa.table(dict(zip(("group_size", "first", "last", "shard"), dealt.T)))).withColumn(
        "shard", F.col("shard").cast("int"))
    groups = (numbered(sizes, F.col("group_size"), "number").join(runs, "group_size")
              .where(F.col("number").between(F.col("first"), F.col("last"))).select("h1", "h2", "shard"))
    placed = thin.join(groups, ["h1", "h2"]).withColumn("slice", F.pmod(F.xxhash64("tie"), F.lit(_SPREAD)))
    return numbered(placed, F.col("shard"), "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint"),
        F.lit(None).cast("int").alias("grown_shard"))
