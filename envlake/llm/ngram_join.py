"""Near duplicates: an exact Jaccard join of word n-gram sets behind MinHash banding.

1. Texts with the same set of n-grams form a set; only one text of each goes on, with its number of copies.
2. MinHash signatures are cut into bands, their number and width chosen for the wanted recall. Sets that
   agree in a band meet in a bucket. The bucket's smallest set is its hub.
3. Each member is compared with the hub once, on full n-gram sets, and keeps only the n-grams in which the
   two differ. For copies of one text these are few.
4. All members of a hub are compared with each other by these differences, which give every pair's exact
   similarity. Members are dealt to blocks of bounded size, and a task compares two blocks. It returns each
   member's number of links and its component, never the pairs, so a large group stays linear in rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envlake.llm import words as W
from envlake.operators.components import connected_components
from envlake.session import ensure_checkpoint_dir

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995
HASHES = 128
#: Members and differing n-grams of a block; a task holds two blocks.
BLOCK_MEMBERS = 1000
BLOCK_GRAMS = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def bands(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """(bands, rows): the widest bands that find pairs of this similarity with this recall within `hashes` hashes."""
    best = (hashes, 1)
    for rows in range(1, hashes + 1):
        number = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows)) if similarity < 1 else 1
        if number * rows > hashes:
            break
        best = (number, rows)
    return best


def ngrams(texts: pa.Array, n: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-gram hashes and the offsets of the texts in them.

    A text of fewer than n words, but at least one, has one n-gram of all its words.
    """
    found = W.split(texts)
    count = np.diff(found.offsets)
    if not len(found.hashes):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    at = np.arange(len(found.hashes))
    left = np.repeat(found.offsets[1:], count) - at  # words from here to the end of the text
    first = at == np.repeat(found.offsets[:-1], count)
    starts = np.flatnonzero((left >= n) | first)
    grams = np.full(len(starts), 1, np.uint64)
    for k in range(n):
        some = left[starts] > k
        grams[some] = W.mixed(grams[some] * _STEP + found.hashes[starts[some] + k])
    text = np.searchsorted(found.offsets, starts, side="right") - 1
    _, kept = W.numbered(W.mixed(grams + text.astype(np.uint64) * _STEP))
    kept.sort()
    return grams[kept], np.searchsorted(text[kept], np.arange(len(texts) + 1))


def signature(n: int, shape: tuple[int, int]):
    """Arrow function: a text's set id (null without words) and its band hashes."""
    number, rows = shape
    seeds = np.random.default_rng(11).integers(1, 1 << 63, (number * rows, 2), dtype=np.uint64) | np.uint64(1)

    @F.arrow_udf("struct<set_id: bigint, bands: array<bigint>>")
    def sign(texts: pa.Array) -> pa.Array:
        out = []
        for part in W.by_bytes(texts):
            grams, offsets = ngrams(part, n)
            full = np.flatnonzero(np.diff(offsets) > 0)
            ids = np.zeros(len(part), np.uint64)
            codes = np.zeros((len(part), number), np.uint64)
            if len(full):
                starts = offsets[full]
                ids[full] = W.mixed(np.add.reduceat(W.mixed(grams * _STEP), starts) + np.diff(offsets)[full].astype(np.uint64))
                for band in range(number):
                    code = np.full(len(full), band + 1, np.uint64)
                    for a, b in seeds[band * rows:(band + 1) * rows]:
                        code = W.mixed(code * _STEP + np.minimum.reduceat((grams ^ b) * a, starts))
                    codes[full, band] = code
            none = np.diff(offsets) == 0
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * number, pa.int32()), pa.array(codes.view(np.int64).ravel()))
            out.append(pa.StructArray.from_arrays([pa.array(ids.view(np.int64), mask=none), lists], ["set_id", "bands"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([("set_id", pa.int64()), ("bands", pa.list_(pa.int64()))]))

    return sign


def _differences(n: int):
    """The n-grams that only one of a member's and its hub's text has, and the sizes of both sets."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, known = None, (np.zeros(0, np.uint64), 0)
        for batch in batches:
            done = 0
            for part in W.by_bytes(batch.column("text")):
                grams, offsets = ngrams(part, n)
                hubs, diffs, sizes, hub_sizes = batch.column("hub").slice(done, len(part)).to_pylist(), [], [], []
                for k, this in enumerate(hubs):
                    if this != hub:
                        hub, known = this, np.sort(ngrams(batch.column("hub_text").slice(done + k, 1), n)[0])
                    own = np.sort(grams[offsets[k]:offsets[k + 1]])
                    diffs.append(np.setxor1d(own, known, assume_unique=True).view(np.int64))
                    sizes.append(len(own))
                    hub_sizes.append(len(known))
                bounds = np.cumsum([0, *map(len, diffs)])
                rows = slice(done, done + len(part))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("hub")[rows], batch.column("set_id")[rows], pa.array(sizes, pa.int32()), pa.array(hub_sizes, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(diffs) if diffs else np.zeros(0, np.int64)))],
                    ["hub", "set_id", "size", "hub_size", "diff"])
                done += len(part)
    return compare


def _common(diffs: list[np.ndarray]) -> np.ndarray:
    """For every two members, how many of their differing n-grams they share."""
    n = len(diffs)
    out = np.zeros((n, n), np.float32)
    owner = np.repeat(np.arange(n), [len(d) for d in diffs])
    codes, first = W.numbered(np.concatenate(diffs)) if len(owner) else (owner, owner)
    shared = np.bincount(codes, minlength=len(first)) > 1
    column = np.cumsum(shared) - 1
    keep = shared[codes]
    owner, place = owner[keep], column[codes[keep]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    width = 2048
    for low in range(0, int(shared.sum()), width):
        at = slice(*np.searchsorted(place, [low, low + width]))
        block = np.zeros((n, width), np.float32)
        block[owner[at], place[at] - low] = 1
        out += block @ block.T
    return out


def _links(similarity: float):
    def link(group: pa.Table) -> pa.Table:
        """Links and components among the members of one hub in one pair of blocks."""
        group = group.combine_chunks()
        ids, copies = group["set_id"].to_numpy(), group["copies"].to_numpy()
        size, hub = group["size"].to_numpy().astype(np.float32), group["hub"][0].as_py()
        lists = group["diff"].combine_chunks()
        bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        diffs = [values[a:b] for a, b in zip(bounds, bounds[1:])]
        # both sets = hub's set, less and plus their differences; the shared differences count twice
        length = np.array([len(d) for d in diffs], np.float32)
        total = size[:, None] + size[None, :]
        apart = length[:, None] + length[None, :] - 2 * _common(diffs)  # size of the symmetric difference
        linked = (total - apart) >= similarity * (total + apart) - 1e-3
        np.fill_diagonal(linked, False)
        block = group["block"].to_numpy()
        if group["low"][0].as_py() != group["high"][0].as_py():
            linked &= block[:, None] != block[None, :]
        members: dict[int, list[int]] = {}  # pairs that also meet at a smaller hub count there
        for row, others in enumerate(group["hubs"].to_pylist()):
            for other in others:
                if other < hub:
                    members.setdefault(other, []).append(row)
        again = linked.copy()
        for rows in members.values():
            if len(rows) > 1:
                again[np.ix_(rows, rows)] = False
        label, before = ids.copy(), None
        while before is None or (label != before).any():
            before = label
            label = np.minimum(before, np.where(linked, before[None, :], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max))
        some = linked.any(1)
        return pa.table({"set_id": ids[some], "label": label[some], "links": (again[some] @ copies).astype(np.int64)})
    return link


def text_sets(documents: DataFrame, n: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """(doc_id, text_key, set_id, bands) of every document, materialised in the shared checkpoint folder."""
    ensure_checkpoint_dir(documents.sparkSession)
    signed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), signature(n, bands(similarity, recall))("text").alias("s"))
    return signed.select("doc_id", "text_key", "s.set_id", "s.bands").checkpoint()


def linked_sets(documents: DataFrame, thin: DataFrame, n: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Sets of n-grams with at least one other set of the wanted similarity: set_id, component, links.

    `links` counts the documents (copies included) of the sets that are similar enough.
    """
    sets = (thin.where(F.col("set_id").isNotNull()).groupBy("set_id")
            .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key")).alias("one"), F.min("bands").alias("bands")))
    sets = sets.checkpoint()
    buckets = sets.select("set_id", F.explode("bands").alias("bucket"))
    hubs = buckets.groupBy("bucket").agg(F.min("set_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    pairs = buckets.join(hubs, "bucket").groupBy("set_id", "hub").agg(F.lit(1).alias("one_row")).drop("one_row").checkpoint()
    # every hub is also a member of its own group
    known = pairs.groupBy("set_id").agg(F.collect_set("hub").alias("hubs"))  # at most one hub per band
    wanted = sets.join(known, "set_id").select("set_id", "copies", "hubs", "one.doc_id", "one.text_key")
    texts = (documents.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), "text")
             .join(wanted, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
             .groupBy("set_id").agg(F.min("text").alias("text")).checkpoint())
    compared = (pairs.join(texts, "set_id")
                .join(texts.select(F.col("set_id").alias("hub"), F.col("text").alias("hub_text")), "hub")
                .select("hub", "set_id", "text", "hub_text")
                .mapInArrow(_differences(n), "hub bigint, set_id bigint, size int, hub_size int, diff array<bigint>").checkpoint())
    blocks = (compared.groupBy("hub").agg(F.count("*").alias("n"), F.sum(F.size("diff")).alias("grams"))
              .select("hub", F.ceil(F.greatest(F.col("n") / BLOCK_MEMBERS, F.col("grams") / BLOCK_GRAMS)).cast("int").alias("blocks")))
    dealt = (compared.join(blocks, "hub").join(wanted.select("set_id", "copies", "hubs"), "set_id")
             .withColumn("block", F.pmod(F.xxhash64("set_id"), F.greatest("blocks", F.lit(1))).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1)))
             .select("hub", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "set_id", "copies", "hubs", "size", "diff"))
    found = dealt.groupBy("hub", "low", "high").applyInArrow(_links(similarity), "set_id bigint, label bigint, links bigint").checkpoint()
    component = connected_components(found.select(F.col("set_id").alias("a"), F.col("label").alias("b")))
    return (found.groupBy("set_id").agg(F.sum("links").alias("links"))
            .join(component.withColumnRenamed("node", "set_id"), "set_id"))


def near_duplicates(documents: DataFrame, n: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, class_id and n_links.

    class_id is the smallest doc_id of all documents connected by links; n_links is how many other documents
    have an n-gram set at least `similarity` alike, exact copies included. A text without words (null, empty
    or only signs) is linked to nothing. Repeated rows count as copies of each other. An empty table gives no rows.
    """
    thin = text_sets(documents, n, similarity, recall)
    return _classes(documents, thin, n, similarity).select("doc_id", "class_id", "n_links")


def _classes(documents: DataFrame, thin: DataFrame, n: int, similarity: float) -> DataFrame:
    linked = linked_sets(documents, thin, n, similarity)
    sets = (thin.where(F.col("set_id").isNotNull()).groupBy("set_id").agg(F.count("*").alias("copies"), F.min(_row()).alias("first"))
            .join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")).checkpoint())
    first = sets.groupBy("component").agg(F.min("first").alias("keeper"))
    named = sets.join(first, "component").select("set_id", "keeper", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (thin.drop("bands").join(named, "set_id", "left")
            .select("doc_id", "text_key", F.when(F.col("keeper").isNull(), F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce(F.col("keeper"), _row()).alias("keeper")))


def _row() -> Column:
    """Order of documents: by id, nulls last, then by text."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")


def keep_one_of_each(documents: DataFrame, n: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The first document (smallest doc_id) of every class, with all its columns; texts without words all stay."""
    # The documents' own columns travel in one struct, so that no name can clash or needs quoting.
    whole = documents.select(F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in documents.columns]).alias("row"))
    thin = text_sets(documents, n, similarity, recall)
    classes = _classes(documents, thin, n, similarity)
    dropped = classes.where(~(_row() == F.col("keeper"))).select("doc_id", "text_key").distinct()

    def among(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return rows.join(keys, F.col("row.doc_id").eqNullSafe(keys["doc_id"]) & (F.xxhash64("row.text") == keys["text_key"]), how)

    kept = among(whole, dropped, "left_anti").checkpoint()
    # a repeated row is its own copy: one of them stays
    repeated = thin.where(F.col("set_id").isNotNull()).groupBy("doc_id", "text_key").count().where("count > 1")
    one = among(kept, repeated, "left_semi").groupBy("row.doc_id", "row.text").agg(F.any_value("row").alias("row")).select("row")
    return among(kept, repeated, "left_anti").unionByName(one).select("row.*")
