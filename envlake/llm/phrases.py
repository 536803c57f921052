"""Collocations: phrases of two or three words that occur together far more often than their parts suggest.

Counting. Each task numbers the words it meets and counts paths of three word ids, one from every word on, in a
shallow trie whose leaves are hash tables. A table that grows too large bursts into two, so that each stays small
enough for the processor's cache. When the trie reaches its limit, the subtrees that repeat least leave it whole, as
runs sorted by path. Runs are merged per prefix, a path's first two words: there every count of a phrase comes
together, and the count of the two words is the sum over what follows them.

Scoring. Only phrases counted often enough leave the merge; their scores are joins among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envlake.llm.words import by_bytes
from envlake.operators.common import broadcast_if_small

MIN_COUNT, KEPT_PER_LANGUAGE, COVERED = 10, 2000, 50
SLICE_BYTES, SLICE_WORDS = 1 << 20, 1 << 18  # of text read, and of its words counted at a time
TABLE_PATHS = 1 << 15                        # a hash table with more paths bursts
TRIE_PATHS = 1 << 20                         # a trie with more gives off half of them
ID_BITS = 21                                 # of a word id; a task that has met more words begins anew
RUN_ROWS = 1 << 16

_LAST, _ID = np.int64((1 << ID_BITS) - 1), 1 << ID_BITS
_BREAK, _GAP = ([chr(b) in signs for b in range(256)] for signs in (".,;:!?\n\x0b\x0c\r", " \t"))
_BREAK, _GAP = np.array(_BREAK), np.array(_GAP)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def read_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, A-Z in lower case, and the number of the piece that each lies in."""
    joined = pc.binary_join(pa.LargeListArray.from_arrays([0, len(texts)], texts.cast(pa.large_string())), pa.scalar("\n", pa.large_string()))
    data = _LOWER[np.frombuffer(joined.buffers()[2] or b"", np.uint8)]
    outside = (_BREAK | _GAP)[data]
    edges = np.diff(np.concatenate([[True], outside, [True]]).view(np.int8))
    start, end = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[~outside]))
    return words, np.searchsorted(np.flatnonzero(_BREAK[data]), start)


class HashTable:
    """Distinct paths and their counts. New paths wait until as many have come as the table holds."""

    def __init__(self, paths: np.ndarray = np.zeros(0, np.int64), counts: np.ndarray = np.zeros(0, np.int64)):
        self.paths, self.counts, self.waiting, self.n_waiting = paths, counts, [], 0

    def add(self, paths: np.ndarray) -> None:
        self.waiting.append(paths)
        self.n_waiting += len(paths)
        if self.n_waiting > max(len(self.paths), TABLE_PATHS // 4):
            self.fold()

    def fold(self) -> None:
        codes, found = pd.factorize(np.concatenate([self.paths, *self.waiting]))
        counts = np.bincount(codes[len(self.paths):], minlength=len(found))
        counts[:len(self.paths)] += self.counts
        self.__init__(found, counts)

    def __len__(self) -> int:
        return len(self.paths) + self.n_waiting


class PathTrie:
    """Hash tables over neighbouring ranges of paths; paths with the same first two words share a table."""

    def __init__(self):
        self.starts, self.tables = [0], [HashTable()]

    def add(self, paths: np.ndarray) -> None:
        table = (np.searchsorted(self.starts, paths, side="right") - 1).astype(np.int16)
        ends = np.cumsum(np.bincount(table, minlength=len(self.tables)))
        for k, part in enumerate(np.split(paths[np.argsort(table, kind="stable")], ends[:-1])):
            if len(part):
                self.tables[k].add(part)
        for k in reversed(range(len(self.tables))):
            self._burst(k)

    def _burst(self, k: int) -> None:
        table = self.tables[k]
        if len(table.paths) <= TABLE_PATHS:
            return
        table.fold()
        middle = int(np.partition(table.paths, len(table.paths) // 2)[len(table.paths) // 2] & ~_LAST)
        low = table.paths < middle
        if low.any():
            self.starts.insert(k + 1, middle)
            self.tables[k:k + 1] = [HashTable(table.paths[low], table.counts[low]), HashTable(table.paths[~low], table.counts[~low])]

    def __len__(self) -> int:
        return sum(map(len, self.tables))

    def give_off(self, kept: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Take out whole tables, those with the fewest repeats first, until `kept` paths are left: a sorted run."""
        for table in self.tables:
            table.fold()
        repeats = [table.counts.mean() if len(table) else 0 for table in self.tables]
        left, out = len(self), []
        for k in np.argsort(repeats):
            if left > kept:
                left -= len(self.tables[k])
                out.append(k)
        runs = []
        for k in sorted(out):
            order = np.argsort(self.tables[k].paths)
            runs.append((self.tables[k].paths[order], self.tables[k].counts[order]))
            self.tables[k] = HashTable()
        return tuple(np.concatenate(column) for column in zip(*runs)) if runs else (np.zeros(0, np.int64),) * 2


class PhraseCounter:
    """Counts of single words and of paths over the texts of one task, in rows (lang, stem, last, n)."""

    def __init__(self):
        self.ids: dict[str, dict[str, int]] = {}
        self.words, self.langs = [None], [None]  # by word id; 0 is the end of a piece
        self.seen, self.trie = np.zeros(1, np.int64), PathTrie()

    def add(self, lang: str, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        words, pieces = read_words(texts)
        for at in range(0, len(words), SLICE_WORDS):
            coded = words.slice(at, SLICE_WORDS + 2).dictionary_encode()  # two more, to follow the last paths
            if len(self.words) + len(coded.dictionary) >= _ID:
                yield from self.finish()
            ids = self._numbers(lang, coded.dictionary)[coded.indices.to_numpy()]
            piece = pieces[at:at + SLICE_WORDS + 2]
            n = min(SLICE_WORDS, len(ids))
            seen = np.bincount(ids[:n], minlength=len(self.words))
            seen[:len(self.seen)] += self.seen
            self.seen = seen
            path = ids[:n].copy()
            for step in (1, 2):
                follows = np.zeros(n, np.int64)
                m = min(n, len(ids) - step)
                if m > 0:
                    follows[:m] = np.where(piece[step:step + m] == piece[:m], ids[step:step + m], 0)
                path = path << ID_BITS | follows
            self.trie.add(path[path >> ID_BITS & _LAST > 0])
            if len(self.trie) > TRIE_PATHS:
                yield from self._rows(*self.trie.give_off(TRIE_PATHS // 2))

    def _numbers(self, lang: str, words: pa.Array) -> np.ndarray:
        ids = self.ids.setdefault(lang, {})
        new = [word for word in words.to_pylist() if word not in ids]
        ids.update(zip(new, range(len(self.words), len(self.words) + len(new))))
        self.words += new
        self.langs += [lang] * len(new)
        return np.fromiter(map(ids.__getitem__, words.to_pylist()), np.int64, len(words))

    def _rows(self, paths: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        words, langs = pa.array(self.words, pa.string()), pa.array(self.langs, pa.string()).dictionary_encode()
        for at in range(0, len(paths), RUN_ROWS):
            path = paths[at:at + RUN_ROWS]
            first, second, third = (words.take(pa.array(path >> shift & _LAST)) for shift in (2 * ID_BITS, ID_BITS, 0))
            yield _run(langs.take(pa.array(path >> 2 * ID_BITS)), pc.binary_join_element_wise(first, second, " "), third, counts[at:at + RUN_ROWS])

    def finish(self) -> Iterator[pa.RecordBatch]:
        """Everything counted so far, each word, and under no word at all the number of words per language."""
        yield from self._rows(*self.trie.give_off())
        langs = pa.array(self.langs, pa.string()).dictionary_encode()
        for at in range(1, len(self.words), RUN_ROWS):
            words = pa.array(self.words[at:at + RUN_ROWS], pa.string())
            yield _run(langs.slice(at, RUN_ROWS), words, pa.nulls(len(words), pa.string()), self.seen[at:at + RUN_ROWS])
        for lang, ids in self.ids.items():
            total = self.seen[np.fromiter(ids.values(), np.int64, len(ids))].sum()
            yield _run(pa.array([lang]), pa.nulls(1, pa.string()), pa.nulls(1, pa.string()), np.array([total]))
        self.__init__()
        pa.default_memory_pool().release_unused()


def _run(lang: pa.Array, stem: pa.Array, last: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([lang.cast(pa.string()), stem, last, pa.array(n)], ["lang", "stem", "last", "n"])


def count_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, n): every phrase of one to three words with at least `min_count` occurrences; n of the phrase
    null is the number of words of the language."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text IS NOT NULL")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter()
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                for part in by_bytes(batch["text"].filter(pc.equal(batch["lang"], lang)), SLICE_BYTES):
                    yield from counter.add(lang, part)
        yield from counter.finish()

    runs = texts.mapInArrow(count, "lang string, stem string, last string, n bigint").repartition("lang", "stem")
    # A path counts for its first two words as well as for itself.
    ends = F.when(F.col("last").isNull(), F.array("last")).otherwise(F.array(F.lit(None), F.col("last")))
    counts = runs.select("lang", "stem", F.explode(ends).alias("last"), "n").groupBy("lang", "stem", "last").agg(F.sum("n").alias("n"))
    phrase = F.when(F.col("stem").isNotNull(), F.concat_ws(" ", "stem", "last"))
    return counts.where((F.col("n") >= min_count) | F.col("stem").isNull()).select("lang", phrase.alias("phrase"), "n")


def _exact(*factors: Column) -> Column:
    """The product of counts as a whole number of up to 38 digits."""
    product = F.lit(1).cast("decimal(1,0)")
    for factor in factors:
        product = (product * factor.cast("decimal(16,0)")).cast("decimal(38,0)")
    return product


def _words(n: Column) -> Column:
    """The phrase's first n words, or its last ones for a negative n."""
    return F.call_function("substring_index", "phrase", F.lit(" "), n)


def score_phrases(counts: DataFrame, covered: int = COVERED) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the phrases of two and more words that no longer one stands for.

    A phrase of count a, cut in two parts of counts l and r, scores 1,000,000 a^2 / (l r), rounded down; its weakest
    cut counts, of equal ones the first. A phrase is left out if a longer one that holds it has `covered` % of its count.
    """
    known = counts.where("phrase IS NOT NULL")
    size = F.size(F.split("phrase", " "))
    phrases = known.withColumn("size", size).where("size > 1")
    cut, size = F.col("cut"), F.col("size")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _words(cut).alias("left"), _words(cut - size).alias("right"))
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    parts = cuts.select("*", _exact(F.lit(1000000), F.col("a"), F.col("a")).alias("above"), _exact(F.col("l"), F.col("r")).alias("below"))
    weakest = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("cut"))
    inner = F.explode(F.array(_words(size - 1), _words(1 - size)))
    longer = phrases.where("size > 2").select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    words = counts.where("phrase IS NULL").select("lang", "n")
    return (weakest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
            .join(broadcast_if_small(words), "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 kept: int = KEPT_PER_LANGUAGE, covered: int = COVERED) -> DataFrame:
    """The `kept` strongest phrases of two or three words per language: lang, rank, phrase, a, l, r, n and score.

    Words are what lies between blanks, A-Z in lower case; phrases do not reach over `.,;:!?` or line ends. Equal
    scores are ordered by count, then by phrase. Documents without a language are their own language, `und`; null and
    empty texts have no words; repeated rows count again; an empty table gives no rows. Only the two named columns are read.
    """
    scored = score_phrases(count_phrases(docs, text_col, lang_col, min_count).checkpoint(), covered)
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # First within shares of a language, so that no task sorts all of its phrases.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for keys in (["lang", F.pmod(F.hash("phrase"), F.lit(shares))], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= kept)
    return scored.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
