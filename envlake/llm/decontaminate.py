"""Benchmark passages in training text, found with a generalised suffix automaton of the test items.

A window is WINDOW consecutive words of an item, or the whole item if it is shorter. The automaton holds
every run of words of every item. Streaming a document's words through it gives, at each word, the longest
run ending there that some item contains; where that reaches a window, the words of the window are hit.
Words are runs of letters and digits (and anything outside ASCII), with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envlake.llm import words as W

WINDOW = 10
#: Words of test items in one automaton (a few hundred bytes each); more items take further passes.
BLOCK_WORDS = 400_000
_HITS = ("struct<n_words: bigint, spans: array<struct<first: int, last: int, start: int, end: int>>, items: array<string>>")


class SuffixAutomaton:
    """All runs of words of the given items, with the windows that end in each state."""

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int = WINDOW):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, item in items:
            last = 0
            for word in item:
                last = self._add(last, word)
        self.windows: list[dict[int, set[str]]] = [{} for _ in self.next]
        for name, item in items:
            size, state = min(window, len(item)), 0
            for at, word in enumerate(item):
                state = self.next[state][word]
                if at + 1 >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.windows[state].setdefault(size, set()).update([name] if name is not None else [])
        # the nearest state up the suffix links, itself included, in which a window ends
        self.near = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.near[state] = state if self.windows[state] else self.near[self.link[state]]
        self.shortest = min((min(window, len(item)) for _, item in items if item), default=0)

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly the longest run of `state` plus `word`, cut off from longer runs if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def match(self, run: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """The windows in a run of words: (place of the last word, length, items)."""
        state = length = 0
        for at, word in enumerate(run):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            found = self.near[state]
            while found > 0:
                for size, items in self.windows[found].items():
                    if size <= length:
                        yield at, size, items
                found = self.near[self.link[found]]


class BenchmarkIndex:
    """The automaton of a block of items, and the words it knows."""

    def __init__(self, names: list[str | None], texts: pa.Array, window: int = WINDOW):
        found = W.split(texts)
        self.known, codes = np.unique(found.hashes, return_inverse=True)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.known >> np.uint64(48)] = True
        bounds = found.offsets.tolist()
        self.automaton = SuffixAutomaton([(name, codes[a:b].tolist()) for name, a, b in zip(names, bounds, bounds[1:])], window)

    def hits(self, texts: pa.Array, before: list[dict | None]) -> list[dict]:
        """Each text's word count, hit spans (words and bytes) and items, joined with those found `before`."""
        out = []
        for part in W.by_bytes(texts):
            out += self._hits(part, before[len(out):len(out) + len(part)])
        return out

    def _hits(self, texts: pa.Array, before: list[dict | None]) -> list[dict]:
        found = W.split(texts)
        _, rows = W.text_bytes(texts)
        code = np.full(len(found.hashes), -1)
        maybe = np.flatnonzero(self.maybe[found.hashes >> np.uint64(48)])
        place = np.minimum(np.searchsorted(self.known, found.hashes[maybe]), len(self.known) - 1)
        code[maybe] = np.where(self.known[place] == found.hashes[maybe], place, -1) if len(self.known) else -1
        edge = np.zeros(len(code) + 1, bool)  # runs of known words within a text
        edge[found.offsets] = True
        edge[:-1] |= code < 0
        edge[1:] |= code < 0
        cuts = np.flatnonzero(edge)
        long = (np.diff(cuts) >= max(self.automaton.shortest, 1)) & (code[cuts[:-1]] >= 0) if len(code) else np.zeros(0, bool)
        spans: dict[int, list[tuple[int, int]]] = {}
        items: dict[int, set[str]] = {}
        for a, b in zip(cuts[:-1][long].tolist(), cuts[1:][long].tolist()):
            text = int(np.searchsorted(found.offsets, a, side="right")) - 1
            base = int(found.offsets[text])
            for at, size, names in self.automaton.match(code[a:b].tolist()):
                spans.setdefault(text, []).append((a + at - size + 1 - base, a + at - base))
                items.setdefault(text, set()).update(names)
        out = []
        for k, earlier in enumerate(before):
            base, shift = int(found.offsets[k]), int(rows[k])
            old = [(s["first"], s["last"]) for s in earlier["spans"]] if earlier else []
            named = items.get(k, set()) | set(earlier["items"] if earlier else ())
            out.append({"n_words": int(found.offsets[k + 1]) - base, "items": sorted(named), "spans": [
                {"first": a, "last": b, "start": int(found.start[base + a]) - shift, "end": int(found.end[base + b]) - shift}
                for a, b in merged(old + spans.get(k, []))]})
        return out


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(set(spans)):
        if out and a <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[BenchmarkIndex]:
    """Indexes of the items, each over at most `block_words` words (or one item), fetched a partition at a time."""
    names: list[str | None] = []
    texts: list[str] = []
    size = 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where(F.col("text").isNotNull()).toLocalIterator():
        more = len(row["text"]) // 2 + 1 if len(row["text"]) < 20 else len(row["text"]) // 5
        if texts and size + more > block_words:
            yield BenchmarkIndex(names, pa.array(texts, pa.string()), window)
            names, texts, size = [], [], 0
        names.append(row["item_id"])
        texts.append(row["text"])
        size += more
    if texts:
        yield BenchmarkIndex(names, pa.array(texts, pa.string()), window)


def find_hits(documents: DataFrame, benchmark: DataFrame, text: str = "text", name: str = "benchmark_hits",
              window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents with a column `name`: n_words, the hit spans and the items with occurring windows.

    Each block of items is one pass over the documents; between passes the result is kept in the shared
    checkpoint folder, so that no process holds more than one block. Null texts have no words. An item
    without an id still causes hits but is not listed. A repeated item id is listed once.
    """
    spark = documents.sparkSession
    blocks = _blocks(benchmark, window, block_words)
    first = next(blocks, None) or BenchmarkIndex([], pa.array([], pa.string()), window)
    out = _search(spark, documents.withColumn(name, F.lit(None).cast(_HITS)), first, text, name)
    for index in blocks:
        out = _search(spark, out.checkpoint(), index, text, name)
    return out


def _search(spark, documents: DataFrame, index: BenchmarkIndex, text: str, name: str) -> DataFrame:
    shared = spark.sparkContext.broadcast(index)  # at most block_words words

    @F.arrow_udf(_HITS)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        earlier = before.to_pylist() if before.null_count < len(before) else [None] * len(before)
        span = pa.struct([(x, pa.int32()) for x in ("first", "last", "start", "end")])
        return pa.array(shared.value.hits(texts, earlier),
                        pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    # not deterministic, so that the plan evaluates it once however often its result is used
    return documents.withColumn(name, search.asNondeterministic()(F.col(text), F.col(name)))


def _without(text: str, spans: str):
    """A text without the bytes of its spans."""
    data, cuts = F.col(text).cast("binary"), F.col(spans)
    start = lambda k: F.coalesce(F.try_element_at(cuts, k)["end"], F.lit(0))
    end = lambda k: F.coalesce(F.try_element_at(cuts, k + 1)["start"], F.octet_length(data))
    parts = F.transform(F.sequence(F.lit(1), F.size(cuts)), lambda k: F.substring(data, start(k) + 1, end(k) - start(k)))
    first = F.substring(data, F.lit(1), cuts[0]["start"])
    return F.aggregate(parts, first, lambda joined, part: F.concat(joined, part)).cast("string")


def _n_hit(name: str):
    return F.aggregate(f"{name}.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document's words, hit words and items found in it. Repeated rows stay repeated.

    An empty table of documents gives no rows; an empty benchmark hits nothing."""
    found = find_hits(documents.select("doc_id", "text"), benchmark, name="hits")
    return found.select("doc_id", "hits.n_words", _n_hit("hits").alias("n_hit"),
                        F.size("hits.items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "hits.items"), 256).alias("items_sha256"),
                        (F.size("hits.spans") > 0).alias("contaminated"), "hits.spans", "hits.items")


def remove_leaks(documents: DataFrame, benchmark: DataFrame, max_coverage: float = 0.5) -> DataFrame:
    """The documents with all hit spans cut out of their texts; all other columns stay.

    A document more than `max_coverage` of whose words are hit is dropped whole. Where a text changes and
    there is a column n_chars, it gets the new length.
    """
    name = "benchmark_hits"
    while name in documents.columns:
        name += "_"
    found = find_hits(documents, benchmark, name=name)

    kept = found.where(_n_hit(name) <= F.col(f"{name}.n_words") * max_coverage)
    hit = F.size(f"{name}.spans") > 0
    kept = kept.withColumn("text", F.when(hit, _without("text", f"{name}.spans")).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        kept = kept.withColumn("n_chars", F.when(hit, F.length("text")).otherwise(F.col("n_chars")).cast(documents.schema["n_chars"].dataType))
    return kept.drop(name)
