"""Quality scores from a generalised additive model with pairwise interactions.

Every document becomes a few numbers about its whole text (FEATURES). Boosting cycles over the features:
each turn fits one shallow tree to one feature's residuals, and all trees of a feature add up to a lookup
table over its bins. The pairs whose joint tables explain most of what is left are boosted the same way.
A score is the sum of one table entry per feature and pair, so each part of it can be read off.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envlake.llm import words as W
from envlake.llm.labelled import held_out, labelled_sample, sampling_shift

FEATURES = ("words", "word_length", "capitals", "symbols", "digits", "other_letters", "commas_and_stops", "lines",
            "repeated_neighbours", "distinct_words", "repeated_pairs", "bytes_per_word")
PER_CLASS = 3000
THRESHOLD = 0.3
BINS = 32
PAIR_BINS = 8
_KINDS = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~", "digits": b"0123456789",
          "other_letters": bytes(range(128, 256)), "commas_and_stops": b".,;:?", "lines": b"\n"}
_MASKS = {name: np.isin(np.arange(256), list(chars)) for name, chars in _KINDS.items()}


def features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; null and empty texts are rows of zeros."""
    out = []
    for part in W.by_bytes(texts):
        raw, rows = W.text_bytes(part)
        found = W.split(part)
        size, count = np.maximum(np.diff(rows), 1), np.diff(found.offsets)
        some = np.maximum(count, 1)
        share = {name: W.row_sums(mask[raw], rows) / size for name, mask in _MASKS.items()}
        doc = np.repeat(np.arange(len(part)), count)
        salted = W.mixed(found.hashes + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        pairs = W.mixed(salted[1:] * np.uint64(3) + salted[:-1])[doc[1:] == doc[:-1]]
        same = np.concatenate([[False], (salted[1:] == salted[:-1])]) if len(doc) else np.zeros(0, bool)
        values = {
            "words": np.log1p(count), "word_length": W.row_sums((found.end - found.start), found.offsets) / some,
            "repeated_neighbours": W.row_sums(same, found.offsets) / some,
            "distinct_words": _distinct(salted, doc, len(part)) / some,
            "repeated_pairs": 1 - (_distinct(pairs, doc[1:][doc[1:] == doc[:-1]], len(part)) + 1) / some,
            "bytes_per_word": np.where(count > 0, np.diff(rows) / some, 0),
        } | share
        out.append(np.where((np.diff(rows) > 0)[:, None], np.stack([values[name] for name in FEATURES], 1), 0.0))
    return np.concatenate(out) if out else np.zeros((0, len(FEATURES)))


def _distinct(keys: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """How many different keys each document has; keys of different documents differ."""
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    return np.bincount(doc[order][new], minlength=n)


@dataclass
class AdditiveModel:
    """Bin edges and one lookup table per feature, and a joint table over coarser bins per chosen pair."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, values: np.ndarray) -> np.ndarray:
        bins, coarse = binned(values, self.edges), binned(values, self.coarse)
        total = np.full(len(values), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (i, j), table in self.pairs.items():
            total += table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, values[:, k], side="left") for k, e in enumerate(edges)], 1)


def _tree(slope: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A tree over ordered bins, grown by the best cuts, as the step of each bin."""
    cuts, n = [0, len(slope)], len(slope)
    s, w = np.concatenate([[0], np.cumsum(slope)]), np.concatenate([[0], np.cumsum(weight)])
    gain = lambda a, b: (s[b] - s[a]) ** 2 / (w[b] - w[a] + 1.0)
    while len(cuts) <= leaves:
        options = [(gain(a, m) + gain(m, b) - gain(a, b), m) for a, b in zip(cuts, cuts[1:]) for m in range(a + 1, b)]
        if not options or max(options)[0] <= 1e-9:
            break
        cuts = sorted([*cuts, max(options)[1]])
    steps = np.zeros(n)
    for a, b in zip(cuts, cuts[1:]):
        steps[a:b] = (s[b] - s[a]) / (w[b] - w[a] + 1.0)
    return steps


def fit(values: np.ndarray, target: np.ndarray, rounds: int = 150, rate: float = 0.15, pairs: int = 5) -> AdditiveModel:
    """Boost one table per feature in turn, then one joint table for each of the `pairs` strongest pairs."""
    if not len(target):
        none = [np.zeros(0)] * values.shape[1]
        return AdditiveModel(0.0, none, [np.zeros(1)] * len(none), none, {})
    quantiles = lambda n: [np.unique(np.quantile(column, np.linspace(0, 1, n + 1)[1:-1])) for column in values.T]
    edges, coarse = quantiles(BINS), quantiles(PAIR_BINS)
    fine, rough = binned(values, edges), binned(values, coarse)
    share = np.clip(target.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total = np.full(len(target), base)
    tables = [np.zeros(len(e) + 1) for e in edges]
    slopes = lambda: ((p := 1 / (1 + np.exp(-total))), target - p, p * (1 - p))[1:]
    for _ in range(rounds):
        for k, table in enumerate(tables):
            slope, weight = (np.bincount(fine[:, k], x, len(table)) for x in slopes())
            step = rate * _tree(slope, weight)
            table += step
            total += step[fine[:, k]]
    sizes = [len(e) + 1 for e in coarse]
    cell = lambda i, j: rough[:, i] * sizes[j] + rough[:, j]
    slope, weight = slopes()
    strength = {(i, j): np.sum(np.bincount(cell(i, j), slope) ** 2 / (np.bincount(cell(i, j), weight) + 1.0))
                for i, j in combinations(range(len(sizes)), 2)}
    joint = {pair: np.zeros((sizes[pair[0]], sizes[pair[1]])) for pair in sorted(strength, key=strength.get)[::-1][:pairs]}
    for _ in range(rounds // 3):
        for (i, j), table in joint.items():
            slope, weight = (np.bincount(cell(i, j), x, table.size).reshape(table.shape) for x in slopes())
            rows = _tree(slope.sum(1), weight.sum(1), 2)  # cut one feature, then the other within each part
            step = np.zeros_like(table)
            for value in np.unique(rows):
                part = rows == value
                step[part] = _tree(slope[part].sum(0), weight[part].sum(0), 2)
            table += rate * step
            total += rate * step[rough[:, i], rough[:, j]]
    return AdditiveModel(base, edges, tables, coarse, joint)


def _numbers(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(list(features(batch.column("text"))), pa.list_(pa.float64()))],
            ["label", "features"])


def train(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> AdditiveModel:
    """Learn from at most `per_class` labelled documents of each class; without any, all scores are 0.5.

    The base is that of the class shares of all labels.
    """
    sizes = (per_class, per_class)
    rows = labelled_sample(documents, labels, "quality", sizes).mapInArrow(
        _numbers, "label int, features array<double>").toArrow()
    values = np.array(rows["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(values.T)  # the same model whatever order the rows arrive in
    model = fit(values[order], rows["label"].to_numpy()[order].astype(float))
    if len(values):
        model.base += sampling_shift(labels, "quality", sizes)
    return model


def quality(spark: SparkSession, model: AdditiveModel, text: str = "text") -> Column:
    """Column: the probability (0 to 1) that a text is of good quality. Null and empty texts get a score too."""
    shared = spark.sparkContext.broadcast(model)  # a few thousand table entries

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(features(texts)), pa.float64())

    return score(F.col(text))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: doc_id, held_out, score, predicted (1 from THRESHOLD). Repeated rows stay repeated."""
    model = train(documents, labels)
    scored = documents.select("doc_id", quality(documents.sparkSession, model).alias("score"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents from THRESHOLD on, with all their columns."""
    model = train(documents, labels)
    return documents.where(quality(documents.sparkSession, model) >= THRESHOLD)
