"""Language shares of each document by expectation-maximisation over n-gram likelihoods.

Every language has a distribution over byte n-grams. A word's likelihood under a language is that of its
n-grams, and a document is a mixture of languages whose proportions expectation-maximisation estimates.
Starting from all languages, the weakest one is dropped as long as the likelihood, less a penalty for each
language kept (half the logarithm of the number of words), does not fall.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envlake.llm import words as W
from envlake.llm.labelled import held_out

SIZES = (3, 4)
BITS = 16
PER_LANGUAGE = 500
UNDETERMINED = "und"
#: Neighbouring n-grams overlap: each byte is in as many n-grams as they have bytes.
_OVERLAP = sum(SIZES)


@dataclass
class LanguageModel:
    names: list[str]
    table: np.ndarray

    def shares(self, texts: pa.Array, steps: int = 8) -> np.ndarray:
        """Each text's language proportions; a row of zeros where a text is null or has no letter."""
        out = [self._shares(part, steps) for part in W.by_bytes(texts)]
        return np.concatenate(out) if out else np.zeros((0, len(self.names)))

    def _shares(self, texts: pa.Array, steps: int) -> np.ndarray:
        found = W.split(texts, lower=True)
        logs = W.word_values(found, SIZES, self.table) / _OVERLAP
        top = logs.max(1, initial=-np.inf)
        odds = np.exp(logs - top[:, None])
        n, count = len(self.names), np.diff(found.offsets)
        shares, best = self._mixture(odds, found.offsets, np.ones((len(texts), n), bool), steps)
        penalty = 0.5 * np.log(np.maximum(count, 2))
        kept = np.ones((len(texts), n), bool)
        open_ = np.flatnonzero(count > 0)
        for left in range(n - 1, 0, -1):  # drop the weakest language while the penalised likelihood does not fall
            if not len(open_):
                break
            trial = kept[open_]
            trial[np.arange(len(open_)), np.where(trial, shares[open_], np.inf).argmin(1)] = False
            rows = np.repeat(found.offsets[open_] - np.cumsum(count[open_]) + count[open_], count[open_]) + np.arange(count[open_].sum())
            offsets = np.concatenate([[0], np.cumsum(count[open_])])
            new, likely = self._mixture(odds[rows], offsets, trial, steps if left > 1 else 1)
            better = likely + penalty[open_] >= best[open_]
            open_, trial, new, likely = open_[better], trial[better], new[better], likely[better]
            kept[open_], shares[open_], best[open_] = trial, new, likely
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        return np.where((letters & (count > 0))[:, None], shares, 0.0)

    @staticmethod
    def _mixture(odds: np.ndarray, offsets: np.ndarray, allowed: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Proportions of the allowed languages in each document and the log-likelihood they reach."""
        count = np.diff(offsets)
        shares = (allowed / allowed.sum(1, keepdims=True)).astype(np.float32)
        for _ in range(steps):
            parts = odds * np.repeat(shares, count, axis=0)
            parts /= np.maximum(parts.sum(1, keepdims=True), 1e-30)
            shares = (W.row_sums(parts, offsets) / np.maximum(count, 1)[:, None]).astype(np.float32)
        mixed = np.einsum("ij,ij->i", odds, np.repeat(shares, count, axis=0))
        return shares, W.row_sums(np.log(np.maximum(mixed, 1e-30)).astype(np.float64), offsets)


def _counts(names: list[str]):
    def count(batches):
        for batch in batches:
            for name in names:
                texts = batch.column("text").filter(pc.equal(batch.column("lang"), name))
                total = np.zeros(1 << BITS, np.int64)
                for part in W.by_bytes(texts):
                    found = W.split(part, lower=True)
                    first, codes = W.distinct(found)
                    owner, bucket = W.grams(found, first, SIZES, BITS)
                    total += np.bincount(bucket, np.bincount(codes, minlength=len(first))[owner], 1 << BITS).astype(np.int64)
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])],
                    ["lang", "bucket", "n"])
    return count


def train(documents: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """N-gram distributions of every language label, from about `per_language` learning documents of each.

    The sample takes the documents whose hashed id lies below a bound that fits the label's row count. Only
    counts per language and bucket reach the driver.
    """
    usable = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out("doc_id"))
    sizes = {row["lang"]: row["n"] for row in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    names = sorted(sizes)
    if not names:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    bound = F.create_map([F.lit(x) for name in names for x in (name, min(1.0, per_language / sizes[name]))])
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < bound[F.col("lang")] * (1 << 20))
    rows = (chosen.select("text", "lang").mapInArrow(_counts(names), "lang string, bucket int, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pydict())
    table = np.full((1 << BITS, len(names)), 0.2)
    column = {name: k for k, name in enumerate(names)}
    np.add.at(table, (np.array(rows["bucket"], int), np.array([column[x] for x in rows["lang"]], int)), rows["n"])
    return LanguageModel(names, np.log(table / table.sum(0)).astype(np.float32))


def language(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """Column: struct of the main language, its share (0 to 1) and the shares of all languages found in a text.

    A text that is null or has no letter is `und` with score 0 and no shares.
    """
    shared = spark.sparkContext.broadcast(model)  # one table of n-gram buckets by languages

    @F.arrow_udf("struct<lang_pred: string, score: double, shares: map<string, double>>")
    def detect(texts: pa.Array) -> pa.Array:
        names = np.array([*shared.value.names, UNDETERMINED], object)
        shares = shared.value.shares(texts) if shared.value.names else np.zeros((len(texts), 1))
        known = shares.sum(1) > 0
        main = np.where(known, shares.argmax(1), len(names) - 1) if len(texts) else np.zeros(0, int)
        row, col = np.nonzero(shares)
        offsets = np.searchsorted(row, np.arange(len(texts) + 1))
        return pa.StructArray.from_arrays(
            [pa.array(names[main], pa.string()), pa.array(np.where(known, np.minimum(shares.max(1, initial=0), 1), 0.0), pa.float64()),
             pa.MapArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(names[col], pa.string()),
                                     pa.array(shares[row, col].astype(np.float64)))],
            ["lang_pred", "score", "shares"])

    return detect(F.col(text))


def detect_languages(documents: DataFrame) -> DataFrame:
    """Every document's main language: doc_id, held_out, lang_pred, score, shares.

    Of equally large shares the first language in alphabetical order is the main one. Repeated rows stay repeated; an
    empty table gives no rows."""
    model = train(documents)
    found = documents.select("doc_id", language(documents.sparkSession, model).alias("found"))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "found.*")
