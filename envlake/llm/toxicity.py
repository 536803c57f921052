"""Toxicity scores from averaged subword embeddings.

Every word is a bag of byte n-grams with its edges marked. Each n-gram bucket has a small vector; a
document's vector is the mean over all its words, repeats included, of the mean of their n-gram vectors, and
a linear softmax turns it into a probability. What counts is thus the share of insults, however long the text.
The mean includes NEUTRAL words with a zero vector, so that one odd word does not decide a very short text.
Vectors and softmax are trained jointly, so an unseen misspelling or inflection of an insult scores through
the n-grams that it shares with known ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envlake.llm import words as W
from envlake.llm.labelled import held_out, labelled_sample, sampling_shift

SIZES = (4, 5)
BITS = 17
#: Toxic documents to learn from at most, clean ones for each of them, and the documents an n-gram must occur in.
PER_CLASS = 1500
CLEAN_SHARE = 3
MIN_DOCUMENTS = 10
NEUTRAL = 10
THRESHOLD = 0.5
_SCALE = 50.0


@dataclass
class ToxicityModel:
    """One number per n-gram bucket and a bias: the embeddings seen through the softmax's log-odds direction."""

    table: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxicity of each text, from the whole text; texts without words get the bias alone."""
        out = []
        for part in W.by_bytes(texts):
            found = W.split(part, lower=True)
            values = W.word_values(found, SIZES, self.table, mean=True)[:, 0]
            means = W.row_sums(values.astype(np.float64), found.offsets) / (np.diff(found.offsets) + NEUTRAL)
            out.append(1 / (1 + np.exp(-np.clip(means * _SCALE + self.bias, -50, 50))))
        return np.concatenate(out) if out else np.zeros(0)


def _bags(batches):
    """Each document as its label and the weights of its n-gram buckets."""
    for batch in batches:
        labels, buckets, weights = [], [], []
        for row in range(len(batch)):
            found = W.split(batch.column("text").slice(row, 1), lower=True)
            first, codes = W.distinct(found)
            owner, bucket = W.grams(found, first, SIZES, BITS)
            times, size = np.bincount(codes, minlength=len(first)), np.bincount(owner, minlength=len(first))
            share = times / np.maximum(size, 1) / (len(codes) + NEUTRAL)
            ids, where = np.unique(bucket, return_inverse=True)
            labels.append(batch.column("label")[row].as_py())
            buckets.append(ids.astype(np.int32))
            weights.append(np.bincount(where, share[owner], len(ids)).astype(np.float32))
        yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(buckets, pa.list_(pa.int32())),
                                          pa.array(weights, pa.list_(pa.float32()))], ["label", "buckets", "weights"])


def train(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, width: int = 4, epochs: int = 20,
          decay: float = 1.0, seed: int = 1) -> ToxicityModel:
    """Learn from at most `per_class` toxic and CLEAN_SHARE times as many clean documents.

    The bias is that of the class shares of all labels. Without labelled documents of both classes nothing is toxic.
    """
    sizes = (CLEAN_SHARE * per_class, per_class)
    sample = labelled_sample(documents, labels, "toxic", sizes)
    rows = sample.mapInArrow(_bags, "label int, buckets array<int>, weights array<float>").toArrow().combine_chunks()
    target = rows["label"].to_numpy()
    if len(set(target)) < 2:
        return ToxicityModel(np.zeros((1 << BITS, 1), np.float32), -50.0)
    bucket = rows["buckets"].chunk(0).flatten().to_numpy()
    doc = np.repeat(np.arange(len(target), dtype=np.int32), np.diff(rows["buckets"].chunk(0).offsets.to_numpy()))
    common = np.bincount(bucket, minlength=1 << BITS) >= MIN_DOCUMENTS
    used, keep = np.flatnonzero(common), common[bucket]
    code = (np.cumsum(common, dtype=np.int32) - 1)[bucket[keep]]
    x = rows["weights"].chunk(0).flatten().to_numpy()[keep] * np.float32(_SCALE)
    doc = doc[keep]
    del rows, bucket, keep
    bounds = np.searchsorted(doc, np.arange(len(target) + 1))

    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.1, (width, len(used))), rng.normal(0, 0.5, (width, 2)), np.zeros(2)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    blocks = np.array_split(np.arange(len(target)), max(1, len(target) // 100))
    step = 0
    for epoch in range(epochs):
        for k in rng.permutation(len(blocks)):
            step += 1
            rows_of, at = blocks[k], slice(bounds[blocks[k][0]], bounds[blocks[k][-1] + 1])
            n, d, c, value = len(rows_of), doc[at] - rows_of[0], code[at], x[at]
            vectors = np.stack([np.bincount(d, value * vector[c], n) for vector in params[0]], 1)
            logits = vectors @ params[1] + params[2]
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(n), target[rows_of]] -= 1
            back = error @ params[1].T / n
            slopes = [np.stack([np.bincount(c, value * back[d, j], len(used)) for j in range(width)]),
                      vectors.T @ error / n, error.mean(0)]
            rate = 0.03 * (1 - epoch / epochs)
            for p, (m, v), g in zip(params, moments, slopes):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-5)
            params[0] *= 1 - rate * decay  # an n-gram without steady evidence fades
    table = np.zeros((1 << BITS, 1), np.float32)
    table[used, 0] = (params[1][:, 1] - params[1][:, 0]) @ params[0]
    return ToxicityModel(table, float(params[2][1] - params[2][0]) + sampling_shift(labels, "toxic", sizes))


def toxicity(spark: SparkSession, model: ToxicityModel, text: str = "text") -> Column:
    """Column: the probability (0 to 1) that a text is toxic. Null and empty texts get a score too."""
    shared = spark.sparkContext.broadcast(model)  # half a megabyte, whatever the corpus

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts), pa.float64())

    return score(F.col(text))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: doc_id, held_out, score, predicted (1 from THRESHOLD). Repeated rows stay repeated."""
    model = train(documents, labels)
    scored = documents.select("doc_id", toxicity(documents.sparkSession, model).alias("score"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents below THRESHOLD, with all their columns."""
    model = train(documents, labels)
    return documents.where(toxicity(documents.sparkSession, model) < THRESHOLD)
