"""Bounded samples of labelled documents, and the split into learning and held-out rows."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str) -> Column:
    """True for the fifth of documents that no model learns from: crc32 of the id as text, modulo 5, is 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0,
                      F.lit(False))


def learning_labels(labels: DataFrame, target: str) -> DataFrame:
    """One label, 0 or 1, of each learning document: 1 if any of its labels is 1. Null ids and labels are not used."""
    return (labels.where(F.col(target).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
            .groupBy("doc_id").agg(F.max(target).cast("int").alias("label")))


def labelled_sample(documents: DataFrame, labels: DataFrame, target: str, sizes: tuple[int, int]) -> DataFrame:
    """Text and label (doc_id, text, label) of at most `sizes` learning documents of the labels 0 and 1.

    The sample is the documents with the smallest hashes of their ids, so it does not depend on the
    partitioning. A repeated document counts once. A model of the sample gives the log-odds of its class
    shares; `sampling_shift` leads back to those of all learning documents.
    """
    usable = learning_labels(labels, target)
    chosen = [usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
              for value, size in enumerate(sizes)]
    # at most sum(sizes) rows of two numbers each
    few = F.broadcast(chosen[0].unionByName(chosen[1]))
    return (documents.select("doc_id", "text").join(few, "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label")))


def sampling_shift(labels: DataFrame, target: str, sizes: tuple[int, int]) -> float:
    """The log-odds of label 1 among all learning labels less those in a sample of at most `sizes`."""
    counts = {row["label"]: row["count"] for row in learning_labels(labels, target).groupBy("label").count().collect()}
    left_out = [log(max(counts.get(value, 0) / size, 1)) for value, size in enumerate(sizes)]
    return left_out[1] - left_out[0]
