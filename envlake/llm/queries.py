"""The training-text jobs over a folder of tables: one function of (spark, data_dir) per operator."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envlake.llm import (
    centroids, decontaminate, languages, line_rules, neighbours, ngram_join, phrases, piece_transducer, quality, sharding,
    token_counts, toxicity, warc,
)
from envlake.session import ensure_checkpoint_dir, shared_dir

PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def piece_model(folder: str | None = None) -> str:
    """Path of the SentencePiece vocabulary in `folder`, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, and the shares of all languages found in it."""
    return languages.detect_languages(table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates (five-word n-grams, similarity 0.8) and its number of links."""
    return ngram_join.near_duplicates(table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives in the shared folder, read them back and describe each capture."""
    return warc.archived_pages(table(spark, data_dir, "pages"), f"{shared_dir(spark)}/archives-{uuid.uuid4()}")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all vectors."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), piece_model())


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, with the check that they decode to its text."""
    return piece_transducer.encode_documents(table(spark, data_dir, "documents"), piece_model())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    return quality.score_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    return toxicity.score_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of every document that repeat a passage of a benchmark item, and the items."""
    ensure_checkpoint_dir(spark)
    return decontaminate.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard of near equal bytes and a slot in it for every document, equal texts together."""
    ensure_checkpoint_dir(spark)
    return sharding.shard_documents(table(spark, data_dir, "documents"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words per language."""
    ensure_checkpoint_dir(spark)
    return phrases.mine_phrases(table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    ensure_checkpoint_dir(spark)
    return line_rules.apply_rules(table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector after five rounds of k-means with 40 centroids."""
    ensure_checkpoint_dir(spark)
    return centroids.cluster_vectors(table(spark, data_dir, "embeddings"))
