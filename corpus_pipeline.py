"""From raw documents to piece ids: drop toxic and poor documents, near duplicates and benchmark passages.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is written and read again before
the next one. All stages but the last return the columns of the documents they get.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from envlake.llm import decontaminate, ngram_join, piece_transducer, quality, toxicity
from envlake.llm.queries import piece_model, table
from envlake.session import ensure_checkpoint_dir, shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, table(spark, data_dir, "labels"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good(docs, table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return ngram_join.keep_one_of_each(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return decontaminate.remove_leaks(docs, table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return piece_transducer.encode_documents(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is a table in the shared folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
