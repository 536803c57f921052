"""Token counts by a SentencePiece model, without keeping the tokens.

Texts are read in runs of near equal bytes. Each is cut where no piece can reach across (see pieces.py), so
a long text costs no more per byte than a short one. The different parts of a run are encoded as one batch,
and only the lengths are kept; a part seen before is looked up.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envlake.llm import words as W
from envlake.llm.pieces import neighbours_in, parts, single_spaces

LIMIT = 4096
#: Parts whose lengths a worker remembers, and the most characters of such a part.
REMEMBERED, REMEMBERED_CHARS = 300_000, 64
RUN_BYTES = 2 << 20


class TokenCounter:
    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        joined = neighbours_in([self.processor.id_to_piece(k) for k in range(self.processor.get_piece_size())])
        self.safe = not joined[[b for b in range(1, 256) if b != 32], 32].any()  # no piece has a space behind another character
        self.lengths: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each whole text; 0 for a null."""
        out = [np.zeros(0, np.int64)]
        for run in W.by_bytes(texts, RUN_BYTES):
            raw, rows = W.text_bytes(run)
            cuts = single_spaces(raw, rows) if self.safe else np.zeros(0, np.int64)
            distinct, codes, offsets = parts(raw, rows, cuts, cuts + 1)
            if len(self.lengths) > REMEMBERED:
                self.lengths = {}
            new = [k for k, part in enumerate(distinct) if part not in self.lengths]
            lengths = np.fromiter(map(self.lengths.get, distinct, itertools.repeat(0)), np.int64, len(distinct))
            lengths[new] = [len(tokens) for tokens in self.processor.encode([distinct[k] for k in new], num_threads=1)]
            self.lengths.update((distinct[k], int(lengths[k])) for k in new if len(distinct[k]) <= REMEMBERED_CHARS)
            out.append(W.row_sums(lengths[codes], offsets))
        return np.concatenate(out)


_counters: dict[int, TokenCounter] = {}


def token_count(spark: SparkSession, model_path: str, text: str = "text") -> Column:
    """Column: the number of tokens of a text, without begin or end tokens. The model file is read on the driver."""
    with open(model_path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())  # a vocabulary file

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        key = hash(shared.value)
        if key not in _counters:
            _counters[key] = TokenCounter(shared.value)
        return pa.array(_counters[key].count(texts), pa.int64())

    return count(F.col(text))


def count_tokens(documents: DataFrame, model_path: str, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every document; a null text counts as empty,
    and an empty table gives no rows."""
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                               token_count(documents.sparkSession, model_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
