"""Quality rules over documents and their lines, as column expressions.

The base rules measure each text by itself. The cross-document rule looks for boilerplate: a line that many different
texts of one host share. Lines are compared without case, digits and punctuation, as hashes; exact copies of a text
count once, since copies are not boilerplate. Such lines are taken out, and a document of which too little remains is
rejected. Texts never leave their task: hashes of lines are counted, and each host's common lines come back as one
short list.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envlake.operators.common import broadcast_if_small

SPACES = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
NOT_LETTERS = r"[^\p{L}\p{M}\n]+"
REPEAT_WORDS = 8  # a power of two
MIN_WORDS = 20
MAX_REPEATED = 30  # per cent of the words
LEAST_TEXTS = 10   # a line in fewer different texts of a host is never boilerplate
HOST_SHARE = 0.1   # of the host's different texts; a line in more of them is boilerplate
LEAST_LEFT = 0.5   # of a document's words


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words inside windows of REPEAT_WORDS words that occur twice or more in the text, the first included."""
    def joined(step: int) -> Callable[[Column], Column]:
        return lambda hashes: F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))

    windows, step = words, 1
    while step < REPEAT_WORDS:  # hashes of 2, 4, 8 words, each of two neighbouring ones before
        windows, step = once(windows, joined(step)), 2 * step
    whole = F.slice(windows, 1, F.greatest(F.size(words) - (REPEAT_WORDS - 1), F.lit(0)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        twice = once(placed, lambda p: F.filter(p, lambda x, i: F.coalesce(F.get(p, i - 1)["hash"] == x["hash"], F.lit(False))
                                                | F.coalesce(F.get(p, i + 1)["hash"] == x["hash"], F.lit(False))))
        places = F.sort_array(F.transform(twice, lambda x: x["place"]))
        new = once(places, lambda p: F.transform(p, lambda x, i: F.least(
            F.lit(REPEAT_WORDS), F.coalesce(F.get(p, i + 1) - x, F.lit(REPEAT_WORDS)))))
        return F.aggregate(new, F.lit(0).cast("bigint"), lambda total, x: total + x)

    return once(whole, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0).cast("bigint")))


def line_hashes(text: Column, host: Column) -> Column:
    """A hash per line of the text, null for lines without letters."""
    lines = F.split(F.regexp_replace(F.lower(text), NOT_LETTERS, " "), "\n")
    return F.transform(lines, lambda line: F.when(F.trim(line) != "", F.xxhash64(host, F.trim(line))))


def common_lines(texts: DataFrame, least_texts: int = LEAST_TEXTS, share: float = HOST_SHARE) -> DataFrame:
    """(host, common): hashes of the lines in at least `least_texts` and more than `share` of a host's different texts.

    A host has at most 1 / `share` times as many common lines as its texts have lines on average.
    """
    # Each text also counts once under the hash null: that is the number of the host's texts.
    lines = texts.select("host", F.xxhash64("text").alias("text"), F.explode(F.array_append(
        F.array_compact(line_hashes(F.col("text"), F.col("host"))), F.lit(None))).alias("line"))
    counts = (lines.distinct().groupBy("host", "line").agg(F.count("*").alias("texts"))
              .where((F.col("texts") >= least_texts)).checkpoint())
    hosts = counts.where("line IS NULL").select("host", F.col("texts").alias("all_texts"))
    return (counts.where("line IS NOT NULL").join(broadcast_if_small(hosts), "host")
            .where(F.col("texts") > share * F.col("all_texts")).groupBy("host").agg(F.collect_set("line").alias("common")))


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                least_texts: int = LEAST_TEXTS, share: float = HOST_SHARE, least_left: float = LEAST_LEFT) -> DataFrame:
    """Measures and verdict of every document.

    Returns the id, n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; base_failed (under 20 words, or
    over 30 % of them repeated); n_common_lines and n_words_left, the lines shared across the host and the words
    without them; and kept: not base_failed, with at least 20 words and `least_left` of all words left.

    A null text has no words, as an empty one. Documents without a host form one host. Repeated rows give a row each;
    an empty table gives none. Only the three named columns are read, whatever else the table holds.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"))
    text = F.col("text")
    split = texts.select("id", "host", "text", F.split(text, "\n").alias("lines")).select(
        "*", F.transform("lines", lambda line: F.array_remove(F.split(line, GAP), "")).alias("line_words"))
    measured = split.select(
        "id", "host", F.transform("line_words", F.size).alias("sizes"), line_hashes(text, F.col("host")).alias("hashes"),
        F.length(F.translate(text, SPACES, "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        once(F.filter("lines", lambda line: F.translate(line, SPACES, "") != ""),
             lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        once(F.flatten("line_words"), repeated_words).alias("n_repeat_words"))
    found = measured.join(broadcast_if_small(common_lines(texts, least_texts, share)), "host", "left")
    removed = F.when(F.arrays_overlap("hashes", "common"), F.filter(
        F.arrays_zip("hashes", "sizes"), lambda line: F.array_contains("common", line["hashes"])))
    add = lambda sizes: F.aggregate(sizes, F.lit(0).cast("bigint"), lambda total, n: total + n)
    counted = found.select("*", add("sizes").alias("n_words"), F.coalesce(removed, F.array()).alias("removed"))
    left = F.col("n_words") - add(F.transform("removed", lambda line: line["sizes"]))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return counted.select("*", left.alias("n_words_left"), failed.alias("base_failed")).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.size("removed").cast("bigint").alias("n_common_lines"), "n_words_left",
        (~F.col("base_failed") & (F.col("n_words_left") >= MIN_WORDS)
         & (F.col("n_words_left") >= least_left * F.col("n_words"))).alias("kept"))
