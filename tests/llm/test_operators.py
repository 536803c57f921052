"""The training-text operators on small tables built here: odd rows, ties, repeats, empty tables, extra columns."""

from __future__ import annotations

import base64
import hashlib
import random
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from envlake.llm import (
    decontaminate, labelled, languages, neighbours, ngram_join, piece_transducer, quality, queries, sharding, token_counts, toxicity,
    warc,
)
from tests.conftest import data_dir
from tests.llm.test_text_functions import plain_words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, shard int, hub string"


def made_up_text(rng: random.Random, n: int) -> str:
    """Invented words; no real text."""
    return " ".join("".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    base = [made_up_text(rng, 60) for _ in range(20)]
    texts = base + [base[0]] * 5 + [" ".join(base[1].split()[k:]) for k in range(1, 7)] + [base[2].upper() + "!"]
    texts += [None, None, "", "", "...", "...", "word", "word", made_up_text(rng, 30000), "一 二 😀 é"]
    rows = [(k, text, "xx", "s", len(text or ""), 0.5, 1, "h") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], (None, base[4], None, None, None, None, None, None)], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(0, 1, 0), (1, 0, 1), (1, 1, 1), (None, 1, 1), (2, None, None), (999, 1, 1)], "doc_id bigint, quality int, toxic int")


def grams(text: str | None) -> frozenset:
    w = plain_words(text)
    return frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()


def test_near_duplicates_equal_comparing_all_pairs(documents):
    rows = documents.collect()
    sets = [grams(row["text"]) for row in rows]
    near = [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i], *(group[j] for j in near[i])]) for i in range(len(rows))]
    smallest = {g: min((rows[i]["doc_id"] for i in range(len(rows)) if group[i] == g and rows[i]["doc_id"] is not None), default=None) for g in group}
    expected = sorted((str(row["doc_id"]), str(smallest[group[i]]), len(near[i])) for i, row in enumerate(rows))
    found = ngram_join.near_duplicates(documents).collect()
    assert sorted((str(r["doc_id"]), str(r["class_id"]), r["n_links"]) for r in found) == expected
    kept = ngram_join.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert kept.count() == len({group[i] for i in range(len(rows))})


def test_members_of_a_large_group_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_MEMBERS", 7)
    rng = random.Random(2)
    words = made_up_text(rng, 200).split()
    texts = []
    for k in range(40):
        changed = list(words)
        for place in rng.sample(range(200), rng.randint(0, 6)):
            changed[place] = f"new{k}x{place}"
        texts.append(" ".join(changed))
    sets = [grams(text) for text in texts]
    expected = {i: sum(len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets) if j != i) for i, a in enumerate(sets)}
    found = ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {r["doc_id"]: r["n_links"] for r in found.collect()} == expected


def test_leaks_are_reported_and_cut_out(spark, documents):
    item = documents.where("doc_id = 5").first()["text"]
    passage = " ".join(item.split()[10:25])
    benchmark = spark.createDataFrame([(7, passage), (7, passage), (70, "一 二"), (8, None), (9, ""), (None, "word")], "item_id bigint, text string")
    rows = {r["doc_id"]: r for r in decontaminate.contamination(documents, benchmark).collect()}
    assert (rows[5]["n_hit"], rows[5]["n_items"], rows[5]["contaminated"]) == (15, 1, True)
    assert rows[5]["items_sha256"] == hashlib.sha256(b"7").hexdigest()
    assert rows[6]["items_sha256"] == hashlib.sha256(b"").hexdigest() and not rows[6]["contaminated"]
    several = decontaminate.find_hits(documents, benchmark, block_words=1)
    assert {r["doc_id"]: r["benchmark_hits"]["items"] for r in several.collect()} == {k: r["items"] for k, r in rows.items()}
    clean = decontaminate.remove_leaks(documents, benchmark)
    assert clean.columns == documents.columns
    left = {r["doc_id"]: r for r in clean.collect()}
    assert left[5]["text"].split() == item.split()[:10] + item.split()[25:] and left[5]["n_chars"] == len(left[5]["text"])
    assert left[6]["text"] == documents.where("doc_id = 6").first()["text"] and set(rows) - set(left) == {38, 39}


def test_shards_hold_equal_texts_together_and_number_their_rows(documents):
    rows = sharding.shard_documents(documents, 4).collect()
    assert len(rows) == documents.count()
    for shard in range(4):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    assert all((r["size"], r["text_crc32"]) == (len((texts[r["doc_id"]] or "").encode()) + 1, None if texts[r["doc_id"]] is None else zlib.crc32(
        texts[r["doc_id"]].encode())) for r in rows if r["doc_id"] is not None)
    loads = [sum(r["size"] for r in rows if r["shard"] == shard) for shard in range(4)]
    assert sorted(loads)[2] - min(loads) <= 6 * 500  # but for one very long text, no further apart than the largest group
    place = {r["doc_id"]: r["shard"] for r in rows}
    assert len({place[k] for k in (0, 20, 21, 22, 23, 24)}) == 1 and place[38] == place[39]


def test_archives_give_every_page_back(spark):
    pages = [(1, "http://a/\r\nx", "<p>é\r\n\r\nWARC/1.1</p>"), (2, None, None), (3, "http://b", ""), (5, "http://c", "same"), (4, "http://d", "same"), (6, "u", "x" * 70000)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    rows = {r["page_id"]: r for r in warc.archived_pages(frame, tempfile.mkdtemp() + "/archives").collect()}
    first = {"": 2, "same": 4}
    for page, _, html in pages:
        data, r = (html or "").encode(), rows[page]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        original = first.get(html or "", page)
        assert (r["record_type"], r["refers_to"]) == (("response", None) if original == page else ("revisit", original))
    path = tempfile.mkdtemp() + "/archives"
    warc.write_archives(frame, path)
    captures = warc.assemble(warc.read_records(spark, path)).collect()
    assert {c["response"]["payload"].decode() for c in captures if c["response"]["kind"] == "response"} == {html or "" for _, _, html in pages}
    assert all(c["request"] and c["metadata"] for c in captures)


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 8))
    points[100:200] = points[100]
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 8), (5003, [float("nan")] * 8), (5004, [None] * 8), (5005, [1.0]), (None, rows[0][1]), rows[7]]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, partitions=4).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(found) == set(range(0, 3000, 20)) and {len(x) for x in found.values()} == {20}
    hits = 0
    for query, got in found.items():
        score = points @ points[query]
        score[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -np.round(score, 9)))[:20]) & set(got))
    assert hits >= 0.9 * 20 * len(found)
    few = neighbours.nearest_neighbours(frame.where("vec_id < 5"), F.lit(True))
    assert few.groupBy("query_id").count().where("count = 4").count() == 5


def test_pieces_decode_to_the_documents(spark, documents):
    model = queries.piece_model()
    pieces = piece_transducer.encode_documents(documents, model)
    assert pieces.where("restored").count() == documents.count()
    texts = pieces.select("doc_id", piece_transducer.decoded(spark, model).alias("text")).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in texts) == sorted((str(r["doc_id"]), r["text"] or "") for r in documents.collect())


def test_scores_exist_for_odd_documents(documents, labels):
    for module in (toxicity, quality):
        scored = module.score_documents(documents, labels)
        assert scored.where("score between 0 and 1").count() == documents.count()
        assert module.score_documents(documents, labels.limit(0)).where("score is null").count() == 0
    assert toxicity.drop_toxic(documents, labels).columns == documents.columns
    assert languages.detect_languages(documents).where("lang_pred = 'und' and score = 0").count() == 6


def test_scores_keep_the_class_shares_of_all_labels(spark):
    """Equal texts of both classes: a sample of fewer rows must not change how likely a class is."""
    same = spark.range(600).select(F.col("id").alias("doc_id"), F.lit("just the same words").alias("text"))
    few, many = (same.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"), (F.col("doc_id") % 10 > 0).cast("int").alias("quality"))
                 .where(F.col("toxic").cast("boolean") | (F.col("doc_id") < limit)) for limit in (300, 600))
    shares = [labels.where(~labelled.held_out("doc_id")).groupBy().avg("quality").first()[0] for labels in (few, many)]
    text = same.limit(1).toArrow()["text"].combine_chunks()
    for labels, share in zip((few, many), shares):
        model = quality.train(same, labels, per_class=20)
        assert abs(model.score(quality.features(text))[0] - share) < 0.01
    odds = lambda p: np.log(p / (1 - p))
    bias = [toxicity.train(same, labels, per_class=20).bias for labels in (few, many)]
    assert np.isclose(bias[0] - bias[1], odds(shares[1]) - odds(shares[0]), atol=1e-3)


def test_empty_tables_give_empty_results(spark, documents, labels):
    empty = documents.limit(0)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    model = queries.piece_model()
    for result in (ngram_join.near_duplicates(empty), ngram_join.keep_one_of_each(empty), sharding.shard_documents(empty),
                   languages.detect_languages(empty), toxicity.score_documents(empty, labels), quality.score_documents(empty, labels),
                   decontaminate.contamination(empty, benchmark), decontaminate.remove_leaks(empty, benchmark),
                   token_counts.count_tokens(empty, model), piece_transducer.encode_documents(empty, model),
                   warc.archived_pages(spark.createDataFrame([], "page_id bigint, url string, html string"), tempfile.mkdtemp() + "/archives"),
                   neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.lit(True))):
        assert result.count() == 0
    assert decontaminate.contamination(documents, benchmark).where("contaminated").count() == 0


@pytest.mark.parametrize("job, column, target, threshold", [
    (queries.toxicity_scores, "score", "toxic", 0.9), (queries.quality_scores, "score", "quality", 0.95)])
def test_held_out_documents_are_ranked_by_their_label(spark, job, column, target, threshold):
    folder = data_dir("sf0.1")
    rows = job(spark, folder).join(queries.table(spark, folder, "labels"), "doc_id").where("held_out").toPandas()
    high, low = rows[rows[target] == 1][column].to_numpy(), rows[rows[target] == 0][column].to_numpy()
    assert (high[:, None] > low[None, :]).mean() > threshold


def test_held_out_languages_are_found(spark):
    folder = data_dir("sf0.01")
    rows = queries.language_mixture(spark, folder).join(queries.table(spark, folder, "documents"), "doc_id").where("held_out and lang is not null")
    assert rows.where("lang = lang_pred").count() > 0.95 * rows.count()
