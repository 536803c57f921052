"""Phrase mining, quality rules and vector clusters against brute force over made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from envlake.llm import centroids, decontaminate, line_rules, ngram_join, phrases

DOCS = "doc_id bigint, text string, lang string, source string, n int, phrase string, hash string"
ODD = [None, "", " \t\n", "...", "one", "A b.a B;a b\ta b", "É é\x0bé É\x00 x", "same line here\n" * 9, "  lead and trail  ", "x " * 40]


def made_up_documents() -> list[tuple]:
    """Random words of a small vocabulary, so that phrases, windows and lines repeat."""
    rng = random.Random(1)
    words = ["alpha", "Beta", "gamma", "delta", "of", "the", "ÄB", "#1", "a&b", "|"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", "]) for _ in range(rng.randint(0, 120))) for _ in range(120)]
    texts += ODD + texts[:5] + [" ".join(rng.choices(words, k=30_000))]
    rows = [(k, text, rng.choice(["en", "de", None]), rng.choice(["s", "s", "t", None]), 1, "p", "h") for k, text in enumerate(texts)]
    return rows + rows[:2] + [(None, "the of the of " * 20, "en", "s", None, None, None)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return made_up_documents()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).checkpoint()


def counted(rows: list[tuple]) -> tuple[dict, Counter]:
    """Occurrences of phrases of one to three words, and of all words, per language."""
    found, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            for size in (1, 2, 3):
                found[lang or "und"].update(tuple(w[k:k + size]) for k in range(len(w) - size + 1))
    return found, n


def test_phrases_equal_counting_them_all(documents, rows):
    found, n = counted(rows)
    expected = []
    for lang, f in found.items():
        scored = []
        for phrase, a in f.items():
            longer = max((b for other, b in f.items() if len(other) == 3 and b >= 10 and phrase in (other[:2], other[1:])), default=0)
            if len(phrase) > 1 and a >= 10 and not (len(phrase) == 2 and 100 * longer >= 50 * a):
                score, k = min((1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        expected += [(lang, rank, p.decode(), -a, left, right, n[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:50], 1)]
    assert len(expected) > 60
    assert sorted(map(tuple, phrases.mine_phrases(documents, kept=50).collect())) == sorted(expected)
    assert phrases.mine_phrases(documents.limit(0)).count() == 0


def test_subtrees_given_off_early_add_up(monkeypatch, rows):
    for name, value in (("TABLE_PATHS", 40), ("TRIE_PATHS", 300), ("SLICE_WORDS", 170), ("_ID", 60), ("RUN_ROWS", 90)):
        monkeypatch.setattr(phrases, name, value)
    counter, sums, runs = phrases.PhraseCounter(), defaultdict(Counter), 0
    texts = [(lang or "und", text) for _, text, lang, *_ in rows if text]
    batches = [batch for lang, text in texts for batch in counter.add(lang, pa.array([text]))] + list(counter.finish())
    for batch in batches:
        runs += 1
        for r in batch.to_pylist():
            stem = tuple(r["stem"].split(" ")) if r["stem"] else ()
            for phrase in {stem, (*stem, r["last"]) if r["last"] else stem}:
                sums[r["lang"]][phrase] += r["n"]
    found, n = counted(rows)
    assert runs > 50 and {lang: c | {(): n[lang]} for lang, c in found.items()} == sums


def measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    twice = Counter(windows)
    repeated = {k + i for k, window in enumerate(windows) if twice[window] > 1 for i in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_rules_equal_plain_measures(documents, rows):
    found = sorted((str(r["doc_id"]), *(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")))
                   for r in line_rules.apply_rules(documents).collect())
    assert found == sorted((str(doc_id), *measures(text)) for doc_id, text, *_ in rows)
    assert line_rules.apply_rules(documents.limit(0)).count() == 0


def test_lines_that_a_host_repeats_are_taken_out(spark):
    rng = random.Random(2)
    own = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    footer = "Read more at our page {}, all rights reserved by us and ours since {}!"  # made up
    rows = [(k, f"{own(30)}\n{footer.format(k, 2000 + k)}", "host") for k in range(30)]           # stays
    rows += [(100, f"{own(12)}\n{footer.format(1, 2)}", "host")]             # hardly anything of its own
    rows += [(101, f"{own(12)}\n{footer.format(1, 2)}", "elsewhere")]        # not common there
    copied = own(40) + "\n" + own(40)
    rows += [(200 + k, copied, "copies") for k in range(50)]                                       # copies are not boilerplate
    found = {r["doc_id"]: r for r in line_rules.apply_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert [k for k, r in found.items() if not r["kept"]] == [100]
    assert (found[3]["n_common_lines"], found[3]["n_words_left"], found[100]["n_common_lines"], found[100]["n_words_left"]) == (1, 30, 1, 12)
    assert found[101]["n_common_lines"] == found[200]["n_common_lines"] == 0


def plain_clusters(vectors: dict[int, np.ndarray], k: int, rounds: int) -> dict[int, tuple]:
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centres, values = [vectors[i] for i in ids], np.stack(list(vectors.values()))
    for step in range(rounds + 1):
        distance = np.stack([((values - c) ** 2).sum(1) for c in centres], 1)
        nearest = distance.argmin(1)
        if step < rounds:
            centres = [values[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else centres[c] for c in range(len(centres))]
    return {i: (int(c), int(d)) for i, c, d in zip(vectors, nearest, distance.min(1))}


@pytest.mark.parametrize("clusters,rounds", [(7, 3), (500, 2)])
def test_clusters_equal_comparing_every_centroid(spark, clusters, rounds):
    rng = np.random.default_rng(3)
    data = np.round(rng.normal(size=(200, 4)) * rng.choice([0.01, 1, 50], (200, 1)), 2)
    data[50:60] = data[0]  # ties
    rows = [(k, v.tolist(), "x") for k, v in enumerate(data)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0] * 3, "x"), (903, [1.0, None, 1.0, 1.0], "x"), (904, [float("nan")] * 4, "x"), (905, [float("inf")] * 4, "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, cluster string").repartition(4)
    found = centroids.cluster_vectors(frame, dimensions=4, clusters=clusters, rounds=rounds).collect()
    expected = plain_clusters({k: np.floor(256 * v).astype(np.int64) for k, v in enumerate(data)}, clusters, rounds)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found} == expected and len(found) == 200
    inertia = Counter()
    for cluster, distance in expected.values():
        inertia[cluster] += distance
    assert all((r["cluster_inertia"], r["inertia"]) == (inertia[r["cluster"]], sum(inertia.values())) for r in found)
    assert centroids.cluster_vectors(frame.where("vec_id > 899"), dimensions=4).count() == 0


def test_stages_take_documents_with_any_other_columns(spark):
    text = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(1, text, "a", 1, "r", [1]), (2, text, "b", 2, None, None), (3, f"new words here {text[:48]} and then some more of them to keep", "c", 3, "r", []),
            (3, "a text that comes twice in these rows", "d", 4, "r", [1]), (3, "a text that comes twice in these rows", "d", 4, "r", [1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, `a.b` string, drop_id int, row string, `c``d` array<int>")
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r["a.b"] for r in kept.collect()) == ["a", "c", "d"]
    clean = decontaminate.remove_leaks(docs, spark.createDataFrame([(1, text[:48])], "item_id bigint, text string"))
    assert clean.columns == docs.columns and clean.where("doc_id = 3").count() == 3
