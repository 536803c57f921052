"""The numpy parts of the text operators, against plain Python on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from envlake.llm import decontaminate, neighbours, ngram_join, piece_transducer, quality, sharding, token_counts, toxicity, warc, words
from envlake.llm.queries import piece_model

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Made-up texts with odd characters, spaces and lengths.
ODD = ["", None, " ", "  two  spaces ", "end", "next", "ÉCOLE été 12a-b", "日本語 テスト😀 x", "a\x00b\n\n\tc", "<s> </s> ▁x ▁▁", "a" * 5000,
       " " * 37, "one, two. three!", "word " * 3000]


def plain_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_words_are_those_of_the_pattern():
    found = words.split(pa.array(ODD))
    spelled = [found.data[a:b].tobytes().decode() for a, b in zip(found.start, found.end)]
    for k, text in enumerate(ODD):
        assert spelled[found.offsets[k]:found.offsets[k + 1]] == plain_words(text)
    assert len(set(found.hashes.tolist())) == len(set(spelled))


def test_runs_by_bytes_hold_every_row_once():
    runs = list(words.by_bytes(pa.array(ODD), 100))
    assert [x for run in runs for x in run.to_pylist()] == ODD
    assert all(len(run) == 1 or sum(len((x or "").encode()) for x in run.to_pylist()) <= 100 for run in runs)


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(piece_model(), "rb") as file:
        return file.read()


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choice(" ab\nethin,.  ▁é日") for _ in range(rng.randint(0, 80))) for _ in range(n)]


def test_pieces_and_counts_equal_the_tokenizer_library(model):
    library, texts = sentencepiece.SentencePieceProcessor(model_proto=model), ODD + random_texts(300)
    expected = [library.encode(text or "") for text in texts]
    transducer = piece_transducer.PieceTransducer(model)
    ids = transducer.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert token_counts.TokenCounter(model).count(pa.array(texts)).tolist() == [len(x) for x in expected]
    assert transducer.decode(ids).to_pylist() == [(text or "").replace("▁", " ") for text in texts]


def test_windows_equal_a_brute_force_search():
    rng = random.Random(2)
    for _ in range(200):
        items = [(str(k), " ".join(rng.choices("abc", k=rng.randint(0, 7)))) for k in range(5)]
        texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 30))) for _ in range(5)]
        found = decontaminate.BenchmarkIndex([k for k, _ in items], pa.array([t for _, t in items]), 4).hits(pa.array(texts), [None] * 5)
        for text, row in zip(texts, found):
            hit, names, spoken = set(), set(), text.split()
            for name, item in items:
                item = item.split()
                size = min(4, len(item))
                for i in range(len(item) - size + 1 if size else 0):
                    for j in range(len(spoken) - size + 1):
                        if spoken[j:j + size] == item[i:i + size]:
                            hit.update(range(j, j + size))
                            names.add(name)
            assert (row["n_words"], row["items"]) == (len(spoken), sorted(names))
            assert {k for s in row["spans"] for k in range(s["first"], s["last"] + 1)} == hit


def test_schedule_gives_each_group_to_the_least_loaded_shard():
    rng = random.Random(3)
    for _ in range(100):
        sizes = [(size, rng.randint(1, 40)) for size in rng.sample(range(1, 60), 6)]
        runs = sharding.schedule(sizes, 4)
        loads, expected = [0] * 4, [0] * 4
        for size, first, last, shard in runs:
            loads[shard] += size * (last - first + 1)
        for size, count in sorted(sizes, reverse=True):
            for _ in range(count):
                expected[expected.index(min(expected))] += size
            assert sum(last - first + 1 for s, first, last, _ in runs if s == size) == count
        assert sorted(loads) == sorted(expected)
    assert sharding.schedule([], 4) == []


def test_bands_reach_the_wanted_recall():
    for similarity, recall in ((0.8, 0.995), (0.5, 0.9), (0.9, 0.999)):
        number, rows = ngram_join.bands(similarity, recall)
        assert number * rows <= ngram_join.HASHES and 1 - (1 - similarity ** rows) ** number >= recall


def test_quality_model_learns_a_pair_that_no_single_feature_shows():
    rng = np.random.default_rng(1)
    values = rng.random((4000, 3))
    target = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = quality.fit(values[:3000], target[:3000])
    assert ((model.score(values[3000:]) > 0.5) == target[3000:]).mean() > 0.9
    assert quality.fit(values[:0], target[:0]).score(values[:2]).tolist() == [0.5, 0.5]


def test_features_of_texts_without_words_are_finite():
    assert np.isfinite(quality.features(pa.array(ODD))).all()
    assert quality.features(pa.array([None, ""], pa.string())).any() is np.False_


def test_router_finds_neighbours_in_few_partitions():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)] + 0.3 * rng.normal(size=(3000, 16))
    router = neighbours.fit(points, 8)
    assert router.partitions == 8 and router.searched < 6
    counts = np.bincount(router.scores(points).argmax(1), minlength=8)
    assert counts.max() < 3000 / 2


def test_archives_with_cut_records_are_refused():
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert [r["payload"] for r in warc.parse(record * 2)] == [b"abc", b"abc"]
    for bad in (record[:-6], b"x" + record):
        with pytest.raises(ValueError):
            list(warc.parse(bad))


def test_repeated_insults_count_however_long_the_text():
    text = lambda n: " ".join("zorkblat" if k % 50 == 0 else f"w{k}" for k in range(n))  # an insult made up for the test
    insult = words.split(pa.array(["zorkblat"]))
    table = np.zeros((1 << toxicity.BITS, 1), np.float32)
    table[words.grams(insult, np.arange(1), toxicity.SIZES, toxicity.BITS)[1]] = 3
    short, long = toxicity.ToxicityModel(table, -2.0).score(pa.array([text(400), text(20000)]))
    assert long >= short > 0.5
    batch = pa.RecordBatch.from_pydict({"label": [1], "text": ["zorkblat other zorkblat zorkblat"]})
    bag = next(toxicity._bags([batch])).to_pylist()[0]
    known = [weight for bucket, weight in zip(bag["buckets"], bag["weights"]) if table[bucket, 0]]
    assert np.isclose(sum(known), 3 / (4 + toxicity.NEUTRAL))


def made_up_vocabulary(kind: str, seed: int = 4, fallback: bool = True, prefix: bool = True) -> bytes:
    """Random pieces with random scores, put together by hand."""
    rng = random.Random(seed)
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = getattr(sentencepiece_model_pb2.TrainerSpec, kind)
    model.trainer_spec.byte_fallback = fallback
    model.normalizer_spec.add_dummy_prefix, model.normalizer_spec.remove_extra_whitespaces = prefix, False
    model.pieces.add(piece="<unk>", score=0, type=2)
    for value in range(256 if fallback else 0):
        model.pieces.add(piece=f"<0x{value:02X}>", score=0, type=6)
    letters = "▁abcd"
    pieces = {*letters, *("".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(120))}
    for piece in sorted(pieces):
        model.pieces.add(piece=piece, score=-rng.randint(64, 800) / 64, type=1)  # sums are exact, so equal ones are
    return model.SerializeToString()


@pytest.mark.parametrize("seed,fallback,prefix", [(4, True, True), (5, False, True), (6, True, False)])
def test_the_shortest_path_equals_the_library_for_a_unigram_vocabulary(tmp_path, seed, fallback, prefix):
    model = made_up_vocabulary("UNIGRAM", seed, fallback, prefix)
    (tmp_path / "u.model").write_bytes(model)
    assert piece_transducer.vocabulary(str(tmp_path / "u.model")) == model
    rng = random.Random(seed)
    texts = ["".join(rng.choices("abcd  é日x", [9, 9, 9, 9, 5, 1, 1, 1, 1], k=rng.randint(0, 60))).replace("日", "日" * fallback) for _ in range(300)]
    if not fallback:  # the library joins neighbouring unknown characters into one id
        texts = [text.replace("é", "").replace("x", "") for text in texts]
    transducer = piece_transducer.PieceTransducer(model)
    assert transducer.encode(pa.array(texts)).to_pylist() == sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    assert transducer.decode(transducer.encode(pa.array(texts))).to_pylist() == texts


def test_vocabularies_that_would_be_encoded_wrongly_are_refused(tmp_path):
    (tmp_path / "word.model").write_bytes(made_up_vocabulary("WORD"))
    with pytest.raises(ValueError, match="WORD"):
        piece_transducer.vocabulary(str(tmp_path / "word.model"))
    model = sentencepiece_model_pb2.ModelProto.FromString(made_up_vocabulary("UNIGRAM"))
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "strip.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="normaliser"):
        piece_transducer.vocabulary(str(tmp_path / "strip.model"))
    assert piece_transducer.vocabulary(piece_model())


def test_long_parts_are_not_remembered(model):
    texts = pa.array([letter * 3000 for letter in "一二三四"] + ["word " * 50])
    counter, transducer = token_counts.TokenCounter(model), piece_transducer.PieceTransducer(model)
    expected = [len(x) for x in sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts.to_pylist())]
    assert counter.count(texts).tolist() == counter.count(texts).tolist() == expected
    transducer.encode(texts)
    assert max(map(len, counter.lengths)) <= token_counts.REMEMBERED_CHARS and max(map(len, transducer.paths)) <= piece_transducer.REMEMBERED_CHARS
