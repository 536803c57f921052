"""SentencePiece encoding and decoding as a weighted transducer and its shortest path.

A vocabulary is compiled into weighted arcs:

* the normaliser writes a space as the visible space and, if the vocabulary asks for it, puts one before the text;
* a piece's arc reads its characters and writes its id;
* byte fallback reads a character that no piece covers and writes the pieces of its UTF-8 bytes.

Composed with a text, the arcs form a lattice over its places, and the path of the least sum of weights gives the ids.
In a unigram vocabulary an arc weighs the piece's negative score. In a pair-merging (BPE) vocabulary it weighs
nothing if the piece may follow the one before it, and infinitely much if not. A piece may follow another if merging
the two pieces' characters by the vocabulary's merge order gives just these two back; a segmentation is the one that
pair merging gives exactly if all its neighbours pass this test. The text up to a place has one such segmentation, so
in both kinds a place needs a single state.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from envlake.llm import words as W
from envlake.llm.pieces import SPACE, gather, neighbours_in, parts, places_between

#: Segmentations and weights of neighbours that a worker remembers.
REMEMBERED = 300_000
RUN_BYTES = 1 << 19
RUN_PIECES = 1 << 18
REMEMBERED_CHARS = 64  # of a part; longer ones are worked out each time
_NEVER = float("inf")
_UNCOVERED = 10.0  # what an uncovered character weighs more than the heaviest piece
_SINGLE = (1,)


def sizes_by_start(pieces: Iterable[str]) -> dict[str, tuple[int, ...]]:
    """The first levels of the pieces' tree: by a place's next three characters, or two if no piece has these
    three, the lengths of the pieces that may start there, longest first. A single character always may."""
    found = defaultdict(set)
    for piece in pieces:
        found[piece[:3]].add(len(piece))
    return {start: tuple(sorted({1, *sizes, *found.get(start[:2], ())}, reverse=True)) for start, sizes in [*found.items()]}


class PieceTransducer:
    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = source.get_piece_size()
        self.pieces = [source.id_to_piece(k) for k in range(count)]
        plain = [k for k in range(count) if not (source.is_control(k) or source.is_unknown(k) or source.is_byte(k))]
        self.ids = {self.pieces[k]: k for k in plain}
        self.rank = {self.pieces[k]: -source.get_score(k) for k in plain}
        self.bytes = {int(self.pieces[k][3:5], 16): k for k in range(count) if source.is_byte(k)}
        values = {k: bytes([value]) for value, k in self.bytes.items()}
        spelled = [values.get(k, piece.replace(SPACE, " ").encode()) for k, piece in enumerate(self.pieces)]
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)])
        self.unknown = source.unk_id()
        self.sizes = sizes_by_start(self.ids)
        self.joined = neighbours_in(list(self.ids))
        settings = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.prefix = " " if settings.normalizer_spec.add_dummy_prefix else ""
        unigram = settings.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.UNIGRAM
        self.weights = self.rank if unigram else None
        self.uncovered = max(self.rank.values(), default=0) + _UNCOVERED
        self.arcs: dict[str, float] = {}
        self.paths: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """Pair merging of a short text: the best-ranked pair first, the leftmost of equals."""
        rank, symbols = self.rank.get, list(text)
        ranks = [rank(a + b, _NEVER) for a, b in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < _NEVER:
            at = ranks.index(best)
            symbols[at] += symbols.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank(symbols[at - 1] + symbols[at], _NEVER)
            if at < len(ranks):
                ranks[at] = rank(symbols[at] + symbols[at + 1], _NEVER)
        return symbols

    def _neighbours(self, last: str, piece: str) -> float:
        """The weight of `piece` behind `last` ('' at the start) by the merge order: nothing, or infinitely much."""
        if len(self.arcs) > REMEMBERED:
            self.arcs.clear()
        fits = self._merged(last + piece) == ([last, piece] if last else [piece])
        weight = self.arcs[f"{last}\0{piece}"] = 0.0 if fits else _NEVER
        return weight

    def segmentation(self, text: str) -> list[str]:
        """The pieces, or uncovered characters, along the shortest path through a normalised text's lattice.

        Places are relaxed in order. No arc weighs less than nothing, so one that leads to a place already reached as
        cheaply is passed over before its weight is worked out.
        """
        total, ids, weights, arcs, sizes = len(text), self.ids, self.weights, self.arcs, self.sizes
        costs, arrived = [0.0] + [_NEVER] * total, [""] * (total + 1)
        for at in range(total):
            cost, last = costs[at], arrived[at]
            for size in sizes.get(text[at:at + 3]) or sizes.get(text[at:at + 2], _SINGLE):
                end = at + size
                if end > total or costs[end] <= cost:
                    continue
                piece = text[at:end]
                if size > 1 and piece not in ids:
                    continue
                if weights:
                    weight = weights.get(piece, self.uncovered)
                else:
                    weight = arcs.get(f"{last}\0{piece}")
                    if weight is None:
                        weight = self._neighbours(last, piece)
                if cost + weight < costs[end]:
                    costs[end], arrived[end] = cost + weight, piece
        path, at = [], total
        while at:
            path.append(arrived[at])
            at -= len(arrived[at])
        return path[::-1]

    def _path_ids(self, part: str) -> bytes:
        """A part's piece ids as 32-bit numbers; a character that no piece covers gives its bytes' pieces."""
        found = self.paths.get(part)
        if found is None:
            numbers = array("i")
            for piece in self.segmentation(part.replace(" ", SPACE)):
                if piece in self.ids:
                    numbers.append(self.ids[piece])
                else:
                    numbers.extend([self.bytes.get(byte, self.unknown) for byte in piece.encode()] if self.bytes else [self.unknown])
            found = numbers.tobytes()
            if len(part) <= REMEMBERED_CHARS:
                self.paths[part] = found
        return found

    def normalised(self, texts: pa.Array) -> pa.Array:
        """Every visible space as a plain one, and one before each text if the vocabulary asks for it; null and empty texts stay empty."""
        texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), SPACE, " ")
        none = pa.scalar("", pa.large_string())
        return pc.if_else(pc.equal(texts, none), texts, pc.binary_join_element_wise(none, texts, pa.scalar(self.prefix, pa.large_string())))

    def runs(self, texts: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Runs of texts of bounded size, each with its lists of piece ids."""
        for run in W.by_bytes(texts, RUN_BYTES):
            raw, rows = W.text_bytes(self.normalised(run))
            cuts = places_between(raw, self.joined)
            distinct, codes, offsets = parts(raw, rows, cuts, cuts)
            if len(self.paths) > REMEMBERED:
                self.paths = {}
            found = [self._path_ids(part) for part in distinct]
            bounds = np.cumsum([0, *map(len, found)]) // 4
            ids, ends = gather(np.frombuffer(b"".join(found), np.int32), bounds, codes)
            yield run, pa.ListArray.from_arrays(pa.array(ends[offsets], pa.int32()), pa.array(ids))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The piece ids of each whole text; none for a null or empty text."""
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(ids for _, ids in self.runs(texts))])

    def decode(self, rows: pa.Array) -> pa.Array:
        """The text behind each list of piece ids; null for null. Bytes that are no UTF-8 become replacement characters."""
        runs = W.by_size(rows, pc.list_value_length(rows), RUN_PIECES)
        return pa.concat_arrays([pa.array([], pa.string()), *map(self._decode, runs)])

    def _decode(self, rows: pa.Array) -> pa.Array:
        ids = pc.fill_null(rows.flatten(), self.unknown).to_numpy(zero_copy_only=False)
        sizes = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
        data, ends = gather(*self.spelling, ids)
        bounds = ends[np.concatenate([[0], np.cumsum(sizes)])].tolist()
        text = data.tobytes()
        return pa.array([None if absent else text[a:b].removeprefix(self.prefix.encode()).decode(errors="replace")
                         for a, b, absent in zip(bounds, bounds[1:], rows.is_null().to_pylist())], pa.string())


def vocabulary(path: str) -> bytes:
    """A vocabulary file's content. Refused are types without weights or merge order, and normalisers that do more
    than write spaces: their arcs are not built here, and texts would be encoded wrongly."""
    with open(path, "rb") as file:
        model = file.read()
    settings = sentencepiece_model_pb2.ModelProto.FromString(model)
    kinds = sentencepiece_model_pb2.TrainerSpec
    if settings.trainer_spec.model_type not in (kinds.BPE, kinds.UNIGRAM):
        raise ValueError(f"{path} is a {kinds.ModelType.Name(settings.trainer_spec.model_type)} vocabulary; only BPE and UNIGRAM are supported")
    normaliser = settings.normalizer_spec
    if normaliser.precompiled_charsmap or normaliser.remove_extra_whitespaces or not normaliser.escape_whitespaces or settings.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError(f"{path} has a normaliser that changes more than spaces")
    return model


_transducers: dict[int, PieceTransducer] = {}


def _transducer(model: bytes) -> PieceTransducer:
    key = hash(model)
    if key not in _transducers:
        _transducers[key] = PieceTransducer(model)
    return _transducers[key]


def decoded(spark: SparkSession, model_path: str, ids: str = "piece_ids") -> Column:
    """Column: the text behind an array of piece ids; null for null."""
    shared = spark.sparkContext.broadcast(vocabulary(model_path))  # a vocabulary file

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return _transducer(shared.value).decode(rows)

    return decode(F.col(ids))


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """doc_id, piece_ids, n_pieces and whether decoding gives the text back, for every document.

    A null text has no pieces and counts as given back when decoding gives the empty text. A text that
    holds the visible space character comes back with plain spaces, so `restored` is false for it. An empty table
    gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary(model_path))  # a vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give each run of texts on at once, so that a task holds the pieces of one run."""
        for batch in batches:
            done = 0
            for run, ids in _transducer(shared.value).runs(batch.column("text")):
                same = pc.equal(_transducer(shared.value).decode(ids), pc.fill_null(run, ""))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(done, len(run)), ids, same], ["doc_id", "piece_ids", "restored"])
                done += len(run)
            pa.default_memory_pool().release_unused()

    kind = documents.schema["doc_id"].dataType.simpleString()
    found = documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, piece_ids array<int>, restored boolean")
    return found.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "restored")
