"""Texts cut where no SentencePiece piece can reach across, as numbered distinct parts.

A piece never spans two neighbouring characters that no piece of the vocabulary has side by side, so the
pieces of a text are the pieces of the parts between such places. Spaces become part of the piece behind them.
"""

from __future__ import annotations

import numpy as np

from envlake.llm import words as W

SPACE = "▁"
_MARK = list(SPACE.encode())


def neighbours_in(pieces: list[str]) -> np.ndarray:
    """For every two byte values, whether some piece has them side by side; a visible space counts as a space."""
    joined = np.zeros((256, 256), bool)
    data = np.frombuffer("\0".join(piece.replace(SPACE, " ") for piece in pieces).encode(), np.uint8)
    joined[data[:-1], data[1:]] = True
    joined[0], joined[:, 0] = True, True
    return joined


def places_between(raw: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Where a character starts that no piece has behind the character before it."""
    pair = raw[:-1].astype(np.int32) * 256 + raw[1:]
    return np.flatnonzero(~joined.ravel()[pair] & (raw[1:] & 0xC0 != 0x80)) + 1


def single_spaces(raw: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Single spaces between two other characters of a text.

    A tokenizer that puts a space before every input gives the part behind such a space its space back.
    """
    if not len(raw):
        return np.zeros(0, np.int64)
    space = np.concatenate([raw == 32, np.zeros(1, bool)])
    mark = np.zeros(len(raw) + 4, bool)  # where a visible space starts
    mark[:max(len(raw) - 2, 0)] = (raw[:-2] == _MARK[0]) & (raw[1:-1] == _MARK[1]) & (raw[2:] == _MARK[2])
    edge = np.zeros(len(raw) + 1, bool)
    edge[rows] = True
    cuts = np.flatnonzero(space)
    cuts = cuts[~(edge[cuts] | edge[cuts + 1])]
    return cuts[~(space[cuts - 1] | space[cuts + 1] | mark[cuts + 1] | (mark[np.maximum(cuts - 3, 0)] & (cuts >= 3)))]


def _in_order(last: int, *places: np.ndarray) -> np.ndarray:
    """The distinct places from 0 to `last`, in order."""
    marked = np.zeros(last + 1, bool)
    for some in places:
        marked[some] = True
    return np.flatnonzero(marked)


def parts(raw: np.ndarray, rows: np.ndarray, ends: np.ndarray, starts: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct parts of texts cut at `ends` and `starts`, each part's number in order, and each text's first part.

    Empty texts have no part.
    """
    full = np.diff(rows) > 0
    start, end = _in_order(len(raw), rows[:-1][full], starts), _in_order(len(raw), rows[1:][full], ends)
    codes, first = W.numbered(W.range_hashes(raw, start, end))
    data = raw.tobytes()
    return [data[a:b].decode() for a, b in zip(start[first].tolist(), end[first].tolist())], codes, np.searchsorted(start, rows)


def gather(values: np.ndarray, offsets: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the chosen ones of the lists values[offsets[k]:offsets[k + 1]]; returns values and offsets."""
    sizes = (offsets[1:] - offsets[:-1])[chosen]
    out = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(offsets[chosen] - out[:-1], sizes) + np.arange(out[-1])], out
