"""Splitting texts into the pieces that a byte-level BPE tokenizer encodes on its own.

Merges never cross a piece, and a corpus repeats most of its pieces. So the
pieces of a batch are found with array operations, each different piece is
encoded once, and texts are put together from the encoded pieces.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

from aerogap.llm.text import run_hashes, slices, utf8

BLANK, LETTER, NUMBER, OTHER = 0, 1, 2, 3
# English endings that the split pattern cuts off after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
REMEMBERED_IDS = 1 << 22
COMPARED = 1 << 18
LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every Unicode code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\0" for c in range(0x110000))
    for kind, pattern in ((BLANK, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, every):
            kinds[found.start():found.end()] = kind
    return kinds


def piece_starts(points: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Where pieces begin: runs of letters, numbers, other signs or blanks.

    One plain space goes with the run that follows it; of several blanks the
    last stands apart when more text follows; an English ending stands alone
    when its apostrophe begins a piece. ``edge`` marks where texts begin.
    """
    kind = character_kinds()[points]
    blank = kind == BLANK
    start = edge.copy()
    after_space, after_blank = points[:-1] == 32, blank[:-1]
    start[1:] |= ~blank[1:] & (kind[1:] != kind[:-1]) & ~after_space
    start[1:] |= blank[1:] & ~after_blank
    start[1:-1] |= blank[1:-1] & after_blank[:-1] & ~blank[2:] & ~edge[2:]
    for i in np.flatnonzero(start & (points == 39)).tolist():
        ahead = points[i + 1:i + 3]
        n = next((len(x) for x in ENDINGS if ahead[:len(x)].tolist() == [ord(c) for c in x]), 0)
        if n and not edge[i + 1:i + 1 + n].any():
            start[i + 1] = False
            if i + 1 + n < len(start):
                start[i + 1 + n] = True
    return start


def first_eight(data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The first eight bytes of each run as one number; ``data`` goes on for eight bytes after the last run."""
    windows = np.ndarray(len(data) - 7, "<u8", buffer=data, strides=(1,))
    return windows[begin] & LOW_BYTES[np.minimum(size, 8)]


def equal_runs(a: np.ndarray, a_begin: np.ndarray, a_size: np.ndarray,
               b: np.ndarray, b_begin: np.ndarray, b_size: np.ndarray) -> np.ndarray:
    """Whether each run of ``a`` equals the run of ``b`` beside it; both go on for eight bytes after the last run."""
    equal = (a_size == b_size) & (first_eight(a, a_begin, a_size) == first_eight(b, b_begin, b_size))
    same = np.flatnonzero(equal & (a_size > 8))
    ends = np.cumsum(a_size[same])
    start = 0
    while start < len(same):  # in blocks, to keep the index arrays small
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + COMPARED, side="right")))
        some = same[start:stop]
        size = a_size[some]
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        differs = a[np.repeat(a_begin[some], size) + inside] != b[np.repeat(b_begin[some], size) + inside]
        if differs.any():
            equal[np.repeat(some, size)[differs]] = False
        start = stop
    return equal


class PieceEncoder:
    """Encodes texts by encoding each different piece once.

    ``encode_pieces`` turns a list of pieces into their ids in a row and the
    number of ids of each. ``special`` lists tokens that are matched as whole
    strings before any splitting. Encoded pieces are remembered up to a bound
    on their ids; then the memory starts anew. They are looked up by a hash,
    and every hit is compared byte by byte, so pieces whose hashes collide still
    get their own ids.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 special: tuple[str, ...] = ()):
        self.encode_pieces, self.special = encode_pieces, special
        self.forget()

    def forget(self) -> None:
        self.hashes, self.row = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # in the order of the hashes
        self.ids, self.n_ids, self.n = np.zeros(1 << 16, np.int32), 0, 0
        self.begin, self.length = np.zeros(1 << 14, np.int32), np.zeros(1 << 14, np.int32)
        # The pieces themselves: all their bytes in a row, and where each begins.
        self.bytes, self.at = np.zeros(1 << 16, np.uint8), np.zeros(1, np.int64)

    def _add(self, pieces: list[str]) -> np.ndarray:
        """Encode pieces and keep them; returns their rows."""
        raw = [p.encode() for p in pieces]
        ends = self.at[-1] + np.cumsum([len(b) for b in raw])
        if ends[-1] + 8 > len(self.bytes):
            self.bytes = np.resize(self.bytes, 2 * int(ends[-1]) + 8)
        self.bytes[self.at[-1]:ends[-1]] = np.frombuffer(b"".join(raw), np.uint8)
        self.at = np.append(self.at, ends)
        ids, lengths = self.encode_pieces(pieces)
        n, total = self.n, self.n_ids + len(ids)
        if total > len(self.ids):
            self.ids = np.resize(self.ids, 2 * total)
        if n + len(pieces) > len(self.begin):
            self.begin = np.resize(self.begin, 2 * (n + len(pieces)))
            self.length = np.resize(self.length, 2 * (n + len(pieces)))
        self.ids[self.n_ids:total] = ids
        self.length[n:n + len(pieces)] = lengths
        self.begin[n:n + len(pieces)] = self.n_ids + np.cumsum(lengths) - lengths
        self.n, self.n_ids = n + len(pieces), total
        return np.arange(n, self.n)

    def remember(self, hashes: np.ndarray, pieces: list[str]) -> np.ndarray:
        """Encode pieces, so that they are found by their hashes from now on."""
        rows, order = self._add(pieces), np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.row = np.insert(self.row, at, rows[order])
        return rows

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin, with the total last."""
        parts, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for some in slices(texts):
            ids, lengths = self._slice(some)
            parts.append(ids)
            counts.append(lengths)
        return np.concatenate(parts), np.cumsum(np.concatenate(counts))

    def _slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, at = utf8(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        text = data.tobytes().decode()
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        at = np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), at)
        edge = np.zeros(len(points), bool)
        edge[at[:-1][at[:-1] < len(points)]] = True
        whole = self._special(text, at)
        for begin, end in whole:
            edge[begin] = True
            edge[end:end + 1] = True
        start = piece_starts(points, edge)
        for begin, end in whole:
            start[begin + 1:end] = False
        starts = np.flatnonzero(start)
        codes, different = pd.factorize(run_hashes(points.astype(np.uint64) + np.uint64(1), starts))
        first = np.empty(len(different), np.int64)
        first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
        at_byte = np.append(np.flatnonzero((data & 0xC0) != 0x80)[starts], len(data))
        begin, size = at_byte[:-1], np.diff(at_byte)
        longer = np.append(data, np.zeros(8, np.uint8))
        alone = ~equal_runs(longer, begin, size, longer, begin[first[codes]], size[first[codes]])
        rows, known = self._rows(text, starts, first, different)
        hits = np.flatnonzero(known)
        wrong = np.zeros(len(different), bool)
        wrong[hits] = ~equal_runs(longer, begin[first[hits]], size[first[hits]], self.bytes,
                                  self.at[rows[hits]], np.diff(self.at)[rows[hits]])
        alone |= wrong[codes]
        rows = rows[codes]
        if alone.any():  # their hashes belong to other pieces: encoded here, found by no hash
            ends = np.append(starts[1:], len(text))
            rows[alone] = self._add([text[starts[i]:ends[i]] for i in np.flatnonzero(alone).tolist()])
        lengths = self.length[rows].astype(np.int64)
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.begin[rows] - ends + lengths, lengths) + np.arange(ends[-1])]
        ends = np.concatenate([[0], ends])
        return ids, np.diff(ends[np.searchsorted(starts, at)])

    def _special(self, text: str, at: np.ndarray) -> list[tuple[int, int]]:
        """Spans of special tokens that lie within one text."""
        found = []
        for token in self.special:
            i = text.find(token)
            while i >= 0:
                j = i + len(token)
                if np.searchsorted(at, i, side="right") == np.searchsorted(at, j, side="left"):
                    found.append((i, j))
                    i = text.find(token, j)
                else:
                    i = text.find(token, i + 1)
        return found

    def _rows(self, text: str, starts: np.ndarray, first: np.ndarray, different: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row under each hash, and whether it was known; the first pieces with new hashes are encoded."""
        if self.n_ids > REMEMBERED_IDS:
            self.forget()
        rows = np.full(len(different), -1)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, different), len(self.hashes) - 1)
            rows = np.where(self.hashes[at] == different, self.row[at], -1)
        known = rows >= 0
        new = np.flatnonzero(~known)
        if len(new):
            ends = np.append(starts[1:], len(text))
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            rows[new] = self.remember(different[new], [text[a:b] for a, b in spans])
        return rows, known
