"""Byte-pair encoding and decoding of a text column.

A piece of text starts as one symbol per byte. A segment tree holds, for each
symbol, the rank of the merge with its right neighbour; its root yields the
leftmost merge of the lowest rank. A merge changes three leaves and the nodes
above them, and merging ends when the root holds no rank. The trees of many
pieces are kept in one array and updated together.

Ids are kept packed, as little-endian unsigned 32-bit integers in a binary
column. A null text counts as empty; an empty text has no ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from aerogap.llm.pretokens import PieceEncoder
from aerogap.llm.text import slices
from aerogap.llm.worker import kept

NONE = np.iinfo(np.int64).max
CELLS = 1 << 21


def read_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Share the tokenizer file (a few MB) with all tasks; by default the one in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in the vocabulary's strings."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeTrees:
    """The vocabulary and merges of a byte-level BPE tokenizer."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocab, signs = parts["model"]["vocab"], byte_signs()
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        strings = {i: bytes(signs[c] for c in s) for s, i in vocab.items() if s not in self.added}
        strings |= {i: s.encode() for s, i in self.added.items()}
        self.strings = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self.of_byte = np.zeros(256, np.int64)
        for sign, byte in signs.items():
            self.of_byte[byte] = vocab[sign]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.byte_rank = self.rank(np.repeat(self.of_byte, 256), np.tile(self.of_byte, 256))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, NONE for pairs without one."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and the number of ids of each."""
        raw = [p.encode() for p in pieces]
        size = np.array([len(b) for b in raw])
        width = 2 ** np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64)
        added = np.array([p in self.added for p in pieces])
        order = [np.flatnonzero(added)]
        parts = [np.array([self.added[pieces[i]] for i in order[0].tolist()], np.int64)]
        lengths = added.astype(np.int64)
        for w in np.unique(width[~added]).tolist():
            same, step = np.flatnonzero((width == w) & ~added), max(1, CELLS // w)
            for k in range(0, len(same), step):
                some = same[k:k + step]
                ids, lengths[some] = self._merge([raw[i] for i in some.tolist()], size[some], w)
                order.append(some)
                parts.append(ids)
        at, begin = np.concatenate(order), np.empty(len(raw), np.int64)
        begin[at] = np.cumsum(lengths[at]) - lengths[at]
        ends = np.cumsum(lengths)
        return np.concatenate(parts)[np.repeat(begin - ends + lengths, lengths) + np.arange(lengths.sum())], lengths

    def _merge(self, raw: list[bytes], size: np.ndarray, w: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces of at most ``w`` bytes, ``w`` a power of 2."""
        n = len(raw)
        data = np.frombuffer(b"".join(b.ljust(w, b"\0") for b in raw), np.uint8).reshape(n, w).astype(np.int64)
        column = np.arange(w)
        alive = column < size[:, None]
        symbol = self.of_byte[data].ravel()
        tree = np.full((n, 2 * w), NONE)
        if w > 1:
            rank = self.byte_rank[(data[:, :-1] << 8) | data[:, 1:]]
            tree[:, w:-1] = np.where(alive[:, 1:] & (rank < NONE), rank * w + column[:-1], NONE)
            level = w
            while level > 1:
                tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
                level //= 2
        alive, tree = alive.ravel(), tree.ravel()
        after = np.tile(column + 1, n)  # the next symbol's place, w or more at the end
        before = np.tile(column - 1, n)
        ends = size
        row = np.flatnonzero(tree[1::2 * w] < NONE) if w > 1 else np.zeros(0, np.int64)
        while len(row):
            best = tree[row * 2 * w + 1]
            place = best % w
            at = row * w + place
            gone = after[at]
            new = self.made[best // w]
            symbol[at] = new
            alive[row * w + gone] = False
            follow = after[row * w + gone]
            after[at] = follow
            more = follow < ends[row]
            before[(row * w + follow)[more]] = place[more]
            right = np.full(len(row), NONE)
            right[more] = self._leaf(new[more], symbol[(row * w + follow)[more]], place[more], w)
            prior = before[at]
            has = prior >= 0
            left = self._leaf(symbol[(row * w + prior)[has]], new[has], prior[has], w)
            base = row * 2 * w + w
            tree[base + gone] = NONE
            tree[base + place] = right
            tree[(base + prior)[has]] = left
            root = np.concatenate([row, row, row[has]]) * 2 * w
            node = np.concatenate([place, gone, prior[has]]) + w
            while node[0] > 1:
                node >>= 1
                child = root + 2 * node
                tree[root + node] = np.minimum(tree[child], tree[child + 1])
            row = row[tree[row * 2 * w + 1] < NONE]
        return symbol[alive], alive.reshape(n, w).sum(1)

    def _leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, w: int) -> np.ndarray:
        rank = self.rank(left, right)
        return np.where(rank < NONE, np.where(rank < NONE, rank, 0) * w + place, NONE)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.strings.__getitem__, ids.tolist()))


def _shared(tokenizer: Broadcast) -> tuple[MergeTrees, PieceEncoder]:
    """Build the tables once per Python process."""
    def build() -> tuple[MergeTrees, PieceEncoder]:
        trees = MergeTrees(tokenizer.value)
        return trees, PieceEncoder(trees.encode_pieces, tuple(trees.added))

    return kept("merge trees", hash(tokenizer.value), build)


def packed(values: np.ndarray, at: np.ndarray) -> pa.Array:
    """A binary array of which each element holds the bytes of ``values`` between two offsets."""
    raw = values.astype("<u4")
    return pa.Array.from_buffers(pa.large_binary(), len(at) - 1,
                                 [None, pa.py_buffer((at * 4).astype(np.int64)), pa.py_buffer(raw)])


def encode(text: Column | str, tokenizer: Broadcast) -> Column:
    """The packed token ids of a text column."""
    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _shared(tokenizer)[1]
        for texts in batches:
            yield packed(*encoder.encode(texts)).cast(pa.binary())

    return ids(text)


def decode(ids: Column | str, tokenizer: Broadcast) -> Column:
    """The text of a column of packed ids; bytes that form no character become U+FFFD."""
    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = _shared(tokenizer)[0]
        for rows in batches:
            yield pa.array([trees.decode(np.frombuffer(b.as_py() or b"", "<u4")).decode(errors="replace")
                            for b in rows], pa.string())

    return text(ids)


def round_trip(text: Column | str, tokenizer: Broadcast) -> Column:
    """A struct of the packed ``ids`` of a text column and the ``text`` decoded from them."""
    @F.arrow_udf("ids binary, text string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees, encoder = _shared(tokenizer)
        for texts in batches:
            coded, decoded = [pa.array([], pa.binary())], [pa.array([], pa.string())]
            for some in slices(texts):
                ids, at = encoder.encode(some)
                coded.append(packed(ids, at).cast(pa.binary()))
                decoded.append(pa.array([trees.decode(ids[a:b]).decode(errors="replace")
                                         for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)], pa.string()))
            yield pa.StructArray.from_arrays([pa.concat_arrays(coded), pa.concat_arrays(decoded)], ["ids", "text"])

    return both(text)


def checked(text: Column | str, tokenizer: Broadcast) -> Column:
    """A struct of the packed ``ids`` of a text column and ``exact``, whether they decode to the text itself."""
    @F.arrow_udf("ids binary, exact boolean")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees, encoder = _shared(tokenizer)
        for texts in batches:
            coded, exact = [pa.array([], pa.binary())], []
            for some in slices(texts):
                ids, at = encoder.encode(some)
                coded.append(packed(ids, at).cast(pa.binary()))
                exact += [trees.decode(ids[a:b]) == (t.as_py() or "").encode()
                          for a, b, t in zip(at[:-1].tolist(), at[1:].tolist(), some, strict=True)]
            yield pa.StructArray.from_arrays([pa.concat_arrays(coded), pa.array(exact, pa.bool_())], ["ids", "exact"])

    return both(text)


def n_ids(ids: Column | str) -> Column:
    """The number of ids in a packed column."""
    return (F.octet_length(ids) / 4).cast("long")
