"""Vectorised access to the words of Arrow string columns.

Python tasks get texts as Arrow arrays. These helpers find and hash all words
of a batch with array operations on its UTF-8 bytes, in slices of bounded
size, so that no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Words are runs of characters other than blank, tab, line feed, vertical tab,
# form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"

SLICE_BYTES = 1 << 20
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[list(BLANKS.encode())] = True
_PERIOD = 1 << 16
_POWERS = np.cumprod(np.full(_PERIOD, 0x9E3779B97F4A7C15, np.uint64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins and the last ends; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Runs of texts of about ``most`` bytes; a longer text stands alone."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, at = utf8(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(at, at[start] + most, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield texts.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()  # else a worker keeps what its largest batch took


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``values``; runs begin at ``starts``, the first at 0; zeros don't count."""
    lengths = np.diff(np.append(starts, len(values)))
    place = (np.arange(len(values)) - np.repeat(starts, lengths)) & (_PERIOD - 1)
    return mixed(np.add.reduceat(values * _POWERS[place], starts))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word, with the total last."""
    data, at = utf8(texts)
    blank = _IS_BLANK[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    edges = at[:-1][at[:-1] < len(data)]
    begins[edges] = ~blank[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    values = np.where(blank, 0, data.astype(np.uint64) + np.uint64(1)).astype(np.uint64)[starts[0]:]
    return run_hashes(values, starts - starts[0]), np.searchsorted(starts, at)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` words; the i-th begins at word i."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        out += words[k:len(words) - n + 1 + k] * _POWERS[k]
    return mixed(out)


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n``-word shingles of each text, and where each text's begin.

    A text of fewer words has one shingle of all its words; a text without
    words has none.
    """
    words, at = word_hashes(texts)
    counts = np.diff(at)
    grams = gram_hashes(words, n)
    inside = np.ones(len(words), bool)
    text_of = np.repeat(np.arange(len(counts)), counts)
    last = at[1:][text_of] - np.arange(len(words))
    inside = last >= n
    short = np.flatnonzero((counts > 0) & (counts < n))
    out = np.zeros(len(words), np.uint64)
    out[:len(grams)] = grams
    for t in short:
        whole = words[at[t]:at[t + 1]]
        out[at[t]] = mixed((whole * _POWERS[:len(whole)]).sum(keepdims=True) + np.uint64(len(whole)))[0]
        inside[at[t]] = True
    kept = np.maximum(counts - n + 1, (counts > 0).astype(np.int64))
    return out[inside], np.concatenate([[0], np.cumsum(kept)])
