"""A quality score from the words of a text: logistic regression on hashed n-grams.

Features are single words and pairs of neighbours, hashed into a table of
weights; words are runs of letters and digits or runs of other signs, and a
pair of equal words counts as one feature whatever the word. The weights are
fitted with follow-the-regularised-leader updates, which keep rare and useless
features at zero. A text's score is the sparse dot product of its feature
counts with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogap.llm.text import mixed, run_hashes, slices, utf8

# The model is fitted on this many labelled rows at most.
SAMPLE_ROWS = 10_000
BUCKETS = 1 << 18
RATE, SMOOTH, L1, L2, PASSES = 0.5, 1.0, 0.05, 0.1, 3

_KIND = np.full(256, 2, np.uint8)  # 0 blank, 1 letters and digits, 2 other signs
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features in a row, and where each text's begin."""
    data, at = utf8(texts)
    kind = _KIND[data]
    begins = np.ones(len(data), bool)
    begins[1:] = kind[1:] != kind[:-1]
    begins[at[:-1][at[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    word = run_hashes(data.astype(np.uint64) + np.uint64(1), starts)
    real = kind[starts] > 0
    word, where = word[real], np.concatenate([[0], np.cumsum(real)])[np.searchsorted(starts, at)]
    following = np.roll(word, -1)
    pair = np.where(word == following, np.uint64(1), mixed(word * np.uint64(3) + following))
    last = where[1:][np.diff(where) > 0] - 1
    pair[last] = word[last]
    both = np.stack([word, pair], axis=1).ravel()
    return (both % np.uint64(BUCKETS)).astype(np.int64), 2 * where


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class Leader:
    """Follow-the-regularised-leader state: gradient sums and squared sums per weight."""

    def __init__(self):
        self.z, self.n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((SMOOTH + np.sqrt(n)) / RATE + L2), 0.0)

    def learn(self, at: np.ndarray, value: np.ndarray, label: float) -> None:
        weight = self.weights(at)
        gradient = (_sigmoid(weight @ value) - label) * value
        grown = self.n[at] + gradient**2
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(self.n[at])) / RATE * weight
        self.n[at] = grown


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        labels = batch["label"].to_numpy()
        done = 0
        for some in slices(batch["text"]):
            buckets, at = features(some)
            for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                where, count = np.unique(buckets[a:b], return_counts=True)
                rows.append((np.append(where, BUCKETS), np.append(count / max(1, b - a) ** 0.5, 1.0), labels[done]))
                done += 1
    model, order = Leader(), np.random.default_rng(5)
    for _ in range(PASSES):
        for k in order.permutation(len(rows)).tolist():
            model.learn(*rows[k])
    yield pa.record_batch({"weights": pa.array([model.weights().astype(np.float32).tobytes()], pa.binary())})


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "quality") -> Broadcast:
    """Weights fitted on up to about SAMPLE_ROWS labelled documents, shared with all tasks.

    Rows without a label or key are left out; the sample is taken by the hash
    of the key, so that reruns agree. Null texts count as empty. Without labelled rows every
    score is 0.5.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).dropna().distinct()
    share = min(1.0, SAMPLE_ROWS / max(1, known.count()))
    sample = known.filter(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share * (1 << 30))
    rows = (documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .join(F.broadcast(sample), "key").orderBy(F.xxhash64("key", "text"), "label").coalesce(1))
    fitted = rows.select("text", "label").mapInArrow(_fitted, "weights binary").head()
    weights = fitted["weights"] if fitted else bytes(4 * (BUCKETS + 1))
    return documents.sparkSession.sparkContext.broadcast(weights)


def score(text: Column | str, model: Broadcast) -> Column:
    """The probability (0 to 1) that a text has label 1; null and empty texts get that of no features."""
    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.frombuffer(model.value, np.float32).astype(np.float64)
        for texts in batches:
            parts = [np.zeros(0)]
            for some in slices(texts):
                buckets, at = features(some)
                sums = np.concatenate([[0.0], np.cumsum(weights[buckets])])[at]
                parts.append(_sigmoid(np.diff(sums) / np.maximum(1, np.diff(at)) ** 0.5 + weights[-1]))
            yield pa.array(np.concatenate(parts), pa.float64())

    return scores(text)
