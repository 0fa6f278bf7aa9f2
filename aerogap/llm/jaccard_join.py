"""Near copies: documents whose sets of five-word shingles are alike.

1. Equal texts form one text with a number of copies.
2. Each text gets 128 MinHash values. Texts that agree in one of 25 bands of
   five values are candidates; at a Jaccard similarity of 0.8 a pair fails to
   become one in 1 of 20,000 cases.
3. The MinHash values of a pair are compared step by step. After each step the
   pair is dropped if, by the matches so far, the probability that it reaches
   the threshold is below a tolerance.
4. The shingle sets of the remaining pairs are compared exactly.

Pairs exist only inside tasks: each is handled in the first band in which its
texts agree, and tasks return rows per text. A large bucket is cut into blocks
that are compared two at a time, so that no task gets more than two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogap.llm.components import components
from aerogap.llm.storage import stored
from aerogap.llm.text import shingles, slices

VALUES, BAND, BANDS, STEP = 128, 5, 25, 16
BLOCK = 256
PAIRS = 1 << 17
_FACTORS = np.random.default_rng(7).integers(1, 2**63, VALUES).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def minhash(n: int) -> Callable:
    """A column function: the MinHash values of a text's ``n``-word shingles; null without words."""
    @F.arrow_udf("binary")
    def values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = []
            for some in slices(texts):
                hashes, at = shingles(some, n)
                full = np.flatnonzero(np.diff(at))
                least = np.zeros((len(some), VALUES), np.uint32)
                for k in range(VALUES if len(full) else 0):
                    least[full, k] = np.minimum.reduceat((hashes * _FACTORS[k]) >> np.uint64(32), at[full])
                parts += [row.tobytes() if some else None for row, some in zip(least, np.diff(at) > 0, strict=True)]
            yield pa.array(parts, pa.binary())

    return values


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """By number of compared values: the fewest matches with which a pair may still reach the threshold.

    With every similarity equally likely beforehand, the probability that it
    is at least t after m matches of n is that of at most m successes in n + 1
    trials of probability t.
    """
    needed = []
    for n in range(VALUES + 1):
        below, m = 0.0, -1
        while below < tolerance and m < n:
            m += 1
            below += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return needed


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """Sorted rows in frames of whole groups, each frame with a bounded number of pairs."""
    rest = pd.DataFrame()
    for batch in batches:
        rows = pd.concat([rest, batch.to_pandas()], ignore_index=True)
        for frame, last in _cut(rows):
            if last:
                rest = frame
            else:
                yield frame
    if len(rest):
        yield rest


def _cut(rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, bool]]:
    key = rows[["bucket", "i", "j"]].to_numpy()
    starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(1)]) if len(rows) else np.zeros(0, int)
    sizes = np.diff(np.append(starts, len(rows)))
    work, begin = 0, 0
    for start, size in zip(starts.tolist(), sizes.tolist(), strict=True):
        if work and work + size * size > PAIRS or start == starts[-1]:
            if start > begin:
                yield rows.iloc[begin:start].reset_index(drop=True), False
            work, begin = 0, start
        work += size * size
    if len(rows):
        yield rows.iloc[begin:].reset_index(drop=True), True


def candidate_pairs(rows: pd.DataFrame, needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group that may reach the threshold and agree in no earlier band."""
    key = rows[["bucket", "i", "j"]].to_numpy()
    starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(1)])
    ends = np.repeat(np.append(starts[1:], len(rows)), np.diff(np.append(starts, len(rows))))
    after = ends - np.arange(len(rows)) - 1
    a = np.repeat(np.arange(len(rows)), after)
    b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(after) - after, after)
    own = rows["own"].to_numpy()
    here = (key[a, 1] == key[a, 2]) | (own[a] != own[b])
    a, b = a[here], b[here]
    value = np.frombuffer(b"".join(rows["least"]), np.uint32).reshape(len(rows), VALUES)
    matches = np.zeros(len(a), np.int64)
    for k in range(0, VALUES, STEP):
        matches += (value[a, k:k + STEP] == value[b, k:k + STEP]).sum(1)
        alive = matches >= needed[k + STEP]
        a, b, matches = a[alive], b[alive], matches[alive]
    banded = value[:, :BAND * BANDS].reshape(len(rows), BANDS, BAND)
    band, first = rows["band"].to_numpy(), np.ones(len(a), bool)
    for k in range(BANDS):
        first &= (band[a] <= k) | ~(banded[a, k] == banded[b, k]).all(1)
    return a[first], b[first]


def shared_counts(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many elements each pair of sets shares."""
    if len(a) <= 2 * len(sets):
        return np.array([len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                         for x, y in zip(a.tolist(), b.tolist(), strict=True)], np.int64)
    codes, different = pd.factorize(np.concatenate(sets))
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.flatnonzero(np.bincount(codes) > 1)
    place = np.full(len(different), -1)
    place[common] = np.arange(len(common))
    column, shared = place[codes], np.zeros((len(sets), len(sets)), np.float64)
    for k in range(0, len(common), 4096):
        here = (column >= k) & (column < k + 4096)
        has = np.zeros((len(sets), min(4096, len(common) - k)), np.float32)
        has[owner[here], column[here] - k] = 1
        shared += has @ has.T
    return shared[a, b].astype(np.int64)


def _links(rows: pd.DataFrame, needed: list[int], n: int, threshold: float) -> pd.DataFrame:
    """The rows of texts with links: how many documents they link to, and the least text they hang together with."""
    a, b = candidate_pairs(rows, needed)
    different, row_text = np.unique(rows["text_id"].to_numpy(object), return_inverse=True)
    first = np.empty(len(different), np.int64)
    first[row_text] = np.arange(len(rows))
    hashes, at = shingles(pa.array(rows["text"].iloc[first], pa.large_string()), n)
    sets = [np.unique(hashes[x:y]) for x, y in zip(at[:-1], at[1:], strict=True)]
    group = rows.groupby(["bucket", "i", "j"], sort=False).ngroup().to_numpy()[a]
    linked = np.zeros(len(a), bool)
    for begin, end in zip(*(lambda s: (s, np.append(s[1:], len(a))))(
            np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(a) else np.zeros(0, int)), strict=True):
        x, y = row_text[a[begin:end]], row_text[b[begin:end]]
        used, local = np.unique(np.concatenate([x, y]), return_inverse=True)
        own = [sets[k] for k in used]
        size = np.array([len(s) for s in own])
        p, q = local[:len(x)], local[len(x):]
        both = shared_counts(own, p, q)
        linked[begin:end] = both / (size[p] + size[q] - both) >= threshold
    a, b = a[linked], b[linked]
    copies = rows["copies"].to_numpy()
    links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    root = np.arange(len(rows))
    while True:  # the least row that each hangs together with
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = least[least]
        if (least == root).all():
            break
        root = least
    out = pd.DataFrame({"text_id": rows["text_id"], "links": links.astype(np.int64),
                        "root": rows["text_id"].to_numpy()[root]})
    return out[links > 0]


def near_copies(df: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5,
                threshold: float = 0.8, tolerance: float = 1e-5) -> DataFrame:
    """``df`` with ``class_id``, ``n_links`` and ``keep``.

    Rows are linked if their texts are equal or the Jaccard similarity of their
    ``n``-word shingles is at least ``threshold``; a text of fewer words is one
    shingle. ``n_links`` counts a row's links, ``class_id`` is the least key
    among the rows that hang together by links, and ``keep`` is true for one
    row of each class (for several if they repeat the same key and text).
    Rows whose text is null or has no words have no links and are kept; their
    class is their own key.
    """
    text_id = F.unhex(F.md5(F.col(text).cast("binary")))
    body = df.select(F.col(key).alias("key"), F.col(text).alias("text"), text_id.alias("text_id"))
    texts = stored(
        body.select("key", "text_id", minhash(n)("text").alias("least")).filter("least IS NOT NULL")
        .groupBy("text_id").agg(F.first("least").alias("least"), F.count("*").alias("copies"),
                                F.min("key").alias("first_key")), "near-texts")
    bands = texts.select("text_id", F.posexplode(F.array(*(
        F.xxhash64(F.lit(k), F.substring("least", 4 * BAND * k + 1, 4 * BAND)) for k in range(BANDS))))
        .alias("band", "bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = (bands.join(shared, "bucket")
               .withColumn("own", F.pmod(F.xxhash64("text_id"), blocks).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .select("bucket", "band", "text_id", "own", F.least("own", "other").alias("i"),
                       F.greatest("own", "other").alias("j"))
               .join(texts.select("text_id", "least", "copies"), "text_id"))
    needed = least_matches(threshold, tolerance)

    def may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            a, b = candidate_pairs(rows, needed)
            if len(a):
                yield pa.RecordBatch.from_pandas(rows.iloc[np.union1d(a, b)], preserve_index=False)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            found = _links(rows, needed, n, threshold)
            if len(found):
                yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    grouped = ("bucket", "i", "j")
    likely = stored(members.repartition(*grouped).sortWithinPartitions(*grouped)
                    .mapInArrow(may_link, members.schema), "near-likely")
    bodies = (body.select("text_id", "text").join(likely.select("text_id").distinct(), "text_id", "left_semi")
              .groupBy("text_id").agg(F.first("text").alias("text")))
    found = stored(likely.join(bodies, "text_id").repartition(*grouped).sortWithinPartitions(*grouped)
                   .mapInArrow(link, "text_id binary, links long, root binary"), "near-links")
    links = found.groupBy("text_id").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("text_id").alias("u"), F.col("root").alias("v")))
    classes = (texts.drop("least").join(links, "text_id", "left")
               .join(roots.withColumnRenamed("node", "text_id"), "text_id", "left")
               .withColumn("root", F.coalesce("root", "text_id")))
    first = classes.groupBy("root").agg(F.min(F.struct("first_key", "text_id")).alias("first"))
    classes = stored(classes.join(first, "root").select(
        "text_id", F.col("first.first_key").alias("class_id"), F.col("first.text_id").alias("first_text"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "near-classes")
    classes = classes.select(*(F.col(c).alias(f"_{c}") for c in classes.columns))
    alone = F.col("_first_text").isNull()
    added = {"class_id": F.when(alone, F.col(key)).otherwise(F.col("_class_id")),
             "n_links": F.coalesce("_n_links", F.lit(0)),
             "keep": alone | (F.col("_own_text") == F.col("_first_text")) & F.col(key).eqNullSafe(F.col("_class_id"))}
    return (df.withColumn("_own_text", text_id).join(classes, F.col("_own_text") == F.col("_text_id"), "left")
            .select(*(c for c in df.columns if c not in added), *(v.alias(k) for k, v in added.items())))
