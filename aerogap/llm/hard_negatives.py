"""Hard negatives for contrastive training, by the threshold algorithm.

For an anchor, its best-scoring rows of the same label are positives. Hard
negatives of a positive are rows of other labels that score nearly as high as
it does, but not so high that they may be unlabelled positives.

Rows are dealt to shards of bounded size. A shard keeps one list of its rows per
dimension, sorted by that component. For an anchor, the lists are read side by
side from the end that its sign favours; every row met is scored in full. No row
that is still unread can score above the sum of the anchor's products with the
components read last. Reading stops once that threshold lies strictly below the
last score wanted. Shards stay where they are, and anchors pass through them in
batches, so memory depends on neither the number of rows nor that of anchors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerogap.llm.expressions import finite
from aerogap.llm.storage import stored

SHARD, FIRST_READ = 8192, 256
# Products of larger components could overflow; their vectors take no part.
LARGEST = float(1 << 20)
FOUND = "id long, anchor long, positive_id long, positive_score long, other long, score long"


class SortedLists:
    """The rows of a shard, and for each dimension their order by that component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T)
        self.floats, self.reach = vectors.astype(float), np.abs(vectors).max(0)

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Inner products; by way of floats where these hold every sum exactly."""
        if int(self.reach @ np.abs(anchor)) < 1 << 53:
            return ((self.floats @ anchor)[rows] if 2 * len(rows) > len(self.ids) else self.floats[rows] @ anchor).astype(np.int64)
        return self.vectors[rows] @ anchor

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]],
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, from lowest to highest, its first ``k`` allowed rows and their scores.

        Higher scores come first, ties by the smaller id.
        """
        dims, n = self.order.shape
        falling = anchor >= 0
        unread, scores = np.ones(n, bool), np.zeros(n, np.int64)
        open_windows, begin, step = [w for w in windows if w[0] <= w[1]], 0, FIRST_READ
        while open_windows and begin < n:
            end = min(n, begin + step)
            met = np.zeros(n, bool)
            met[self.order[:, begin:end][~falling]] = True
            met[self.order[:, n - end:n - begin][falling]] = True
            new = np.flatnonzero(met & unread)
            unread[new] = False
            scores[new] = self.scores(new, anchor)
            if not unread.any():
                break
            last = np.where(falling, self.order[:, n - end], self.order[:, end - 1])
            threshold = int(self.vectors[last, np.arange(dims)] @ anchor)
            above = np.sort(scores[~unread & allowed & (scores > threshold)])
            open_windows = [(low, high) for low, high in open_windows if threshold >= low and np.searchsorted(
                above, high, side="right") - np.searchsorted(above, low) < k]
            begin, step = end, 2 * step
        known = allowed & ~unread
        return [self._first(scores, known & (scores >= low) & (scores <= high), k) for low, high in windows]

    def _first(self, scores: np.ndarray, among: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.flatnonzero(among)
        if len(rows) > k:
            rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
        rows = rows[np.lexsort((self.ids[rows], -scores[rows]))][:k]
        return self.ids[rows], scores[rows]


def _pass_through(k: int, window: tuple[int, int] | None):
    """Answers a partition's anchors; ``window`` gives the shares of a positive's score, in percent, for negatives."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, lists = None, [], None
        for batch in batches:
            shards, asks, *columns = (batch[c].to_numpy(zero_copy_only=False) for c in ("shard", "asks", "id", "anchor", "label"))
            out = []
            ends = [*(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)] if len(shards) else []
            for a, b in zip([0, *ends], ends, strict=False):
                if shards[a] != shard:
                    shard, parts, lists = shards[a], [], None
                vectors = batch["vector"].slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
                middle = a + int(np.count_nonzero(~asks[a:b].astype(bool)))
                if middle > a:
                    parts.append((columns[0][a:middle], columns[2][a:middle], vectors[:middle - a]))
                if middle < b and parts and lists is None:
                    lists = SortedLists(*(np.concatenate(p) for p in zip(*parts, strict=True)))
                for i in range(middle, b) if lists else ():
                    out += _answer(lists, [int(c[i]) for c in columns], vectors[i - a], batch["positives"][i].as_py(), k, window)
            values = zip(*out, strict=True) if out else [[]] * 6
            yield pa.record_batch({f.split()[0]: pa.array(v, pa.int64()) for f, v in zip(FOUND.split(", "), values, strict=True)})

    return search


def _answer(lists: SortedLists, row: list[int], vector: np.ndarray, positives: list[dict] | None, k: int,
            window: tuple[int, int] | None) -> list[tuple]:
    own, anchor, label = row
    if window is None:
        every = np.iinfo(np.int64).max
        asked, allowed, windows = [(None, None)], (lists.labels == label) & (lists.ids != own), [(-every, every)]
    else:
        asked, allowed = [(p["id"], p["score"]) for p in positives], lists.labels != label
        windows = [(-(-window[0] * s // 100), window[1] * s // 100) for _, s in asked]
    return [(own, anchor, *p, i, s) for p, (ids, scores) in zip(asked, lists.best(vector, allowed, windows, k), strict=True)
            for i, s in zip(ids.tolist(), scores.tolist(), strict=True)]


def _search(rows: DataFrame, asked: DataFrame, shards: int, k: int, window: tuple[int, int] | None = None) -> DataFrame:
    """What each shard finds for all of ``asked``. Within a shard, rows come before the anchors that pass through."""
    none = F.lit(None).cast("array<struct<id:long,score:long>>")
    columns = ("part", "asks", "id", "anchor", "label", "vector", "positives")
    kept = rows.withColumns({"asks": F.lit(False), "positives": none,
                             "part": F.pmod(F.xxhash64("id", "anchor"), F.lit(shards)).cast("int")})
    passing = asked.withColumns({"asks": F.lit(True), "part": F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))})
    # Vectors only meet those of their own length.
    both = kept.select(*columns).union(passing.select(*columns)).withColumn(
        "shard", F.size("vector").cast("long") * shards + F.col("part"))
    return both.repartitionById(shards, "part").sortWithinPartitions("shard", "asks").mapInArrow(_pass_through(k, window), FOUND)


def _first(found: DataFrame, k: int, *by: str) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "other")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(df: DataFrame, asks: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                   key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256) -> DataFrame:
    """Up to ``negatives`` hard negatives for each of the ``positives`` best rows of each row for which ``asks`` holds.

    Components x count as floor(scale * x), and a row's score is its inner
    product with the anchor. A negative has another label and a score within
    the ``window``, in percent of the positive's score; a positive with a score
    below zero has none. Ties go to the smaller key.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Rows without key or label take no part, nor do vectors
    that are null, empty or hold null, non-finite or very large components.
    Repeated rows count once. If a key has several different rows, each is an
    anchor of its own and no positive of another.
    """
    whole = F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long"))
    fine = F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & finite(vector, LARGEST)
    rows = df.filter(fine).select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                                  whole.alias("vector"), asks.alias("asks")).distinct()
    rows = stored(rows.withColumn("anchor", F.xxhash64("label", "vector")), "labelled-vectors")
    shards = max(1, math.ceil(rows.count() / SHARD))
    asked = rows.filter("asks")
    near = _first(_search(rows, asked.withColumn("positives", F.lit(None).cast("array<struct<id:long,score:long>>")),
                          shards, positives), positives, "id", "anchor")
    best = stored(near.groupBy("id", "anchor").agg(F.collect_list(F.struct(F.col("other").alias("id"), "score"))
                                                   .alias("positives")), "positives")
    hard = _first(_search(rows, asked.join(best, ["id", "anchor"]), shards, negatives, window), negatives,
                  "id", "anchor", "positive_id")
    return hard.select(F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"),
                       "positive_score", F.col("score").alias("negative_score"))
