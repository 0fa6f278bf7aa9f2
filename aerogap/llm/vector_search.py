"""Exact search for the vectors with the highest inner products.

Vectors are dealt to shards of bounded size, each with a KD-tree: median splits
along the widest side, and for every node the tight box around its vectors. The
highest product that a box allows bounds all vectors in it. A query visits
nodes from the highest bound down and ends when no box can beat its k-th score.
It searches its own shard first; the k-th score found there goes along to all
others.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerogap.llm.storage import stored

SHARD, QUERIES, LEAF = 8192, 1024, 128


class BoxTree:
    """A KD-tree over integer vectors; node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        depth = max(0, math.ceil(math.log2(max(1, len(ids)) / LEAF)))
        order, self.members = np.arange(len(ids)), [None] * (2 ** (depth + 1) - 1)
        self.low = np.zeros((len(self.members), vectors.shape[1]), np.int64)
        self.high = self.low.copy()
        todo = [(0, order)]
        while todo:
            node, rows = todo.pop()
            box = vectors[rows]
            self.low[node], self.high[node] = box.min(0), box.max(0)
            if 2 * node + 2 < len(self.members):
                side = int(np.argmax(self.high[node] - self.low[node]))
                middle = len(rows) // 2
                rows = rows[np.argpartition(box[:, side], middle)]
                todo += [(2 * node + 1, rows[:middle]), (2 * node + 2, rows[middle:])]
            else:
                self.members[node] = ids[rows], box
        self.first_leaf = 2**depth - 1

    def search(self, own: int, query: np.ndarray, k: int, least: float) -> list[tuple[int, int]]:
        """Up to ``k`` pairs of score and id, of at least the score ``least``, not counting ``own``."""
        bound = np.maximum(self.low * query, self.high * query).sum(1).tolist()
        best: list[tuple[int, int]] = []  # a heap with the worst of the best first
        todo = [(-bound[0], 0)]
        while todo and -todo[0][0] >= least:
            node = heapq.heappop(todo)[1]
            if node < self.first_leaf:
                for child in (2 * node + 1, 2 * node + 2):
                    if bound[child] >= least:
                        heapq.heappush(todo, (-bound[child], child))
                continue
            ids, vectors = self.members[node]
            scores = vectors @ query
            for i in np.flatnonzero((scores >= least) & (ids != own)).tolist():
                found = (int(scores[i]), -int(ids[i]))
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
            if len(best) == k:
                least = max(least, best[0][0])
        return [(score, -i) for score, i in best]


def _search(k: int):
    columns = {"query_id": pa.int64(), "query": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}

    def search(group: pa.Table) -> pa.Table:
        vectors = group["vector"].combine_chunks()
        matrix = vectors.flatten().to_numpy().reshape(len(group), -1)
        ids, asks = group["id"].to_numpy(), group["asks"].to_numpy().astype(bool)
        rows = []
        if asks.any() and not asks.all():
            tree = BoxTree(ids[~asks], matrix[~asks])
            least, hashed = group["least"].to_numpy(), group["query"].to_numpy()
            for i in np.flatnonzero(asks).tolist():
                start = -math.inf if math.isnan(least[i]) else least[i]
                rows += [(int(ids[i]), int(hashed[i]), v, s) for s, v in tree.search(ids[i], matrix[i], k, start)]
        parts = zip(*rows, strict=True) if rows else ([],) * 4
        return pa.table({n: pa.array(x, t) for (n, t), x in zip(columns.items(), parts, strict=True)})

    return search


def top_products(df: DataFrame, asks: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding",
                 scale: int = 1024) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` best rows for each row for which ``asks`` holds.

    Components x count as floor(scale * x). Ties go to the smaller key. Vectors
    that are null, empty or hold null or non-finite components take no part,
    nor do rows without a key; vectors meet only those of their own length.
    Repeated rows count once; if a key has several different vectors, each is
    searched for, and none is found for its own key.
    """
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long"))
    rows = df.filter(F.col(key).isNotNull() & (F.size(vector) > 0) & fine).select(
        F.col(key).cast("long").alias("id"), whole.alias("vector"), asks.alias("asks")).distinct()
    rows = stored(rows.withColumns({"length": F.size("vector"), "query": F.xxhash64("vector")}), "vectors")
    counts = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).head()
    shards, blocks = max(1, math.ceil(counts["n"] / SHARD)), max(1, math.ceil(counts["q"] / QUERIES))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")
    columns = ("length", "shard", "block", "id", "vector", "query", "asks", "least")
    points = (rows.withColumns({"shard": shard, "asks": F.lit(False), "least": F.lit(None).cast("double"),
                                "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))}).select(*columns))
    asked = rows.filter("asks").withColumns({"own": shard, "block": block})
    output = "query_id long, query long, vec_id long, score long"

    def found(queries: DataFrame) -> DataFrame:
        return points.union(queries.select(*columns)).groupBy("length", "shard", "block").applyInArrow(_search(k), output)

    near = stored(found(asked.withColumns({"shard": F.col("own"), "least": F.lit(None).cast("double")})), "near-scores")
    least = near.groupBy("query_id", "query").agg(
        F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least")).withColumnRenamed("query_id", "id")
    far = (asked.join(least, ["id", "query"], "left")
           .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).filter("shard <> own"))
    every = near.union(found(far)) if shards > 1 else near
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return every.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
