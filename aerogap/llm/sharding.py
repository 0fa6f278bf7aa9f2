"""Shards of nearly equal bytes from groups that must stay whole, by Karmarkar-Karp differencing.

A partial partition holds a number of bytes for each shard. To begin with, each
item is one, with all its bytes in one shard. The two partial partitions of the
largest spread are combined again and again, the fullest shard of one with the
emptiest of the other, so that their differences cancel out; one is left.

Items are bundles of whole groups: groups are dealt to bundles by hash, and a
group that outweighs a bundle's fair share is an item by itself. There are at
most twice as many items as bundles, however many documents there are.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerogap.llm.storage import stored

BUNDLES = 1 << 13
# Rows are numbered in cells of about this many.
CELL = 1 << 12


def balance(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, such that the shards' sums differ as little as differencing can make them."""
    if not sizes:
        return []
    heap, joined = [], []  # joined: for each combination its two parts, and which shard of the second each takes
    for i, size in enumerate(sizes):
        heap.append((-size, i, np.array([0] * (shards - 1) + [size])))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a, first), (_, b, second) = heapq.heappop(heap), heapq.heappop(heap)
        total = first + second[::-1]
        order = np.argsort(total, kind="stable")
        total = total[order]
        joined.append((a, b, order))
        heapq.heappush(heap, (int(total[0] - total[-1]), len(sizes) + len(joined) - 1, total - total[0]))
    places = {heap[0][1]: np.arange(shards)}  # the shard that each place of a partial partition ends up in
    for i in range(len(joined) - 1, -1, -1):
        a, b, order = joined[i]
        final = np.empty(shards, int)
        final[order] = places.pop(len(sizes) + i)
        places[a], places[b] = final, final[::-1]
    return [int(places[i][-1]) for i in range(len(sizes))]


def text_bytes(text: Column | str) -> Column:
    """UTF-8 bytes of a text; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def into_shards(df: DataFrame, group: Column, size: Column, shards: int = 40, keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``size``, ``shard`` (from 0) and ``slot``, the row's gapless number within its shard from 0.

    Rows of one ``group`` (null is one too) share a shard. Slots follow from a
    hash of the whole row, so reruns agree. ``keep`` names the columns to return,
    by default all; columns with the names of new ones are replaced.
    """
    kept = [c for c in keep or df.columns if c not in ("size", "shard", "slot")]
    rows = stored(df.select(*kept, size.alias("size"), F.xxhash64(group).alias("_group"),
                            F.xxhash64(*df.columns).alias("_order")), "shard-rows")
    groups = stored(rows.groupBy("_group").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")), "shard-groups")
    share = (groups.agg(F.sum("bytes")).head()[0] or 0) / BUNDLES
    # Fewer than BUNDLES groups can outweigh a fair share.
    heavy = F.when(F.col("bytes") > share, F.col("_group"))
    bundle = F.pmod("_group", F.lit(BUNDLES)).cast("int")
    items = (groups.groupBy(bundle.alias("_bundle"), heavy.alias("_heavy")).agg(
        F.sum("bytes").alias("bytes"), F.sum("n").alias("n")).orderBy("_bundle", "_heavy").collect())
    homes = balance([r["bytes"] for r in items], shards)
    count = np.bincount(homes, [r["n"] for r in items], shards).astype(int) if items else np.zeros(shards, int)
    spark = df.sparkSession
    placed = spark.createDataFrame(
        [(r["_bundle"], r["_heavy"], s, 1 + int(count[s]) // CELL) for r, s in zip(items, homes, strict=True)],
        "_bundle int, _heavy long, shard int, cells int")
    alone = placed.filter("_heavy IS NOT NULL").select(F.col("_heavy").alias("_group"), F.struct("shard", "cells").alias("_alone"))
    shared = placed.filter("_heavy IS NULL").select("_bundle", F.struct("shard", "cells").alias("_shared"))
    homed = (rows.withColumn("_bundle", bundle).join(F.broadcast(alone), "_group", "left")
             .join(F.broadcast(shared), "_bundle", "left").withColumn("_home", F.coalesce("_alone", "_shared"))
             .withColumns({"shard": F.col("_home.shard"), "_cell": F.pmod("_order", F.col("_home.cells"))})
             .drop("_bundle", "_alone", "_shared", "_home"))
    cells = homed.groupBy("shard", "_cell").agg(F.count("*").alias("_n"))
    before = stored(cells.select("shard", "_cell", (F.sum("_n").over(
        Window.partitionBy("shard").orderBy("_cell")) - F.col("_n")).alias("_before")), "shard-cells")
    number = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("_order", "_group"))
    return (homed.withColumn("_number", number).join(before, ["shard", "_cell"])
            .withColumn("slot", F.col("_before") + F.col("_number") - 1).select(*kept, "size", "shard", "slot"))
