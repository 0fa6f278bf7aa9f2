"""Documents dealt to shards of equal bytes."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from aerogap.llm import sharding
from tests.llm.rows import ODD, prose, table


def test_differencing_comes_close_to_the_best_partition():
    sizes = [8, 7, 6, 5, 4, 3, 3, 2, 1]

    def spread(homes, k):
        sums = [sum(s for s, h in zip(sizes, homes) if h == j) for j in range(k)]
        return max(sums) - min(sums)

    best = min(spread(h, 3) for h in product(range(3), repeat=len(sizes)))
    assert spread(sharding.balance(sizes, 3), 3) <= best + 1
    assert sharding.balance([], 3) == [] and sharding.balance([5], 3) in ([0], [1], [2])


@pytest.mark.parametrize("bundles", [8192, 512])
def test_equal_texts_share_a_shard_and_bytes_are_even(spark, monkeypatch, bundles):
    monkeypatch.setattr(sharding, "BUNDLES", bundles)
    monkeypatch.setattr(sharding, "CELL", 16)
    texts = [prose("en", 5 + k % 60, k) for k in range(1500)] + ["the same " * 10] * 200 + ODD[:5] + [None, None]
    df = table(spark, list(enumerate(texts)))
    text = F.coalesce("text", F.lit(""))

    def placed():
        return {r.doc_id: r for r in sharding.into_shards(df, text, sharding.text_bytes("text") + 16, shards=10).collect()}

    got = placed()
    assert got == placed() and len(got) == len(texts)
    homes, bytes_of, slots = {}, [0] * 10, [[] for _ in range(10)]
    for i, t in enumerate(texts):
        r = got[i]
        assert r.size == len((t or "").encode()) + 16 and r.text == t
        assert homes.setdefault(t or "", r.shard) == r.shard
        bytes_of[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    rest = sorted(bytes_of)[:-1]  # the large group may fill one shard beyond an equal share
    assert rest[-1] - rest[0] <= (2 if bundles == 8192 else 100)
    assert sharding.into_shards(df.limit(0), text, F.lit(1)).count() == 0
