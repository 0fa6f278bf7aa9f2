"""Whitening and hard negatives against direct computations on small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerogap.llm import hard_negatives, whitening

ODD = [(700, None), (800, [math.nan] * 6), (900, [None] * 6), (1000, [math.inf] * 6), (1100, []), (1200, [1.0, 2.0]), (1300, [1e30] * 6)]


def made_up(n=400, d=6, seed=3):
    draw = np.random.default_rng(seed)
    return (draw.normal(size=(n, d)) @ np.diag(np.linspace(1, 0.2, d)) @ draw.normal(size=(d, d))).astype(np.float32)


@pytest.mark.parametrize("values", [[5.0, 3, 1, 0, -2], [4.0, 4, 4, 1, 1], [1.0, 1 - 1e-9, 0.5, -1, -1], [0.0, 0, 0]])
def test_counts_and_leading_eigenvalues(values):
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = (q * values) @ q.T
    matrix = (matrix + matrix.T) / 2
    for shift in (-3.0, -0.5, 0.7, 2.0, 6.0):
        assert whitening.eigenvalues_above(matrix, shift) == sum(v > shift for v in values)
    found, vectors = whitening.leading(matrix, 4)
    assert found == pytest.approx(sorted((v for v in values if v > 0), reverse=True)[:4], abs=1e-13)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max(initial=0) < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) < 1e-12


def test_count_without_a_diagonal():
    assert whitening.eigenvalues_above(np.array([[0.0, 2.0], [2.0, 0.0]]), 0.0) == 1


def test_whitened_vectors_match_an_eigensolver(spark):
    vectors = made_up()
    rows = [(i, v) for i, v in enumerate(vectors.tolist())] + [(3, vectors[3].tolist())]
    df = spark.createDataFrame(rows + ODD, "vec_id long, embedding array<float>").select(
        "vec_id", whitening.whole("embedding").alias("x"))
    model = whitening.fit(df, components=4)
    x = np.floor(1024 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == n and model.explained == pytest.approx(values[::-1][:4] / values.sum())
    assert model.identity_error < 1e-9
    got = df.select("vec_id", whitening.whiten("x", model).alias("w")).collect()
    assert {r.vec_id for r in got if r.w is None} == {i for i, _ in ODD}
    want = (x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    for r in got:
        if r.w:
            assert r.w.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums))
            assert np.abs(r.w.whitened) == pytest.approx(np.abs(want[r.vec_id]), abs=1e-9)


def test_no_vectors_and_equal_vectors(spark):
    schema = "x array<long>"
    assert whitening.fit(spark.createDataFrame([(None,)], schema)) is None
    model = whitening.fit(spark.createDataFrame([([5, 7],)] * 3, schema))
    assert model.n == 3 and model.directions.shape == (2, 0)
    row = spark.createDataFrame([([5, 7],)], schema).select(whitening.whiten("x", model).alias("w")).head()
    assert row.w.deviation == 0 and row.w.whitened == []


def expected_negatives(vectors, labels, anchors):
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    out = set()
    for a in anchors:
        score = whole @ whole[a]
        order = sorted(range(len(whole)), key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            hard = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, k, i, int(score[p]), int(score[i])) for k, i in enumerate(hard[:3], 1)}
    return out


@pytest.mark.parametrize("shard", [8192, 60])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(hard_negatives, "SHARD", shard)
    vectors = made_up(500).round(1)  # rounded, so that scores tie
    vectors[50] = 0
    labels = (np.arange(500) % 4).tolist()
    rows = [(i, v, y) for i, (v, y) in enumerate(zip(vectors.tolist(), labels))]
    odd = [(i, v, 1) for i, v in ODD] + [(1400, vectors[0].tolist(), None), (None, vectors[0].tolist(), 1), rows[0], rows[7]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 50 == 0).collect()
    want = expected_negatives(vectors, labels, range(0, 500, 50))
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0
