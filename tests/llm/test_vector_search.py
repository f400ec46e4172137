"""Searches against the products of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from starweave.llm import inner_product_search
from starweave.llm.inner_product_search import scaled_vectors, top_products


@pytest.mark.parametrize("block", [4096, 4])
def test_same_as_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(inner_product_search, "QUERY_BLOCK", block)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(700, 20)) * rng.gamma(2, size=(700, 1)) * 0.2
    vectors[50:60] = vectors[3]  # ties
    odd = [(900, None), (901, []), (902, [None] * 20), (903, [float("nan")] * 20), (904, [float("inf")] * 20), (None, [1.0] * 20)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>").repartition(5)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_products(scaled_vectors(table), F.col("vec_id") % 50 == 0, 10).collect()}
    whole = np.floor(vectors * 1024).astype(np.int64)
    expected = {}
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        expected |= {(q, rank): (i, scores[i]) for rank, i in enumerate(order, 1)}
    assert got == expected


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.5]), (1, [2.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    rows = top_products(scaled_vectors(table), F.col("vec_id") == 0, 10).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in rows] == [(1, 2 * 1024**2), (2, -(1024**2))]
    assert top_products(scaled_vectors(table.limit(0)), F.col("vec_id") == 0, 10).count() == 0


def test_long_vectors(spark):
    """Lengths around and far beyond those whose products are exact in doubles."""
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) * 10.0 ** rng.integers(0, 8, (300, 1))).tolist()
    vectors[7], vectors[8] = [1e30] * 6, [-1e160] * 6
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").repartition(3)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_products(scaled_vectors(table), F.col("vec_id") % 20 == 0, 10).collect()}
    whole = [[math.floor(x * 1024) for x in v] for v in vectors]
    expected = {}
    for q in range(0, 300, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in enumerate(whole) if i != q)
        expected |= {(q, rank): (i, -s if -(2**63) <= -s < 2**63 else None) for rank, (s, i) in enumerate(scores[:10], 1)}
    assert got == expected
