"""Clusters equal those of full distances to every centroid in plain integers."""

import math
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from starweave.llm import jobs
from starweave.llm.bisector_clusters import cluster_vectors, limbs

VECTOR = "vec_id long, embedding array<double>"


def by_hand(rows, k, rounds, scale):
    """``rows`` (vec_id, whole vector) in the order of the first centroids."""
    points = [[math.floor(x * scale) for x in v] for _, v in rows]
    centroids = points[:k]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[x for x in points if nearest(x)[1] == i] for i in range(len(centroids))]
        centroids = [[sum(c) // len(members) for c in zip(*members)] if members else centroids[i] for i, members in enumerate(own)]
    return sorted((row[0], *nearest(x)[::-1]) for row, x in zip(rows, points)), centroids


@pytest.mark.parametrize(("size", "values"), [(1.0, 5), (1.0, 10**6), (1e9, 10**6), (1e30, 3)])
def test_equals_full_distances(spark, size, values):
    pick = random.Random(values)
    rows = [(i, [size * pick.randrange(-values, values) / values for _ in range(3)]) for i in range(200)]
    members, clusters = cluster_vectors(spark.createDataFrame(rows, VECTOR).repartition(5), F.col("vec_id"), k=9, rounds=4, width=3, scale=64)
    expected, centroids = by_hand(rows, 9, 4, 64)
    fits = [(i, c, d if d < 2**63 else None) for i, c, d in expected]
    assert sorted(map(tuple, members.collect())) == fits
    assert [[int(x) for x in r.centroid] for r in clusters.orderBy("cluster").collect()] == centroids
    if size == 1.0:
        inertia = {c: sum(d for _, own, d in expected if own == c) for c in range(9)}
        assert {r.cluster: r.inertia for r in clusters.collect()} == inertia


def test_unusable_equal_and_few_vectors(spark):
    rows = [(1, None), (2, []), (3, [1.0]), (4, [1.0, None]), (5, [1.0, math.nan]), (6, [math.inf, 0.0]), (7, [1.0, 2.0]), (8, [1.0, 2.0]), (8, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, VECTOR).withColumn("v", F.lit("clash")).withColumn("first", F.lit(0))
    members, clusters = cluster_vectors(vectors, F.col("vec_id"), k=4, width=2)
    assert sorted(map(tuple, members.collect())) == [(7, 0, 0), (8, 0, 0), (8, 0, 0)]
    assert [int(r.inertia) for r in clusters.collect()] == [0, 0, 0]
    members, clusters = cluster_vectors(vectors.limit(0), F.col("vec_id"), k=4, width=2)
    assert members.count() == clusters.count() == 0


def test_digits_of_any_size():
    for value in (0, 1, -1, 2**32, -(2**32) - 7, 10**50, -(10**50)):
        assert sum(digit << (32 * place) for place, digit in limbs(value)) == value


def test_registered_parameters(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect() if r.embedding and len(r.embedding) == 64]
    rows.sort(key=lambda r: sha256(f"1:{r[0]}".encode()).hexdigest())
    expected, centroids = by_hand(rows, 16, 3, 64)
    found = sorted(map(tuple, jobs.vector_clusters(spark, tables).collect()))
    assert [r[:3] for r in found] == expected
    for _, cluster, _, own, total, digest in found:
        assert own == sum(d for _, c, d in expected if c == cluster)
        assert total == sum(d for _, _, d in expected)
        assert digest == sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest()
