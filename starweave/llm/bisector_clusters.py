"""Cluster vectors around centroids, all in whole numbers.

The nearest centroid is found by a tournament: for every two centroids the plane half
way between them is prepared as a normal and a threshold, and a vector's side of it
says which of the two is nearer.  One test for each centroid but the first leaves the
winner, whose distance is then computed in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.tables import stored

SMALL = 1 << 24  # components below this keep every sum of up to 4096 products within 64 bits
LIMB_BITS = 32
LARGEST = (1 << 63) - 1


def whole_components(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Every component x as floor(scale * x); integers of any size if some are large."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    if np.abs(x).max(initial=0) < SMALL / scale:
        return np.floor(x * scale).astype(np.int64)
    large = [[int(v) * scale if abs(v) >= 2**53 else math.floor(v * scale) for v in row] for row in x.tolist()]
    return np.array(large, dtype=object)


class Bisectors:
    """The planes between every two of some centroids, which are rows of integers."""

    def __init__(self, centroids: list[list[int]]):
        small = all(abs(c) < SMALL for centroid in centroids for c in centroid)
        self.centroids = np.array(centroids, dtype=np.int64 if small else object)
        self.normals = 2 * (self.centroids[None, :] - self.centroids[:, None])
        squares = (self.centroids * self.centroids).sum(1)
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Number of each vector's nearest centroid, the smaller one where two are equally near."""
        winner = np.zeros(len(vectors), np.int64)
        for other in range(1, len(self.centroids)):
            side = (vectors * self.normals[winner, other]).sum(1)
            winner[side > self.thresholds[winner, other]] = other
        return winner

    def distances(self, vectors: np.ndarray, winner: np.ndarray) -> np.ndarray:
        return ((vectors - self.centroids[winner]) ** 2).sum(1)


def limbs(value: int) -> Iterator[tuple[int, int]]:
    """``value`` as (place, digit) to the base 2**LIMB_BITS, each digit with the sign of ``value``."""
    sign, value, place = (1 if value >= 0 else -1), abs(value), 0
    while value or not place:
        yield place, sign * (value & ((1 << LIMB_BITS) - 1))
        value, place = value >> LIMB_BITS, place + 1


def moved(vectors: DataFrame, planes: Bisectors, scale: int) -> list[list[int]]:
    """Each centroid as the floored mean of the vectors nearest to it; one without vectors stays."""
    k, width = planes.centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, width + 1), dtype=object)  # the last column counts vectors
        for batch in batches:
            x = whole_components(batch["v"], width, scale)
            winner = planes.nearest(x)
            for own in np.unique(winner):
                members = x[winner == own]
                total[own, :width] += members.sum(0)
                total[own, width] += len(members)
        cells = [(i, j, place, digit) for i in range(k) for j in range(width + 1) for place, digit in limbs(int(total[i, j]))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*cells)], ["cluster", "component", "place", "digit"])

    added = vectors.select("v").mapInArrow(sums, "cluster long, component long, place long, digit long")
    total = np.zeros((k, width + 1), dtype=object)
    for r in added.groupBy("cluster", "component", "place").agg(F.sum("digit").alias("digit")).collect():  # k * width sums
        total[r["cluster"], r["component"]] += r["digit"] << (LIMB_BITS * r["place"])
    return [[int(s) // int(own[width]) for s in own[:width]] if own[width] else old for own, old in zip(total, planes.centroids.tolist())]


def cluster_vectors(
    vectors: DataFrame, first: Column, k: int = 16, rounds: int = 3, width: int = 64, scale: int = 64
) -> tuple[DataFrame, DataFrame]:
    """Cluster the rows of ``vectors`` (vec_id, embedding) in ``rounds`` moves of ``k`` centroids.

    Used are vectors of ``width`` components, none null, infinite or NaN; other rows
    are left out.  Each component x becomes floor(``scale`` * x).  The ``k`` vectors
    that come first by ``first`` are the first centroids; with fewer vectors there are
    fewer centroids, and an empty table gives two empty ones.

    Returns the members (vec_id, cluster, distance: the squared one) and the clusters
    (cluster, centroid, inertia: the distances of its members added up, 0 without any).
    A number that does not fit its column, as only components above 2**20 can give,
    is null; the clusters are right all the same.  Repeated rows count each time.
    """
    spark = vectors.sparkSession
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter((F.size("embedding") == width) & sound).select("vec_id", F.col("embedding").alias("v"), first.alias("first"))
    placed = stored(usable, "vectors")
    seeds = placed.orderBy(F.asc_nulls_last("first"), "vec_id", "v").limit(k).select("v").toArrow()["v"].combine_chunks()
    centroids = [[int(c) for c in row] for row in whole_components(seeds, width, scale).tolist()]
    for _ in range(rounds if centroids else 0):
        centroids = moved(placed, Bisectors(centroids), scale)
    planes = Bisectors(centroids) if centroids else None
    id_type = placed.schema["vec_id"].dataType.simpleString()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_components(batch["v"], width, scale)
            winner = planes.nearest(x)
            far = [d if d <= LARGEST else None for d in planes.distances(x, winner).tolist()]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(winner, pa.int32()), pa.array(far, pa.int64())], ["vec_id", "cluster", "distance"])

    members = stored(placed.select("vec_id", "v").mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    digits = [[str(c) if abs(c) < 10**38 else None for c in centroid] for centroid in centroids]
    table = spark.createDataFrame(list(enumerate(digits)), "cluster int, centroid array<string>")
    whole = F.count("distance") == F.count("*")
    inertia = members.groupBy("cluster").agg(F.when(whole, F.sum(F.col("distance").cast("decimal(38,0)"))).alias("inertia"), F.count("*").alias("n"))
    clusters = table.join(F.broadcast(inertia), "cluster", "left").select(  # at most k rows
        "cluster",
        F.col("centroid").cast("array<decimal(38,0)>").alias("centroid"),
        F.when(F.col("n").isNull(), 0).otherwise(F.col("inertia")).cast("decimal(38,0)").alias("inertia"),
    )
    return members, clusters
