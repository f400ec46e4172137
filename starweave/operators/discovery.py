"""Find which columns of a table determine which others.

A set of columns determines a column if rows that are equal in the set are equal in the
column too, after removing a small share of exceptions.  The search goes by the size of
the set: a column already determined by some set is not looked for in larger ones that
hold it, since they determine it as well.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINDING = "dimension string, determinants string, dependent string, error double"


def _errors(counted: DataFrame, candidates: list[tuple[tuple[str, ...], str]], total: int) -> list[float]:
    """The share of rows to remove so that each set determines its column, all from one job.

    ``counted`` holds the distinct rows as text with their number ``n``.  In each group
    of equal determinants the most frequent value stays.
    """
    pairs = [
        F.struct(F.lit(i).alias("candidate"), F.array(*map(F.col, known)).cast("array<string>").alias("known"), F.col(found).alias("found"))
        for i, (known, found) in enumerate(candidates)
    ]
    kept = (
        counted.select("n", F.inline(F.array(*pairs)))
        .groupBy("candidate", "known", "found")
        .agg(F.sum("n").alias("n"))
        .groupBy("candidate", "known")
        .agg(F.max("n").alias("n"))
        .groupBy("candidate")
        .agg(F.sum("n").alias("kept"))
    )
    by_candidate = {r["candidate"]: r["kept"] for r in kept.collect()}
    return [(total - by_candidate[i]) / total for i in range(len(candidates))]


def minimal_determinants(table: DataFrame, most_errors: float = 0.05) -> list[tuple[tuple[str, ...], str, float]]:
    """Every (set, column, error) of ``table`` whose error is at most ``most_errors``
    while no smaller part of the set reaches that.

    NULLs equal each other and values compare exactly.  The empty set determines a
    nearly constant column.  Each size of set takes one job over the distinct rows;
    their number of candidates depends on the columns alone.
    """
    columns = sorted(table.columns)
    counted = table.select(*[F.col(c).cast("string").alias(c) for c in columns]).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    counted = counted.persist()
    total = counted.agg(F.sum("n")).first()[0]
    found: list[tuple[tuple[str, ...], str, float]] = []
    for size in range(len(columns) if total else 0):
        known_for = {c: [set(known) for known, other, _ in found if other == c] for c in columns}
        candidates = [
            (known, column)
            for column in columns
            for known in combinations([c for c in columns if c != column], size)
            if not any(part <= set(known) for part in known_for[column])
        ]
        if not candidates:
            break
        errors = _errors(counted, candidates, total)
        found += [(*candidate, error) for candidate, error in zip(candidates, errors) if error <= most_errors]
    counted.unpersist()
    return found


def discover_hierarchies(dimensions: dict[str, tuple[DataFrame, str]], most_errors: float = 0.05) -> DataFrame:
    """(dimension, determinants, dependent, error) for each named (table, key column).

    The key is left out, as it determines everything.  Determinants are joined by
    commas.  A table without rows gives none.
    """
    rows, spark = [], None
    for name, (table, key) in dimensions.items():
        spark = table.sparkSession
        rows += [(name, ",".join(known), column, error) for known, column, error in minimal_determinants(table.drop(key), most_errors)]
    return spark.createDataFrame(rows, FINDING)
