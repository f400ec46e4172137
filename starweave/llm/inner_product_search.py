"""Exact nearest neighbours by inner product, without scoring every pair in full.

Vectors are taken in order of descending length.  A query skips a run of vectors
when its own length times the longest of them cannot reach the k-th best score it
already has.  For the others the first coordinates after a rotation, which puts
the directions of largest variance first, give a partial product; Cauchy-Schwarz
bounds what the remaining coordinates can add.  Only pairs whose bound still
reaches the k-th best score are computed in full.

Products with a vector too long for exact doubles are narrowed down in doubles,
with a margin for rounding, and then computed in integers of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.config import fresh_dir
from starweave.llm.tables import stored

QUERY_BLOCK = 4096  # queries searched at a time, which bounds what every task holds
HEAD = 2048  # longest vectors that give each query its first k-th best score
RUN = 1024  # vectors compared at a time
LEADING = 16  # rotated coordinates of the partial product
EXACT_BELOW = 2.0**53  # integers up to here are exact in a double


def scaled_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id, v (each component x as floor(scale * x)) and squared length of the usable rows.

    Left out are null ids, null or empty vectors, and vectors with a null,
    infinite or NaN component.  Vectors with fewer components count as filled up
    with zeros.  ``top_products`` stops at a component that overflows a double
    once it is scaled.
    """

    def floor(x: Column) -> Column:  # from 2**53 doubles are whole, and may not fit a BIGINT
        return F.when(F.abs(x) < EXACT_BELOW, F.floor(x).cast("double")).otherwise(x)

    whole = F.transform("embedding", lambda x: floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
        .select("vec_id", whole.alias("v"))
        .withColumn("squared", F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    )


def matrix(rows: pd.Series, width: int) -> np.ndarray:
    if all(len(v) == width for v in rows):
        return np.stack(rows.to_numpy()) if len(rows) else np.zeros((0, width))
    out = np.zeros((len(rows), width))
    for i, v in enumerate(rows):
        out[i, : len(v)] = v
    return out


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the whole table, the largest singular value first."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            x = matrix(batch["v"], width)
            total += x.T @ x
        yield pd.DataFrame({"cell": np.arange(width * width), "value": total.ravel()})

    cells = vectors.select("v").mapInPandas(products, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    gram = cells.toPandas().sort_values("cell")["value"].to_numpy().reshape(width, width)  # width squared numbers
    return np.linalg.eigh(gram)[1][:, ::-1].copy()


def keep_best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    ordered = found.sort_values(["query", "score", "vec_id"], ascending=[True, False, True], kind="stable")
    return ordered[ordered.groupby("query").cumcount() < k]


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows.

    ``vectors`` comes from ``scaled_vectors``; ``is_query`` chooses the queries.
    Returns query_id, rank from 1, vec_id and score; equal scores rank the
    smaller vec_id first.  Rows with the query's own id are no candidates, so a
    repeated id never finds itself; a repeated query row is answered once.  With
    fewer than ``k`` candidates all are returned.  A score that does not fit a
    BIGINT is null; its rank is right all the same.

    The queries are searched in blocks, one after the other, and each block's
    answers are stored before the next begins.
    """
    spark = vectors.sparkSession
    longest_first = F.desc("squared")
    placed = stored(vectors.repartitionByRange(longest_first).sortWithinPartitions(longest_first), "vectors")
    queries = stored(placed.filter(is_query).dropDuplicates(["vec_id", "v"]), "queries")
    counts = placed.agg(F.max(F.size("v")).alias("width"), F.max("squared").alias("squared")).first()
    any_long = (counts["squared"] or 0) >= EXACT_BELOW
    short = placed.filter(F.col("squared") < EXACT_BELOW)
    width, n_queries = counts["width"] or 1, queries.count()
    turn = rotation(short, width) if short.head(1) else np.eye(width)
    head = short.orderBy(longest_first).limit(HEAD).toPandas()
    head_x, head_ids = matrix(head["v"], width), head["vec_id"].to_numpy()
    blocks = max(1, -(-n_queries // QUERY_BLOCK))

    def search(block: int) -> DataFrame:
        own = queries.filter(F.pmod(F.xxhash64("vec_id", "v"), F.lit(blocks)) == block).toPandas()
        q, ids = matrix(own["v"], width), own["vec_id"].to_numpy()
        all_q, long_q = q, own["squared"].to_numpy() >= EXACT_BELOW
        q = np.where(long_q[:, None], 0, q)
        first = np.where(ids[:, None] == head_ids[None, :], -np.inf, q @ head_x.T)
        least = np.partition(first, -k, axis=1)[:, -k] if first.shape[1] >= k else np.full(len(q), -np.inf)
        least[long_q] = np.inf  # these are left to long_scores
        sent = spark.sparkContext.broadcast((q, ids, least, q @ turn, turn))
        found = short.select("vec_id", "v", "squared").mapInPandas(
            lambda batches: score(batches, *sent.value, k), "query int, query_id long, vec_id long, score long"
        ).withColumns({"side": F.lit(0), "digits": F.lit(None).cast("string")})
        if any_long:
            sent_all = spark.sparkContext.broadcast((all_q, ids, long_q))
            found = found.unionAll(placed.select("vec_id", "v", "squared").mapInPandas(lambda batches: long_scores(batches, *sent_all.value, k), found.schema))
        order = Window.partitionBy("query").orderBy(F.desc("side"), F.desc("score"), F.desc("digits"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    answers = fresh_dir(spark, "answers")
    for block in range(blocks):
        search(block).write.mode("append").parquet(answers)
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(answers)


def score(
    batches: Iterator[pd.DataFrame], q: np.ndarray, ids: np.ndarray, least: np.ndarray, turned: np.ndarray, turn: np.ndarray, k: int
) -> Iterator[pd.DataFrame]:
    """The best ``k`` candidates of one task for each query that one of its vectors can serve."""
    least = least.copy()
    lengths = np.sqrt((q * q).sum(1))
    rest = np.sqrt((turned[:, LEADING:] ** 2).sum(1))
    best = pd.DataFrame({"query": np.zeros(0, np.int32), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0, np.int64)})
    for batch in batches:
        for start in range(0, len(batch), RUN):
            run = batch.iloc[start : start + RUN]
            longest = np.sqrt(run["squared"].max())
            slack = 1e-6 * (1 + lengths * longest)  # covers rounding in the rotated coordinates
            active = np.flatnonzero(lengths * longest + slack >= least)
            if not len(active):
                continue
            x, vec_ids = matrix(run["v"], q.shape[1]), run["vec_id"].to_numpy()
            x_turned = x @ turn
            bound = turned[active, :LEADING] @ x_turned[:, :LEADING].T
            bound += np.outer(rest[active], np.sqrt((x_turned[:, LEADING:] ** 2).sum(1)))
            i, j = np.nonzero(bound + slack[active, None] >= least[active, None])
            i = active[i]
            other = ids[i] != vec_ids[j]
            i, j = i[other], j[other]
            exact = np.concatenate([np.einsum("ij,ij->i", q[i[s : s + 65536]], x[j[s : s + 65536]]) for s in range(0, len(i), 65536)] or [np.zeros(0)])
            good = exact >= least[i]
            new = pd.DataFrame({"query": i[good].astype(np.int32), "vec_id": vec_ids[j[good]], "score": exact[good].astype(np.int64)})
            best = keep_best(pd.concat([best, new]), k)
            full = best.groupby("query")["score"].agg(["size", "min"])
            full = full[full["size"] == k]
            least[full.index] = np.maximum(least[full.index], full["min"])
    yield best.assign(query_id=ids[best["query"]])[["query", "query_id", "vec_id", "score"]]


def long_scores(batches: Iterator[pd.DataFrame], q: np.ndarray, ids: np.ndarray, long_q: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """Candidates for the best ``k`` among the products in which the query or the other vector is long.

    ``side`` is 1 or -1 for products above or below the range of a BIGINT, which
    ``digits`` orders; others have a score.
    """
    width = q.shape[1]
    unit_q = q / np.maximum(np.abs(q).max(1, initial=0), 1)[:, None]  # no product of these overflows
    least = np.full(len(q), -np.inf)
    for batch in batches:
        for start in range(0, len(batch), RUN):
            run = batch.iloc[start : start + RUN]
            x, vec_ids = matrix(run["v"], width), run["vec_id"].to_numpy()
            if not np.isfinite(x).all():
                raise OverflowError("a vector has a component that overflows a double once it is scaled")
            largest = np.maximum(np.abs(x).max(1), 1)
            about = unit_q @ (x / largest[:, None] / width).T * largest
            margin = 1e-15 * (width + 8) * largest
            wanted = (long_q[:, None] | (run["squared"].to_numpy() >= EXACT_BELOW)) & (ids[:, None] != vec_ids)
            if len(run) >= k:
                surely = np.where(wanted, about - margin, -np.inf)
                least = np.maximum(least, np.partition(surely, -k, axis=1)[:, -k])
            i, j = np.nonzero(wanted & (about + margin >= least[:, None]))
            exact = [sum(int(a) * int(b) for a, b in zip(q[m], x[n])) for m, n in zip(i, j)]
            side = [(e >= 2**63) - (e < -(2**63)) for e in exact]
            yield pd.DataFrame(
                {
                    "query": i.astype(np.int32),
                    "query_id": ids[i],
                    "vec_id": vec_ids[j],
                    "score": pd.array([None if s else e for e, s in zip(exact, side)], "Int64"),
                    "side": np.array(side, np.int32),
                    "digits": pd.Series([f"{e + (1 << 2399):0600x}" if s else None for e, s in zip(exact, side)], dtype=object),
                }
            )
