"""Subtotals, ranks with ties and top-k.

Subtotal reports aggregate to the detail grain first and apply ROLLUP / CUBE
to those detail rows.  The Expand that grouping sets need then multiplies the
small aggregated table instead of every fact row, and sums of sums and sums of
counts give the same totals (averages are carried as sum and count, never as
averages of averages).

Ranks are SQL RANK(): ties share a rank and leave a gap.  Larger values come
first and a NULL measure ranks ahead of every number.  Filtering directly on
the rank lets Spark insert a per-partition group limit before the shuffle, so
a top-k never moves more than k rows (plus ties) per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLLUP = "rollup"
CUBE = "cube"


def subtotals(
    detail: DataFrame, kind: str, dims: Sequence[str], aggs: Sequence[Column]
) -> DataFrame:
    """ROLLUP or CUBE over ``dims`` with a ``grouping_id`` column.

    grouping_id has one bit per dimension, the first dimension being the most
    significant; a bit is set when that dimension is rolled up, so a
    subtotal's NULL is told apart from a NULL value.
    """
    grouped = detail.rollup(*dims) if kind == ROLLUP else detail.cube(*dims)
    return grouped.agg(*aggs, F.grouping_id().cast("bigint").alias("grouping_id"))


def rank_desc(measure: str, partition_by: Sequence[str] = ()) -> Column:
    """RANK() by ``measure`` descending, NULL first."""
    window = Window.orderBy(F.desc_nulls_first(measure))
    if partition_by:
        window = Window.partitionBy(*partition_by).orderBy(F.desc_nulls_first(measure))
    return F.rank().over(window)


def top_ranked(
    df: DataFrame, measure: str, k: int, partition_by: Sequence[str] = (), rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1 to ``k`` by ``measure`` (descending, NULL first), ties kept."""
    return df.withColumn(rank_col, rank_desc(measure, partition_by)).where(F.col(rank_col) <= k)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when either is NULL or the
    denominator is 0."""
    return F.when(
        denominator != 0, numerator.cast("double") / denominator.cast("double")
    )
