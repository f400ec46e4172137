"""Find the months in which a series moved to a new lasting level.

A series is split into the periods of least cost: what its months deviate from the mean
of their period, and a price for every period that grows with the series' own month to
month noise.  Dynamic programming finds the best split of every beginning of the series.
Sums are kept in whole numbers, so a constant stretch costs exactly nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST_PERIOD = 3  # months
PERIOD_PRICE = 3.0  # times the noise and the logarithm of the series' length
TIE = 1e-9
PERIODS = "category string, first_month date, last_month date, months int, mean_revenue double"

Split = tuple[float, tuple[int, ...]]  # cost, first places of the periods


def _best(splits: Iterator[Split]) -> Split | None:
    """The cheapest split, the one with the earliest starts where costs tie."""
    found = list(splits)
    least = min((cost for cost, _ in found), default=0.0)
    return min((s for s in found if s[0] <= least * (1 + TIE)), key=lambda s: s[1], default=None)


def level_periods(series: list[int]) -> list[int]:
    """The places where the periods of ``series`` begin, the first at 0.

    A series shorter than ``SHORTEST_PERIOD`` is one period.  Among splits of equal
    cost the one with the fewest periods is taken, then the one with the earliest starts.
    """
    n = len(series)
    total, squares = [0], [0]
    for x in series:
        total.append(total[-1] + x)
        squares.append(squares[-1] + x * x)

    def deviation(a: int, b: int) -> float:
        own = total[b] - total[a]
        return ((b - a) * (squares[b] - squares[a]) - own * own) / (b - a)

    noise = sum((b - a) ** 2 for a, b in zip(series, series[1:])) / (2 * (n - 1)) if n > 1 else 0.0
    price = PERIOD_PRICE * math.log(n) * noise
    ends = {end: (deviation(0, end) + price, (0,)) for end in range(min(SHORTEST_PERIOD, n), n + 1)}
    by_number = [ends[n]]
    # Further periods cannot pay once their price alone reaches the best cost.
    while len(by_number) < n // SHORTEST_PERIOD and (len(by_number) + 1) * price < min(cost for cost, _ in by_number):
        longer = {}
        for end in range((len(by_number) + 1) * SHORTEST_PERIOD, n + 1):
            before = ((start, ends[start]) for start in ends if start <= end - SHORTEST_PERIOD)
            longer[end] = _best((cost + deviation(start, end) + price, (*starts, start)) for start, (cost, starts) in before)
        ends = longer
        by_number.append(ends[n])
    least = min(cost for cost, _ in by_number)
    return list(next(starts for cost, starts in by_number if cost <= least * (1 + TIE)))


def revenue_level_shifts(fact: DataFrame, dim_product: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """The periods of lasting revenue level of every product category with sales.

    Months run from the first to the last of the calendar; one without sales counts as
    0.  Revenue is summed per category and month first, so a task gets a category as one
    short series.
    """
    month = (F.col("year") * 12 + F.col("month") - 1).alias("month")
    first, last = dim_calendar.select(month).agg(F.min("month"), F.max("month")).first()
    monthly = (
        fact.groupBy("product_id", "day_id")
        .agg(F.sum("amount").alias("amount"))
        .join(dim_calendar.select("day_id", month), "day_id")
        .join(dim_product.select("product_id", "category"), "product_id")
        .groupBy("category", "month")
        .agg((F.coalesce(F.sum("amount"), F.lit(0)) * 1_000_000).cast("decimal(38,0)").alias("millionths"))
    )

    def split(own: pd.DataFrame) -> pd.DataFrame:
        by_month = dict(zip(own["month"], map(int, own["millionths"])))
        series = [by_month.get(m, 0) for m in range(first, last + 1)]
        starts = level_periods(series)
        rows = [
            (own["category"].iloc[0], date((first + a) // 12, (first + a) % 12 + 1, 1), date((first + b - 1) // 12, (first + b - 1) % 12 + 1, 1), b - a, sum(series[a:b]) / (b - a) / 1e6)
            for a, b in zip(starts, [*starts[1:], len(series)])
        ]
        return pd.DataFrame(rows, columns=["category", "first_month", "last_month", "months", "mean_revenue"])

    return monthly.groupBy("category").applyInPandas(split, PERIODS)
