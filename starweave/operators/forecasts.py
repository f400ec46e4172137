"""Forecast the monthly demand of every product from its own past.

Sales are lumpy: most products sell a few units a month, and now and then one order
takes hundreds.  Medians of past months ignore such orders.  How far back to look
differs by product, so each product is forecast in several ways for months that have
passed, and keeps the way that came closest.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTHS_AHEAD = 3
WINDOWS = (6, 12, 24, 36)  # months whose median is a forecast
YEARS_BACK = 3  # the median of the same month in these years is another
TRIALS = 12  # earlier months from which each way is tried out


def monthly_demand(fact: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """Units of each product per month with sales, returns taken off: product_id, month, units.

    A month whose quantities are all NULL has 0 units.
    """
    months = dim_calendar.select("day_id", F.make_date("year", "month", F.lit(1)).alias("month"))
    return (
        fact.groupBy("product_id", "day_id")
        .agg(F.sum("quantity").alias("units"))
        .join(months, "day_id")
        .groupBy("product_id", "month")
        .agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
    )


def ways_to_forecast(past: np.ndarray, ahead: int) -> np.ndarray:
    """What each way expects ``ahead`` months after the month that follows ``past``.

    ``past`` has a row per product and a column per month, the result a row per way and
    a column per product.  Without a full year behind it, the way by years looks at all
    months.
    """
    n = past.shape[1]
    same_month = [m for m in (n + ahead - 12 * years for years in range(1, YEARS_BACK + 1)) if m >= 0]
    recent = [np.median(past[:, -months:], axis=1) for months in WINDOWS]
    return np.stack([*recent, np.median(past[:, same_month] if same_month else past, axis=1)])


def expected_demand(past: np.ndarray) -> np.ndarray:
    """The demand of the next ``MONTHS_AHEAD`` months, a row per product.

    The way with the least absolute error over the last trials is used, the first one
    where several tie or the past is too short for a trial.
    """
    products, n = past.shape
    errors = np.zeros((len(WINDOWS) + 1, products))
    last = n - MONTHS_AHEAD
    for start in range(max(1, last - TRIALS + 1), last + 1):
        for ahead in range(MONTHS_AHEAD):
            errors += np.abs(ways_to_forecast(past[:, :start], ahead) - past[:, start + ahead])
    best, each = errors.argmin(axis=0), np.arange(products)
    return np.stack([ways_to_forecast(past, ahead)[best, each] for ahead in range(MONTHS_AHEAD)], axis=1)


def demand_forecast(demand: DataFrame, first_month: date) -> DataFrame:
    """Units expected in ``first_month`` and the two months after it, for every product
    sold before: product_id, month, forecast.

    ``demand`` is that of ``monthly_demand``; its months from ``first_month`` on are not
    looked at.  A month without sales counts as 0.
    """
    known = demand.where(F.col("month") < F.lit(first_month))
    number = F.year("month") * 12 + F.month("month")
    start = known.agg(F.min(number)).first()[0] or 0  # no sales, no rows
    n = first_month.year * 12 + first_month.month - start
    series = known.groupBy("product_id").agg(  # at most a value per month
        F.collect_list((number - start).cast("int")).alias("places"),
        F.collect_list(F.col("units").cast("double")).alias("units"),
    )

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            past = np.zeros((len(batch), n))
            for row, (places, units) in enumerate(zip(batch["places"], batch["units"])):
                past[row, places] = units
            yield pd.DataFrame({"product_id": batch["product_id"], "forecasts": list(expected_demand(past))})

    months = series.mapInPandas(forecast, "product_id bigint, forecasts array<double>")
    return months.select("product_id", F.posexplode("forecasts").alias("ahead", "forecast")).select(
        "product_id", F.add_months(F.lit(first_month), F.col("ahead")).alias("month"), "forecast"
    )


def forecast_errors(forecast: DataFrame, demand: DataFrame) -> DataFrame:
    """Per forecast month that has had sales, the summed absolute error of the forecast
    and that of repeating the demand of three months earlier."""
    sold = demand.select("product_id", "month", F.col("units").alias("sold"))
    earlier = demand.select(
        "product_id", F.add_months("month", MONTHS_AHEAD).alias("month"), F.col("units").alias("repeated")
    )
    actual = F.coalesce("sold", F.lit(0))
    return (
        forecast.join(sold, ["product_id", "month"], "left")
        .join(earlier, ["product_id", "month"], "left")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.count("sold").alias("products_sold"),
            F.sum(F.abs(F.col("forecast") - actual)).alias("forecast_error"),
            F.sum(F.abs(F.coalesce("repeated", F.lit(0)) - actual)).cast("double").alias("repeated_error"),
        )
        .where("products_sold > 0")
        .drop("products_sold")
    )
