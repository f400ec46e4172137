"""Forecasts equal a plain search over the same ways, and later sales never count."""

import random
from datetime import date
from statistics import median

import golden
import numpy as np
from starweave.operators.forecasts import demand_forecast, expected_demand, forecast_errors, monthly_demand
from starweave.plans.star import build_star

FIRST = date(2012, 10, 1)


def ways(past, ahead):
    years = [past[len(past) + ahead - 12 * y] for y in (1, 2, 3) if len(past) + ahead - 12 * y >= 0]
    return [median(past[-k:]) for k in (6, 12, 24, 36)] + [median(years or past)]


def by_hand(past):
    n, errors = len(past), [0] * 5
    for start in range(max(1, n - 14), n - 2):
        for ahead in range(3):
            for way, guess in enumerate(ways(past[:start], ahead)):
                errors[way] += abs(guess - past[start + ahead])
    return [ways(past, ahead)[errors.index(min(errors))] for ahead in range(3)]


def test_equals_a_plain_search():
    pick = random.Random(5)
    for n in (1, 2, 3, 4, 13, 30, 57):
        past = [[pick.choice([0, 0, 2, 5, 9, 400]) for _ in range(n)] for _ in range(20)]
        assert expected_demand(np.array(past, dtype=float)).tolist() == [by_hand(p) for p in past]


def test_seasons_are_found_and_single_large_orders_ignored():
    seasonal = [100 if m % 12 in (9, 10) else 5 for m in range(57)]
    steady = [8] * 57
    steady[50] = 5000
    assert expected_demand(np.array([seasonal, steady], dtype=float)).tolist() == [[100, 100, 5], [8, 8, 8]]


def test_later_sales_do_not_count(spark):
    months = [date(2011 + m // 12, m % 12 + 1, 1) for m in range(24)]
    rows = [(1, m, 7) for m in months[:21]] + [(2, months[20], -3)]
    later = [(1, months[21], 10), (2, months[21], 900), (3, months[22], 1)]
    schema = "product_id bigint, month date, units bigint"
    demand = spark.createDataFrame(rows + later, schema)
    found = demand_forecast(demand, FIRST)
    expected = {(p, m, 7.0 if p == 1 else 0.0) for p in (1, 2) for m in months[21:]}
    assert {tuple(r) for r in found.collect()} == expected
    assert {tuple(r) for r in demand_forecast(spark.createDataFrame(rows, schema), FIRST).collect()} == expected
    errors = {tuple(r) for r in forecast_errors(found, demand).collect()}
    # November's only sale is of a product that was not forecast.
    assert errors == {(date(2012, 10, 1), 2, 903.0, 903.0)}
    assert demand_forecast(demand.where("false"), FIRST).count() == 0


def test_demand_sums_returns_and_skips_missing_quantities(spark):
    star = build_star(golden.sources(spark, invoice_lines=[(100, 10, 4, 1), (100, 10, -1, 2), (103, 12, None, 3)]))
    found = {tuple(r) for r in monthly_demand(star.fact_sales, star.dim_calendar).collect()}
    assert found == {(10, date(2009, 6, 1), 3), (12, date(2009, 12, 1), 0)}
