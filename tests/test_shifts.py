"""Periods equal those of trying every split, and planted changes are found."""

import math
import random
from datetime import date
from itertools import combinations

import golden
import pytest
from starweave.operators.shifts import level_periods, revenue_level_shifts
from starweave.plans.star import build_star


def cost(series, starts):
    n = len(series)
    noise = sum((b - a) ** 2 for a, b in zip(series, series[1:])) / 2 / (n - 1) if n > 1 else 0
    total = 0
    for a, b in zip(starts, [*starts[1:], n]):
        mean = sum(series[a:b]) / (b - a)
        total += sum((x - mean) ** 2 for x in series[a:b]) + 3 * math.log(n) * noise
    return total


def by_hand(series):
    n = len(series)
    splits = [(0, *cut) for size in range(n // 3) for cut in combinations(range(3, n - 2), size)]
    splits = [s for s in splits if all(b - a >= 3 for a, b in zip(s, [*s[1:], n]))] or [(0,)]
    return list(min(splits, key=lambda s: (float(f"{cost(series, s):.9g}"), len(s), s)))


@pytest.mark.parametrize("seed", range(40))
def test_equals_trying_every_split(seed):
    pick = random.Random(seed)
    levels = [pick.choice([0, 50, 400]) for _ in range(5)]
    series = [levels[i // 4] + pick.randrange(1 + seed) for i in range(pick.randrange(1, 18))]
    assert level_periods(series) == by_hand(series)


def test_planted_changes_and_a_flat_series():
    assert level_periods([10] * 60) == [0]
    noisy = [100 + i % 3 for i in range(20)] + [180 + i % 2 for i in range(15)] + [90 + i % 4 for i in range(25)]
    assert level_periods(noisy) == [0, 20, 35]


def test_months_without_sales_count(spark):
    star = build_star(golden.sources(spark))
    found = revenue_level_shifts(star.fact_sales, star.dim_product, star.dim_calendar).collect()
    assert {r.category for r in found} == {"Boissons", "Fromages", "Sel", None}  # one product has no category
    for category in {r.category for r in found}:
        own = sorted((r for r in found if r.category == category), key=lambda r: r.first_month)
        assert (own[0].first_month, own[-1].last_month) == (date(2009, 6, 1), date(2010, 6, 1))
        assert sum(r.months for r in own) == 13
