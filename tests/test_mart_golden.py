"""The mart reports on the small hand-made mart of ``golden``."""

from decimal import Decimal as D

import pytest

import golden
from starweave.plans import mart as mart_reports


@pytest.fixture(scope="module")
def mart(spark):
    return golden.mart(spark)


def test_rollup_averages_underlying_sales(mart):
    rows = mart_reports.avg_sale_rollup(mart).collect()
    got = {(r.year, r.region, r.category, r.grouping_id): r.avg_sale for r in rows}
    assert len(rows) == 11
    assert got[(2009, "Nord", "Boissons", 0)] == 30
    assert got[(2009, "Sud", "Fromages", 0)] == 120
    assert got[(2009, None, None, 3)] == 60  # not the average of averages, 75
    assert all(v == 50 for (y, *_), v in got.items() if y == 2010)
    assert got[(None, None, None, 7)] == 56


def test_cube_contains_rollup(mart):
    cube = {tuple(r) for r in mart_reports.avg_sale_cube(mart).collect()}
    rollup = {tuple(r) for r in mart_reports.avg_sale_rollup(mart).collect()}
    assert len(cube) == 21
    assert rollup <= cube


def test_yearly_rollup_rank(mart):
    rows = mart_reports.yearly_rollup_rank(mart).collect()
    got = sorted(
        ((r.year or 0, r.category or "", r.name or "", r.grouping_id), r.revenue) for r in rows
    )
    assert len(rows) == 6
    assert ((2009, "", "", 3), D("180")) in got
    assert ((2010, "", "", 3), D("100")) in got
    assert ((0, "", "", 7), D("320")) in got
    assert sum(1 for (k, _) in got if k[0] == 2011) == 3


def test_best_product_per_year_keeps_ties(mart):
    rows = mart_reports.best_product_per_year(mart).collect()
    got = sorted((r.year, r.name, r.revenue) for r in rows)
    assert got == [(2009, "Brie", D("120")), (2010, "Brie", D("50")), (2010, "Chai", D("50")), (2011, "Moka", D("40"))]


def test_year_over_year(mart):
    rows = {(r.category, r.year): r for r in mart_reports.revenue_year_over_year(mart).collect()}
    assert rows[("Boissons", 2010)].previous_revenue == D("60")
    assert rows[("Boissons", 2010)].growth == pytest.approx(50 / 60 - 1)
    assert rows[("Fromages", 2010)].growth == pytest.approx(50 / 120 - 1)
    assert ("Fromages", 2011) not in rows
    assert rows[("Boissons", 2009)].previous_revenue is None
