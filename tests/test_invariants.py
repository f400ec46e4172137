"""Relations that must hold between the star's tables and its reports."""

import datetime

import pytest
from pyspark.sql import functions as F

from starweave.plans import mart as mart_reports
from starweave.plans import reports
from starweave.plans.star import build_star
from starweave.sources.tables import load_mart, load_sources


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return build_star(load_sources(spark, f"{data_dir}/sf0.01"))


def test_report_totals_agree(star):
    total = star.fact_sales.select(F.sum("amount")).first()[0]
    by_product = reports.revenue_by_product(star.fact_sales, star.dim_product).select(F.sum("revenue")).first()[0]
    rollup = reports.revenue_category_month_rollup(star.fact_sales, star.dim_product, star.dim_calendar)
    grand = rollup.where("grouping_id = 3").first().revenue
    assert total == by_product == grand
    # every fact customer has exactly one dimension row on these tables, so
    # the band totals add up to the same revenue
    bands = reports.revenue_rank_by_age_band(star.fact_sales, star.dim_customer)
    assert bands.select(F.sum("revenue")).first()[0] == total


def test_every_fact_key_resolves(star):
    fact = star.fact_sales
    assert fact.join(star.dim_customer, "customer_id", "left_anti").count() == 0
    assert fact.join(star.dim_product, "product_id", "left_anti").count() == 0
    assert fact.join(star.dim_place, "place_id", "left_anti").count() == 0
    assert fact.join(star.dim_calendar, "day_id", "left_anti").count() == 0


def test_calendar_has_no_gaps(star):
    days = sorted(
        datetime.date(r.year, 1, 1) + datetime.timedelta(days=r.day_of_year - 1)
        for r in star.dim_calendar.select("year", "day_of_year").collect()
    )
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))


def test_rollup_rows_are_cube_rows(spark, data_dir):
    mart = load_mart(spark, f"{data_dir}/sf0.01")
    rollup = {tuple(r) for r in mart_reports.avg_sale_rollup(mart).collect()}
    cube = {tuple(r) for r in mart_reports.avg_sale_cube(mart).collect()}
    assert rollup and rollup <= cube
    assert {r[-1] for r in rollup} == {0, 1, 3, 7}
    assert {r[-1] for r in cube} == set(range(8))
