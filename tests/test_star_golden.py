"""The warehouse jobs on the small hand-made star of ``golden``."""

from decimal import Decimal as D

import pytest

import golden
from starweave.operators import quality
from starweave.plans import reports
from starweave.plans.star import build_star


@pytest.fixture(scope="module")
def star(spark):
    return build_star(golden.sources(spark))


def test_customer_dimension(star):
    got = {r.customer_id: (r.sex, r.age_band) for r in star.dim_customer.collect()}
    assert got == {
        1: ("F", "<30 ans"),
        2: ("M", "30-45 ans"),
        3: ("F", "46-60 ans"),
        4: ("M", ">60 ans"),
        6: ("M", "<30 ans"),
    }


def test_place_dimension(star):
    got = {r.place_id: (r.postal_code, r.city, r.country, r.country_code) for r in star.dim_place.collect()}
    assert got[1] == ("69001", "Lyon", "France", "Fra")
    assert got[2] == (" 75001", " Paris", " France", " Fr")
    assert got[3] == ("Lyon", "France", None, None)
    assert got[4] == ("sans virgule", None, None, None)


def test_calendar_and_fact(spark, star):
    assert star.dim_calendar.count() == 361
    fact = star.fact_sales.collect()
    assert len(fact) == 6
    assert sum(r.amount for r in fact if r.amount is not None) == D("259.75")
    by_line = {(r.product_id, r.day_id): (r.amount, r.age) for r in fact}
    assert by_line[(10, "171-2009")] == (D("40"), 29)
    assert by_line[(11, "166-2010")] == (D("126"), 30)
    assert by_line[(12, "365-2009")] == (D("13.75"), 54)
    assert by_line[(13, "1-2010")] == (None, None)
    every_line = build_star(golden.sources(spark), deduplicate=False).fact_sales.collect()
    assert len(every_line) == 7
    assert sum(r.amount for r in every_line if r.amount is not None) == D("319.75")


def test_revenue_by_product_is_ordered(star):
    rows = reports.revenue_by_product(star.fact_sales, star.dim_product).collect()
    assert [(r.product_id, r.revenue) for r in rows] == [
        (10, D("100")),
        (11, D("126")),
        (12, D("13.75")),
        (13, None),
        (15, D("20")),
    ]


def test_category_month_rollup(star):
    rows = reports.revenue_category_month_rollup(star.fact_sales, star.dim_product, star.dim_calendar).collect()
    got = {(r.category, r.month, r.grouping_id): r.revenue for r in rows}
    assert len(rows) == 9
    assert got[("Boissons", 6, 0)] == D("226")
    assert got[("Fromages", 12, 0)] == D("13.75")
    assert got[("Sel", 1, 0)] is None
    assert got[(None, 12, 0)] == D("20")
    assert got[(None, None, 1)] == D("20")
    assert got[(None, None, 3)] == D("259.75")


def test_rank_by_age_band_puts_null_first(star):
    rows = reports.revenue_rank_by_age_band(star.fact_sales, star.dim_customer).collect()
    got = {r.age_band: (r.revenue, r.rank) for r in rows}
    assert got == {
        ">60 ans": (None, 1),
        "30-45 ans": (D("126"), 2),
        "<30 ans": (D("100"), 3),
        "46-60 ans": (D("33.75"), 4),
    }


def test_top_products_keep_ties(star):
    rows = reports.top_products_by_quantity(star.fact_sales, star.dim_product).collect()
    assert sorted((r.product_id, r.total_quantity) for r in rows) == [(10, 10), (11, 7), (12, 5), (13, 5)]


def test_hierarchy_exception_rows(star):
    flagged = {}
    for h in quality.HIERARCHIES:
        dim = getattr(star, h.table)
        found = quality.validate_hierarchy(dim, h)
        flagged[h.name] = {r[h.key] for r in quality.exception_rows(dim, found, h.key, h.label).collect()}
    assert flagged["product"] == {10, 12, 13, 15, 16}
    assert flagged["customer"] == {1, 6}
    assert flagged["place"] == {1, 3, 4, 5}
    assert len(flagged["calendar"]) == 361


def test_validation_flags_both_rows_of_a_conflict(star):
    found = quality.validate_hierarchy(star.dim_place, quality.PLACE).collect()
    child_of = {(r.row_key, r.level) for r in found if r.relationship == "CHILD OF"}
    assert child_of == {("1", "postal_code"), ("5", "postal_code")}
    not_null = {(r.row_key, r.level) for r in found if r.relationship == "NOT NULL"}
    assert not_null == {("3", "country"), ("4", "city"), ("4", "country")}
    assert all(r.parent_level is None for r in found if r.relationship == "NOT NULL")


def test_profile_counts_levels(star):
    rows = {(r.hierarchy, r.level): r for r in quality.profile_hierarchies(star.tables()).collect()}
    assert rows[("product", "product_id")].position == 0
    assert rows[("product", "name")].parent_level == "subcategory"
    assert rows[("product", "category")].parent_level is None
    assert rows[("product", "name")].members == 6
    assert rows[("product", "subcategory")].nulls == 3
    assert rows[("calendar", "year")].members == 2


def test_key_audit(star):
    rows = {
        r.table_name: r
        for r in quality.audit_keys(
            {"dim_customer": (star.dim_customer, "customer_id"), "dim_calendar": (star.dim_calendar, "day_id")}
        ).collect()
    }
    assert rows["dim_customer"].passed and rows["dim_customer"].rows == 5
    assert rows["dim_calendar"].distinct_keys == 361


def test_no_invoices_gives_empty_star(spark):
    empty = build_star(golden.sources(spark, invoices=[]))
    assert empty.dim_customer.count() == 0
    assert empty.dim_calendar.count() == 0
    assert empty.fact_sales.count() == 0
