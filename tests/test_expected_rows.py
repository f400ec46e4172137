"""Jobs with expected rows worked out by hand, each with a repeated key, a NULL or a tie.
All rows are made up for the tests."""

from datetime import datetime as dt
from decimal import Decimal as D

import golden
from starweave.operators import audits
from starweave.plans import reports
from starweave.plans.star import build_star


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=repr)


def test_invoice_totals(spark):
    s = golden.sources(
        spark,
        invoices=[(1, 1, dt(2010, 1, 1), golden.LOADED), (1, 1, dt(2010, 1, 2), golden.LOADED), (2, None, None, golden.LOADED)],
        prices=[(1, D("10.00"), D("0")), (1, D("12.00"), D("50")), (2, D("5.00"), None)],
        invoice_lines=[(1, 10, 2, 1), (1, 10, 2, 1), (1, 10, None, 1), (1, 10, 3, 2)],
    )
    # price 1 has two rows: 2 * 10 + 2 * 6 for each of the two equal lines
    assert rows(audits.invoice_totals(s.invoices, s.invoice_lines, s.prices)) == [(1, 4, D("64")), (2, 0, None)]


def test_reasons_of_unresolved_lines(spark):
    invoices = [*golden.INVOICES, (200, 1, None, golden.LOADED), (201, 99, dt(2010, 1, 1), golden.LOADED), (202, None, dt(2010, 1, 1), golden.LOADED)]
    lines = [(100, 10, 1, 1), (999, 10, 1, 1), (999, 10, 1, 1), (200, 10, 1, 1), (201, 10, 1, 1), (202, 10, 1, 1), (100, 77, 1, 99), (100, 10, 1, None)]
    s = golden.sources(spark, invoices=invoices, invoice_lines=lines)
    reasons = audits.line_reasons(s.invoice_lines, s.invoices, s.customers, s.products, s.prices)
    assert reasons.count() == len(lines)
    assert rows(audits.unresolved_invoice_lines(reasons), "invoice_id", "reason") == [
        (100, "no_price"), (100, "no_product"), (200, "no_dated_invoice"), (201, "no_customer"), (202, "no_customer"),
        (999, "no_invoice"), (999, "no_invoice"),
    ]


def test_collapsed_fact_rows(spark):
    lines = [(100, 10, 4, 1), (100, 10, 4, 1), (100, 10, 4, 1), (100, 10, None, 1), (100, 10, None, 1), (101, 10, 6, 1)]
    star = build_star(golden.sources(spark, invoice_lines=lines), deduplicate=False)
    found = audits.fact_duplicate_collapse(star.fact_sales)
    assert rows(found, "quantity", "lines", "lost_amount") == [(4, 3, D("80")), (None, 2, None)]


def test_band_changes_after_late_loads(spark):
    invoices = [
        (1, 1, dt(2009, 1, 1), dt(2009, 1, 2)),
        (2, 1, dt(2012, 1, 1), dt(2012, 1, 2)),  # customer 1, born in 1980, is 31 by now
        (3, 5, dt(2009, 1, 1), dt(2009, 1, 2)),
        (4, 5, dt(2012, 1, 1), dt(2012, 1, 2)),  # customer 5 is still under 30
    ]
    s = golden.sources(spark, invoices=invoices)
    changes = audits.customer_band_changes(s.customers, s.invoices, dt(2011, 1, 1))
    assert rows(changes) == [(1, "F", "<30 ans", "30-45 ans")]


def test_key_audit(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, None), (None, "x"), (None, "y")], "k int, v string")
    assert rows(audits.source_key_audit({"t": table})) == [("t", "k", 7, 3, 2, 1)]


def test_place_subtotals(spark):
    customers = [(1, "F", dt(1980, 1, 1), "r,1,Lyon,France"), (2, "M", dt(1980, 1, 1), "r,2,Lyon,France"), (3, "M", None, None)]
    invoices = [(i, i, dt(2010, 1, 1), golden.LOADED) for i in (1, 2, 3)]
    s = golden.sources(spark, customers=customers, invoices=invoices, invoice_lines=[(1, 10, 1, 1), (2, 10, 2, 1), (3, 10, 4, 1)])
    star = build_star(s)
    found = reports.revenue_place_rollup(star.fact_sales, star.dim_place)
    assert rows(found, "grouping_id", "country", "city", "postal_code", "revenue") == sorted(
        [
            (0, "France", "Lyon", "1", D("10")), (0, "France", "Lyon", "2", D("20")), (0, None, None, None, D("40")),
            (1, "France", "Lyon", None, D("30")), (1, None, None, None, D("40")),
            (3, "France", None, None, D("30")), (3, None, None, None, D("40")),
            (7, None, None, None, D("70")),
        ],
        key=repr,
    )
