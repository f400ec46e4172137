"""The approximate aggregates stay within their stated error of exact answers."""

import pytest

from sql_check import duckdb_rows
from starweave.plans import jobs, reference_sql


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_customers_within_five_percent(spark, tables):
    got = {(r.year, r.month): r.customers for r in jobs.approx_distinct_customers_by_month(spark, tables).collect()}
    _, exact = duckdb_rows(
        """SELECT year(invoice_date), month(invoice_date), count(DISTINCT customer_id)
           FROM invoices WHERE invoice_date IS NOT NULL GROUP BY 1, 2""",
        tables,
    )
    assert set(got) == {(y, m) for y, m, _ in exact}
    for y, m, n in exact:
        assert abs(got[(y, m)] - n) <= 0.05 * n


def test_median_between_49th_and_51st_percentile(spark, tables):
    got = {r.category: r.median_amount for r in jobs.approx_median_amount_by_category(spark, tables).collect()}
    sql = reference_sql._with("fact", "dim_product") + """
        SELECT p.category, f.amount FROM fact f JOIN dim_product p ON f.product_id = p.product_id
        WHERE f.amount IS NOT NULL"""
    _, rows = duckdb_rows(sql, tables)
    amounts: dict = {}
    for category, amount in rows:
        amounts.setdefault(category, []).append(amount)
    assert set(got) == set(amounts)
    for category, values in amounts.items():
        m, n = got[category], len(values)
        assert sum(v < m for v in values) < 0.51 * n
        assert sum(v > m for v in values) < 0.51 * n


def test_frequent_products_thresholds(spark, tables):
    got = {r.product_id: r.lines for r in jobs.frequent_products_approx(spark, tables).collect()}
    _, counts = duckdb_rows("SELECT product_id, count(*) FROM invoice_lines GROUP BY 1", tables)
    n = sum(c for _, c in counts)
    for product, c in counts:
        if c >= 0.01 * n:
            assert product in got and abs(got[product] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert product not in got
