"""How often a job reads the largest table, counted in its physical plan."""

import re

import pytest
from starweave.plans import jobs


def scans(df, table):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    column = {"invoice_lines": "quantity#", "mart_sales": "time_id#"}[table]
    relations = re.findall(r"Relation \[([^\]]*)\]", plan)
    return sum(r.startswith({"invoice_lines": "invoice_id#", "mart_sales": "customer_id#"}[table]) and column in r for r in relations)


@pytest.mark.parametrize(
    ("job", "table", "most"),
    [
        (jobs.fact_sales, "invoice_lines", 1),
        (jobs.revenue_by_product, "invoice_lines", 1),
        (jobs.revenue_reconciliation, "invoice_lines", 2),
        (jobs.mart_unresolved_sales, "mart_sales", 1),
    ],
)
def test_largest_table_is_read_once_or_twice(spark, data_dir, job, table, most):
    assert 1 <= scans(job(spark, f"{data_dir}/sf0.001"), table) <= most
