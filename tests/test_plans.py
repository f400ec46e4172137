"""The physical plans have the shape the jobs are designed for."""

import re

import golden
import pytest

from starweave.plans import jobs
from starweave.plans.star import build_star
from starweave.sources.tables import load_sources


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize(
    "name",
    ["fact_sales", "revenue_category_month_rollup", "top_products_by_quantity", "avg_sale_cube", "invoice_totals",
     "validate_calendar_hierarchy", "unresolved_invoice_lines", "revenue_cube_sex_band_category"],
)
def test_no_python_or_cartesian_nodes(spark, tables, name):
    text = plan(getattr(jobs, name)(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_top_k_is_cut_per_task(spark, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "WindowGroupLimit" in plan(jobs.top_products_by_quantity(spark, tables))
        assert "WindowGroupLimit" in plan(jobs.best_product_per_year(spark, tables))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_scans_read_only_needed_columns(spark, tables):
    text = plan(jobs.revenue_by_product(spark, tables))
    assert "ReadSchema: struct<customer_id:bigint,address" not in text
    assert "ReadSchema: struct<customer_id:bigint,birth_date:timestamp_ntz>" in text


def test_subtotals_expand_aggregated_rows(spark, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(jobs.avg_sale_rollup(spark, tables))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    expand = text.index("Expand")
    # the Expand sits above a complete aggregation of the detail grain
    assert "HashAggregate" in text[expand:]


def test_segment_selection_prunes_partitions(spark, tables, scratch):
    from starweave.plans.warehouse import customer_segment, store_customer_segments

    store_customer_segments(build_star(load_sources(spark, tables)).dim_customer, scratch)
    text = plan(customer_segment(spark, scratch, "30-45 ans", "F"))
    assert "PartitionFilters: [isnotnull(age_band" in text and "(sex#" in text


def test_small_lookup_tables_are_broadcast_to_the_lines(spark, tables):
    """The planner sees their size, so neither the fact nor the check of its lines
    shuffles the lines by product or price."""
    from starweave.operators import audits

    s = load_sources(spark, tables)
    reasons = audits.line_reasons(s.invoice_lines, s.invoices, s.customers, s.products, s.prices)
    for text in (plan(jobs.fact_sales(spark, tables)), plan(audits.unresolved_invoice_lines(reasons))):
        assert "BroadcastHashJoin [product_id" in text and "BroadcastHashJoin [price_id" in text
        above_lines = text[: text.index("FileScan parquet [invoice_id#")]
        assert "hashpartitioning(product_id" not in above_lines.split("BroadcastExchange")[0]


def test_fact_shuffles_no_derived_values(spark):
    plan = build_star(golden.sources(spark)).fact_sales._jdf.queryExecution().optimizedPlan().toString()
    keys = re.search(r"Aggregate \[([^\]]*)\]", plan).group(1)
    assert "product_id" in keys and not re.search("amount|place_id|day_id", keys)
