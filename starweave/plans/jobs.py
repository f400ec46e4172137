"""Ready-to-run jobs: each takes a Spark session and the folder holding the
source tables (``<root>/<table>.parquet``) and returns its result DataFrame.

They compose the library's operators over the whole tables; the warehouse
jobs that store tables take their output folder from the session (see
``starweave.plans.warehouse``).
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starweave.config import fresh_dir, work_root
from starweave.operators import approx, audits, discovery, forecasts, place_names, quality, recommendations, segments, shifts, studies
from starweave.operators.facts import resolved_lines
from starweave.plans import mart as mart_reports
from starweave.plans import cube, reports, warehouse
from starweave.plans.star import Star, build_star
from starweave.plans.store import WarehouseStore
from starweave.sources.ingest import ingest_sources
from starweave.sources.tables import load_mart, load_sources

# Invoices loaded from this instant on form the change set of the refresh
# and band-change jobs.
REFRESH_CUTOFF = datetime(2011, 1, 1)
# Forecasts and recommendations learn from the sales before this day and are
# compared with those since.
LEARN_UNTIL = date(2012, 10, 1)


def _star(spark: SparkSession, root: str) -> Star:
    return build_star(load_sources(spark, root))


# --- dimensions and fact -------------------------------------------------

def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Sex and age band of every invoiced customer, the age taken at their latest invoice."""
    return _star(spark, root).dim_customer


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Name, category and subcategory split out of each product designation."""
    return _star(spark, root).dim_product


def dim_place(spark: SparkSession, root: str) -> DataFrame:
    """Postal code, city, country and country code parsed from each customer row's address."""
    return _star(spark, root).dim_place


def dim_calendar(spark: SparkSession, root: str) -> DataFrame:
    """One row per day from the first invoice to the last, with its calendar parts and name."""
    return _star(spark, root).dim_calendar


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Invoice lines resolved to customer, product, place and day keys, as distinct tuples."""
    return _star(spark, root).fact_sales


def fact_sales_all_lines(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact without collapsing: every resolved line, invoice, customer and price combination."""
    return build_star(load_sources(spark, root), deduplicate=False).fact_sales


# --- warehouse reports ---------------------------------------------------

def revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per sold product with its name, in product id order."""
    star = _star(spark, root)
    return reports.revenue_by_product(star.fact_sales, star.dim_product)


def revenue_category_month_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per (category, month), per category and overall; months of all years together."""
    star = _star(spark, root)
    return reports.revenue_category_month_rollup(star.fact_sales, star.dim_product, star.dim_calendar)


def revenue_rank_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per customer age band and its rank, largest first, NULL first."""
    star = _star(spark, root)
    return reports.revenue_rank_by_age_band(star.fact_sales, star.dim_customer)


def top_products_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked 1 to 3 by total quantity sold, ties kept."""
    star = _star(spark, root)
    return reports.top_products_by_quantity(star.fact_sales, star.dim_product)


def revenue_product_hierarchy_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and fact rows over category, subcategory and name with prefix subtotals."""
    star = _star(spark, root)
    return reports.revenue_product_hierarchy_rollup(star.fact_sales, star.dim_product)


def revenue_place_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue over country, city and postal code with prefix subtotals."""
    star = _star(spark, root)
    return reports.revenue_place_rollup(star.fact_sales, star.dim_place)


def revenue_calendar_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and fact rows over year, quarter and month with prefix subtotals."""
    star = _star(spark, root)
    return reports.revenue_calendar_rollup(star.fact_sales, star.dim_calendar)


def revenue_by_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and fact rows per month of each year."""
    star = _star(spark, root)
    return reports.revenue_by_year_month(star.fact_sales, star.dim_calendar)


def revenue_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and fact rows per week of each year, weeks counted from 1 January."""
    star = _star(spark, root)
    return reports.revenue_by_week(star.fact_sales, star.dim_calendar)


def revenue_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and fact rows per day of the week."""
    star = _star(spark, root)
    return reports.revenue_by_weekday(star.fact_sales, star.dim_calendar)


def best_month_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Each year's month or months with the highest revenue."""
    star = _star(spark, root)
    return reports.best_month_per_year(star.fact_sales, star.dim_calendar)


def cumulative_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue of each year with its running total since January."""
    star = _star(spark, root)
    return reports.cumulative_revenue_by_month(star.fact_sales, star.dim_calendar)


def daily_revenue_with_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and fact rows for every calendar day, zero on days without sales."""
    star = _star(spark, root)
    return reports.daily_revenue_with_gaps(star.fact_sales, star.dim_calendar)


def revenue_cube_sex_band_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue over every subset of customer sex, age band and product category."""
    star = _star(spark, root)
    return reports.revenue_cube_sex_band_category(star.fact_sales, star.dim_customer, star.dim_product)


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The three best-selling products of each category by revenue, ties kept."""
    star = _star(spark, root)
    return reports.top_products_per_category(star.fact_sales, star.dim_product)


def top_customers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the highest revenue, ties kept."""
    return reports.top_customers_by_revenue(_star(spark, root).fact_sales)


def revenue_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Each category's revenue and its share of the total."""
    star = _star(spark, root)
    return reports.revenue_share_by_category(star.fact_sales, star.dim_product)


def customer_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: fact rows, quantity, revenue, first and last sale day."""
    star = _star(spark, root)
    return reports.customer_purchase_summary(star.fact_sales, star.dim_calendar)


def revenue_by_age_at_sale(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and fact rows by the customer's age at the sale."""
    return reports.revenue_by_age_at_sale(_star(spark, root).fact_sales)


def discount_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Gross value, net revenue and discount given per category."""
    star = _star(spark, root)
    return reports.discount_by_category(star.fact_sales, star.dim_product)


def segment_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Invoiced customers per age band and sex segment."""
    return reports.segment_sizes(_star(spark, root).dim_customer)


def unsold_products(spark: SparkSession, root: str) -> DataFrame:
    """Products that appear in no fact row."""
    sources = load_sources(spark, root)
    return reports.unsold_products(sources.products, build_star(sources).fact_sales)


# --- mart reports --------------------------------------------------------

def avg_sale_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Mean mart sale value in 2009 and 2010 over year, region and category with prefix subtotals."""
    return mart_reports.avg_sale_rollup(load_mart(spark, root))


def avg_sale_cube(spark: SparkSession, root: str) -> DataFrame:
    """Mean mart sale value in 2009 and 2010 over every subset of year, region and category."""
    return mart_reports.avg_sale_cube(load_mart(spark, root))


def yearly_rollup_rank(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the top rows among all year, category and product-name subtotals of mart revenue."""
    return mart_reports.yearly_rollup_rank(load_mart(spark, root))


def best_product_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Each year's best-selling product name in the mart, ties kept."""
    return mart_reports.best_product_per_year(load_mart(spark, root))


def mart_category_rank_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Mart revenue per category and year with the category's rank in its year."""
    return mart_reports.category_rank_per_year(load_mart(spark, root))


def mart_revenue_by_region_year(spark: SparkSession, root: str) -> DataFrame:
    """Mart revenue and sale count per region and year."""
    return mart_reports.revenue_by_region_year(load_mart(spark, root))


def mart_revenue_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Mart revenue per category and year beside the previous year's, with growth."""
    return mart_reports.revenue_year_over_year(load_mart(spark, root))


def mart_unresolved_sales(spark: SparkSession, root: str) -> DataFrame:
    """Mart sales that join to no customer, product or time row, with the first missing one."""
    return mart_reports.unresolved_sales(load_mart(spark, root))


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each year's ten segments of region, category and name that depart most from the general change."""
    return mart_reports.revenue_change_drivers(load_mart(spark, root))


# --- audits --------------------------------------------------------------

def customers_without_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Customers no invoice references, which the customer dimension leaves out."""
    s = load_sources(spark, root)
    return audits.customers_without_invoices(s.customers, s.invoices)


def late_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoice rows loaded more than thirty days after their invoice date."""
    return audits.late_invoices(load_sources(spark, root).invoices)


def customer_band_changes(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose age band moves when the invoices loaded from 2011 on are added."""
    s = load_sources(spark, root)
    return audits.customer_band_changes(s.customers, s.invoices, REFRESH_CUTOFF)


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    """Discounted total and line count of every invoice, from the source lines and prices."""
    s = load_sources(spark, root)
    return audits.invoice_totals(s.invoices, s.invoice_lines, s.prices)


def fact_duplicate_collapse(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows that stand for several resolved lines, with the revenue collapsing removes."""
    s = load_sources(spark, root)
    lines = resolved_lines(s.invoice_lines, s.invoices, s.customers, s.prices, s.products)
    return audits.fact_duplicate_collapse(lines)


def source_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated and conflicting keys of the customer, product, price and invoice sources."""
    s = load_sources(spark, root)
    return audits.source_key_audit(
        {"customers": s.customers, "products": s.products, "prices": s.prices, "invoices": s.invoices}
    )


def key_uniqueness_audit(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness of the customer and calendar dimension keys."""
    star = _star(spark, root)
    return quality.audit_keys(
        {"dim_customer": (star.dim_customer, "customer_id"), "dim_calendar": (star.dim_calendar, "day_id")}
    )


# --- hierarchy validation ------------------------------------------------

def validate_product_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the product hierarchy id, name, subcategory, category."""
    return quality.validate_hierarchy(_star(spark, root).dim_product, quality.PRODUCT)


def validate_customer_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the customer hierarchy id, age band, sex."""
    return quality.validate_hierarchy(_star(spark, root).dim_customer, quality.CUSTOMER)


def validate_place_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the place hierarchy id, postal code, city, country."""
    return quality.validate_hierarchy(_star(spark, root).dim_place, quality.PLACE)


def validate_calendar_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the calendar hierarchy from day to year."""
    return quality.validate_hierarchy(_star(spark, root).dim_calendar, quality.CALENDAR)


def hierarchy_exception_rows(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension rows flagged by the product hierarchy validation."""
    dim = _star(spark, root).dim_product
    found = quality.validate_hierarchy(dim, quality.PRODUCT)
    return quality.exception_rows(dim, found, "product_id", quality.PRODUCT.label)


def hierarchy_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each level of the four hierarchies with its parent, member and NULL counts."""
    return quality.profile_hierarchies(_star(spark, root).tables())


def hierarchy_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of each dimension determine which others, but for one row in twenty."""
    star = _star(spark, root)
    return discovery.discover_hierarchies({h.name: (star.tables()[h.table], h.key) for h in quality.HIERARCHIES})


# --- approximate aggregates ----------------------------------------------

def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct invoiced customers per year and month."""
    return approx.distinct_customers_by_month(load_sources(spark, root).invoices)


def approx_median_amount_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median sale amount per product category."""
    star = _star(spark, root)
    return approx.median_amount_by_category(star.fact_sales, star.dim_product)


def frequent_products_approx(spark: SparkSession, root: str) -> DataFrame:
    """Products on at least one percent of all invoice lines, with their line counts."""
    return approx.frequent_products(load_sources(spark, root).invoice_lines)


# --- stored jobs: each writes under a fresh folder of the session's work root

def source_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the five raw sources with declared types, quarantining rows that cannot be held."""
    return ingest_sources(spark, root, fresh_dir(spark, "sources"))


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the star, audit its keys and publish it as one stored version."""
    return warehouse.build_warehouse(spark, root, fresh_dir(spark, "warehouse"))


def warehouse_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse, then write its four reports as tables."""
    warehouse_root = fresh_dir(spark, "warehouse")
    warehouse.build_warehouse(spark, load_sources(spark, root), warehouse_root)
    return warehouse.run_warehouse_reports(spark, warehouse_root, f"{warehouse_root}/reports")


def mart_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Write the mart's subtotal and ranking reports as tables."""
    return warehouse.run_mart_reports(spark, root, fresh_dir(spark, "mart-reports"))


def dimension_validation_run(spark: SparkSession, root: str) -> DataFrame:
    """Store the four dimensions, then validate and describe their hierarchies."""
    warehouse_root = fresh_dir(spark, "warehouse")
    warehouse.store_dimensions(spark, root, warehouse_root)
    return warehouse.run_dimension_validation(spark, warehouse_root)


def customer_segment_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Store the customer dimension by age band and sex, then read one segment."""
    path = fresh_dir(spark, "customer-segments")
    warehouse.store_customer_segments(_star(spark, root).dim_customer, path)
    return warehouse.customer_segment(spark, path, "30-45 ans", "F")


def sales_cube_build(spark: SparkSession, root: str) -> DataFrame:
    """Store the cube of sales over the time, product and place hierarchies."""
    return cube.store_sales_cube(spark, _star(spark, root).tables(), fresh_dir(spark, "warehouse"))


def place_name_standardization(spark: SparkSession, root: str) -> DataFrame:
    """Store a standard name for every spelling of a city or country, and the places with these names."""
    work_root(spark)  # for the checkpoints
    places, store = _star(spark, root).dim_place, WarehouseStore(spark, fresh_dir(spark, "warehouse"))
    store.replace_table("place_names", place_names.standard_names(places))
    names = store.read_current()["place_names"]
    store.replace_table("dim_place", place_names.with_standard_names(places, names))
    return names


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the units expected of every product in each of the three months from
    ``LEARN_UNTIL`` on.

    ``demand_forecast_errors`` is stored beside them: how far they were off, and how far
    repeating the demand of three months earlier would have been.
    """
    star, store = _star(spark, root), WarehouseStore(spark, fresh_dir(spark, "warehouse"))
    store.replace_table("monthly_demand", forecasts.monthly_demand(star.fact_sales, star.dim_calendar))
    demand = store.read_current()["monthly_demand"]
    store.replace_table("demand_forecast", forecasts.demand_forecast(demand, LEARN_UNTIL))
    expected = store.read_current()["demand_forecast"]
    store.replace_table("demand_forecast_errors", forecasts.forecast_errors(expected, demand))
    return expected


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Store and return ten products for every customer that they had not bought by ``LEARN_UNTIL``.

    ``recommendation_hits`` is stored beside them: how many of these products their
    customers have bought since, and how many of the most-bought products.
    """
    star, store = _star(spark, root), WarehouseStore(spark, fresh_dir(spark, "warehouse"))
    store.replace_table(
        "customer_products", recommendations.customer_products(star.fact_sales, star.dim_calendar, LEARN_UNTIL)
    )
    pairs = store.read_current()["customer_products"]
    bought = pairs.where("before").select("customer_id", "product_id")
    store.replace_table("product_recommendations", recommendations.recommend_products(bought, star.dim_product))
    recommended = store.read_current()["product_recommendations"]
    most_bought = recommendations.recommend_products(bought, star.dim_product, own_taste=False)
    store.replace_table("recommendation_hits", recommendations.recommendation_hits(recommended, most_bought, pairs))
    return recommended


def unresolved_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the invoice lines that cannot enter the fact, with the reason."""
    s = load_sources(spark, root)
    path = fresh_dir(spark, "unresolved-lines")
    reasons = audits.line_reasons(s.invoice_lines, s.invoices, s.customers, s.products, s.prices)
    audits.unresolved_invoice_lines(reasons).write.parquet(path)
    return spark.read.parquet(path)


def customer_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customer segments from purchase recency, frequency and revenue (k-means)."""
    star = _star(spark, root)
    return segments.customer_segments(segments.rfm_features(star.fact_sales, star.dim_calendar))


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows and revenue at each stage from source lines to the distinct fact."""
    s = load_sources(spark, root)
    reasons = audits.line_reasons(s.invoice_lines, s.invoices, s.customers, s.products, s.prices)
    lines = resolved_lines(s.invoice_lines, s.invoices, s.customers, s.prices, s.products)
    return audits.revenue_reconciliation(reasons, lines)


def customer_segment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size and mean recency, frequency and revenue of each customer segment."""
    return segments.segment_profile(customer_clusters(spark, root))


def customer_reach_cube(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers behind every subtotal of the sales cube."""
    star = _star(spark, root)
    return cube.customer_reach(star.fact_sales, star.dim_calendar, star.dim_product, star.dim_place)


# --- studies -------------------------------------------------------------

def place_revenue_by_country_code(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per country code, beside the revenue its code would have with trimmed country names."""
    star = _star(spark, root)
    return studies.place_revenue_by_country_code(star.fact_sales, star.dim_place)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each first-sale month who buy again in later months, and their revenue."""
    star = _star(spark, root)
    return studies.customer_cohort_retention(star.fact_sales, star.dim_calendar)


def price_version_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Price ids whose rows disagree, with the fact rows that only one version yields."""
    return studies.price_version_conflicts(load_sources(spark, root))


def late_invoice_revenue_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the fact revenue that only invoices loaded over thirty days late bring in."""
    s = load_sources(spark, root)
    return studies.late_invoice_revenue_impact(s, s.invoices.withColumn("late", audits.is_late()))


def customer_band_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each invoiced customer belonged to each age band."""
    s = load_sources(spark, root)
    return studies.customer_band_history(s.customers, s.invoices)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Confidence and lift of product pairs on at least one in a thousand invoices."""
    return studies.products_bought_together(load_sources(spark, root).invoice_lines)


def repurchase_curve(spark: SparkSession, root: str) -> DataFrame:
    """How long customers take to buy again after each purchase, counting those still waiting."""
    star = _star(spark, root)
    return studies.repurchase_curve(star.fact_sales, star.dim_calendar)


def discount_response(spark: SparkSession, root: str) -> DataFrame:
    """Further units per sale for each percentage point of discount, per product."""
    star = _star(spark, root)
    return studies.discount_response(star.fact_sales, star.dim_product)


def revenue_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each category's monthly revenue kept its level."""
    star = _star(spark, root)
    return shifts.revenue_level_shifts(star.fact_sales, star.dim_product, star.dim_calendar)
