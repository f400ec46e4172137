"""Revenue reports over the sales star.

Every report first aggregates the fact on the key of the dimension it needs
(product, customer, place or day), with partial aggregation before the
shuffle, and only then joins the dimension.  A hot product or customer is
merged map-side into one partial row per task, and the dimension join handles
one row per key instead of one per sale.  Calendar attributes come from
joining the calendar, which has one row per day.

All revenues are exact decimal sums of the fact's amount: NULL amounts are
skipped and a group whose amounts are all NULL has revenue NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.calendar import date_of
from starweave.functions.measures import AMOUNT_TYPE, gross_value
from starweave.operators.olap import ROLLUP, CUBE, rank_desc, safe_ratio, subtotals, top_ranked


def _revenue(col: str = "amount") -> F.Column:
    return F.sum(col).cast(AMOUNT_TYPE)


def _by_day(fact: DataFrame) -> DataFrame:
    """(day_id, rows, revenue) of the fact: at most one row per calendar day."""
    return fact.groupBy("day_id").agg(
        F.count(F.lit(1)).alias("rows"), _revenue().alias("revenue")
    )


def _days(dim_calendar: DataFrame, *cols: str) -> DataFrame:
    return dim_calendar.select("day_id", *cols)


def _by_product(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"), _revenue().alias("revenue")
    )


def revenue_by_product(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """(product_id, name, revenue) per sold product, ordered by product_id."""
    return (
        _by_product(fact)
        .join(dim_product.select("product_id", "name"), "product_id")
        .select("product_id", "name", "revenue")
        .orderBy(F.asc_nulls_last("product_id"))
    )


def revenue_category_month_rollup(
    fact: DataFrame, dim_product: DataFrame, dim_calendar: DataFrame
) -> DataFrame:
    """Revenue per (category, month), per category and overall.  Months of
    different years fall together."""
    by_product_month = (
        fact.join(_days(dim_calendar, "month"), "day_id")
        .groupBy("product_id", "month")
        .agg(_revenue().alias("revenue"))
    )
    detail = (
        by_product_month.join(dim_product.select("product_id", "category"), "product_id")
        .groupBy("category", "month")
        .agg(_revenue("revenue").alias("revenue"))
    )
    return subtotals(detail, ROLLUP, ["category", "month"], [_revenue("revenue").alias("revenue")])


def _customer_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customer_id").agg(_revenue().alias("revenue"))


def revenue_rank_by_age_band(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """(age_band, revenue, rank): the customer dimension's band (not the age at
    sale), every dimension row of a customer counting its revenue."""
    bands = (
        _customer_revenue(fact)
        .join(dim_customer.select("customer_id", "age_band"), "customer_id")
        .groupBy("age_band")
        .agg(_revenue("revenue").alias("revenue"))
    )
    return bands.select("age_band", "revenue", rank_desc("revenue").alias("rank"))


def top_products_by_quantity(fact: DataFrame, dim_product: DataFrame, k: int = 3) -> DataFrame:
    """(product_id, name, total_quantity) of the products ranked 1 to k by
    total quantity, ties kept; the rank itself is not output."""
    totals = fact.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    return (
        top_ranked(totals, "total_quantity", k)
        .join(dim_product.select("product_id", "name"), "product_id")
        .select("product_id", "name", "total_quantity")
    )


def revenue_product_hierarchy_rollup(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue and fact rows over (category, subcategory, name) with prefix subtotals."""
    detail = (
        _by_product(fact)
        .join(dim_product.select("product_id", "category", "subcategory", "name"), "product_id")
        .groupBy("category", "subcategory", "name")
        .agg(_revenue("revenue").alias("revenue"), F.sum("rows").alias("rows"))
    )
    return subtotals(
        detail,
        ROLLUP,
        ["category", "subcategory", "name"],
        [_revenue("revenue").alias("revenue"), F.sum("rows").cast("bigint").alias("rows")],
    )


def revenue_place_rollup(fact: DataFrame, dim_place: DataFrame) -> DataFrame:
    """Revenue over (country, city, postal_code) with prefix subtotals; every
    place row of a customer counts its revenue."""
    by_place = fact.groupBy("place_id").agg(_revenue().alias("revenue"))
    detail = (
        by_place.join(dim_place.select("place_id", "country", "city", "postal_code"), "place_id")
        .groupBy("country", "city", "postal_code")
        .agg(_revenue("revenue").alias("revenue"))
    )
    return subtotals(
        detail, ROLLUP, ["country", "city", "postal_code"], [_revenue("revenue").alias("revenue")]
    )


def _calendar_detail(fact: DataFrame, dim_calendar: DataFrame, *cols: str) -> DataFrame:
    """Fact revenue and rows per calendar attributes ``cols``, via days."""
    return (
        _by_day(fact)
        .join(_days(dim_calendar, *cols), "day_id")
        .groupBy(*cols)
        .agg(_revenue("revenue").alias("revenue"), F.sum("rows").cast("bigint").alias("rows"))
    )


def revenue_calendar_rollup(fact: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    detail = _calendar_detail(fact, dim_calendar, "year", "quarter", "month")
    return subtotals(
        detail,
        ROLLUP,
        ["year", "quarter", "month"],
        [_revenue("revenue").alias("revenue"), F.sum("rows").cast("bigint").alias("rows")],
    ).select("year", "quarter", "month", "revenue", "rows", "grouping_id")


def revenue_by_year_month(fact: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    return _calendar_detail(fact, dim_calendar, "year", "month").select(
        "year", "month", "rows", "revenue"
    )


def revenue_by_week(fact: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    return _calendar_detail(fact, dim_calendar, "year", "week").select(
        "year", "week", "rows", "revenue"
    )


def revenue_by_weekday(fact: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    return _calendar_detail(fact, dim_calendar, "day_name").select("day_name", "rows", "revenue")


def best_month_per_year(fact: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """(year, month, revenue) of each year's top month(s), ties kept."""
    months = _calendar_detail(fact, dim_calendar, "year", "month")
    return top_ranked(months, "revenue", 1, partition_by=["year"]).select("year", "month", "revenue")


def cumulative_revenue_by_month(fact: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """(year, month, revenue, cumulative_revenue): each month's revenue and
    the year's running total since January.  The window runs over at most
    twelve aggregated rows per year."""
    months = _calendar_detail(fact, dim_calendar, "year", "month")
    running = Window.partitionBy("year").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return months.select(
        "year", "month", "revenue", F.sum("revenue").over(running).cast(AMOUNT_TYPE).alias("cumulative_revenue")
    )


def daily_revenue_with_gaps(fact: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """(day_id, day, fact_rows, revenue) for every calendar day; days without
    sales have 0 and 0."""
    days = dim_calendar.select("day_id", "year", "day_of_year")
    return days.join(_by_day(fact), "day_id", "left").select(
        "day_id",
        date_of(F.col("year"), F.col("day_of_year")).alias("day"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(AMOUNT_TYPE).alias("revenue"),
    )


def revenue_cube_sex_band_category(
    fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Revenue over all subsets of (sex, age_band, category).  Each fact row
    pairs with every customer dimension row of its customer."""
    by_customer_category = (
        fact.select("customer_id", "product_id", "amount")
        .join(dim_product.select("product_id", "category"), "product_id")
        .groupBy("customer_id", "category")
        .agg(_revenue().alias("revenue"))
    )
    detail = (
        by_customer_category.join(dim_customer.select("customer_id", "sex", "age_band"), "customer_id")
        .groupBy("sex", "age_band", "category")
        .agg(_revenue("revenue").alias("revenue"))
    )
    return subtotals(detail, CUBE, ["sex", "age_band", "category"], [_revenue("revenue").alias("revenue")])


def top_products_per_category(fact: DataFrame, dim_product: DataFrame, k: int = 3) -> DataFrame:
    """(category, product_id, name, revenue, rank): the k best products of
    each category by revenue, ties kept."""
    products = _by_product(fact).join(
        dim_product.select("product_id", "name", "category"), "product_id"
    )
    return top_ranked(products, "revenue", k, partition_by=["category"]).select(
        "category", "product_id", "name", "revenue", "rank"
    )


def top_customers_by_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    return top_ranked(_customer_revenue(fact), "revenue", k).select("customer_id", "revenue", "rank")


def revenue_share_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """(category, revenue, share): share of the fact's total non-NULL amount."""
    by_category = (
        _by_product(fact)
        .join(dim_product.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(_revenue("revenue").alias("revenue"))
    )
    total = fact.select(F.sum("amount")).scalar()
    return by_category.select("category", "revenue", safe_ratio(F.col("revenue"), total).alias("share"))


def customer_purchase_summary(fact: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """Per customer: fact rows, total quantity, revenue, first and last sale day.

    The calendar has one row per day, so the planner broadcasts it and the fact
    is shuffled once, by customer."""
    days = _days(dim_calendar, "year", "day_of_year").select(
        "day_id", date_of(F.col("year"), F.col("day_of_year")).alias("day")
    )
    return (
        fact.select("customer_id", "day_id", "quantity", "amount")
        .join(days, "day_id")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            _revenue().alias("revenue"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def revenue_by_age_at_sale(fact: DataFrame) -> DataFrame:
    return fact.groupBy("age").agg(
        F.count(F.lit(1)).alias("rows"), _revenue().alias("revenue")
    )


def discount_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per category, over fact rows with an amount: rows, gross value
    (quantity x unit price), net revenue and the discount given."""
    by_product = (
        fact.where(F.col("amount").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(gross_value(F.col("quantity"), F.col("unit_price"))).cast(AMOUNT_TYPE).alias("gross"),
            _revenue().alias("net"),
        )
    )
    return (
        by_product.join(dim_product.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("gross").cast(AMOUNT_TYPE).alias("gross"),
            F.sum("net").cast(AMOUNT_TYPE).alias("net"),
        )
        .withColumn("discount", (F.col("gross") - F.col("net")).cast(AMOUNT_TYPE))
    )


def segment_sizes(dim_customer: DataFrame) -> DataFrame:
    """(age_band, sex, customers): distinct invoiced customers per segment."""
    return dim_customer.groupBy("age_band", "sex").agg(
        F.count_distinct("customer_id").alias("customers")
    )


def unsold_products(products: DataFrame, fact: DataFrame) -> DataFrame:
    """Product rows whose id occurs in no fact row.  The fact's product ids
    are deduplicated map-side first, so a hot product costs one row per task."""
    sold = fact.select("product_id").distinct()
    return products.select("product_id", "designation").join(sold, "product_id", "left_anti")
