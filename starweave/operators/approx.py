"""Approximate aggregates for questions where an exact answer costs more
than it is worth at scale.

* distinct customers per month: HyperLogLog++ sketches (1% relative standard
  error), merged map-side, so no (month, customer) pair is ever shuffled;
* median amount per category: a Greenwald-Khanna style percentile sketch with
  rank error below 1 / 10,000;
* frequent products: products holding at least a given share of invoice
  lines.  An exact count per product is used: with map-side partial counts it
  shuffles one row per product and task, as cheap as a sketch, and its error
  is zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RELATIVE_ERROR = 0.01
PERCENTILE_ACCURACY = 10_000
FREQUENT_SHARE = 0.01


def distinct_customers_by_month(invoices: DataFrame) -> DataFrame:
    """(year, month, customers): estimated distinct non-NULL customer ids among
    each month's invoice rows."""
    return (
        invoices.where(F.col("invoice_date").isNotNull())
        .groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", DISTINCT_RELATIVE_ERROR).cast("bigint").alias("customers"))
    )


def median_amount_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """(category, median_amount) over the non-NULL fact amounts of each category."""
    return (
        fact.where(F.col("amount").isNotNull())
        .select("product_id", "amount")
        .join(dim_product.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.percentile_approx("amount", 0.5, PERCENTILE_ACCURACY).cast("decimal(38,6)").alias("median_amount"))
    )


def frequent_products(invoice_lines: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """(product_id, lines) of the products on at least ``share`` of all lines."""
    total = invoice_lines.select(F.count(F.lit(1))).scalar()
    counts = invoice_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("lines") >= total * F.lit(share))
