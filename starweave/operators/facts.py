"""The sales fact: invoice lines resolved to the star's keys.

A line joins its invoice (only dated invoices count), the invoice's customer
and the line's price, and its product must exist.  NULL keys match nothing.
Each combination gives customer / place / product / day keys, quantity, unit
price, discount, the exact discounted amount and the customer's age at the
sale.  The warehouse fact keeps the *distinct* tuples, so repeated lines and
equal purchases on the same day collapse into one row; ``deduplicate=False``
keeps every combination instead.

Plan: the fact is the widest join of the warehouse.  Columns are pruned to
what the tuple needs before every join, invoices are joined to customers
before they meet the lines, and the lines are read once.  The joins carry no hints: the
planner broadcasts products and prices while they are small.  The DISTINCT runs
on the seven values that the nine columns follow from, so that no derived value is
shuffled, with map-side partial aggregation.  Adaptive execution splits skewed join
partitions (hot products, the counter-sales customer).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.calendar import day_key
from starweave.functions.measures import age_in_years, line_amount

FACT_COLUMNS = (
    "customer_id",
    "product_id",
    "place_id",
    "day_id",
    "amount",
    "quantity",
    "unit_price",
    "discount_pct",
    "age",
)


SALE_VALUES = ("customer_id", "product_id", "sale_date", "quantity", "unit_price", "discount_pct", "age")


def dated_sales(invoices: DataFrame, customers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``invoice_id`` and what the lines of each dated invoice take from it and its customer.

    Invoices meet their customers before the lines arrive: that join shuffles
    invoice-sized data, and the lines are then shuffled only by product, invoice and
    price."""
    return (
        invoices.where(F.col("invoice_date").isNotNull())
        .select("invoice_id", "customer_id", "invoice_date", *[c for c in keep if c != "price_id"])
        .join(customers.select("customer_id", "birth_date"), "customer_id")
        .withColumns({"sale_date": F.to_date("invoice_date"), "age": age_in_years(F.col("birth_date"), F.col("invoice_date"))})
    )


def _sale_values(
    invoice_lines: DataFrame,
    dated: DataFrame,
    prices: DataFrame,
    product_ids: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``SALE_VALUES`` and ``keep`` of every resolved combination of line, invoice, customer and price."""
    lines = invoice_lines.select("invoice_id", "product_id", "quantity", "price_id").join(
        product_ids.select("product_id"), "product_id", "left_semi"
    )
    joined = lines.join(dated, "invoice_id").join(
        prices.select("price_id", "unit_price", "discount_pct"), "price_id"
    )
    return joined.select(*SALE_VALUES, *keep)


def _with_derived(sales: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The fact's nine columns, and ``keep``, of rows with ``SALE_VALUES``."""
    derived = {
        "place_id": F.col("customer_id"),
        "day_id": day_key(F.col("sale_date")),
        "amount": line_amount(F.col("quantity"), F.col("unit_price"), F.col("discount_pct")),
    }
    return sales.select(*[derived[c].alias(c) if c in derived else c for c in FACT_COLUMNS], *keep)


def resolved_lines(
    invoice_lines: DataFrame,
    invoices: DataFrame,
    customers: DataFrame,
    prices: DataFrame,
    product_ids: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Every resolved combination of line, dated invoice, customer and price,
    with the fact's nine columns.  ``product_ids`` is any table with a
    ``product_id`` column listing the existing products.  ``keep`` names further
    columns of the result: price_id, or any of ``invoices``."""
    return _with_derived(_sale_values(invoice_lines, dated_sales(invoices, customers, keep), prices, product_ids, keep), keep)


def sales_fact(
    invoice_lines: DataFrame,
    invoices: DataFrame,
    customers: DataFrame,
    prices: DataFrame,
    product_ids: DataFrame,
    deduplicate: bool = True,
) -> DataFrame:
    """The sales fact; distinct tuples unless ``deduplicate`` is False."""
    return fact_of_lines(invoice_lines, dated_sales(invoices, customers), prices, product_ids, deduplicate)


def fact_of_lines(
    invoice_lines: DataFrame, dated: DataFrame, prices: DataFrame, product_ids: DataFrame, deduplicate: bool = True
) -> DataFrame:
    """``sales_fact`` with the ``dated_sales`` of its invoices, which several sets of lines can share."""
    sales = _sale_values(invoice_lines, dated, prices, product_ids)
    return _with_derived(sales.distinct() if deduplicate else sales)
