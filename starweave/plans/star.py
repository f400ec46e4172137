"""The sales star assembled from the sources, as lazy DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starweave.operators import dimensions, facts
from starweave.sources.tables import Sources


@dataclass(frozen=True)
class Star:
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_place: DataFrame
    dim_calendar: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_place": self.dim_place,
            "dim_calendar": self.dim_calendar,
            "fact_sales": self.fact_sales,
        }


STAR_TABLES = ("dim_customer", "dim_product", "dim_place", "dim_calendar", "fact_sales")


def build_star(sources: Sources, deduplicate: bool = True) -> Star:
    """All five star tables of ``sources``.  Nothing runs until an action."""
    dim_product = dimensions.product_dimension(sources.products)
    return Star(
        dim_customer=dimensions.customer_dimension(sources.customers, sources.invoices),
        dim_product=dim_product,
        dim_place=dimensions.place_dimension(sources.customers),
        dim_calendar=dimensions.calendar_dimension(sources.invoices),
        fact_sales=facts.sales_fact(
            sources.invoice_lines,
            sources.invoices,
            sources.customers,
            sources.prices,
            sources.products,
            deduplicate=deduplicate,
        ),
    )
