"""The four dimensions of the sales star.

* customer: sex and age band of every invoiced customer, the age taken at the
  customer's latest invoice;
* product: name, category and subcategory split out of the designation;
* place: postal code, city, country and country code parsed from the address
  (one row per customer row; the place key is the customer key);
* calendar: one row per day from the first invoice to the last.

Only the customer dimension shuffles (one aggregate of invoices by customer
and one join); the product and place dimensions are single projections, and
the calendar needs one global min/max.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.calendar import calendar_columns
from starweave.functions.measures import MICROS_PER_DAY, age_band, age_in_years, elapsed_micros
from starweave.functions.text import address_parts, designation_parts


def latest_invoice_dates(invoices: DataFrame) -> DataFrame:
    """(customer_id, latest): the latest non-NULL invoice date per invoiced
    customer.  A customer whose invoices are all undated has latest NULL."""
    return (
        invoices.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("invoice_date").alias("latest"))
    )


def customer_rows_from_latest(customers: DataFrame, latest: DataFrame) -> DataFrame:
    """Customer dimension rows of the customers present in ``latest``."""
    age = age_in_years(F.col("birth_date"), F.col("latest"))
    return (
        customers.select("customer_id", "sex", "birth_date")
        .join(latest, "customer_id")
        .select("customer_id", "sex", age_band(age).alias("age_band"))
        .distinct()
    )


def customer_dimension(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """(customer_id, sex, age_band) of every customer that some invoice names.

    The latest invoice date is aggregated once per customer and joined back,
    rather than looked up per customer row.  Repeated customer rows give one
    row per distinct (id, sex, band).
    """
    return customer_rows_from_latest(customers, latest_invoice_dates(invoices))


def product_dimension(products: DataFrame) -> DataFrame:
    """(product_id, name, category, subcategory), one row per product row."""
    name, category, subcategory = designation_parts("designation")
    return products.select(
        "product_id",
        name.alias("name"),
        category.alias("category"),
        subcategory.alias("subcategory"),
    )


def place_dimension(customers: DataFrame) -> DataFrame:
    """(place_id, country_code, country, city, postal_code), one row per
    customer row, repeats included."""
    postal_code, city, country, country_code = address_parts("address")
    return customers.select(
        F.col("customer_id").alias("place_id"),
        country_code.alias("country_code"),
        country.alias("country"),
        city.alias("city"),
        postal_code.alias("postal_code"),
    )


def invoice_date_bounds(invoices: DataFrame) -> DataFrame:
    """One row (first, last): earliest and latest non-NULL invoice date."""
    return invoices.agg(
        F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")
    )


def calendar_from_bounds(bounds: DataFrame) -> DataFrame:
    """Calendar rows for the span of a (first, last) bounds row.

    The span has ceil(last - first, in days) + 1 consecutive days starting on
    the date of ``first``: first to last date inclusive, plus one more day when
    ``last`` is later in its day than ``first``.  No dated invoice (NULL
    bounds) gives no rows.
    """
    micros = elapsed_micros(F.col("first"), F.col("last"))
    extra_days = F.floor((micros + F.lit(MICROS_PER_DAY - 1)) / F.lit(MICROS_PER_DAY)).cast("int")
    start = F.to_date("first")
    days = bounds.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence(start, F.date_add(start, extra_days))).alias("day")
    )
    return days.select(*calendar_columns(F.col("day")))


def calendar_dimension(invoices: DataFrame) -> DataFrame:
    """(day_id, day_of_year, month, year, quarter, week, day_name), one row per
    day from the first invoice to the last."""
    return calendar_from_bounds(invoice_date_bounds(invoices))
