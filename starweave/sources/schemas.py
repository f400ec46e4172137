"""Declared schemas of the invoicing sources and of the sales mart.

Ids are BIGINT, quantities and years INT, money DECIMAL(12,2), discount
percentages DECIMAL(5,2) and dates timestamps without time zone.  Every
column is nullable: keys that should never be NULL are checked by the audits,
not assumed by the loader.
"""

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MONEY = T.DecimalType(12, 2)
PERCENT = T.DecimalType(5, 2)

CUSTOMERS = _schema(
    ("customer_id", T.LongType()),
    ("sex", T.StringType()),
    ("birth_date", T.TimestampNTZType()),
    ("address", T.StringType()),
)
PRODUCTS = _schema(("product_id", T.LongType()), ("designation", T.StringType()))
PRICES = _schema(
    ("price_id", T.LongType()), ("unit_price", MONEY), ("discount_pct", PERCENT)
)
INVOICES = _schema(
    ("invoice_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("invoice_date", T.TimestampNTZType()),
    ("loaded_at", T.TimestampNTZType()),
)
INVOICE_LINES = _schema(
    ("invoice_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("price_id", T.LongType()),
)

MART_CUSTOMERS = _schema(("customer_id", T.LongType()), ("region", T.StringType()))
MART_PRODUCTS = _schema(
    ("product_id", T.LongType()), ("name", T.StringType()), ("category", T.StringType())
)
MART_TIME = _schema(("time_id", T.LongType()), ("year", T.IntegerType()))
MART_SALES = _schema(
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("time_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
)

SOURCE_SCHEMAS = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "prices": PRICES,
    "invoices": INVOICES,
    "invoice_lines": INVOICE_LINES,
}
MART_SCHEMAS = {
    "mart_customers": MART_CUSTOMERS,
    "mart_products": MART_PRODUCTS,
    "mart_time": MART_TIME,
    "mart_sales": MART_SALES,
}
