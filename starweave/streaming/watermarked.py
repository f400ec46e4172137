"""Daily revenue from streamed invoices and lines, closing each day after a lateness
limit.

Invoices and their lines arrive as two streams, in any order.  Each line carries the
time at which it was registered, which lies within ``JOIN_WITHIN`` of its invoice's
date.  A line is joined with its invoice when both have arrived; because of that bound
a side that has waited long enough can never find its partner any more and is dropped
from the state, so the state holds a few days of sales and no batch reads stored lines.
The lines of an invoice are summed up to the watermark before they meet it, so they take
one entry in the state however many they are.

The watermark trails the latest time seen in both streams by the lateness limit.  A day
is emitted once, when the watermark passes its end; invoices and lines dated before the
watermark when they arrive are dropped.  Exact repeats of an invoice row arriving within
the limit count once, every line counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starweave.functions.measures import AMOUNT_TYPE, elapsed_micros, line_amount

DEFAULT_LATENESS = "3 days"
JOIN_WITHIN = "3 days"


def event_time(local: F.Column) -> F.Column:
    """A zone-less timestamp as the instant with the same wall-clock time in
    UTC.  Watermarks need instants; one-day windows of these instants then
    match the zone-less calendar days whatever the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(elapsed_micros(epoch, local))


def daily_revenue_stream(
    invoices_stream: DataFrame,
    lines_stream: DataFrame,
    customers: DataFrame,
    prices: DataFrame,
    products: DataFrame,
    lateness: str = DEFAULT_LATENESS,
) -> DataFrame:
    """Streaming (day, lines, revenue) of closed days.

    ``lines_stream`` has the columns of the invoice lines and ``registered_at``."""
    invoices = (
        invoices_stream.where(F.col("invoice_date").isNotNull())
        .select("invoice_id", "customer_id", "invoice_date", event_time(F.col("invoice_date")).alias("event_time"))
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["invoice_id", "customer_id", "invoice_date"])
        .join(customers.select("customer_id").distinct(), "customer_id")
    )
    lines = (
        lines_stream.where(F.col("registered_at").isNotNull())
        .select(
            F.col("invoice_id").alias("line_invoice_id"),
            "product_id",
            "quantity",
            "price_id",
            event_time(F.col("registered_at")).alias("line_time"),
        )
        .withWatermark("line_time", lateness)
        .join(products.select("product_id"), "product_id", "left_semi")
        .join(prices.select("price_id", "unit_price", "discount_pct"), "price_id")
        .groupBy("line_invoice_id", "line_time")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(line_amount(F.col("quantity"), F.col("unit_price"), F.col("discount_pct"))).alias("revenue"),
        )
    )
    near = F.expr(f"line_time BETWEEN event_time - INTERVAL {JOIN_WITHIN} AND event_time + INTERVAL {JOIN_WITHIN}")
    return (
        invoices.join(lines, (F.col("invoice_id") == F.col("line_invoice_id")) & near)
        .groupBy(F.window("event_time", "1 day").alias("window"), F.to_date("invoice_date").alias("day"))
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("revenue").cast(AMOUNT_TYPE).alias("revenue"),
        )
        .select("day", "lines", "revenue")
    )


def start_daily_revenue_stream(
    invoices_stream: DataFrame,
    lines_stream: DataFrame,
    customers: DataFrame,
    prices: DataFrame,
    products: DataFrame,
    output_path: str,
    checkpoint_path: str,
    lateness: str = DEFAULT_LATENESS,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each closed day once to the Parquet table at ``output_path``."""
    writer = (
        daily_revenue_stream(invoices_stream, lines_stream, customers, prices, products, lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(output_path)
