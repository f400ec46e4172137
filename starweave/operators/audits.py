"""Audits of the sources and of what the warehouse leaves out.

These jobs explain the gap between the raw tables and the star: lines that
cannot enter the fact and why, customers the customer dimension leaves out,
products never sold, invoices that reached the warehouse late, fact rows that
stand for several purchases, and keys that repeat or conflict.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.measures import AMOUNT_TYPE, MICROS_PER_DAY, elapsed_micros, line_amount
from starweave.operators.dimensions import customer_dimension
from starweave.operators.facts import FACT_COLUMNS
from starweave.operators.lookups import keys_of

LATE_AFTER_DAYS = 30

# Reasons a line yields no fact row, in the order they are tested
UNRESOLVED_REASONS = ("no_invoice", "no_dated_invoice", "no_customer", "no_product", "no_price")


def line_reasons(
    invoice_lines: DataFrame,
    invoices: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Every line, repeats kept, with the first ``reason`` why it yields no fact
    row; NULL for a line that yields one.

    The lines are read once and joined to one row per key: each invoice's status
    (any row? any dated row? any dated row with a known customer?), and the
    distinct product and price ids.
    """
    known_customers = keys_of(customers, "customer_id", "known")
    invoice_status = (
        invoices.select("invoice_id", "customer_id", "invoice_date")
        .join(known_customers, "customer_id", "left")
        .groupBy("invoice_id")
        .agg(
            F.max(F.col("invoice_date").isNotNull()).alias("dated"),
            F.max(F.col("invoice_date").isNotNull() & F.col("known").isNotNull()).alias("resolved"),
        )
    )
    reason = (
        F.when(F.col("dated").isNull(), F.lit("no_invoice"))
        .when(~F.col("dated"), F.lit("no_dated_invoice"))
        .when(~F.col("resolved"), F.lit("no_customer"))
        .when(F.col("has_product").isNull(), F.lit("no_product"))
        .when(F.col("has_price").isNull(), F.lit("no_price"))
    )
    return (
        invoice_lines.select("invoice_id", "product_id", "quantity", "price_id")
        .join(invoice_status, "invoice_id", "left")
        .join(keys_of(products, "product_id", "has_product"), "product_id", "left")
        .join(keys_of(prices, "price_id", "has_price"), "price_id", "left")
        .select("invoice_id", "product_id", "quantity", "price_id", reason.alias("reason"))
    )


def unresolved_invoice_lines(lines_with_reasons: DataFrame) -> DataFrame:
    """Lines that yield no fact row, from ``line_reasons``."""
    return lines_with_reasons.where(F.col("reason").isNotNull())


def customers_without_invoices(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Distinct customer ids that no invoice references (undated invoices
    still count as references)."""
    # invoice customer ids are deduplicated map-side first, so a customer on
    # many invoices does not concentrate the anti-join
    referenced = invoices.select("customer_id").distinct()
    return customers.select("customer_id").join(referenced, "customer_id", "left_anti").distinct()


def is_late(after_days: int = LATE_AFTER_DAYS) -> Column:
    """Whether an invoices row was loaded more than ``after_days`` days after its date."""
    delay = elapsed_micros(F.col("invoice_date"), F.col("loaded_at"))
    return F.coalesce(delay > F.lit(after_days * MICROS_PER_DAY), F.lit(False))


def late_invoices(invoices: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Invoice rows loaded more than ``after_days`` days after their date,
    with the delay in (fractional) days."""
    delay = elapsed_micros(F.col("invoice_date"), F.col("loaded_at"))
    return invoices.where(is_late(after_days)).select(
        "invoice_id",
        "customer_id",
        "invoice_date",
        "loaded_at",
        (delay.cast("double") / F.lit(float(MICROS_PER_DAY))).alias("delay_days"),
    )


def customer_band_changes(
    customers: DataFrame, invoices: DataFrame, loaded_before: datetime
) -> DataFrame:
    """Customers whose age band differs between the dimension built from the
    invoices loaded before ``loaded_before`` and the one built from all of
    them.  This is why a refresh recomputes instead of appending."""
    cutoff = F.lit(loaded_before.isoformat(sep=" ")).cast("timestamp_ntz")
    before = customer_dimension(customers, invoices.where(F.col("loaded_at") < cutoff))
    after = customer_dimension(customers, invoices)
    b, a = before.alias("b"), after.alias("a")
    return (
        b.join(
            a,
            (F.col("b.customer_id") == F.col("a.customer_id"))
            & F.col("b.sex").eqNullSafe(F.col("a.sex"))
            & (F.col("b.age_band") != F.col("a.age_band")),
        )
        .select(
            F.col("b.customer_id").alias("customer_id"),
            F.col("b.sex").alias("sex"),
            F.col("b.age_band").alias("band_before"),
            F.col("a.age_band").alias("band_after"),
        )
    )


def invoice_totals(invoices: DataFrame, invoice_lines: DataFrame, prices: DataFrame) -> DataFrame:
    """(invoice_id, line_rows, total) per distinct invoice id.

    The total sums quantity x unit price x (1 - discount / 100) over every
    pair of a line and a price row with its price id.  Because that sum
    distributes over the price rows, prices are first reduced to one factor
    per price id (the sum of unit price x (1 - discount / 100) over its
    complete rows), and each line is multiplied by its factor: the result is
    exact and no join multiplies lines.
    """
    factors = (
        prices.where(F.col("unit_price").isNotNull() & F.col("discount_pct").isNotNull())
        .groupBy("price_id")
        .agg(F.sum(line_amount(F.lit(1), F.col("unit_price"), F.col("discount_pct"))).alias("factor"))
    )
    per_invoice = (
        invoice_lines.select("invoice_id", "quantity", "price_id")
        .join(factors, "price_id", "left")
        .groupBy("invoice_id")
        .agg(
            F.count(F.lit(1)).alias("line_rows"),
            F.sum((F.col("quantity") * F.col("factor")).cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE).alias("total"),
        )
    )
    return (
        invoices.select("invoice_id")
        .distinct()
        .join(per_invoice, "invoice_id", "left")
        .select(
            "invoice_id",
            F.coalesce(F.col("line_rows"), F.lit(0)).cast("bigint").alias("line_rows"),
            "total",
        )
    )


def fact_duplicate_collapse(all_lines: DataFrame) -> DataFrame:
    """Fact tuples that stand for two or more resolved lines, with the revenue
    that collapsing them removes: (lines - 1) x amount."""
    counted = all_lines.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("lines"))
    return counted.where(F.col("lines") >= 2).select(
        "customer_id",
        "product_id",
        "day_id",
        "quantity",
        "unit_price",
        "discount_pct",
        "age",
        "amount",
        "lines",
        ((F.col("lines") - 1) * F.col("amount")).cast(AMOUNT_TYPE).alias("lost_amount"),
    )


def source_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, on its first column: rows, distinct non-NULL keys, keys on
    two or more rows, and keys whose rows are not all identical.

    Rows are first counted per distinct full row (exact copies merge map-side),
    then per key: a key with several row versions conflicts, a key with
    several rows is duplicated."""
    audits = []
    for name, df in tables.items():
        key = df.columns[0]
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_key = versions.groupBy(key).agg(
            F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions")
        )
        audits.append(
            per_key.agg(
                F.sum("rows").cast("bigint").alias("rows"),
                F.count(key).alias("distinct_keys"),
                F.count_if(F.col(key).isNotNull() & (F.col("rows") >= 2)).alias("duplicated_keys"),
                F.count_if(F.col(key).isNotNull() & (F.col("versions") >= 2)).alias("conflicting_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("key_column"),
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                "distinct_keys",
                "duplicated_keys",
                "conflicting_keys",
            )
        )
    result = audits[0]
    for audit in audits[1:]:
        result = result.unionByName(audit)
    return result


def revenue_reconciliation(lines_with_reasons: DataFrame, all_lines: DataFrame) -> DataFrame:
    """(stage, rows, revenue) from the source lines to the distinct fact.

    * ``invoice_lines``: every source line (no revenue: a line may have no
      price or several);
    * ``unresolved_lines``: lines that yield no fact row;
    * ``resolved_lines``: every resolved combination, with its amounts;
    * ``fact_sales``: the distinct tuples, with their amounts;
    * ``collapsed``: what the fact's DISTINCT removes, rows and revenue.

    The first two are counted in one pass over ``line_reasons``.  The last three
    come from one aggregation of the resolved lines by fact tuple (copies merged
    map-side), so the lines are read twice in all.
    """
    no_revenue = F.lit(None).cast(AMOUNT_TYPE)
    tuples = all_lines.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("lines"))
    totals = tuples.agg(
        F.sum("lines").alias("resolved_rows"),
        F.sum(F.col("amount") * F.col("lines")).cast(AMOUNT_TYPE).alias("resolved_revenue"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("amount").cast(AMOUNT_TYPE).alias("fact_revenue"),
    )
    collapsed_revenue = (
        F.coalesce(F.col("resolved_revenue"), F.lit(0)) - F.coalesce(F.col("fact_revenue"), F.lit(0))
    ).cast(AMOUNT_TYPE)
    def row(stage: str, rows, revenue):
        return F.struct(F.lit(stage).alias("stage"), rows.cast("bigint").alias("rows"),
                        revenue.cast(AMOUNT_TYPE).alias("revenue"))

    stages = totals.select(
        F.inline(
            F.array(
                row("resolved_lines", F.col("resolved_rows"), F.col("resolved_revenue")),
                row("fact_sales", F.col("fact_rows"), F.col("fact_revenue")),
                row("collapsed", F.col("resolved_rows") - F.col("fact_rows"), collapsed_revenue),
            )
        )
    )

    sources = lines_with_reasons.agg(
        F.count(F.lit(1)).alias("lines"), F.count("reason").alias("unresolved")
    ).select(
        F.inline(
            F.array(
                row("invoice_lines", F.col("lines"), no_revenue),
                row("unresolved_lines", F.col("unresolved"), no_revenue),
            )
        )
    )
    return sources.unionByName(stages)
