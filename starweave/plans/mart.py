"""Reports on the ready-made sales mart (sales, customers, products, time).

A sale counts once per combination with a matching customer, product and
time row: a repeated dimension row counts its sales twice, and NULL or
unmatched ids drop out.  A sale's value is quantity x unit price, exact,
without discount; it is NULL when either is NULL.

The joins carry no hints: the planner broadcasts a table while its measured size
allows, and shuffles it otherwise.
Subtotal reports aggregate to the detail grain before ROLLUP / CUBE.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.measures import gross_value
from starweave.operators.lookups import keys_of
from starweave.operators.olap import CUBE, ROLLUP, rank_desc, safe_ratio, subtotals, top_ranked
from starweave.sources.tables import Mart

REVENUE_TYPE = "decimal(38,2)"
REPORT_YEARS = (2009, 2010)


def mart_star(mart: Mart, years: Sequence[int] | None = None) -> DataFrame:
    """Sales joined to their customer, product and time rows, summed per
    (year, region, category, name, product): ``total`` (sum of non-NULL sale
    values), ``priced`` (their number) and ``rows`` (all combinations).

    Sales meet the time table and the customers first; they are
    then summed per (product, year, region), a table far smaller than the
    sales because regions are few, and only those sums meet the products.
    So the sales are shuffled once, by customer, and a product that carries a
    large share of the sales reaches the product join as a handful of rows.
    A repeated dimension row still counts its sales twice.  ``years`` keeps
    only the sales of those years; the filter is applied to the time
    table, so it prunes sales at the first join."""
    time = mart.time.select("time_id", "year")
    if years is not None:
        time = time.where(F.col("year").isin(list(years)))
    sale = gross_value(F.col("quantity"), F.col("unit_price"))
    per_product = (
        mart.sales.select("customer_id", "product_id", "time_id", "quantity", "unit_price")
        .join(time, "time_id")
        .join(mart.customers.select("customer_id", "region"), "customer_id")
        .groupBy("product_id", "year", "region")
        .agg(F.sum(sale).alias("total"), F.count(sale).alias("priced"), F.count(F.lit(1)).alias("rows"))
    )
    return per_product.join(mart.products.select("product_id", "name", "category"), "product_id").select(
        "year", "region", "category", "name", "total", "priced", "rows"
    )


def _revenue(col: str) -> Column:
    return F.sum(col).cast(REVENUE_TYPE)


def _average_subtotals(mart: Mart, years: Sequence[int], kind: str) -> DataFrame:
    dims = ["year", "region", "category"]
    detail = (
        mart_star(mart, years)
        .groupBy(*dims)
        .agg(F.sum("total").alias("total"), F.sum("priced").alias("sales"))
    )
    rolled = subtotals(
        detail, kind, dims, [F.sum("total").alias("total"), F.sum("sales").alias("sales")]
    )
    return rolled.select(
        *dims,
        F.when(F.col("sales") > 0, F.col("total").cast("double") / F.col("sales")).alias("avg_sale"),
        "grouping_id",
    )


def avg_sale_rollup(mart: Mart, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Mean sale value over (year, region, category) with prefix subtotals.

    The mean is always over the underlying sales (sum / count), never an
    average of averages."""
    return _average_subtotals(mart, years, ROLLUP)


def avg_sale_cube(mart: Mart, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Mean sale value over all eight subsets of (year, region, category)."""
    return _average_subtotals(mart, years, CUBE)


def _detail_revenue(mart: Mart, dims: Sequence[str]) -> DataFrame:
    return mart_star(mart).groupBy(*dims).agg(_revenue("total").alias("revenue"))


def yearly_rollup_rank(mart: Mart, k: int = 1) -> DataFrame:
    """Rows ranked 1 to k per year among all (year, category, product name)
    rollup rows of revenue.  The grand total alone forms the NULL-year group.
    Products are grouped by name, not id."""
    dims = ["year", "category", "name"]
    rolled = subtotals(_detail_revenue(mart, dims), ROLLUP, dims, [_revenue("revenue").alias("revenue")])
    return top_ranked(rolled, "revenue", k, partition_by=["year"]).select(
        "year", "category", "name", "rank", "revenue", "grouping_id"
    )


def best_product_per_year(mart: Mart, k: int = 1) -> DataFrame:
    """Each year's best-selling (category, product name) groups by revenue,
    ties kept."""
    detail = _detail_revenue(mart, ["year", "category", "name"])
    return top_ranked(detail, "revenue", k, partition_by=["year"]).select(
        "year", "category", "name", "rank", "revenue"
    )


def category_rank_per_year(mart: Mart) -> DataFrame:
    """(year, category, revenue, rank) with every category ranked within its year."""
    detail = _detail_revenue(mart, ["year", "category"])
    return detail.select("year", "category", "revenue", rank_desc("revenue", ["year"]).alias("rank"))


def revenue_by_region_year(mart: Mart) -> DataFrame:
    """(year, region, sales, revenue): sale count and revenue per region and year."""
    return (
        mart_star(mart)
        .groupBy("year", "region")
        .agg(F.sum("rows").cast("bigint").alias("sales"), _revenue("total").alias("revenue"))
    )


def revenue_year_over_year(mart: Mart) -> DataFrame:
    """(category, year, revenue, previous_revenue, growth): each category's
    revenue beside its revenue of the year before."""
    yearly = _detail_revenue(mart, ["category", "year"])
    previous = yearly.select(
        F.col("category").alias("previous_category"),
        (F.col("year") + 1).alias("next_year"),
        F.col("revenue").alias("previous_revenue"),
    )
    joined = yearly.join(
        previous,
        F.col("category").eqNullSafe(F.col("previous_category"))
        & (F.col("year") == F.col("next_year")),
        "left",
    )
    return joined.select(
        "category",
        "year",
        "revenue",
        "previous_revenue",
        (safe_ratio(F.col("revenue"), F.col("previous_revenue")) - 1).alias("growth"),
    )


def unresolved_sales(mart: Mart) -> DataFrame:
    """Sales rows without a matching customer, product or time row, each with
    the first missing dimension: no_customer, no_product or no_time.  Repeats
    are kept, and the sales are read once."""
    reason = (
        F.when(F.col("has_customer").isNull(), F.lit("no_customer"))
        .when(F.col("has_product").isNull(), F.lit("no_product"))
        .when(F.col("has_time").isNull(), F.lit("no_time"))
    )
    return (
        mart.sales.join(keys_of(mart.customers, "customer_id", "has_customer"), "customer_id", "left")
        .join(keys_of(mart.products, "product_id", "has_product"), "product_id", "left")
        .join(keys_of(mart.time, "time_id", "has_time"), "time_id", "left")
        .select("customer_id", "product_id", "time_id", "quantity", "unit_price", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


SEGMENT = ("region", "category", "name")


def revenue_change_drivers(mart: Mart, k: int = 10) -> DataFrame:
    """For each year, the ``k`` segments whose revenue departs most from the general change.

    A segment fixes one or more of region, category and product name.  ``excess`` is its
    revenue less what it would have if it had changed like the whole mart since the year
    before.  A segment that holds the same sales as one fixing fewer columns is left out,
    as the shorter description says it all.  Ties share a rank.
    """
    detail = mart_star(mart).groupBy("year", *SEGMENT).agg(F.coalesce(_revenue("total"), F.lit(0)).alias("revenue"), F.sum("rows").alias("rows"))
    totals = detail.groupBy("year").agg(F.sum("revenue").alias("total"))
    before = totals.select((F.col("year") + 1).alias("year"), F.col("total").alias("total_before")).where("total_before != 0")
    growth = totals.join(before, "year").select("year", (F.col("total").cast("double") / F.col("total_before").cast("double")).alias("growth"))

    none = F.lit(0).cast(REVENUE_TYPE)
    as_now = F.struct("year", F.col("revenue").alias("revenue"), none.alias("previous"))
    as_before = F.struct((F.col("year") + 1).alias("year"), none.alias("revenue"), F.col("revenue").alias("previous"))
    sets = [[c for i, c in enumerate(SEGMENT) if fixed >> i & 1] for fixed in range(1, 1 << len(SEGMENT))]
    segments = (
        detail.select(*SEGMENT, "rows", F.inline(F.array(as_now, as_before)))
        .groupingSets([["year", *columns] for columns in sets], "year", *SEGMENT)
        .agg(_revenue("revenue").alias("revenue"), _revenue("previous").alias("previous_revenue"), F.sum("rows").alias("rows"), F.grouping_id().alias("grouping_id"))
        .join(growth, "year")
        .withColumn("segment", F.struct("grouping_id", *SEGMENT))
    )

    def without(column: str) -> Column:
        """The segment that leaves ``column`` open, NULL if it is open already or the only one fixed."""
        bit = 1 << (len(SEGMENT) - 1 - SEGMENT.index(column))
        open_already = F.col("grouping_id").bitwiseAND(bit) != 0
        wider = F.struct((F.col("grouping_id") + bit).alias("grouping_id"), *[F.when(F.lit(c != column), F.col(c)).alias(c) for c in SEGMENT])
        return F.when(~open_already & (F.col("grouping_id") + bit < (1 << len(SEGMENT)) - 1), wider)

    wider = segments.select("year", "rows", F.col("segment").alias("narrow"), F.explode(F.array_compact(F.array(*map(without, SEGMENT)))).alias("segment"))
    repeated = wider.join(segments.select("year", "rows", "segment"), ["year", "rows", "segment"], "left_semi")
    own = segments.join(repeated.select("year", F.col("narrow").alias("segment")), ["year", "segment"], "left_anti")
    excess = F.col("revenue").cast("double") - F.col("previous_revenue").cast("double") * F.col("growth")
    ranked = top_ranked(own.withColumn("excess", excess).withColumn("size", F.abs("excess")), "size", k, ["year"])
    return ranked.select("year", *SEGMENT, "grouping_id", "previous_revenue", "revenue", "excess", "rank")
