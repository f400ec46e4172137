"""Studies of customers, prices, places and baskets on the sales star."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.calendar import date_of
from starweave.functions.measures import AMOUNT_TYPE, age_band, age_in_years
from starweave.operators.facts import FACT_COLUMNS, resolved_lines
from starweave.sources.tables import Sources


def place_revenue_by_country_code(fact: DataFrame, dim_place: DataFrame) -> DataFrame:
    """Revenue per country code, beside what the code would have with trimmed names.

    The code is cut from the country as it was written, so a leading blank moves
    sales to another code.  ``trimmed_revenue`` is that of all places with the same
    ``trimmed_code``.  A place with several rows counts its sales for each.
    """
    per_place = fact.groupBy("place_id").agg(F.sum("amount").alias("amount"))
    codes = dim_place.select("place_id", "country_code", F.substring(F.trim("country"), 1, 3).alias("trimmed_code"))
    revenue = (
        per_place.join(codes, "place_id")
        .groupBy("country_code", "trimmed_code")
        .agg(F.sum("amount").cast(AMOUNT_TYPE).alias("revenue"))
    )
    same_code = Window.partitionBy("trimmed_code")  # a row per pair of codes
    return revenue.withColumn("trimmed_revenue", F.sum("revenue").over(same_code).cast(AMOUNT_TYPE))


def customer_cohort_retention(fact: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """How many customers of each first-sale month buy again in later months, and for how much."""
    months = dim_calendar.select("day_id", F.make_date("year", "month", F.lit(1)).alias("active_month"))
    active = (
        fact.groupBy("customer_id", "day_id")
        .agg(F.sum("amount").alias("amount"))
        .join(months, "day_id")
        .groupBy("customer_id", "active_month")
        .agg(F.sum("amount").alias("amount"))
    )
    first = F.min("active_month").over(Window.partitionBy("customer_id"))  # a row per month
    since = F.months_between("active_month", "cohort_month").cast("int")
    per_month = (
        active.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("amount").cast(AMOUNT_TYPE).alias("revenue"))
    )
    size = F.max("customers").over(Window.partitionBy("cohort_month"))  # all are active in their first month
    return per_month.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


def price_version_conflicts(sources: Sources) -> DataFrame:
    """Price ids with several versions, and the fact rows that only one version yields.

    A version is a distinct pair of unit price and discount.  ``added_rows`` counts
    the fact rows that would be missing without it.
    """
    versions = sources.prices.select("price_id", "unit_price", "discount_pct").distinct()
    repeated = versions.groupBy("price_id").agg(F.count(F.lit(1)).alias("versions")).where("versions > 1")
    lines = resolved_lines(
        sources.invoice_lines, sources.invoices, sources.customers, sources.prices, sources.products, keep=["price_id"]
    )
    # A fact row holds its unit price and discount, so only another price id can yield it too.
    single = (
        lines.groupBy(*FACT_COLUMNS)
        .agg(F.min("price_id").alias("price_id"), F.max("price_id").alias("other"))
        .where(F.col("price_id") == F.col("other"))
        .groupBy("price_id", "unit_price", "discount_pct")
        .agg(F.count(F.lit(1)).alias("added_rows"))
    )
    v, s = versions.join(repeated, "price_id").alias("v"), single.alias("s")
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("price_id", "unit_price", "discount_pct")]
    return v.join(s, same, "left").select(
        "v.price_id", "v.unit_price", "v.discount_pct", "v.versions", F.coalesce("s.added_rows", F.lit(0)).alias("added_rows")
    )


def late_invoice_revenue_impact(sources: Sources, late: DataFrame) -> DataFrame:
    """Per year, the fact revenue that only late invoices bring in.

    ``late`` marks the invoices rows: the invoices with a boolean column ``late``.
    A sale that an on-time row yields too is not late.
    """
    lines = resolved_lines(
        sources.invoice_lines, late, sources.customers, sources.prices, sources.products, keep=["late"]
    )
    fact = lines.groupBy(*FACT_COLUMNS).agg(F.min("late").alias("late"))
    year = F.substring_index("day_id", "-", -1).cast("int")
    on_time = F.when(~F.col("late"), F.col("amount"))

    def total(amount):
        return F.coalesce(F.sum(amount), F.lit(0)).cast(AMOUNT_TYPE)

    return (
        fact.groupBy(year.alias("year"))
        .agg(total("amount").alias("revenue"), total(on_time).alias("on_time_revenue"), F.count_if("late").alias("late_rows"))
        .select(
            "year",
            "revenue",
            "on_time_revenue",
            (F.col("revenue") - F.col("on_time_revenue")).cast(AMOUNT_TYPE).alias("late_revenue"),
            "late_rows",
        )
    )


def customer_band_history(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """The periods in which each invoiced customer belonged to each age band.

    A period begins with the first invoice in the band and ends where the next
    begins.  Without a birth date or a dated invoice there is one period in the
    oldest band.
    """
    person = ["customer_id", "sex", "birth_date"]
    dates = invoices.select("customer_id", "invoice_date").distinct()
    band = age_band(age_in_years(F.col("birth_date"), F.col("invoice_date")))
    dated = customers.select(*person).distinct().join(dates, "customer_id")
    # An undated invoice only shows that the customer was invoiced.
    found = dated.groupBy(*person, F.when(F.col("invoice_date").isNotNull(), band).alias("age_band")).agg(
        F.min("invoice_date").alias("valid_from")
    )
    periods = Window.partitionBy(*person)  # at most a row per band
    known = found.withColumn("dated", F.max(F.col("valid_from").isNotNull()).over(periods)).where(
        F.col("valid_from").isNotNull() | ~F.col("dated")
    )
    return known.select(
        *person,
        F.coalesce("age_band", age_band(F.lit(None).cast("int"))).alias("age_band"),
        "valid_from",
        F.lead("valid_from").over(periods.orderBy("valid_from")).alias("valid_to"),
    )


def products_bought_together(invoice_lines: DataFrame, least_per_mille: int = 1) -> DataFrame:
    """Confidence and lift of product pairs on at least ``least_per_mille`` of all invoices.

    Both products of such a pair are that frequent themselves, so pairs are formed
    only among the frequent products of each invoice.
    """
    items = invoice_lines.select("invoice_id", "product_id").distinct()
    n = items.select(F.count_distinct("invoice_id")).first()[0]
    often = (F.col("baskets") * 1000 >= n * least_per_mille)
    products = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets")).where(often)
    frequent = items.join(products.select("product_id"), "product_id", "left_semi")
    pairs = (
        frequent.join(frequent.select("invoice_id", F.col("product_id").alias("other_product_id")), "invoice_id")
        .where(F.col("product_id") != F.col("other_product_id"))
        .groupBy("product_id", "other_product_id")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .where(often)
    )
    own = products.withColumnRenamed("baskets", "own_baskets")
    other = products.select(F.col("product_id").alias("other_product_id"), F.col("baskets").alias("other_baskets"))
    confidence = F.col("baskets") / F.col("own_baskets")
    return (
        pairs.join(own, "product_id")
        .join(other, "other_product_id")
        .select(
            "product_id",
            "other_product_id",
            "baskets",
            confidence.alias("confidence"),
            (confidence / (F.col("other_baskets") / F.lit(n))).alias("lift"),
        )
    )


def repurchase_curve(fact: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """How long customers take to buy again after their first, second and each later purchase.

    A purchase is a day with sales of the customer.  Customers who have not come back
    by the end of the calendar count as waiting up to then: ``at_risk`` holds every wait
    that lasted at least ``days``, and ``still_waiting`` is the product of the shares
    that did not end on each day so far (the product-limit estimate).
    """
    days = dim_calendar.select("day_id", date_of(F.col("year"), F.col("day_of_year")).alias("day"))
    last = days.agg(F.max("day").alias("last"))  # one row
    by_time = Window.partitionBy("customer_id").orderBy("day")  # a row per day at most
    waits = (
        fact.select("customer_id", "day_id")
        .distinct()
        .join(days, "day_id")
        .select("day", F.row_number().over(by_time).alias("purchase_number"), F.lead("day").over(by_time).alias("next"))
        .join(F.broadcast(last))
        .groupBy("purchase_number", F.datediff(F.coalesce("next", "last"), "day").alias("days"))
        .agg(F.count(F.lit(1)).alias("waits"), F.count("next").alias("returned"))
    )
    numbered = Window.partitionBy("purchase_number")  # a row per length of wait
    at_risk = waits.withColumn("at_risk", F.sum("waits").over(numbered.orderBy(F.desc("days")))).where("returned > 0")
    left = F.product(1 - F.col("returned") / F.col("at_risk")).over(numbered.orderBy("days"))
    return at_risk.select("purchase_number", "days", "at_risk", "returned", left.alias("still_waiting"))


def discount_response(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """How many more units a sale of each product has for a further percentage point of discount.

    The slope of quantity over discount comes from sums that add up, kept in whole
    hundredths of a point.  ``effect`` draws it towards the slope within the category,
    the more the less the product's discounts vary, so a product with a single discount
    has its category's effect.
    """
    x, y = (F.col("discount_pct") * 100).cast("decimal(20,0)"), F.col("quantity").cast("decimal(20,0)")

    def whole(value):
        return F.sum(value).cast("decimal(19,0)")

    n = F.col("sales")
    spread = (n * F.col("xx") - F.col("x") * F.col("x")).cast("double") / n / 10_000
    joint = (n * F.col("xy") - F.col("x") * F.col("y")).cast("double") / n / 100
    products = (
        fact.where((F.col("quantity") > 0) & F.col("discount_pct").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("sales"), whole(x).alias("x"), whole(y).alias("y"), whole(x * x).alias("xx"), whole(x * y).alias("xy"))
        .join(dim_product.select("product_id", "category"), "product_id")
        .select("product_id", "category", "sales", spread.alias("d"), joint.alias("q"))
    )
    varied = F.when(F.col("d") != 0, F.col("d"))
    categories = products.groupBy(F.col("category").alias("own_category")).agg(
        (F.sum(F.when(F.col("d") != 0, F.col("q"))) / F.sum(varied)).alias("category_effect"), F.avg(varied).alias("w")
    )
    return products.join(categories, F.col("category").eqNullSafe(F.col("own_category"))).select(
        "product_id",
        "category",
        "sales",
        (F.when(F.col("d") != 0, F.col("q")) / varied).alias("own_effect"),
        "category_effect",
        ((F.col("q") + F.col("w") * F.col("category_effect")) / (F.col("d") + F.col("w"))).alias("effect"),
    )
