"""Recommend to every customer products that they have not bought yet.

A product's score for a customer is the chance that the customer's next product is this
one: the share of its category in what the customer buys, times the product's share of
its category.  A customer's few purchases say little about their taste, so their shares
are drawn towards everybody's, as strongly as the customers at large resemble each
other.  Where they do not differ at all, everyone is offered the most-bought products.

No customer meets every product.  In a category the best candidates are the first ones
that the customer lacks in the order of popularity, and their places follow from the
places of those that the customer has.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.calendar import date_of

PER_CUSTOMER = 10
# Nearly all candidates are among the first products of the first categories, which every
# task gets: at most 100,000 rows.
FIRST_CATEGORIES, FIRST_PRODUCTS = 100, 1000


def customer_products(fact: DataFrame, dim_calendar: DataFrame, until: date) -> DataFrame:
    """Every product that a customer has bought: whether ``before`` the day ``until``, and whether ``since``."""
    days = dim_calendar.select("day_id", (date_of(F.col("year"), F.col("day_of_year")) < F.lit(until)).alias("early"))
    return (
        fact.select("customer_id", "product_id", "day_id")
        .join(F.broadcast(days), "day_id")
        .groupBy("customer_id", "product_id")
        .agg(F.bool_or("early").alias("before"), F.bool_or(~F.col("early")).alias("since"))
    )


def taste_weights(held: DataFrame, categories: DataFrame) -> tuple[float, float]:
    """How much a customer's own purchases and everybody's count for the customer's taste.

    ``held`` has the number of products per customer and category.  Two products of one
    customer share their category more often than two products of different customers
    if customers differ; the excess is the weight of the own purchases.
    """
    n, products = F.sum("own"), F.col("products")
    alike = (
        held.groupBy("customer_id")
        .agg(n.alias("n"), F.sum(F.col("own") * (F.col("own") - 1)).alias("same"))
        .where("n > 1")
        .agg(F.avg(F.col("same") / (F.col("n") * (F.col("n") - 1))))
        .first()[0]
    )
    total = F.sum(products).cast("double")
    by_chance = categories.agg(F.sum(products.cast("double") * products) / (total * total)).first()[0]
    if alike is None or alike <= by_chance:
        return 0.0, 1.0
    return alike - by_chance, 1.0 - alike


def _missing(place: Column, position: Column, count: int) -> Column:
    """The first ``count`` places from 1 on that a group lacks, as an array.

    ``place`` are the places it has, ``position`` numbers them in order.  The i-th
    missing place comes after all places that have fewer than i gaps before them.
    """
    return F.array(*[F.count_if(place - position < i) + i for i in range(1, count + 1)])


def recommend_products(
    bought: DataFrame, dim_product: DataFrame, count: int = PER_CUSTOMER, own_taste: bool = True
) -> DataFrame:
    """The ``count`` best new products of every customer: customer_id, rank, product_id, score.

    ``bought`` lists each customer's products once.  Candidates are the products that
    somebody has bought; a customer who lacks fewer gets them all.  Without
    ``own_taste`` everyone is offered what most customers have bought.  Equal scores
    are ranked by product_id.
    """
    # A category's place among all is that of its most-bought product; NULL is a category.
    popular = [F.desc("buyers"), F.col("product_id")]
    products = (
        bought.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("buyers"))
        .join(dim_product.select("product_id", "category"), "product_id")
        .withColumn("place", F.row_number().over(Window.partitionBy("category").orderBy(*popular)))
    )
    categories = products.groupBy("category").agg(
        F.sum("buyers").alias("products"), F.max(F.struct("buyers", -F.col("product_id"))).alias("best")
    )
    # One row per category, so one task can number them.
    categories = categories.select(
        F.col("category").alias("named"), "products", F.row_number().over(Window.orderBy(F.desc("best"))).alias("category_place")
    )
    products = products.join(categories, F.col("category").eqNullSafe(F.col("named"))).select(
        "product_id", "buyers", "category_place", "place", "products"
    ).checkpoint()
    categories = products.groupBy("category_place").agg(F.first("products").alias("products"))

    in_category = Window.partitionBy("customer_id", "category_place").orderBy("place")
    held = (
        bought.select("customer_id", "product_id")
        .join(products.select("product_id", "category_place", "place"), "product_id")
        .withColumn("position", F.row_number().over(in_category))
        .groupBy("customer_id", "category_place")
        .agg(F.count(F.lit(1)).alias("own"), _missing(F.col("place"), F.col("position"), count).alias("places"))
        .checkpoint()
    )
    own, common = taste_weights(held, categories) if own_taste else (0.0, 1.0)
    total = categories.agg(F.sum("products")).first()[0]

    by_customer = Window.partitionBy("customer_id").orderBy("category_place")
    customers = (
        held.withColumn("position", F.row_number().over(by_customer))
        .groupBy("customer_id")
        .agg(F.sum("own").alias("n"), _missing(F.col("category_place"), F.col("position"), count).alias("new"))
    )
    # Of the i-th new category only the first products can be among the best: each of
    # the categories before it has a product that more customers have bought.
    new = customers.select("customer_id", "n", F.posexplode("new").alias("i", "category_place")).select(
        "customer_id", "n", "category_place", F.lit(0).alias("own"),
        F.explode(F.sequence(F.lit(1), F.lit(count) - F.col("i"))).alias("place"),
    )
    known = held.join(customers.select("customer_id", "n"), "customer_id").select(
        "customer_id", "n", "category_place", "own", F.explode("places").alias("place")
    )
    taste = F.lit(own) * F.col("own") / F.col("products") + F.lit(common / total if total else 0.0)
    score = F.col("buyers") * taste / (F.lit(own) * F.col("n") + F.lit(common))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    candidates, first = known.unionByName(new), (F.col("category_place") <= FIRST_CATEGORIES) & (F.col("place") <= FIRST_PRODUCTS)
    return (
        candidates.where(first)
        .join(F.broadcast(products.where(first)), ["category_place", "place"])
        .unionByName(candidates.where(~first).join(products.where(~first), ["category_place", "place"]))
        .select("customer_id", "product_id", score.alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= count)
        .select("customer_id", "rank", "product_id", "score")
    )


def recommendation_hits(recommended: DataFrame, most_bought: DataFrame, pairs: DataFrame) -> DataFrame:
    """How many recommended products their customers bought since, beside the most-bought products.

    ``pairs`` is that of ``customer_products``.
    """
    since = pairs.where("since").select("customer_id", "product_id")
    both = recommended.select("customer_id", "product_id", F.lit("recommended").alias("list")).unionByName(
        most_bought.select("customer_id", "product_id", F.lit("most bought").alias("list"))
    )
    hit = since.withColumn("hit", F.lit(1))
    return (
        both.join(hit, ["customer_id", "product_id"], "left")
        .groupBy("list")
        .agg(F.count(F.lit(1)).alias("products"), F.count("hit").alias("hits"))
    )
