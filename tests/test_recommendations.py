"""Recommendations equal scoring every product for every customer."""

import random
from collections import Counter, defaultdict
from datetime import date

import golden
import pytest
from starweave.operators import recommendations
from starweave.operators.recommendations import customer_products, recommend_products, recommendation_hits
from starweave.plans.star import build_star


def by_hand(bought, category, count, own_taste=True):
    """The best products of each customer with their scores, over all products."""
    buyers = Counter(p for _, p in bought)
    in_category, own = Counter(category[p] for _, p in bought), defaultdict(Counter)
    for c, p in bought:
        own[c][category[p]] += 1
    shares = []
    for held in own.values():
        n = sum(held.values())
        if n > 1:
            shares.append(sum(k * (k - 1) for k in held.values()) / n / (n - 1))
    chance = sum((k / len(bought)) ** 2 for k in in_category.values())
    alike = sum(shares) / len(shares) if shares else 0
    a, b = (alike - chance, 1 - alike) if own_taste and alike > chance else (0, 1)
    result = {}
    for c, held in own.items():
        def score(p):
            share = buyers[p] / in_category[category[p]]
            return share * (a * held[category[p]] + b * in_category[category[p]] / len(bought)) / (a * sum(held.values()) + b)
        new = sorted(((-round(score(p), 12), p) for p in buyers if (c, p) not in bought))
        result[c] = [-s for s, _ in new[:count]]
    return result, buyers


@pytest.mark.parametrize("seed, own_taste", [(1, True), (2, True), (3, False)])
def test_equals_scoring_every_product(spark, seed, own_taste):
    pick = random.Random(seed)
    category = {p: pick.choice(["tea", "coffee", "salt", "cheese", None]) for p in range(60)}
    bought = set()
    for c in range(40):
        liked = pick.choice(["tea", "coffee", "salt"])
        for _ in range(pick.choice([1, 5, 30, 200])):
            p = min(pick.randrange(60), pick.randrange(60))
            if category[p] == liked or pick.random() < 0.3:
                bought.add((c, p))
    bought |= {(99, p) for _, p in bought} - {(99, 7)}  # lacks one product at most
    spark_rows = spark.createDataFrame(sorted(bought), "customer_id bigint, product_id bigint")
    products = spark.createDataFrame(list(category.items()), "product_id bigint, category string")
    found = defaultdict(list)
    rows = recommend_products(spark_rows, products, 4, own_taste).collect()
    for r in sorted(rows, key=lambda r: (r.customer_id, r.rank)):
        found[r.customer_id].append(r)
    expected, buyers = by_hand(bought, category, 4, own_taste)
    for c, scores in expected.items():
        own = found[c]
        assert [r.rank for r in own] == list(range(1, len(scores) + 1))
        assert [r.score for r in own] == pytest.approx(scores, abs=1e-9)
        assert len({r.product_id for r in own}) == len(own)
        assert all((c, r.product_id) not in bought and r.product_id in buyers for r in own)


def test_one_customer_and_no_customer(spark):
    bought = spark.createDataFrame([(1, 10)], "customer_id bigint, product_id bigint")
    products = spark.createDataFrame([(10, None), (11, "tea")], "product_id bigint, category string")
    assert recommend_products(bought, products).count() == 0  # nobody has bought anything else
    assert recommend_products(bought.where("false"), products).count() == 0


def test_purchases_before_and_since(spark):
    star = build_star(golden.sources(spark))
    pairs = customer_products(star.fact_sales, star.dim_calendar, date(2010, 1, 1))
    found = {tuple(r) for r in pairs.collect()}
    assert {(1, 10, True, True), (2, 11, False, True), (3, 12, True, False)} <= found
    hits = recommendation_hits(pairs.where("product_id = 11"), pairs.where("product_id = 12"), pairs)
    assert {tuple(r) for r in hits.collect()} == {("recommended", 1, 1), ("most bought", 1, 0)}


def test_candidates_outside_the_first_products(spark, monkeypatch):
    """The result is the same when only a few products are sent to every task."""
    bought = spark.createDataFrame([(c, p) for c in range(12) for p in range(20) if (c * p + c) % 5 < 2], "customer_id long, product_id long")
    products = spark.createDataFrame([(p, f"c{p % 3}") for p in range(20)], "product_id long, category string")
    everything = sorted(map(tuple, recommend_products(bought, products).collect()))
    monkeypatch.setattr(recommendations, "FIRST_CATEGORIES", 1)
    monkeypatch.setattr(recommendations, "FIRST_PRODUCTS", 2)
    assert sorted(map(tuple, recommend_products(bought, products).collect())) == everything
