"""Spellings share one name, exactly as when all names are compared with each other."""

import random
from collections import Counter

import pytest
from starweave.operators.dimensions import place_dimension
from starweave.operators.place_names import LEVELS, standard_names, with_standard_names
from starweave.sources.tables import load_sources


PLACE = "place_id long, country_code string, country string, city string, postal_code string"


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = max(a, b, key=len), min(a, b, key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def by_hand(places):
    result = []
    for level, partner in LEVELS.items():
        own = [(p[level], p[partner] and p[partner].strip()) for p in places if p[level] is not None]
        weight = Counter(v.strip().lower() for v, _ in own)
        near = {}
        for v, other in own:
            near.setdefault(v.strip().lower(), set()).add(other)
        better = {}
        for a in weight:
            fits = [
                (-weight[b], b)
                for b in weight
                if one_apart(a, b) and weight[b] >= 10 * weight[a] and not any(c.isdigit() for c in a + b) and (near[a] & near[b]) - {None}
            ]
            if fits:
                better[a] = min(fits)[1]
        spelled = Counter((v.strip().lower(), v.strip()) for v, _ in own)
        for value, rows in Counter(v for v, _ in own).items():
            name = value.strip().lower()
            while name in better:
                name = better[name]
            usual = min((-n, spelling) for (folded, spelling), n in spelled.items() if folded == name)[1]
            result.append((level, value, usual, rows))
    return sorted(result)


@pytest.fixture(scope="module")
def places(spark):
    """Made-up places: one frequent city with chains of misspellings, other cities, and blanks of several kinds."""
    pick = random.Random(5)
    cities = ["Lyon"] * 900 + ["LYON", " Lyon\t", "Lyons"] * 20 + ["Lyonss", "Liyons", "Lyo", "Lio", "", "Bat 2", "Bat 3", "Évry", "Evry", None, " Lyon"]
    rows = [(i, None, pick.choice(["France"] * 40 + ["france ", "Frence", "Frances", None]), city, pick.choice(["69001", " 69001", None])) for i, city in enumerate(cities)]
    return spark.createDataFrame(rows, PLACE)


def test_equals_comparing_all_names(places):
    found = standard_names(places)
    assert sorted(map(tuple, found.collect())) == by_hand([r.asDict() for r in places.collect()])


def test_places_take_the_standard_names(spark):
    rows = [(i, "Fra", "France", "Lyon", "1") for i in range(10)] + [(10, " fr", " france", "Lyin", "1"), (11, None, None, None, "2")]
    places = spark.createDataFrame(rows, PLACE)
    stored = with_standard_names(places, standard_names(places))
    assert stored.columns == places.columns
    assert sorted(map(tuple, stored.where("place_id >= 9").collect())) == [(9, "Fra", "France", "Lyon", "1"), (10, "Fra", "France", "Lyon", "1"), (11, None, None, None, "2")]


def test_odd_places(spark, data_dir):
    places = place_dimension(load_sources(spark, f"{data_dir}/odd").customers)
    assert sorted(map(tuple, standard_names(places).collect())) == by_hand([r.asDict() for r in places.collect()])
