"""Determinants equal those of trying every set of columns."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from starweave.operators.discovery import discover_hierarchies, minimal_determinants


def by_hand(rows, columns, most):
    good = {}
    for column in columns:
        for size in range(len(columns)):
            for known in combinations(sorted(set(columns) - {column}), size):
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[columns.index(c)] for c in known)][r[columns.index(column)]] += 1
                error = (len(rows) - sum(max(g.values()) for g in groups.values())) / len(rows)
                if error <= most and not any((part, column) in good for n in range(size) for part in combinations(known, n)):
                    good[known, column] = error
    return sorted((*key, error) for key, error in good.items())


@pytest.mark.parametrize("most", [0.0, 0.05, 0.3])
def test_equals_trying_all_sets(spark, most):
    pick = random.Random(2)
    rows = []
    for _ in range(200):
        a, b = pick.randrange(6), pick.choice([None, "x", "y"])
        rows.append((a, a // 2 if pick.random() > 0.03 else 9, b, f"{a}{b}", 7 if pick.random() > 0.01 else None))
    columns = ["a", "half", "b", "both", "nearly_constant"]
    table = spark.createDataFrame(rows, "a int, half int, b string, both string, nearly_constant int")
    assert sorted(minimal_determinants(table, most)) == by_hand(rows, columns, most)


def test_key_is_left_out_and_no_rows_give_none(spark):
    table = spark.createDataFrame([(1, "a", 1), (2, "a", 1), (3, "b", 2)], "id int, name string, size int")
    found = discover_hierarchies({"t": (table, "id"), "none": (table.limit(0), "id")})
    assert sorted(map(tuple, found.collect())) == [("t", "name", "size", 0.0), ("t", "size", "name", 0.0)]
