"""Benchmark items are found whole, in another order and among other words, and nowhere else."""

import random

import pytest
from starweave.llm.decontamination import tiles, with_leaks

RNG = random.Random(3)
ITEMS = [(i, " ".join(f"{RNG.choice('abcdefgh')}{RNG.randrange(500)}" for _ in range(30))) for i in range(3)]


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([*ITEMS, ITEMS[0], (8, None), (9, "too short"), (None, "")], "item_id long, text string")


def found(spark, benchmark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [(x.item_id, round(x.covered, 2)) for x in r.leaks] for r in with_leaks(docs, benchmark).collect()}


def test_items_are_found_in_any_order(spark, benchmark):
    words = ITEMS[1][1].split()
    swapped = " ".join(words[20:] + ["between"] * 7 + words[:20])
    texts = [
        f"Before it. {ITEMS[0][1].upper()}! After it.",
        swapped,
        " ".join(words[:12]),
        " ".join(w for word in words for w in (word, "x")),
        None,
        "",
        " ".join(ITEMS[2][1].split() * 200),
    ]
    assert found(spark, benchmark, texts) == {0: [(0, 1.0)], 1: [(1, 1.0)], 2: [], 3: [], 4: [], 5: [], 6: [(2, 1.0)]}


def test_longest_tiles_first_without_overlap():
    import numpy as np

    # The item's words 0-9 stand at text words 5-14, and its words 6-12 again at 30-36.
    item = np.array([*range(0, 6), *range(6, 9)])
    text = np.array([*range(5, 11), *range(30, 33)])
    assert tiles(item, text, 5) == [(0, 5, 10)]


def test_columns_and_empty_tables(spark, benchmark, odd_documents, no_documents):
    clash = odd_documents.withColumnRenamed("source", "leaks")
    result = with_leaks(clash, benchmark)
    assert result.columns == ["doc_id", "text", "lang", "n_chars", "leaks"]
    assert result.filter("size(leaks) = 0").count() == odd_documents.count()
    assert with_leaks(no_documents, benchmark).count() == 0
    assert with_leaks(odd_documents, benchmark.limit(0)).filter("size(leaks) = 0").count() == odd_documents.count()


def test_short_items_are_found_as_whole_sequences(spark):
    items = spark.createDataFrame([(1, "Blue moon."), (2, "yes"), (3, "one two three four"), (4, "one two"), (5, "...")], "item_id short, text string")
    texts = ["a blue MOON, yes; blue moon", "moon blue", "one two three", "yes", "blue", "moon yesterday one three four"]
    expected = {0: [(1, 1.0), (2, 1.0)], 1: [], 2: [(4, 1.0)], 3: [(2, 1.0)], 4: [], 5: []}
    assert {k: sorted(v) for k, v in found(spark, items, texts).items()} == expected


def test_blocks_find_what_one_block_finds(spark, benchmark, monkeypatch):
    texts = [" and ".join(text for _, text in ITEMS), ITEMS[2][1], "too short"]
    whole = {k: sorted(v) for k, v in found(spark, benchmark, texts).items()}
    assert whole == {0: [(0, 1.0), (1, 1.0), (2, 1.0)], 1: [(2, 1.0)], 2: [(9, 1.0)]}
    monkeypatch.setattr("starweave.llm.decontamination.BLOCK_ITEMS", 2)
    assert {k: sorted(v) for k, v in found(spark, benchmark, texts).items()} == whole
