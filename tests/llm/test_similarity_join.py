"""The exact join against a comparison of all pairs."""

import pyarrow as pa
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from starweave.llm.components import connected_components
from starweave.llm.similarity_join import PARITY_WORDS, may_be_similar, one_of_each_group, parities_of, similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(rows, size, percent):
    """(doc_id, set size, smallest linked doc_id) by comparing all pairs."""
    sets, parent = [shingles(text, size) for _, text in rows], list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[root(i)] = min(doc, least.get(root(i), doc))
    return sorted((doc, len(sets[i]), least[root(i)]) for i, (doc, _) in enumerate(rows))


def made_up_texts(seed):
    """Random texts of 1 to 300 words with chains of edited copies and a line that many share."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "   ", "one", "One", "two words", "a\u00a0b c", "a b c d e"]
    while len(texts) < 260:
        text = [rng.choice(words) for _ in range(int(1.3 ** rng.uniform(0, 21)))]
        if rng.random() < 0.3:
            text = ["the", "line", "that", "very", "many", "of", "them", "begin", "with", *text]
        for _ in range(rng.choice([1, 1, 2, 9])):
            texts.append(" ".join(text))
            text = [w if rng.random() > 0.012 else rng.choice(words) for w in text]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_same_groups_as_all_pairs(spark, size, percent):
    rows = made_up_texts(size)
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), size, percent)
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in found.collect())
    assert got == groups(rows, size, percent)


@pytest.mark.parametrize(("size", "percent", "n_words"), [(3, 90, 11), (5, 80, 8)])
def test_text_with_one_word_added(spark, size, percent, n_words):
    """The smaller set has no similar set of its own size or less, only the larger one."""
    text = " ".join(f"w{i}" for i in range(n_words))
    docs = spark.createDataFrame([(1, text), (2, f"{text} more")], "doc_id long, text string")
    found = similar_documents(docs, size, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [(1, n_words - size + 1, 1), (2, n_words - size + 2, 1)]
    assert one_of_each_group(docs, size, percent).count() == 1


def test_odd_rows_keep_one_of_each_group(spark, odd_documents):
    found = similar_documents(odd_documents, 3, 90).collect()
    assert len(found) == odd_documents.count()
    assert all(r.component_id == r.doc_id for r in found)
    kept = one_of_each_group(odd_documents, 3, 90)
    assert kept.columns == odd_documents.columns
    assert kept.count() == odd_documents.count() - 1  # the repeated row


def test_empty_table(no_documents):
    assert similar_documents(no_documents).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 109)}


def test_parities_never_discard_similar_sets(spark):
    """Sets around the size from which more parities are kept, and around the next power of two."""
    rng = np.random.default_rng(2)
    rows = []
    for i, size in enumerate([500, 512, 513, 560, 1020, 1024, 1025, 1200, 5000] * 3):
        a = np.unique(rng.integers(0, 2**63, size, np.uint64))
        b = np.unique(np.concatenate([a[int(size * 0.1) :], rng.integers(0, 2**63, int(size * 0.08), np.uint64)]))
        c = np.unique(rng.integers(0, 2**63, size, np.uint64))
        for side in (a, b, c):
            words = 1 << ((len(side) - 1) // 64).bit_length()
            wide = parities_of(side, words if words > PARITY_WORDS else 0).view(np.int64).tolist()
            rows.append((i, "abc"[len(rows) % 3], len(side), wide, *parities_of(side, PARITY_WORDS).view(np.int64).tolist()))
    sets = spark.createDataFrame(rows, "pair int, side string, n_shingles long, wide array<long>, " + ", ".join(f"p{i} long" for i in range(PARITY_WORDS)))
    sides = {side: sets.filter(F.col("side") == side) for side in "abc"}
    near = sides["a"].alias("a").join(sides["b"].alias("b"), (F.col("a.pair") == F.col("b.pair")) & may_be_similar(80))
    far = sides["a"].alias("a").join(sides["c"].alias("b"), (F.col("a.pair") == F.col("b.pair")) & may_be_similar(80))
    assert (near.count(), far.count()) == (27, 0)


def test_words_of_two_letters_have_their_own_hashes():
    from starweave.llm.shingles import text_pieces, word_hashes

    # made up: a sequence and its complement, whose sums over powers are equal
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    _, data, bounds = next(text_pieces(pa.array([f"{word} {word.translate(str.maketrans('ab', 'ba'))}"])))
    words, _ = word_hashes(data, bounds)
    assert words[0] != words[1]
