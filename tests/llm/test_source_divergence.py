"""Divergences equal those of SQL and of plain counting, however the work is split."""

import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from sql_check import duckdb_rows, row_differences
from starweave.llm import jobs
from starweave.llm.source_divergence import SOURCE_DIVERGENCE_SQL, audit_sources, fold_documents, merge_stripes

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def by_hand(rows, least_docs, top):
    """All counts in one place: rows are (lang, source, text)."""
    rows = [(lang or "", source or "", WORD.findall(lowered(text))) for lang, source, text in rows]
    result = []
    for lang in {r[0] for r in rows}:
        docs, counts = Counter(), {}
        for own, source, words in rows:
            if own == lang:
                docs.update(set(words))
                counts.setdefault(source, Counter()).update(words)
        kept = [t for t, n in docs.items() if n >= least_docs]

        def shares(own, kept=kept):
            return {t: 1 + 10**9 * (own[t] + 2) // (sum(own[k] for k in kept) + 2 * len(kept)) for t in kept}

        def far(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        parts = [(a, "pair", b, sum(far(p[a][t], p[b][t]) for t in kept)) for a, b in product(counts, counts) if a != b]
        parts += [(a, "term", t, far(p[a][t], q[t])) for a in counts for t in kept if counts[a][t] and p[a][t] > q[t]]
        for key in {part[:2] for part in parts}:
            own = sorted((part for part in parts if part[:2] == key), key=lambda x: (-x[3], x[2].encode()))
            result += [(lang, *part, rank) for rank, part in enumerate(own, 1) if part[1] == "pair" or rank <= top]
    return sorted(result)


def test_small_corpus_equals_plain_counting(spark):
    words = ["Moon", "moon", "sun", "Été", "ÉTÉ", "x1y", "tide", "-", "\x85odd"]
    rows = [("en" if i % 5 else None, f"s{i % 4}", " ".join(words[(i * j) % len(words)] for j in range(i % 11))) for i in range(120)]
    rows += [("fr", "alone", "seul"), ("de", None, None), ("de", "b", "!!"), ("en", "s9", None), ("en", "hot", "moon " * 5000)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(7)
    assert sorted(map(tuple, audit_sources(docs, least_docs=3, top_terms=2).collect())) == by_hand(rows, 3, 2)


def test_stripes_handed_on_early_merge_to_the_same(spark):
    docs = pa.RecordBatch.from_pydict({"lang": ["a"] * 50, "source": ["x", "y"] * 25, "text": [f"w v{'abc'[i % 3]}" for i in range(50)]})
    whole, parts = (pa.Table.from_batches(fold_documents(iter([docs, docs]), full)).sort_by("term") for full in (1000, 3))
    assert whole.num_rows == 4 < parts.num_rows
    merged = [pa.Table.from_batches(merge_stripes(iter(t.to_batches(max_chunksize=3)), 40)).to_pylist() for t in (whole, parts)]
    plain = [[(r["term"], r["docs"], dict(zip(r["sources"], r["counts"]))) for r in rows] for rows in merged]
    assert plain[0] == plain[1] == [(b"w", 100, {"x": 50, "y": 50})]


def test_counts_beyond_64_bits():
    import numpy as np
    from starweave.llm.source_divergence import smoothed

    counts = np.array([[10**15, 5]])
    assert smoothed(counts, 10**15 + 5, 2).tolist() == [[1 + 10**9 * (10**15 + 2) // (10**15 + 9), 1]]


def test_no_rows(spark, odd_documents, no_documents):
    assert audit_sources(no_documents).count() == 0
    found = audit_sources(odd_documents, least_docs=1).collect()
    assert {(r.lang, r.source) for r in found if r.part == "pair"} == {("en", ""), ("en", "a"), ("en", "b"), ("", "a"), ("", "")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_match_sql(spark, data_dir, folder):
    columns, expected = duckdb_rows(SOURCE_DIVERGENCE_SQL, f"{data_dir}/{folder}", ["documents"])
    found = jobs.source_differences(spark, f"{data_dir}/{folder}")
    assert found.columns == columns
    assert row_differences([tuple(r) for r in found.collect()], expected) == ([], [])
