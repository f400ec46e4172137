"""Copies are found byte for byte, whatever the hashes say."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from sql_check import duckdb_rows, row_differences
from starweave.llm import jobs
from starweave.llm.exact_copies import EXACT_COPIES_SQL, lower_ascii, mark_copies


def by_hand(rows, pick):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted((i, pick(own), len(own), i == pick(own), sha256(text.encode()).hexdigest()) for text, own in groups.items() for i in own)


@pytest.mark.parametrize("hash_bytes", [16, 1, 0])  # short hashes stand for several texts
@pytest.mark.parametrize("largest", [False, True])
def test_groups_by_text_alone(spark, hash_bytes, largest):
    texts = [None, "", "a", "A", "é", "a ", "long " * 9000, *[f"text {i % 37}" for i in range(300)], *["hot"] * 150]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("hash", F.lit("clash")).withColumn("row", F.lit(1))
    found = mark_copies(docs, F.col("text"), largest, hash_bytes)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, max if largest else min)


def test_only_ascii_letters_lose_their_case(spark):
    rows = spark.createDataFrame([("ÀB cß",), ("ABZ@[`az",), ("\u0130\u212a",), (None,)], "t string")  # other letters whose small forms are ASCII
    assert [r[0] for r in rows.select(lower_ascii(F.col("t"))).collect()] == ["Àb cß", "abz@[`az", "\u0130\u212a", None]


def test_repeated_ids_and_no_rows(spark, odd_documents, no_documents):
    found = mark_copies(odd_documents, F.col("text")).collect()
    assert len(found) == odd_documents.count()
    assert sum(r.kept for r in found) == odd_documents.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert all(r.doc_id == r.keep_id for r in found if r.kept)
    assert mark_copies(no_documents, F.col("text")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_match_sql(spark, data_dir, folder):
    columns, expected = duckdb_rows(EXACT_COPIES_SQL, f"{data_dir}/{folder}", ["documents"])
    found = jobs.exact_document_copies(spark, f"{data_dir}/{folder}")
    assert found.columns == columns
    assert row_differences([tuple(r) for r in found.collect()], expected) == ([], [])
