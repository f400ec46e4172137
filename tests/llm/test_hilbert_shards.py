"""The curve visits neighbours in turn, and shards are even."""

import zlib
from itertools import product

import pytest
from pyspark.sql import functions as F
from starweave.llm.hilbert_shards import hilbert_index, shard_by_curve, text_order, write_shards
from starweave.llm.jobs import curve_shards


@pytest.mark.parametrize(("dims", "bits"), [(2, 3), (3, 2), (3, 1)])
def test_curve_goes_from_cell_to_neighbour(spark, dims, bits):
    cells = spark.createDataFrame([(list(c),) for c in product(range(1 << bits), repeat=dims)], "c array<int>")
    rows = cells.select("c", hilbert_index([F.col("c")[i] for i in range(dims)], bits).alias("at")).orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(1 << dims * bits))
    assert all(sum(abs(x - y) for x, y in zip(a.c, b.c)) == 1 for a, b in zip(rows, rows[1:]))


def test_even_shards_of_small_boxes(spark):
    rows = spark.range(1003).select("id", (F.col("id") % 17).alias("x"), F.concat(F.lit("s"), (F.col("id") % 11).cast("string")).alias("source"), F.lit(5).alias("slot"))
    placed = shard_by_curve(rows, [F.col("x"), text_order(F.col("source"))], [F.col("id")], shards=8)
    assert placed.columns == ["id", "x", "source", "shard", "slot"]
    shards = placed.groupBy("shard").agg(F.count("*").alias("n"), F.min("slot").alias("a"), F.max("slot").alias("b"), F.countDistinct("slot").alias("slots"), F.countDistinct("x").alias("xs")).collect()
    assert sorted(r.n for r in shards) == [125] * 5 + [126] * 3
    assert all((r.a, r.b + 1, r.slots) == (0, r.n, r.n) for r in shards)
    assert sum(r.xs for r in shards) < 8 * 12  # of 17 values a shard holds only some
    assert placed.select("id").distinct().count() == 1003


def test_texts_with_a_common_beginning(spark):
    rows = spark.range(800).select("id", F.concat(F.lit("crawl-2023-"), (F.col("id") % 8).cast("string")).alias("source"))
    placed = shard_by_curve(rows, [text_order(F.col("source")), F.lit(1)], [F.col("id")], shards=8)
    assert [r.n for r in placed.groupBy("shard").agg(F.countDistinct("source").alias("n")).collect()] == [1] * 8


def test_equal_rows_and_no_rows(spark, odd_documents, no_documents):
    same = spark.range(90).select(F.lit(1).alias("id"))
    assert {r["count"] for r in shard_by_curve(same, [F.col("id")], [F.col("id")], 4).groupBy("shard").count().collect()} == {22, 23}
    dims = [text_order(F.col("lang")), text_order(F.col("source")), F.col("n_chars")]
    assert shard_by_curve(odd_documents, dims, [F.col("doc_id")], 40).count() == odd_documents.count()
    assert shard_by_curve(no_documents, dims, [F.col("doc_id")], 40).count() == 0


def test_readers_skip_shards_outside_their_box(spark):
    rows = spark.range(4000).select("id", (F.col("id") % 61).alias("x"), F.concat(F.lit("s"), (F.col("id") % 13).cast("string")).alias("source"))
    files = write_shards(shard_by_curve(rows, [F.col("x"), text_order(F.col("source"))], [F.col("id")], shards=40), ["x", "source"])
    box = {"x": (20, 24), "source": ("s3", "s4")}
    assert 0 < len(files.shards_within(box)) < 10
    expected = rows.filter("x BETWEEN 20 AND 24 AND source BETWEEN 's3' AND 's4'")
    assert sorted(r.id for r in files.within(box).collect()) == sorted(r.id for r in expected.collect())
    assert files.rows.count() == 4000
    assert files.within({}).count() == 4000


def test_shard_files_of_odd_and_no_rows(spark, odd_documents, no_documents):
    dims = [text_order(F.col("lang")), F.col("n_chars")]
    files = write_shards(shard_by_curve(odd_documents, dims, [F.col("doc_id")], 4), ["lang", "n_chars"])
    assert files.rows.drop("shard", "slot").exceptAll(odd_documents).count() == 0
    assert files.rows.count() == odd_documents.count()
    assert files.within({"lang": ("fr", "fr")}).count() == 1
    none = write_shards(shard_by_curve(no_documents, dims, [F.col("doc_id")], 4), ["lang"])
    assert none.rows.count() == 0 and none.within({"lang": ("a", "z")}).count() == 0


def test_every_document_has_a_place(spark, data_dir):
    got = curve_shards(spark, f"{data_dir}/sf0.001").toPandas()
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").toPandas()
    texts = {i: (t or "").encode() for i, t in zip(docs["doc_id"], docs["text"])}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got.itertuples()} == {i: (len(t) + 16, zlib.crc32(t)) for i, t in texts.items()}
    sizes = got.groupby("shard")["slot"].agg(["size", "min", "max", "nunique"])
    assert list(sizes.index) == list(range(40)) and sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["size"]).all() and (sizes["nunique"] == sizes["size"]).all()
