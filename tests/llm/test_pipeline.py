"""Every stage works on what the stage before it kept, whatever the columns are called."""

import pytest
from corpus_pipeline import STAGES, run
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def tables(spark, data_dir, tmp_path_factory):
    """Made-up additions to the documents: nulls, repeated rows and columns named like those the stages add."""
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (10**9, "", "en", "a", 0)], docs.schema)
    named = {name: F.concat(F.lit(f"{name} of "), F.col("doc_id").cast("string")) for name in ("score", "lang_pred", "leaks", "_row_key", "row")}
    docs.unionAll(docs.limit(5)).unionAll(odd).withColumns(named).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_stages_keep_all_columns(spark, tables):
    before = spark.read.parquet(f"{tables}/documents.parquet")
    docs = before
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        assert kept.exceptAll(docs).count() == 0
        docs = kept.checkpoint()
    assert docs.groupBy("text").count().where("count > 1").count() == 0
    packed = {r.doc_id for r in run(spark, tables).select("doc_id").distinct().collect()}
    assert packed == {r.doc_id for r in docs.select("doc_id").collect()}


def test_empty_documents(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{tables}/{name}.parquet")
        (table.limit(0) if name == "documents" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert run(spark, str(tmp_path)).count() == 0
