"""Language and quality models on held-out texts, and on odd ones."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from starweave.llm import language, quality
from starweave.llm.jobs import document_languages, document_quality

SYLLABLES = {"en": ["the", "ing", "and", "wh"], "fr": ["eau", "que", "é", "oi"], "es": ["ción", "ll", "ñ", "os"]}


def prose(lang, words, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(1)
    rows = [(prose(lang, 60, rng), lang) for lang in SYLLABLES for _ in range(30)]
    return language.learn_languages(spark.createDataFrame([*rows, (None, "en"), ("text", None)], "text string, lang string"))


def test_shares_of_a_mixed_text(languages):
    rng = random.Random(2)
    texts = [prose("en", 60, rng) + " " + prose("es", 30, rng), prose("fr", 50, rng), "12 !!", ""]
    shares = language.text_languages(texts, languages)
    assert languages.names == ["en", "es", "fr"]
    assert np.allclose(shares[0], [0.67, 0.33, 0], atol=0.08)
    assert shares[1].tolist() == [0, 0, 1]
    assert not shares[2:].any()


def test_odd_texts_are_undetermined(odd_documents, no_documents, languages):
    found = language.with_languages(odd_documents, languages)
    assert found.count() == odd_documents.count()
    undetermined = found.filter("lang_pred = 'und'")
    assert {r.text for r in undetermined.collect()} == {None, "", " \n\t  "}
    assert undetermined.filter("score != 0").count() == 0
    assert language.with_languages(no_documents, languages).count() == 0
    nothing = language.learn_languages(no_documents)
    assert language.with_languages(odd_documents, nothing).filter("lang_pred != 'und'").count() == 0


def test_long_texts_are_counted_in_windows(monkeypatch):
    texts = ["Ein Satz über Straßen.", "", "one two three " * 40, "12 34", "ΟΔΟΣ İstanbul"]
    whole = language.trigrams(texts)
    monkeypatch.setattr(language, "WINDOW", 7)
    for got, expected in zip(language.trigrams(texts), whole):
        assert got.tolist() == expected.tolist()


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, f"{data_dir}/sf0.01").join(docs, "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_quality_of_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    scores = document_quality(spark, f"{data_dir}/sf0.01")
    assert scores.filter("score IS NULL OR score < 0 OR score > 1").count() == 0
    found = scores.join(labels, "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_flat_trees_score_like_the_model(spark):
    rng = np.random.default_rng(1)
    rows = rng.random((300, 4))
    labelled = spark.createDataFrame([(r.tolist(), int(r[0] > 0.5 or r[2] < 0.2)) for r in rows], "statistics array<double>, label int")
    trees = quality.train(labelled)
    assert ((trees.score(rows) > 0.5) == ((rows[:, 0] > 0.5) | (rows[:, 2] < 0.2))).mean() > 0.98
    assert quality.train(labelled.limit(0)).score(rows[:2]).tolist() == [0.5, 0.5]
    assert quality.train(labelled.filter("label = 1")).score(rows[:2]).min() > 0.9


def test_statistics_of_odd_texts(odd_documents, no_documents):
    described = quality.with_statistics(odd_documents).collect()
    assert len(described) == odd_documents.count()
    assert all(np.isfinite(r.statistics).all() for r in described)
    assert quality.with_statistics(no_documents).count() == 0
    assert quality.document_statistics(pa.array([], pa.string())).shape[0] == 0
