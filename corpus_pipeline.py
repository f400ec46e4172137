"""Turn raw documents into packed training sequences.

Each stage takes what the stage before it kept, drops the documents it rejects and
keeps their columns; the last one packs the rest.  ``run`` stores the documents
between two stages, so each stage can start again from files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm import decontamination, language, packing, quality, similarity_join
from starweave.llm.jobs import read, vocabulary
from starweave.llm.tables import stored

MAIN_LANGUAGE_SHARE = 0.5
LEAST_QUALITY = 0.5


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each text with its whole ``row``, so that new columns cannot take the place of its own."""
    return docs.select(F.struct("*").alias("row"), "text")


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that are mainly in one language; texts without letters go."""
    found = language.with_languages(whole_rows(docs), language.learn_languages(docs))
    return found.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MAIN_LANGUAGE_SHARE)).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that score as the labelled good ones do."""
    labels = read(spark, tables, "labels").select("doc_id", F.col("quality").alias("label"))
    labelled = stored(quality.with_statistics(docs).join(labels, "doc_id"), "labelled-statistics")
    return docs.filter(quality.text_score("text", quality.train(labelled), spark) >= LEAST_QUALITY)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group with 80 % common five-word shingles."""
    return similarity_join.one_of_each_group(docs, words=5, percent=80)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.with_leaks(whole_rows(docs), read(spark, tables, "benchmark")).filter(F.size("leaks") == 0).select("row.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    pieces = packing.document_pieces(docs, vocabulary(), end_id=2, capacity=1024)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 1024)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", without_near_copies),
    ("benchmark items", without_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``tables``."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
