"""Queries over the text tables: each takes (spark, tables folder) and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.llm import (
    bisector_clusters,
    decontamination,
    exact_copies,
    hilbert_shards,
    host_reputation,
    inner_product_search,
    language,
    packing,
    quality,
    similarity_join,
    source_divergence,
    token_files,
    warc,
)
from starweave.llm.tables import stored


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def curve_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents in shards by language, source and size; per document its place and the digest of its text."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read(spark, tables, "documents").select("doc_id", "text", "lang", "source", (F.octet_length(text) + 16).cast("long").alias("size"))
    sharded = hilbert_shards.shard_by_curve(
        docs,
        dims=[hilbert_shards.text_order(F.col("lang")), hilbert_shards.text_order(F.col("source")), F.col("size")],
        ties=[F.crc32(text), F.col("doc_id")],
        shards=40,
    )
    files = hilbert_shards.write_shards(sharded, ["lang", "source", "size"])
    return files.rows.select(
        "doc_id",
        "size",
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by the rules, and where none fits by the reputation of its host."""
    pages = read(spark, tables, "pages").select("page_id", "url")
    return host_reputation.judge(pages, host_reputation.DEFAULT_RULES)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = inner_product_search.scaled_vectors(read(spark, tables, "embeddings"))
    return inner_product_search.top_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archives back, and return length, digest and kind of every page."""
    files = warc.write_archives(read(spark, tables, "pages"))
    return warc.read_pages(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "complete")


def similar_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents linked by 90 % common three-word shingles."""
    groups = similarity_join.similar_documents(read(spark, tables, "documents"), words=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")


def vocabulary(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; per piece its place and the digest of its ids."""
    pieces = packing.document_pieces(read(spark, tables, "documents"), vocabulary(), end_id=2, capacity=1024)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests, 1024)


def token_file_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's place and the digest of its ids."""
    files = token_files.write_token_files(read(spark, tables, "documents"), vocabulary(), end_id=0)
    return token_files.read_documents(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def held_out() -> Column:
    """Documents that no model learns from: a fixed quarter of them by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three quarters of them."""
    described = stored(quality.with_statistics(read(spark, tables, "documents")), "statistics")
    labels = read(spark, tables, "labels").select("doc_id", F.col("quality").alias("label"))
    trees = quality.train(described.filter(~held_out()).join(labels, "doc_id"))
    scores = quality.scored(described, trees)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Main language of every document, learned from the languages of three quarters of them."""
    docs = read(spark, tables, "documents").select("doc_id", "text", "lang")
    languages = language.learn_languages(docs.filter(~held_out()))
    found = language.with_languages(docs.select("doc_id", "text"), languages)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def leaked_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of its words found."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    found = decontamination.with_leaks(docs, read(spark, tables, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def source_differences(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which terms."""
    return source_divergence.audit_sources(read(spark, tables, "documents"), least_docs=10, top_terms=10)


def exact_document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with equal texts, A-Z in any case; the latest of each group stays."""
    docs = read(spark, tables, "documents")
    return exact_copies.mark_copies(docs, exact_copies.lower_ascii(F.col("text")), keep_largest=True)


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Sixteen clusters of all vectors after three moves of their centroids, with the digest of each centroid."""
    first = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    members, clusters = bisector_clusters.cluster_vectors(read(spark, tables, "embeddings"), first, k=16, rounds=3, width=64, scale=64)
    digits = F.array_join(F.col("centroid").cast("array<string>"), ",")
    total = F.sum("inertia").over(Window.partitionBy())  # over the sixteen clusters
    figures = clusters.select(
        "cluster", F.col("inertia").cast("long").alias("cluster_inertia"), total.cast("long").alias("inertia"), F.sha2(digits, 256).alias("centroid_sha256")
    )
    return members.join(F.broadcast(figures), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
