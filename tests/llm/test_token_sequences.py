"""Ids, packed sequences and token files against the tokenizer itself."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from starweave.llm.packing import document_pieces, pack
from starweave.llm.token_files import ids_between, read_documents, write_token_files
from starweave.llm.token_ids import TextEncoder
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    plain = Tokenizer.from_file(vocabulary)
    return plain


def plain_ids(tokenizer, text, end):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_words_give_the_ids_of_the_text(vocabulary, tokenizer):
    rng = random.Random(5)
    parts = ["a", "B", "é", " ", "  ", "\n", "\t", " \n", "'s", "12", "!!", "<|endoftext|>", "\u3000", "中文", "\x1c", "\r\n", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    encoder = TextEncoder(vocabulary)
    for _ in range(2):  # the second time all words are known
        found = encoder.encode(pa.array(texts))
        assert [ids.tolist() for ids in found] == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(pa.array([None, ''], pa.string()))] == [[], []]


def test_pieces_and_sequences(spark, vocabulary, tokenizer, odd_documents):
    pieces = pack(document_pieces(odd_documents, vocabulary, 2, 100).withColumn("offset", F.lit("clash")), 100).collect()
    texts = {}
    for p in sorted(pieces, key=lambda p: p.piece):
        assert p.length == 100 or p.piece == 0
        texts.setdefault((p.doc_id, p.piece, bytes(p.ids)), 0)
    expected = sorted(len(plain_ids(tokenizer, r.text, 2)) for r in odd_documents.collect())
    assert sum(p.length for p in pieces) == sum(expected)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 100


def test_packing_wastes_little(spark):
    pieces = spark.range(40_000).select("id", (F.pmod(F.xxhash64("id"), F.lit(1024)) + 1).alias("length"))
    packed = pack(pieces, 1024).agg(F.countDistinct("sequence_id").alias("n"), F.sum("length").alias("total"), F.count("*").alias("rows")).first()
    assert packed["rows"] == 40_000
    assert packed["n"] <= 1.01 * packed["total"] / 1024
    assert pack(pieces.limit(0), 1024).count() == 0


def test_token_files_give_documents_back(spark, vocabulary, tokenizer, odd_documents, no_documents):
    files = write_token_files(odd_documents, vocabulary, end_id=0, length=64)
    got = sorted(read_documents(files).collect(), key=lambda r: r.start)
    expected = [(r.doc_id, plain_ids(tokenizer, r.text, 0)) for r in odd_documents.collect()]
    key = lambda row: (row[0] or -1, row[1])
    assert sorted([(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got], key=key) == sorted(expected, key=key)
    assert [r.doc_id or -1 for r in got] == sorted(r.doc_id or -1 for r in got)
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got]]).tolist()[:-1]
    assert read_documents(write_token_files(no_documents, vocabulary, 0)).count() == 0


def test_sequences_are_equal_long_and_masked(spark, vocabulary, odd_documents):
    file = write_token_files(odd_documents.coalesce(1), vocabulary, end_id=0, length=64).first()
    with pa.memory_map(file.tokens_file.removeprefix("file:")) as data:
        reader = pa.ipc.open_file(data)
        table = reader.read_all()
        assert table.schema.field("ids").type == pa.list_(pa.uint16(), 64)
        assert table["mask"].combine_chunks().flatten().to_numpy(zero_copy_only=False).sum() == file.tokens
        assert len(ids_between(reader, 3, min(200, file.tokens - 3))) == min(200, file.tokens - 3)
