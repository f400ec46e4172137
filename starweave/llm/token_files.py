"""Token ids of documents as Arrow files of equal-length sequences.

The ids of a file's documents follow each other and are cut into sequences of one
length.  A file holds them as fixed-size lists with a mask that is false on the
filling of the last sequence, in record batches of equally many sequences, so a
reader maps the file and finds any sequence by its number without copying.  A
second file beside it lists the documents and where their ids begin.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.config import fresh_dir
from starweave.llm.tables import open_folder, stored
from starweave.llm.token_ids import worker_encoder

BATCH_SEQUENCES = 256
FILES = "part int, tokens_file string, documents_file string, tokens long"


class SequenceWriter:
    """Writes ids, in the order they come, as equal-length sequences."""

    def __init__(self, sink: pa.NativeFile, length: int, id_type: np.dtype):
        self.length, self.id_type = length, id_type
        self.types = [pa.list_(pa.from_numpy_dtype(id_type), length), pa.list_(pa.bool_(), length)]
        self.file = pa.ipc.new_file(sink, pa.schema(list(zip(["ids", "mask"], self.types))))
        self.waiting: list[np.ndarray] = []
        self.count, self.total = 0, 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.id_type))
        self.count += len(ids)
        self.total += len(ids)
        if self.count >= BATCH_SEQUENCES * self.length:
            self._write(last=False)

    def _write(self, last: bool) -> None:
        ids, size = np.concatenate([*self.waiting, np.zeros(0, self.id_type)]), BATCH_SEQUENCES * self.length
        for start in range(0, len(ids) if last else len(ids) - size + 1, size):
            part = ids[start : start + size]
            filled = np.zeros(-(-len(part) // self.length) * self.length, self.id_type)
            filled[: len(part)] = part
            values = [pa.array(filled), pa.array(np.arange(len(filled)) < len(part))]
            self.file.write_batch(pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(v, type=t) for v, t in zip(values, self.types)], names=["ids", "mask"]))
        rest = ids[len(ids) if last else len(ids) // size * size :]
        self.waiting, self.count = [rest], len(rest)

    def close(self) -> None:
        self._write(last=True)
        self.file.close()


def ids_between(reader: pa.ipc.RecordBatchFileReader, start: int, count: int) -> np.ndarray:
    """``count`` ids from place ``start`` of an open token file."""
    length = reader.schema.field("ids").type.list_size
    size, parts = BATCH_SEQUENCES * length, []
    while count:
        batch, at = divmod(start, size)
        part = reader.get_batch(batch).column("ids").flatten().to_numpy()[at : at + count]
        parts.append(part)
        start, count = start + len(part), count - len(part)
    return np.concatenate(parts) if parts else np.zeros(0, np.uint16)


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, length: int = 2048) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text) in ascending doc_id order; returns the list of files.

    ``end_id`` follows every document; a null text is empty.  Rows without a
    doc_id come first, and rows that repeat one stand side by side.  Each attempt
    of a task writes files of its own and only those of finished tasks are listed.
    """
    folder = fresh_dir(docs.sparkSession, "tokens")
    id_field = docs.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        files.create_dir(path, recursive=True)
        part, own = TaskContext.get().partitionId(), uuid.uuid4().hex
        names = [f"{part:05d}-{own}.{kind}.arrow" for kind in ("tokens", "documents")]
        writer = index = None
        for batch in batches:
            if writer is None:
                encoder = worker_encoder(vocabulary)
                tokens, documents = (files.open_output_stream(f"{path}/{name}", compression=None) for name in names)
                writer = SequenceWriter(tokens, length, np.dtype(np.uint16 if max(end_id, len(encoder.begins_word)) <= 1 << 16 else np.uint32))
                index = pa.ipc.new_file(documents, pa.schema([("doc_id", batch["doc_id"].type), ("start", pa.int64()), ("count", pa.int64())]))
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                starts, before = [], writer.total
                for ids in encoder.encode(some["text"]):
                    starts.append(writer.total)
                    writer.add(np.append(ids, np.uint32(end_id)))
                counts = np.diff([*starts, writer.total]) if starts else np.zeros(0, np.int64)
                index.write_batch(pa.RecordBatch.from_arrays([some["doc_id"], pa.array(starts, pa.int64()), pa.array(counts, pa.int64())], names=["doc_id", "start", "count"]))
        if writer is not None:
            writer.close()
            index.close()
            tokens.close()
            documents.close()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *[pa.array([name]) for name in names], pa.array([writer.total], pa.int64())], names=[f.split()[0] for f in FILES.split(", ")])

    order = [F.col("doc_id"), F.xxhash64("text")]
    run = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    listed = stored(run.mapInArrow(write, FILES), "token-files")
    for name in ("tokens_file", "documents_file"):
        listed = listed.withColumn(name, F.concat(F.lit(f"{folder}/"), name))
    return listed.withColumn("doc_id_type", F.lit(id_field))


def read_documents(files: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (little-endian 32-bit) from token files."""
    id_type = (files.select("doc_id_type").first() or ["bigint"])[0]
    earlier = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row per file
    placed = files.select("part", "tokens_file", "documents_file", F.coalesce(earlier, F.lit(0)).alias("before"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                source, tokens = open_folder(file["tokens_file"])
                with source.open_input_file(tokens) as data, source.open_input_file(open_folder(file["documents_file"])[1]) as documents:
                    reader, index = pa.ipc.open_file(data), pa.ipc.open_file(documents)
                    for i in range(index.num_record_batches):
                        own = index.get_batch(i)
                        starts, counts = own["start"].to_numpy(), own["count"].to_numpy()
                        first = starts[0] if len(starts) else 0
                        ids = ids_between(reader, int(first), int(counts.sum())).astype("<u4").tobytes()
                        cuts = ((starts - first) * 4).tolist()
                        yield pa.RecordBatch.from_arrays(
                            [own["doc_id"], pa.array(starts + file["before"]), own["count"], pa.array([ids[a : a + 4 * n] for a, n in zip(cuts, counts.tolist())], pa.binary())],
                            names=["doc_id", "start", "n_tokens", "ids"],
                        )

    spread = min(10_000, max(1, files.count()))
    return placed.repartition(spread, "part").mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids binary")
