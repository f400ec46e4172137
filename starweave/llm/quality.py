"""Score the quality of texts with gradient-boosted trees over document statistics.

Spark trains the trees on histograms of the statistics.  For scoring they are
flattened into arrays, and numpy moves all documents of a batch through all trees
one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.config import fresh_dir
from starweave.llm.shingles import shingle_hashes, text_pieces, word_hashes

# Kinds of bytes whose shares describe a text; each mark alone, as junk repeats single marks.
KINDS = ["upper", "lower", "digit", "blank", "line", "beyond ascii", "control", *".,!?;:|%$&*#-_/\\<>{}()[]'\"=+@"]
TREES, DEPTH, BINS, STEP_SIZE = 40, 4, 64, 0.3


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, KINDS.index("control"), np.int64)
    kinds[128:] = KINDS.index("beyond ascii")
    for first, last, kind in (("A", "Z", "upper"), ("a", "z", "lower"), ("0", "9", "digit")):
        kinds[ord(first) : ord(last) + 1] = KINDS.index(kind)
    for char in " \t":
        kinds[ord(char)] = KINDS.index("blank")
    for char in "\n\r":
        kinds[ord(char)] = KINDS.index("line")
    for kind in KINDS:
        if len(kind) == 1:
            kinds[ord(kind)] = KINDS.index(kind)
    return kinds


KIND_OF = _byte_kinds()


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text: length, shares of byte kinds, and how much its words and word pairs repeat.

    A null or empty text, and one without words, has zeros where nothing can be counted.
    """
    rows = []
    for _, data, bounds in text_pieces(texts):
        count, size = len(bounds) - 1, np.diff(bounds)
        doc = np.repeat(np.arange(count), size)
        shares = np.bincount(doc * len(KINDS) + KIND_OF[data], minlength=count * len(KINDS)).reshape(count, -1) / np.maximum(size, 1)[:, None]
        words, ends = word_hashes(data, bounds)
        pairs = shingle_hashes(words, 2) if len(words) > 1 else words[:0]
        repeats = np.zeros((count, 4))
        for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
            if b > a:
                own = np.sort(words[a:b])
                runs = np.diff(np.append(np.flatnonzero(np.append(True, own[1:] != own[:-1])), b - a))
                repeats[i, :3] = len(runs) / (b - a), runs.max() / (b - a), size[i] / (b - a)
            if b > a + 1:
                repeats[i, 3] = len(np.unique(pairs[a : b - 1])) / (b - a - 1)
        rows.append(np.column_stack([np.log1p(size), np.log1p(np.diff(ends)), repeats, shares]))
    return np.concatenate(rows) if rows else np.zeros((0, 6 + len(KINDS)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``statistics`` of every row of ``docs`` (doc_id, text)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = document_statistics(batch["text"])
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))], names=["doc_id", "statistics"])

    return docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, statistics array<double>")


@dataclass(frozen=True)
class FlatTrees:
    """Boosted trees as one array per field, over the nodes of all trees; a leaf leads to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of statistics."""
        node = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            below = np.take_along_axis(rows, self.feature[node], axis=1) <= self.threshold[node]
            node = np.where(below, self.left[node], self.right[node])
        return 1 / (1 + np.exp(-2 * self.value[node].sum(axis=1)))


def flatten(model: GBTClassificationModel, nodes: DataFrame) -> FlatTrees:
    """The trees of ``model`` as arrays; ``nodes`` is the node table that the model saves."""
    rows = nodes.select("treeID", "nodeData.*").orderBy("treeID", "id").collect()  # at most TREES * 2**(DEPTH + 1)
    place = {(row["treeID"], row["id"]): i for i, row in enumerate(rows)}
    leaf = [row["leftChild"] < 0 for row in rows]
    return FlatTrees(
        roots=np.array([place[tree, 0] for tree in range(len(model.treeWeights))]),
        feature=np.array([0 if end else row["split"]["featureIndex"] for row, end in zip(rows, leaf)]),
        threshold=np.array([0.0 if end else row["split"]["leftCategoriesOrThreshold"][0] for row, end in zip(rows, leaf)]),
        left=np.array([i if end else place[row["treeID"], row["leftChild"]] for i, (row, end) in enumerate(zip(rows, leaf))]),
        right=np.array([i if end else place[row["treeID"], row["rightChild"]] for i, (row, end) in enumerate(zip(rows, leaf))]),
        value=np.array([row["prediction"] * model.treeWeights[row["treeID"]] for row in rows]),
        depth=DEPTH,
    )


def constant(score: float) -> FlatTrees:
    """One leaf, for labels that leave nothing to learn."""
    zero = np.zeros(1, np.int64)
    return FlatTrees(zero, zero, np.zeros(1), zero, zero, np.array([np.log(score / (1 - score)) / 2]), 0)


def train(labelled: DataFrame) -> FlatTrees:
    """Trees for ``labelled`` (statistics, label); rows whose label is not 0 or 1 are left out.

    Without both labels the score is constant: 0.5 without any, else near the only one.
    """
    labelled = labelled.filter("label IN (0, 1)")
    found = {row["label"] for row in labelled.select("label").distinct().collect()}
    if len(found) < 2:
        return constant(0.5 if not found else 0.99 if 1 in found else 0.01)
    rows = labelled.select(array_to_vector("statistics").alias("features"), F.col("label").cast("double").alias("label"))
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, stepSize=STEP_SIZE, seed=1).fit(rows)
    folder = fresh_dir(labelled.sparkSession, "quality-model")
    model.write().save(folder)
    return flatten(model, labelled.sparkSession.read.parquet(f"{folder}/data"))


def scored(described: DataFrame, trees: FlatTrees) -> DataFrame:
    """doc_id and ``score`` from 0 to 1 for every row of ``described`` (doc_id, statistics)."""
    sent = described.sparkSession.sparkContext.broadcast(trees)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rows = batch["statistics"].flatten().to_numpy().reshape(len(batch), -1)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sent.value.score(rows))], names=["doc_id", "score"])

    return described.select("doc_id", "statistics").mapInArrow(score, f"doc_id {described.schema['doc_id'].dataType.simpleString()}, score double")


def text_score(text: str, trees: FlatTrees, spark: SparkSession) -> Column:
    """Score of the text column ``text``, for a filter over whole documents."""
    sent = spark.sparkContext.broadcast(trees)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sent.value.score(document_statistics(texts)))

    return score(text)
