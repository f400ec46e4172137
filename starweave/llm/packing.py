"""Pack documents of different lengths into sequences of one length.

Each document goes where the sum, over all gaps, of the squared number of open
sequences with that gap becomes smallest.  That keeps sequences of every gap at
hand, so later documents find one they fill exactly.  Long documents come first,
and a new sequence is opened only when no open one has room.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.tables import stored
from starweave.llm.token_ids import worker_encoder

BLOCK_PIECES = 16_384  # pieces packed by one task; the sequences it leaves open are packed again together
NO_ROOM = 1 << 60
CLOSED_GAP = 4  # a sequence with at most this many free places is not opened again


def document_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """doc_id, piece, start, length and ids of every piece of every document.

    A document is its text's ids and ``end_id``; null is an empty text.  A document
    longer than ``capacity`` is cut so that only its first piece can be shorter.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows: list[tuple] = []
                for doc, ids in enumerate(encoder.encode(part["text"])):
                    ids = ids.tobytes() + end
                    total = len(ids) // 4
                    ends = range(total % capacity or capacity, total + 1, capacity)
                    rows += [(doc, i, max(0, e - capacity), e, ids[4 * max(0, e - capacity) : 4 * e]) for i, e in enumerate(ends)]
                doc, piece, start, stop, data = (list(x) for x in zip(*rows))
                length = np.subtract(stop, start)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(data, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def place_by_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of every length, and the gap each sequence is left with.

    ``lengths`` are below ``capacity`` and are placed in their order.
    """
    open_with = np.zeros(capacity, np.int64)  # open sequences by gap
    waiting: list[list[int]] = [[] for _ in range(capacity)]
    gaps: list[int] = []
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        own = open_with[length:]
        # Taking a sequence of gap g changes the sum by 1 - 2 n(g), and by 1 + 2 n(g - length) if places are left.
        change = np.where(own > 0, 2 * (open_with[: capacity - length] - own) + 2, NO_ROOM)
        if own[0]:
            change[0] = 1 - 2 * own[0]
        best = int(change.argmin())
        if change[best] < NO_ROOM:
            gap = best + length
            open_with[gap] -= 1
            chosen = waiting[gap].pop()
        else:
            gap, chosen = capacity, len(gaps)
            gaps.append(capacity)
        sequence[i], offset[i] = chosen, capacity - gap
        gaps[chosen] = gap - length
        if gap > length:
            open_with[gap - length] += 1
            waiting[gap - length].append(chosen)
    return sequence, offset, np.array(gaps, np.int64)


def block_packer(capacity: int, turn: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs the pieces (id, length) of a block; ``turn`` keeps its sequence ids apart from those of other turns."""

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "id"], ascending=[False, True])
        sequence, offset, gaps = place_by_squares(group["length"].to_numpy(), capacity)
        # The smallest piece id of a sequence names it: no other sequence of this turn has that piece.
        first = group.groupby(sequence)["id"].transform("min")
        return group.assign(sequence_id=first * 4 + turn, offset=offset, gap=gaps[sequence])[["id", "length", "sequence_id", "offset", "gap"]]

    return packed


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each row's ``length`` places in a sequence of ``capacity``.

    Lengths are from 1 to ``capacity``.  Offsets of a sequence run from 0 without
    gaps.  Pieces are dealt to blocks by hash, so equal lengths or ids never gather
    in one task.  Columns called ``sequence_id`` or ``offset`` are replaced.
    """
    columns = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    rows = stored(pieces.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.monotonically_increasing_id().alias("id")), "pieces")
    lengths = rows.select("id", F.col("row.length").cast("long").alias("length"))
    left, placed = lengths.filter(F.col("length") < capacity), []

    for turn in (1, 2):
        blocks = max(1, -(-left.count() // BLOCK_PIECES))
        block = F.pmod(F.xxhash64("id"), F.lit(blocks))
        packed = left.groupBy(block.alias("block")).applyInPandas(
            block_packer(capacity, turn), "id long, length long, sequence_id long, offset long, gap long"
        )
        packed = stored(packed, "packed-pieces")
        placed.append(packed if turn == 2 else packed.filter(F.col("gap") <= CLOSED_GAP))
        left = packed.filter(F.col("gap") > CLOSED_GAP).select("id", "length")

    found = placed[0].unionAll(placed[1]).select("id", "sequence_id", "offset")
    whole = lengths.filter(F.col("length") == capacity).select("id", (F.col("id") * 4).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return rows.join(found.unionAll(whole), "id").select("row.*", "sequence_id", "offset")
