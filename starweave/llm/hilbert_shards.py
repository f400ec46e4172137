"""Cut a table into shards along a Hilbert curve over its metadata.

Rows that are close in every chosen dimension get close positions on the curve,
so each shard covers a small box of the metadata space.  ``write_shards`` keeps
these boxes beside the files, and a reader skips the shards outside the box it
asks for.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from starweave.config import fresh_dir
from starweave.llm.tables import stored

POSITION_BITS = 33  # row number inside a partition, as monotonically_increasing_id lays it out


def text_order(value: Column) -> Column:
    """The UTF-8 bytes of strings, which order them by their whole length."""
    return value.cast("binary")


def hilbert_index(levels: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a point with ``bits``-bit coordinates.

    Works from the highest bit down: each step mirrors or swaps the lower bits
    of the coordinates so that the sub-cubes join end to end, and a Gray code
    over the results gives the position.
    """
    dims = len(levels)
    steps = F.array(
        *[F.struct(F.lit(1 << bit).alias("q"), F.lit(i).alias("i"))
          for bit in range(bits - 1, 0, -1) for i in range(dims)]
    )

    def turn(point: Column, step: Column) -> Column:
        first, own = point[0], point[step["i"]]
        low = step["q"] - 1
        swap = F.when(own.bitwiseAND(step["q"]) == 0, first.bitwiseXOR(own).bitwiseAND(low)).otherwise(0)
        flip = F.when(own.bitwiseAND(step["q"]) != 0, low).otherwise(swap)
        return F.transform(
            point,
            lambda x, i: F.when(i == 0, x.bitwiseXOR(flip)).when(i == step["i"], x.bitwiseXOR(swap)).otherwise(x),
        )

    turned = F.aggregate(steps, F.array(*[level.cast("int") for level in levels]), turn) if bits > 1 else F.array(*levels)
    # One-element arrays name a value once; plain Columns would repeat its whole tree at each use.
    gray = F.transform(
        F.array(turned),
        lambda p: F.array(*[reduce(Column.bitwiseXOR, [p[j] for j in range(i + 1)]) for i in range(dims)]),
    )

    def position(p: Column) -> Column:
        parity = reduce(
            Column.bitwiseXOR,
            [F.when(p[dims - 1].bitwiseAND(1 << bit) != 0, (1 << bit) - 1).otherwise(0) for bit in range(1, bits)] or [F.lit(0)],
        )
        return F.transform(
            F.array(parity),
            lambda t: reduce(
                lambda a, b: a + b,
                [
                    F.shiftleft(F.shiftright(p[i].bitwiseXOR(t), bit).bitwiseAND(1).cast("long"), bit * dims + dims - 1 - i)
                    for bit in range(bits)
                    for i in range(dims)
                ],
            ),
        )[0]

    return F.transform(gray, position)[0]


def rows_before(parts: DataFrame) -> tuple[Column, int]:
    """For each ``part`` the ``rows`` of all parts before it, as a map, and the rows of all; there are few parts."""
    before, seen = [], 0
    for p in parts.orderBy("part").collect():
        before += [F.lit(p["part"]), F.lit(seen).cast("long")]
        seen += p["rows"]
    return F.create_map(*before), seen


def text_cuts(texts: DataFrame, levels: int) -> list[bytes]:
    """The at most ``levels`` values of the column ``text`` at which its rows fall into about equal parts."""
    counted = texts.filter("text IS NOT NULL").groupBy("text").agg(F.count("*").alias("rows"))
    run = stored(counted.repartitionByRange("text").withColumn("part", F.spark_partition_id()), "text-counts")
    before, total = rows_before(run.groupBy("part").agg(F.sum("rows").alias("rows")))
    if not total:
        return []
    in_part = Window.partitionBy("part").orderBy("text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = run.withColumn("upto", F.sum("rows").over(in_part) + before[F.col("part")])
    cuts = placed.filter(f"upto * {levels} DIV {total} > (upto - rows) * {levels} DIV {total}")
    return [bytes(c["text"]) for c in cuts.select("text").collect()]


def quantile_levels(df: DataFrame, dims: list[Column], bits: int) -> list[Column]:
    """Each dimension as a level from 0 to 2**bits - 1 holding about equally many rows.

    The cut points of all numbers come from one aggregate over the whole table,
    those of each text from the counts of its values; null is level 0.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    types = [field.dataType for field in df.select(*[d.alias(f"d{i}") for i, d in enumerate(dims)]).schema]
    texts = [isinstance(t, BinaryType) for t in types]
    numbers = [F.percentile_approx(d, shares, 1000) for d, text in zip(dims, texts) if not text]
    found = iter(df.agg(*numbers).first() if numbers else [])
    cuts = [text_cuts(df.select(d.alias("text")), 1 << bits) if text else next(found) for d, text in zip(dims, texts)]
    return [
        F.coalesce(F.size(F.filter(F.array(*map(F.lit, sorted(set(own)))), lambda c: c < d)), F.lit(0)) if own else F.lit(0)
        for own, d in zip(cuts, dims)
    ]


def shard_by_curve(df: DataFrame, dims: list[Column], ties: list[Column], shards: int, bits: int = 4) -> DataFrame:
    """All rows of ``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0).

    ``dims`` are numbers, or texts by ``text_order``, to prune by and ``ties`` orders rows of the
    same curve cell.  Row counts of any two shards differ by one at most,
    whatever keys the rows share.  An empty table gives no rows; with fewer rows
    than shards some shards stay empty.  Columns of ``df`` called ``shard`` or
    ``slot`` are replaced.
    """
    curve = hilbert_index(quantile_levels(df, dims, bits), bits)
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    keyed = df.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        curve.alias("curve"),
        *[tie.alias(f"tie{i}") for i, tie in enumerate(ties)],
    )
    order = ["curve", *[f"tie{i}" for i in range(len(ties))]]
    run = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(run.select("row", F.monotonically_increasing_id().alias("place")), "curve-order")

    part = F.shiftrightunsigned("place", POSITION_BITS)
    before, total = rows_before(placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows")))
    if not total:
        return placed.select("row.*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    rank = before[part] + F.col("place").bitwiseAND((1 << POSITION_BITS) - 1)
    ranked = placed.select("row", rank.alias("rank"))
    shard = F.expr(f"CAST(rank * {shards} DIV {total} AS INT)")
    return ranked.select("row", "rank", shard.alias("shard")).select(
        "row.*", "shard", F.expr(f"rank - (shard * {total}L + {shards - 1}) DIV {shards}").alias("slot")
    )


@dataclass(frozen=True)
class ShardFiles:
    """Stored ``rows``, one folder for each shard, and ``boxes``: each shard's least and greatest values."""

    rows: DataFrame
    boxes: DataFrame

    def shards_within(self, box: dict[str, tuple[Any, Any]]) -> list[int]:
        """The shards that can hold rows of ``box``."""
        meets = [(F.col("greatest")[c] >= low) & (F.col("least")[c] <= high) for c, (low, high) in box.items()]
        return sorted(r["shard"] for r in self.boxes.filter(reduce(Column.__and__, meets, F.lit(True))).select("shard").collect())

    def within(self, box: dict[str, tuple[Any, Any]]) -> DataFrame:
        """The rows whose columns lie in ``box``, ends included; other shards' files are not opened.

        ``box`` maps columns given to ``write_shards`` to a least and a greatest
        value.  A null lies in no range.
        """
        inside = [F.col(f"`{c}`").between(low, high) for c, (low, high) in box.items()]
        return self.rows.filter(reduce(Column.__and__, inside, F.col("shard").isin(self.shards_within(box))))


def write_shards(sharded: DataFrame, columns: list[str]) -> ShardFiles:
    """Write the rows that ``shard_by_curve`` placed, in slot order, with the ranges of ``columns``."""
    path = fresh_dir(sharded.sparkSession, "shards")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").option("compression", "zstd").parquet(path)
    rows = sharded.sparkSession.read.schema(sharded.schema).parquet(path).select(*[f"`{c}`" for c in sharded.columns])
    ends = {name: F.struct(*[end(f"`{c}`").alias(c) for c in columns]).alias(name) for name, end in (("least", F.min), ("greatest", F.max))}
    return ShardFiles(rows, stored(rows.groupBy("shard").agg(*ends.values()), "shard-boxes"))
