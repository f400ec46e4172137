"""Exact self-join of documents by the Jaccard similarity of their word shingles.

If two sets are similar enough, they differ in at most H shingles, and H follows
from their sizes.  All shingles are dealt by hash to the segments of a size band.
A segment that must match exactly is worth one point, a segment that may differ in
one shingle (looked up with each of its shingles left out in turn) two.  When the
segments that a set looks up are worth H + 1 points, a similar set agrees in at
least one of them, so no link is missed.

Sets that share a segment form a bucket.  A group of near copies shares thousands
of buckets, so its pairs are never listed.  First every set is compared with one
central set of its bucket, which joins nearly all near copies into components.  After that
only pairs from different components remain.  Bit parities of the sets bound the
difference from below and discard nearly all other pairs before the shingles
themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.components import connected_components
from starweave.llm.shingles import STEP, mix, shingle_sets
from starweave.llm.tables import stored

PARITY_WORDS = 8  # enough for sets of up to 64 * PARITY_WORDS shingles; larger ones have more in ``wide``
LISTED, LOOKED_UP = 1, 2  # roles of a segment in its bucket, kept in the two lowest bits of its key
CHANCE_WEIGHT = 10.0  # cost of a bucket shared by chance, in segments
SHARED_PART = 0.5  # part of its shingles that an unrelated document is taken to share
NEEDED_BITS = 24  # a fixed 2 MB map of the texts whose shingles are needed again


def largest_difference(total: int, percent: int) -> int:
    """How many shingles two sets of together ``total`` may differ in."""
    return (100 - percent) * total // (100 + percent)


@lru_cache
def band_starts(percent: int, size: int) -> list[int]:
    """Smallest set size of every band, up to the band after ``size``.

    A set's partners are in its own band and the two beside it.
    """
    starts = [1]
    while starts[-1] <= size:
        starts.append(starts[-1] * 100 // percent + 1)
    return starts


@lru_cache
def band_segments(percent: int, largest: int) -> tuple[int, int]:
    """Number of segments to match exactly and with one left out, at the least cost for sets of ``largest``.

    The cost counts stored segments and buckets shared by chance: segments with
    one left out take a row for each shingle but are longer, which suits small sets.
    """
    points = largest_difference(largest + largest * 100 // percent, percent) + 1
    choices = []
    for loose in range(points // 2 + 1):
        exact = points - 2 * loose
        length = largest / (exact + loose)
        chance = CHANCE_WEIGHT * (exact + loose) * SHARED_PART**length
        choices.append((exact + loose * (1 + length) + chance, exact, loose))
    return min(choices)[1:]


def segment_keys(shingles: np.ndarray, spread: np.ndarray, percent: int) -> np.ndarray:
    """Bucket keys of one set, with the roles in the two lowest bits.

    In its own band a set is listed under all segments.  It looks up smaller or
    equal sets there and in the band below, and takes its longest segments for
    that, as many as are worth the points its own size needs.
    """
    size = len(shingles)
    starts = band_starts(percent, 1 << max(4, size.bit_length()))
    own = int(np.searchsorted(starts, size, side="right")) - 1
    keys = []
    for band in (own, own - 1):
        largest = starts[band + 1] - 1 if band >= 0 else 0
        if largest * 100 < size * percent:
            continue  # no set of that band is large enough
        points = largest_difference(size + min(size, largest), percent) + 1
        if band == own and size * 100 // percent == size:
            continue  # no larger set is similar to it, and smaller ones only from the band below; equal sets are found as copies
        exact, loose = band_segments(percent, largest)
        count = exact + loose
        place = (shingles % np.uint64(count)).astype(np.int64)
        high = np.bincount(place, weights=(spread >> np.uint64(32)).astype(np.float64), minlength=count)
        low = np.bincount(place, weights=(spread & np.uint64(0xFFFFFFFF)).astype(np.float64), minlength=count)
        sums = (high.astype(np.uint64) << np.uint64(32)) + low.astype(np.uint64)
        salt = mix(np.arange(count, dtype=np.uint64) * STEP + np.uint64(band + 1))
        worth = np.where(np.arange(count) < exact, 1, 2)
        order = np.argsort(-np.bincount(place, minlength=count), kind="stable")
        needed = int(np.searchsorted(np.cumsum(worth[order]), points)) + 1
        role = np.full(count, LISTED if band == own else 0)
        role[order[:needed]] |= LOOKED_UP
        if band == own:
            keys.append(_with_role(mix(sums + salt), role))
        else:
            chosen = np.sort(order[:needed])
            keys.append(_with_role(mix(sums + salt)[chosen], role[chosen]))
        in_loose = (place >= exact) & (role[place] > 0)
        keys.append(_with_role(mix(sums[place[in_loose]] - spread[in_loose] + salt[place[in_loose]]), role[place[in_loose]]))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _with_role(keys: np.ndarray, role: np.ndarray) -> np.ndarray:
    return (keys & ~np.uint64(3)) | role.astype(np.uint64)


def described_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): set size, 128-bit fingerprint, parities and bucket keys.

    Bucket keys are given once for equal sets of a task.
    """
    parities = [f"p{i}" for i in range(PARITY_WORDS)]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key long, text_key long, n_shingles long, high long, low long, {', '.join(f'{p} long' for p in parities)}, wide array<long>, keys array<long>"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            rows, wide, keys = np.zeros((len(batch), 3 + PARITY_WORDS), np.uint64), [], []
            for i, shingles in enumerate(shingle_sets(batch["text"], words)):
                spread = mix(shingles + STEP)
                print_ = (int(spread.sum()), int(mix(spread).sum()))
                rows[i, 0], rows[i, 1], rows[i, 2] = len(shingles), *print_
                rows[i, 3:] = parities_of(shingles, PARITY_WORDS)
                words_needed = 1 << ((len(shingles) - 1) // 64).bit_length() if len(shingles) else 0
                wide.append(parities_of(shingles, words_needed if words_needed > PARITY_WORDS else 0))
                keys.append(segment_keys(shingles, spread, percent) if len(shingles) and print_ not in seen else np.zeros(0, np.uint64))
                seen.add(print_)
            columns = [pa.array(column) for column in np.ascontiguousarray(rows.T).view(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row_key"], batch["text_key"], *columns, lists_of(wide), lists_of(keys)],
                names=["doc_id", "row_key", "text_key", "n_shingles", "high", "low", *parities, "wide", "keys"],
            )

    keyed = docs.select("doc_id", "text", row_key().alias("row_key"), F.xxhash64("text").alias("text_key"))
    return keyed.mapInArrow(describe, schema)


def parities_of(shingles: np.ndarray, words: int) -> np.ndarray:
    """For each of ``64 * words`` values of the hashes' bits, whether an odd number of shingles has it."""
    if not words:
        return shingles[:0]
    counts = np.bincount(((shingles >> np.uint64(20)) % np.uint64(64 * words)).astype(np.int64), minlength=64 * words)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def lists_of(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*parts, np.zeros(0, np.uint64)]).view(np.int64)))


def row_key() -> Column:
    """A number for the doc_id and text of a row, to find it again among the documents."""
    return F.xxhash64("doc_id", "text")


def may_be_similar(percent: int) -> Column:
    """Whether sizes and parities of the sets ``a`` and ``b`` allow a link; never false for a similar pair."""
    a, b = F.col("a.n_shingles"), F.col("b.n_shingles")
    differing = reduce(lambda x, y: x + y, [F.bit_count(F.col(f"a.p{i}").bitwiseXOR(F.col(f"b.p{i}"))) for i in range(PARITY_WORDS)])

    def allowed(differing: Column) -> Column:
        return differing * (100 + percent) <= (a + b) * (100 - percent)

    # Large sets have a number of words that is a power of two; the longer list folds onto the shorter.
    words = F.least(F.size("a.wide"), F.size("b.wide"))

    def folded(wide: str) -> Column:
        halves = F.zip_with(F.slice(wide, F.lit(1), words), F.slice(wide, words + 1, words), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(wide) > words, halves).otherwise(F.col(wide))

    wide = F.aggregate(F.zip_with(folded("a.wide"), folded("b.wide"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & allowed(differing) & F.when(words > 0, allowed(wide)).otherwise(True)


def needed_texts(sets: DataFrame) -> np.ndarray:
    """One bit for each value of the lowest text_key bits of ``sets``; its size is fixed."""
    place = F.col("text_key").bitwiseAND((1 << NEEDED_BITS) - 1)
    words = sets.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(text_key & 63 AS INT))")).alias("bits")).toPandas()
    found = np.zeros(1 << (NEEDED_BITS - 6), np.int64)
    found[words["word"]] = words["bits"]
    return np.unpackbits(found.view(np.uint8), bitorder="little").view(bool)


def verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose shingle sets are similar enough, compared in full."""
    pairs = stored(pairs, "candidate-pairs")
    used = stored(sets.join(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id").select("id", "text_key", "high", "low", "n_shingles"), "candidate-sets")
    needed = docs.sparkSession.sparkContext.broadcast(np.packbits(needed_texts(used)))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(needed.value).view(bool)
        seen: set[int] = set()
        for batch in batches:
            keys = batch["text_key"].to_numpy()
            chosen = bits[keys & ((1 << NEEDED_BITS) - 1)]
            for i in np.flatnonzero(chosen):
                chosen[i] = keys[i] not in seen
                seen.add(keys[i])
            sets_ = list(shingle_sets(batch["text"].filter(pa.array(chosen)), words))
            for start in range(0, len(sets_), 500):
                part = sets_[start : start + 500]
                spread = [mix(s + STEP) for s in part]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.array([s.sum() for s in spread], np.uint64).view(np.int64)),
                        pa.array(np.array([mix(s).sum() for s in spread], np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, part)]).astype(np.int32)), pa.array(np.concatenate(part).view(np.int64))),
                    ],
                    names=["high", "low", "shingles"],
                )

    texts = docs.select("text", F.xxhash64("text").alias("text_key"))
    full = texts.mapInArrow(again, "high long, low long, shingles array<long>")
    full = stored(full.join(used, ["high", "low"]).groupBy("id").agg(F.first("shingles").alias("shingles")), "candidate-shingles")
    both = (
        pairs.join(full.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(full.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .select("a", "b", (F.size("of_a") + F.size("of_b")).alias("total"), F.size(F.array_intersect("of_a", "of_b")).alias("common"))
    )
    return stored(both.filter(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("a", "b"), "similar-pairs")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` its doc_id, n_shingles, component_id, row_key and whether it ``leads``.

    Two documents are linked when their sets of ``words``-word shingles have at
    least ``percent`` % of their union in common.  component_id is the smallest
    doc_id that links lead to, the row's own included.  A text without words is
    linked with nothing.  A null doc_id names no component but still links others.
    Rows that repeat a doc_id count as documents of their own.  One row of each
    component leads it; a text without words leads itself.
    """
    rows = stored(described_sets(docs, words, percent).withColumn("row_id", F.monotonically_increasing_id()), "described-sets")
    fields = ["n_shingles", "text_key", "wide", *[f"p{i}" for i in range(PARITY_WORDS)]]
    sets = stored(
        rows.filter("n_shingles > 0").groupBy("high", "low").agg(F.min("row_id").alias("id"), F.min("doc_id").alias("first_doc"), *[F.first(c).alias(c) for c in fields]),
        "distinct-sets",
    )

    keys = stored(shared_buckets(rows.select("row_id", F.explode("keys").alias("key"))), "shared-buckets")
    set_of = rows.select("row_id", "high", "low").join(sets.select("high", "low", "id"), ["high", "low"])
    bucket, role = F.shiftright("key", 2).alias("bucket"), F.col("key").bitwiseAND(3).cast("int").alias("role")
    buckets = keys.join(set_of, "row_id").select("id", bucket, role).groupBy("bucket", "id").agg(F.bit_or("role").alias("role"))
    buckets = stored(buckets, "buckets")

    # Of a group of near copies the least edited one is in the most buckets, and most others are similar to it.
    places = buckets.groupBy("id").agg(F.count("*").alias("places"))
    listed = buckets.filter(F.col("role").bitwiseAND(LISTED) != 0).join(places, "id")
    first = listed.groupBy("bucket").agg(F.max(F.struct("places", "id")).alias("first")).select("bucket", F.col("first.id").alias("b"))
    to_first = buckets.join(first, "bucket").filter("id != b").select(F.col("id").alias("a"), "b").distinct()
    a, b = sets.alias("a"), sets.alias("b")
    likely = to_first.alias("p").join(a, F.col("p.a") == F.col("a.id")).join(b, F.col("p.b") == F.col("b.id")).filter(may_be_similar(percent))
    links = verified(likely.select("p.a", "p.b"), sets, docs, words, percent)

    joined = connected_components(links)
    placed = stored(buckets.join(joined.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id")), "placed-buckets")
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least != most").select("bucket")
    rest = stored(placed.join(mixed, "bucket").join(sets.select("id", *fields), "id"), "mixed-buckets")
    others = rest.alias("a").join(
        rest.alias("b"),
        (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.component") != F.col("b.component"))
        & (F.col("a.role").bitwiseAND(LOOKED_UP) != 0)
        & (F.col("b.role").bitwiseAND(LISTED) != 0)
        & may_be_similar(percent),
    )
    more = verified(others.select(F.greatest("a.id", "b.id").alias("a"), F.least("a.id", "b.id").alias("b")).distinct(), sets, docs, words, percent)
    if more.head(1):
        joined = connected_components(links.unionAll(more))

    named = sets.join(joined.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    names = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = named.join(names, "component").select("high", "low", "component", "component_id")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    leads = F.coalesce(F.col("row_id") == F.col("component"), F.lit(True))  # a component has the number of its first row
    placed = rows.select("doc_id", "row_key", "row_id", "n_shingles", "high", "low").join(named, ["high", "low"], "left")
    return placed.select("doc_id", "n_shingles", own.alias("component_id"), "row_key", leads.alias("leads"))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component; a row repeated in full stays once."""
    leading = similar_documents(docs, words, percent).filter("leads").select(F.col("row_key").alias("_row_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("_row_key"))  # whatever the columns are called
    return rows.join(leading, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select("row.*")


def shared_buckets(keys: DataFrame) -> DataFrame:
    """The rows of ``keys`` (row_id, key) whose bucket has another row."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_shared = None, False  # the row before this batch, not yet passed on
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch] if last is None else [last, batch])
            bucket = table["key"].to_numpy() >> 2
            same = np.append(last_shared, bucket[1:] == bucket[:-1])
            last, last_shared = batch.slice(len(batch) - 1), bool(same[-1])
            yield from table.slice(0, len(table) - 1).filter(pa.array(same[:-1] | same[1:])).to_batches()
        if last_shared:
            yield last

    in_order = keys.repartition(F.shiftright("key", 2)).sortWithinPartitions("key")
    return in_order.mapInArrow(keep, "row_id long, key long")
