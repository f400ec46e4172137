"""Find texts that contain items of a benchmark, also with their parts in another order.

A text and an item are compared by greedy string tiling: of all word runs that both
have, the longest is marked as a tile, then the longest among what is unmarked, and
so on.  Runs start from hashes of a few words, which a rolling comparison extends.
The text holds the item if the tiles cover enough of the item's words.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.shingles import LETTERS_AND_DIGITS, shingle_hashes, text_pieces, word_hashes
from starweave.llm.tables import stored

SHORTEST_TILE = 5  # words
COVERED_PERCENT = 60
BLOCK_ITEMS = 20_000  # benchmark items sent to the tasks at a time
MAP_BITS = 22


@dataclass(frozen=True)
class Benchmark:
    """Words of some items, and the hashes of every ``SHORTEST_TILE`` words in order with their places.

    ``short`` holds the items with fewer words: by their number the hashes in order, and the items.
    """

    ids: list[object]
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    present: np.ndarray  # whether any seed has these lowest bits
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def index_items(ids: list[object], texts: list[str | None]) -> Benchmark:
    words = []
    for _, data, bounds in text_pieces(pa.array(texts, pa.string())):
        found, ends = word_hashes(data, bounds, LETTERS_AND_DIGITS)
        words += [found[a:b] for a, b in zip(ends[:-1], ends[1:])]
    runs = [shingle_hashes(w, SHORTEST_TILE) if len(w) >= SHORTEST_TILE else w[:0] for w in words]
    seeds = np.concatenate([*runs, np.zeros(0, np.uint64)])
    order = np.argsort(seeds, kind="stable")
    item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
    place = np.concatenate([*[np.arange(len(r)) for r in runs], np.zeros(0, np.int64)])
    present = np.zeros(1 << MAP_BITS, bool)
    present[seeds & np.uint64((1 << MAP_BITS) - 1)] = True
    short = {}
    for size in range(1, SHORTEST_TILE):
        own = [i for i, w in enumerate(words) if len(w) == size]
        if own:
            whole = np.concatenate([shingle_hashes(words[i], size) for i in own])
            by_hash = np.argsort(whole, kind="stable")
            short[size] = whole[by_hash], np.array(own)[by_hash]
    return Benchmark(ids, words, seeds[order], item[order], place[order], present, short)


def short_items(words: np.ndarray, ends: np.ndarray, benchmark: Benchmark) -> Iterator[tuple[int, int, int, int]]:
    """Short items that occur whole, as (text, item, first word, end word), each at its first place in a text."""
    for size, (hashes, items) in benchmark.short.items():
        if len(words) < size:
            continue
        runs = shingle_hashes(words, size)
        at = np.flatnonzero(np.isin(runs, hashes))
        doc = np.searchsorted(ends, at, side="right") - 1
        inside = at + size <= ends[doc + 1]  # not across two texts
        at, doc = at[inside], doc[inside]
        _, first = np.unique(np.stack([doc, runs[at].view(np.int64)]), axis=1, return_index=True)
        for i in np.sort(first).tolist():
            a, b = np.searchsorted(hashes, runs[at[i]], side="left"), np.searchsorted(hashes, runs[at[i]], side="right")
            start = int(at[i] - ends[doc[i]])
            yield from ((int(doc[i]), int(item), start, start + size) for item in items[a:b])


def tiles(in_item: np.ndarray, in_text: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Tiles (place in the item, place in the text, length) from the places of equal seeds of ``size`` words."""
    order = np.lexsort((in_item, in_text - in_item))
    a, b = in_item[order], in_text[order]
    breaks = np.flatnonzero(np.append(True, (np.diff(a) != 1) | (np.diff(b - a) != 0)))
    lengths = np.diff(np.append(breaks, len(a))) + size - 1
    waiting = [(-int(n), int(a[i]), int(b[i])) for i, n in zip(breaks, lengths)]
    heapq.heapify(waiting)
    item_marked = np.zeros(int(in_item.max()) + size, bool)
    text_first = int(in_text.min())
    text_marked = np.zeros(int(in_text.max()) + size - text_first, bool)
    found = []
    while waiting:
        length, i, j = heapq.heappop(waiting)
        taken = item_marked[i : i - length] | text_marked[j - text_first : j - text_first - length]
        if not taken.any():
            item_marked[i : i - length] = text_marked[j - text_first : j - text_first - length] = True
            found.append((i, j, -length))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]])))  # what is left between marked words
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= size:
                heapq.heappush(waiting, (start - end, i + start, j + start))
    return found


def contained_items(texts: pa.Array, benchmark: Benchmark) -> list[list[tuple[object, float, int, int]]]:
    """For each text the items it holds: id, covered share, and the first and last word of the tiles in the text."""
    result: list[list[tuple[object, float, int, int]]] = []
    for _, data, bounds in text_pieces(texts):
        words, ends = word_hashes(data, bounds, LETTERS_AND_DIGITS)
        held: list[list[tuple[object, float, int, int]]] = [[] for _ in bounds[1:]]
        result += held
        for d, i, start, end in short_items(words, ends, benchmark):
            held[d].append((benchmark.ids[i], 1.0, start, end))
        if len(words) < SHORTEST_TILE or not len(benchmark.seeds):
            continue
        runs = shingle_hashes(words, SHORTEST_TILE)
        at = np.flatnonzero(benchmark.present[runs & np.uint64((1 << MAP_BITS) - 1)])
        doc = np.searchsorted(ends, at, side="right") - 1
        inside = at + SHORTEST_TILE <= ends[doc + 1]  # not across two texts
        at, doc = at[inside], doc[inside]
        first, last = (np.searchsorted(benchmark.seeds, runs[at], side=side) for side in ("left", "right"))
        count = last - first
        at, doc = np.repeat(at, count), np.repeat(doc, count)
        seed = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        item, place = benchmark.item[seed], benchmark.place[seed]
        order = np.lexsort((item, doc))
        at, doc, item, place = at[order], doc[order], item[order], place[order]
        starts = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(item) != 0))) if len(at) else []
        for a, b in zip(starts, [*starts[1:], len(at)]):
            total = len(benchmark.words[item[a]])
            if (len(np.unique(place[a:b])) * SHORTEST_TILE) * 100 < COVERED_PERCENT * total:
                continue  # even apart from each other these seeds would not cover enough
            own = tiles(place[a:b], at[a:b] - ends[doc[a]], SHORTEST_TILE)
            covered = sum(length for _, _, length in own)
            if covered * 100 >= COVERED_PERCENT * total:
                span = min(j for _, j, _ in own), max(j + length for _, j, length in own)
                held[doc[a]].append((benchmark.ids[item[a]], covered / total, *span))
    return result


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All rows of ``docs`` with ``leaks``: the items of ``benchmark`` (item_id, text) that the text holds.

    Each is a struct of item_id, covered (share of the item's words), first_word and
    end_word.  A text without leaks, also a null one, has an empty list.  Words are
    runs of letters and digits whatever their case.  Items with fewer than
    ``SHORTEST_TILE`` words are found where all their words stand together in order;
    items without words are in no text.  A benchmark of more than ``BLOCK_ITEMS`` items
    goes to the tasks one block after the other, and the documents are stored in
    between, so no task holds more than one block.  A column called ``leaks`` is replaced.
    """
    spark = docs.sparkSession
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    place = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))

    def leaks_of(block: int) -> Column:
        own = items.filter(place == block).toArrow()  # a block
        sent = spark.sparkContext.broadcast(index_items(own["item_id"].to_pylist(), own["text"].to_pylist()))

        @F.arrow_udf(LEAKS.format("string"))
        def find(texts: pa.Array) -> pa.Array:
            found = contained_items(texts, sent.value)
            rows = [[dict(zip(("item_id", "covered", "first_word", "end_word"), leak)) for leak in leaks] for leaks in found]
            return pa.array(rows, pa.list_(pa.struct([("item_id", pa.string()), ("covered", pa.float64()), ("first_word", pa.int64()), ("end_word", pa.int64())])))

        return find("text").cast(LEAKS.format(id_type))

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "leaks"]
    found = docs.select(*kept, leaks_of(0).alias("leaks"))
    for block in range(1, blocks):
        found = stored(found, "leaks").select(*kept, F.concat("leaks", leaks_of(block)).alias("leaks"))
    return found


LEAKS = "array<struct<item_id:{},covered:double,first_word:bigint,end_word:bigint>>"
