"""Show how the sources of a corpus differ in their words, language by language.

Every task folds whole documents into stripes: for each term of a language the number
of documents that have it and its occurrences by source.  Stripes are handed on when
they fill the task's share of memory, merged by term, and each merged stripe adds its
part to the divergence between every two sources and to the terms that mark a source.
All arithmetic is on whole numbers, so results do not depend on how the work is split.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.tables import stored

LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
FULL = 600_000  # source counts that a task gathers before it hands its stripes on, about 100 MB
BATCH_STRIPES = 20_000
MATRIX_CELLS = 2_000_000
ONE = 1_000_000_000  # shares are counted in billionths
EXACT_COUNT = 9_000_000_000  # up to here ONE times a count fits 64 bits

STRIPE = "lang string, term binary, docs long, sources array<string>, counts array<long>"
PART = "lang string, source string, part string, item binary, value long"


@dataclass
class Stripes:
    """Stripes on their way into an Arrow batch."""

    langs: list[str] = field(default_factory=list)
    terms: list[bytes] = field(default_factory=list)
    docs: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=lambda: [0])
    sources: list[str] = field(default_factory=list)
    counts: list[int] = field(default_factory=list)

    def add(self, lang: str, term: bytes, docs: int, counts: dict[str, int]) -> None:
        self.langs.append(lang)
        self.terms.append(term)
        self.docs.append(docs)
        self.sources += counts
        self.counts += counts.values()
        self.ends.append(len(self.sources))

    def batch(self) -> pa.RecordBatch:
        ends = pa.array(self.ends, pa.int32())
        return pa.RecordBatch.from_arrays(
            [
                pa.array(self.langs, pa.string()),
                pa.array(self.terms, pa.binary()),
                pa.array(self.docs, pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array(self.sources, pa.string())),
                pa.ListArray.from_arrays(ends, pa.array(self.counts, pa.int64())),
            ],
            ["lang", "term", "docs", "sources", "counts"],
        )


def fold_documents(batches: Iterator[pa.RecordBatch], full: int = FULL) -> Iterator[pa.RecordBatch]:
    """Stripes of the documents (lang, source, text) of one task, in one or several parts."""
    stripes: dict[str, dict[bytes, dict[str | None, int]]] = {}  # None counts the documents
    held = 0
    for batch in batches:
        langs, sources, texts = (batch[name].fill_null("") for name in ("lang", "source", "text"))
        for lang, source, text in zip(langs.to_pylist(), sources.to_pylist(), texts):
            own = stripes.setdefault(lang, {})
            for term, count in Counter(text.as_buffer().to_pybytes().translate(LETTERS).split()).items():
                stripe = own.get(term)
                if stripe is None:
                    own[term] = {None: 1, source: count}
                    held += 1
                    continue
                stripe[None] += 1
                if source in stripe:
                    stripe[source] += count
                else:
                    stripe[source] = count
                    held += 1
            if held >= full:
                yield from _hand_on(stripes)
                held = 0
    yield from _hand_on(stripes)


def _hand_on(stripes: dict[str, dict[bytes, dict[str | None, int]]]) -> Iterator[pa.RecordBatch]:
    out = Stripes()
    while stripes:
        lang, own = stripes.popitem()
        while own:
            term, counts = own.popitem()
            out.add(lang, term, counts.pop(None), counts)
            if len(out.terms) == BATCH_STRIPES:
                yield out.batch()
                out = Stripes()
    yield out.batch()


def merge_stripes(batches: Iterator[pa.RecordBatch], least_docs: int) -> Iterator[pa.RecordBatch]:
    """One stripe for each run of equal terms, if at least ``least_docs`` documents have the term."""
    key, docs, counts, out = None, 0, {}, Stripes()
    for batch in batches:
        ends = batch["sources"].offsets.to_pylist()
        sources, numbers = (batch[name].values.to_pylist() for name in ("sources", "counts"))
        for i, own in enumerate(zip(batch["lang"].to_pylist(), batch["term"].to_pylist())):
            if own != key:
                if docs >= least_docs:
                    out.add(*key, docs, counts)
                key, docs, counts = own, 0, {}
            docs += batch["docs"][i].as_py()
            for at in range(ends[i], ends[i + 1]):
                counts[sources[at]] = counts.get(sources[at], 0) + numbers[at]
        yield out.batch()
        out = Stripes()
    if key and docs >= least_docs:
        out.add(*key, docs, counts)
    yield out.batch()


@dataclass(frozen=True)
class Language:
    """The sources of a language with their occurrences of its kept terms, and the number of these terms."""

    sources: list[str]
    totals: list[int]
    terms: int


def smoothed(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """Shares in billionths, each count raised by two; at least 1."""
    if counts.max(initial=0) > EXACT_COUNT:
        counts = counts.astype(object)
    return (1 + ONE * (counts + 2) // (total + 2 * terms)).astype(np.int64)


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def divergences(batches: Iterator[pa.RecordBatch], languages: dict[str, Language], top_terms: int) -> Iterator[pa.RecordBatch]:
    """What the stripes of one task add to the sums of every two sources, and its ``top_terms`` of every source."""
    sums = {}
    marks: dict[tuple[str, str], list[tuple[int, bytes]]] = {}
    for batch in batches:
        for name in pc.unique(batch["lang"]).to_pylist():
            language, own = languages[name], batch.filter(pc.equal(batch["lang"], name))
            step = max(1, MATRIX_CELLS // len(language.sources))
            for start in range(0, len(own), step):
                part = own.slice(start, step)
                terms, counts = part["term"].to_pylist(), source_counts(part, language.sources)
                p = smoothed(counts, np.array(language.totals), language.terms)
                pairs = sums.setdefault(name, np.zeros((len(language.sources),) * 2, np.int64))
                for i in range(len(language.sources) - 1):
                    pairs[i, i + 1 :] += divergence(p[:, i + 1 :], p[:, i : i + 1]).sum(0)
                q = smoothed(counts.sum(1), sum(language.totals), language.terms)[:, None]
                above = np.where((counts > 0) & (p > q), divergence(p, q), -1)
                for source, values in zip(language.sources, above.T):
                    least = np.partition(values, -top_terms)[-top_terms] if len(values) > top_terms else 0
                    better = np.flatnonzero(values >= max(least, 0)).tolist()
                    seen = marks.get((name, source), [])
                    marks[name, source] = heapq.nsmallest(top_terms, seen + [(-int(values[t]), terms[t]) for t in better])
    rows = [(lang, source, "term", term, -value) for (lang, source), own in marks.items() for value, term in own]
    for lang, pairs in sums.items():
        both, sources = pairs + pairs.T, languages[lang].sources
        rows += [(lang, a, "pair", b.encode(), int(both[i, j])) for i, a in enumerate(sources) for j, b in enumerate(sources) if i != j]
    types = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64()]
    columns = zip(*rows) if rows else [[]] * 5
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "source", "part", "item", "value"])


def source_counts(stripes: pa.RecordBatch, sources: list[str]) -> np.ndarray:
    """Occurrences by term and source."""
    counts = np.zeros((len(stripes), len(sources)), np.int64)
    at = pc.index_in(stripes["sources"].flatten(), value_set=pa.array(sources, pa.string())).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(stripes)), pc.list_value_length(stripes["sources"]).to_numpy())
    counts[rows, at] = stripes["counts"].flatten().to_numpy()
    return counts


def audit_sources(docs: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """How far the sources of ``docs`` (lang, source, text) differ, and by which terms.

    Returns lang, source, part, item, value and rank.  ``pair`` rows compare a source
    with every other of its language, the most different first; ``term`` rows name the
    ``top_terms`` that the source has most above its language.  Terms are runs of ASCII
    letters, whatever their case, and of other characters; those in fewer than
    ``least_docs`` documents of the language are left out.  Nulls count as empty text.
    Repeated rows count each time.  A source without terms is compared like any other,
    one alone in its language has no ``pair`` rows.  The sources of a language are
    listed on every worker: the result has a row for every two of them.
    """
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    folded = docs.mapInArrow(fold_documents, STRIPE).repartition("lang", "term").sortWithinPartitions("lang", "term")
    kept = stored(folded.mapInArrow(lambda batches: merge_stripes(batches, least_docs), STRIPE), "term-stripes")

    by_source = kept.select("lang", F.inline(F.arrays_zip("sources", "counts"))).groupBy("lang", F.col("sources").alias("source")).agg(F.sum("counts").alias("total"))
    groups = stored(docs.select("lang", "source").distinct().join(by_source, ["lang", "source"], "left"), "source-totals")
    terms = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    totals: dict[str, dict[str, int]] = {}
    for r in groups.collect():
        totals.setdefault(r["lang"], {})[r["source"]] = r["total"] or 0
    languages = {lang: Language(list(own), list(own.values()), terms.get(lang, 0)) for lang, own in totals.items()}

    found = stored(kept.mapInArrow(lambda batches: divergences(batches, languages, top_terms), PART), "divergences")
    others = groups.select("lang", F.col("source").alias("other"))
    none = groups.select("lang", "source").join(others, "lang").filter("source != other")
    none = none.select("lang", "source", F.lit("pair").alias("part"), F.encode("other", "utf-8").alias("item"), F.lit(0).cast("long").alias("value"))
    pairs = found.filter("part = 'pair'").unionAll(none).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marks = found.filter("part = 'term'").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionAll(marks).withColumn("item", F.decode("item", "utf-8"))


SOURCE_DIVERGENCE_SQL = rf"""
WITH docs AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text
  FROM documents),
words AS (
  SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 10),
sizes AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
sources AS (SELECT DISTINCT lang, source FROM docs),
own AS (SELECT lang, source, term, count(*) AS n FROM words GROUP BY lang, source, term),
cells AS (
  SELECT s.lang, s.source, k.term, coalesce(o.n, 0) AS n, v
  FROM sources s JOIN kept k USING (lang) JOIN sizes USING (lang) LEFT JOIN own o USING (lang, source, term)),
shares AS (
  SELECT *, 1 + (1000000000::HUGEINT * (n + 2)) // (sum(n) OVER (PARTITION BY lang, source)::HUGEINT + 2 * v) AS p,
         1 + (1000000000::HUGEINT * (sum(n) OVER (PARTITION BY lang, term)::HUGEINT + 2)) // (sum(n) OVER (PARTITION BY lang)::HUGEINT + 2 * v) AS q
  FROM cells),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum(((a.p - b.p) * (a.p - b.p)) // (a.p + b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
  GROUP BY ALL),
parts AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0)::BIGINT AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (((p - q) * (p - q)) // (p + q))::BIGINT FROM shares WHERE n > 0 AND p > q)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10"""
