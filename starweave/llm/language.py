"""Find the languages of texts, also of texts that mix several.

Every language is a distribution of letter trigrams.  A text is taken as a mixture
of them: expectation-maximisation estimates the share of each language, and a
language joins the set only if it raises the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 14  # trigrams are counted by hash
SMOOTHING = 0.1  # added to every count
ROUNDS = 12
PENALTY = 3.0  # log-likelihood per trigram's logarithm that another language must bring
PIECE_TEXTS = 200
WINDOW = 1 << 20  # letters counted at a time, which bounds memory for texts of any length


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """For each code point itself if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all texts with their counts, and where each text's begin.

    Letters count in lower case and everything else as one kind of gap, which also
    stands before and after a text.  Trigrams without a letter in the middle are
    left out, so a text without letters has none.
    """
    joined = "\n".join(["", *texts, ""]).lower() if texts else ""
    ends = np.cumsum([0, *[len(text.lower()) + 1 for text in texts]])  # the gap after a text belongs to it
    found = []
    for start in range(0, len(joined) - 2, WINDOW):
        window = joined[start : start + WINDOW + 2].encode("utf-32-le", "surrogatepass")
        codes = letter_codes()[np.frombuffer(window, np.uint32)].astype(np.uint64)
        letters = np.flatnonzero(codes[1:-1])
        key = (codes[letters] * np.uint64(0x9E3779B97F4A7C15)) ^ (codes[letters + 1] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (codes[letters + 2] * np.uint64(0x165667B19E3779F9))
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(50)
        doc = np.repeat(np.arange(len(texts)), np.diff(np.clip(ends, start, start + WINDOW)))
        found.append(np.unique(doc[letters] * BUCKETS + key.astype(np.int64), return_counts=True))
    pairs, counts = found[0] if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    if len(found) > 1:
        pairs, place = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
        counts = np.bincount(place, weights=np.concatenate([c for _, c in found])).astype(np.int64)
    return pairs % BUCKETS, counts, np.searchsorted(pairs, np.arange(len(texts) + 1) * BUCKETS)


@dataclass(frozen=True)
class Languages:
    names: list[str]
    shares: np.ndarray  # by bucket and language


def learn_languages(labelled: DataFrame) -> Languages:
    """Trigram distributions of the languages in ``labelled`` (text, lang), from all its rows with both.

    The result has one column for each language, whatever the number of rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), PIECE_TEXTS):
                part = batch.slice(start, PIECE_TEXTS).to_pandas().sort_values("lang")
                buckets, counts, ends = trigrams(part["text"].tolist())
                langs = part["lang"].to_numpy()
                for lang in pd.unique(part["lang"]):
                    own = np.flatnonzero(langs == lang)
                    a, b = ends[own[0]], ends[own[-1] + 1]
                    totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    totals[lang] += np.bincount(buckets[a:b], weights=counts[a:b], minlength=BUCKETS).astype(np.int64)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(total[used])], names=["lang", "bucket", "n"])

    rows = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(names)), SMOOTHING)
    table[counts["bucket"], pd.Categorical(counts["lang"], categories=names).codes] += counts["n"]
    return Languages(names, table / table.sum(axis=0))


def mixture(shares: np.ndarray, counts: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of each allowed language in each text, and the log-likelihood of that mixture.

    ``shares`` has a row for each trigram of the texts, which begin at ``starts``;
    every text has at least one.
    """
    doc = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(counts))))
    total = np.add.reduceat(counts, starts)
    parts = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS if (allowed.sum(axis=1) > 1).any() else 0):
        weighted = shares * parts[doc]
        weighted *= (counts / weighted.sum(axis=1))[:, None]
        parts = np.add.reduceat(weighted, starts, axis=0) / total[:, None]
    return parts, np.add.reduceat(counts * np.log((shares * parts[doc]).sum(axis=1)), starts)


def text_languages(texts: list[str], languages: Languages) -> np.ndarray:
    """Share of each language in each text; all zero for a text without letters."""
    result = np.zeros((len(texts), len(languages.names)))
    buckets, counts, ends = trigrams(texts)
    rows = np.flatnonzero(np.diff(ends))
    if not len(rows) or not languages.names:
        return result
    shares, starts = languages.shares[buckets], ends[rows]
    single = np.add.reduceat(counts[:, None] * np.log(shares), starts, axis=0)
    allowed = np.eye(len(languages.names), dtype=bool)[single.argmax(axis=1)]
    best, parts = single.max(axis=1), allowed.astype(float)
    open_ = np.arange(len(rows))  # texts whose set may still grow
    while len(open_) and allowed[open_[0]].sum() < len(languages.names):
        chosen = np.concatenate([np.arange(starts[i], ends[rows[i] + 1]) for i in open_])
        lengths = ends[rows[open_] + 1] - starts[open_]
        begin = np.append(0, np.cumsum(lengths)[:-1])
        own, n = shares[chosen], counts[chosen]
        # The next language is the one whose first small share would raise the likelihood most.
        mixed = (own * np.repeat(parts[open_], lengths, axis=0)).sum(axis=1)
        gain = np.add.reduceat(own * (n / mixed)[:, None], begin, axis=0)
        gain[allowed[open_]] = -1
        wider = allowed[open_] | np.eye(len(languages.names), dtype=bool)[gain.argmax(axis=1)]
        new, likelihood = mixture(own, n, begin, wider)
        better = likelihood - PENALTY * np.log1p(np.add.reduceat(n, begin)) > best[open_]
        open_, new, wider, likelihood = open_[better], new[better], wider[better], likelihood[better]
        allowed[open_], parts[open_], best[open_] = wider, new, likelihood
    result[rows] = parts
    return result


def with_languages(docs: DataFrame, languages: Languages) -> DataFrame:
    """All rows of ``docs`` with ``lang_pred``, ``score`` and ``lang_shares``.

    lang_pred is the language of the largest share and score that share;
    lang_shares maps every language of the text to its share.  A null text or one
    without letters is ``und`` with score 0.  Columns of these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(languages)

    @F.pandas_udf("lang_pred string, score double, lang_shares map<string,double>")
    def find(texts: pd.Series) -> pd.DataFrame:
        known, found = sent.value, []
        for start in range(0, len(texts), PIECE_TEXTS):
            for parts in text_languages(texts.iloc[start : start + PIECE_TEXTS].fillna("").tolist(), known):
                best = int(parts.argmax()) if len(parts) and parts.any() else -1
                shares = {known.names[i]: float(parts[i]) for i in np.flatnonzero(parts)}
                found.append((known.names[best] if best >= 0 else UNDETERMINED, float(min(1.0, parts[best])) if best >= 0 else 0.0, shares))
        return pd.DataFrame(found, columns=["lang_pred", "score", "lang_shares"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score", "lang_shares")]
    return docs.select(*kept, find("text").alias("found")).select(*kept, "found.*")
