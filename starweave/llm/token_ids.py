"""Token ids of whole texts from a byte-level vocabulary, with each word encoded once per worker.

Byte-level vocabularies split a text before every blank that a visible character
follows, so the ids of a text are those of its words in turn.  Words are found and
looked up by 64-bit hashes with numpy; only words that a worker has not met yet go
through the tokenizer.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from starweave.llm.shingles import mix, run_hashes, text_pieces

KNOWN_WORDS = 4_000_000  # remembered by a worker, about 30 bytes each; the first ones met are the frequent ones
JOINED_WORDS = 1000
BYTE = mix(np.arange(1001, 1257, dtype=np.uint64))

# Bytes that can begin white space; a blank before one of them is not taken as the start of a word.
MAY_BE_BLANK = np.zeros(256, bool)
MAY_BE_BLANK[[*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]] = True


def runs(values: np.ndarray, at: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The runs of ``count`` values from places ``at``, one after the other."""
    before = np.cumsum(count) - count
    return values[np.repeat(at - before, count) + np.arange(count.sum())]


@dataclass(frozen=True)
class Words:
    """Ids of words, by the words' hashes in ascending order."""

    keys: np.ndarray
    at: np.ndarray
    count: np.ndarray
    ids: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which ``keys`` are there, and their places."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[place] == keys, place

    def and_also(self, other: Words) -> Words:
        keys = np.concatenate([self.keys, other.keys])
        order = np.argsort(keys, kind="stable")
        at, count = np.concatenate([self.at, other.at + len(self.ids)]), np.concatenate([self.count, other.count])
        return Words(keys[order], at[order], count[order], np.concatenate([self.ids, other.ids]))


NO_WORDS = Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint32))


class TextEncoder:
    """Encodes texts with a ``tokenizers`` vocabulary file, without adding special tokens.

    A text that spells the name of an added token gets that token's id there, as the
    library does it.  Such texts are encoded whole, as are all texts of vocabularies
    that are not byte-level.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer  # only workers need the library

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        with open(vocabulary, encoding="utf-8") as file:
            settings = json.load(file)
        splitter = settings.get("pre_tokenizer") or {}
        self.by_word = splitter.get("type") == "ByteLevel" and not splitter.get("add_prefix_space") and not settings.get("normalizer")
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.added = [token["content"].encode() for token in settings.get("added_tokens") or []]
        tokens = self.tokenizer.get_vocab()
        self.begins_word = np.zeros(max(tokens.values()) + 1, bool)
        self.begins_word[[i for token, i in tokens.items() if token.startswith("Ġ")]] = True
        self.known, self.recent = NO_WORDS, NO_WORDS  # recent words join the others now and then, as that copies all

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of every text in turn; null is an empty text."""
        if not self.by_word:
            yield from self._whole(texts.fill_null("").to_pylist())
            return
        for _, data, bounds in text_pieces(texts):
            if self._names_added_token(data.tobytes()):
                yield from self._one_by_one(data, bounds)
                continue
            ids, ends = self._piece(data, bounds)
            yield from np.split(ids, ends[1:-1]) if len(ends) > 2 else [ids]

    def _names_added_token(self, text: bytes) -> bool:
        return any(name in text for name in self.added)

    def _one_by_one(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            text = data[a:b].tobytes()
            yield self._whole([text.decode()])[0] if self._names_added_token(text) else self._piece(data[a:b], np.array([0, b - a]))[0]

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _piece(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some texts together, and where each text's begin and end."""
        begins = np.zeros(len(data), bool)
        begins[:-1] = (data[:-1] == 32) & ~MAY_BE_BLANK[data[1:]]
        begins[bounds[1:-1][bounds[1:-1] > 0] - 1] = False  # the last byte of a text begins nothing
        begins[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        keys, example, which = np.unique(run_hashes(BYTE[data], starts), return_index=True, return_inverse=True)
        found = self._ids_of(keys, data, starts[example], np.append(starts, len(data))[example + 1])
        count = found.count[which]
        return runs(found.ids, found.at[which], count), np.append(0, np.cumsum(count))[np.searchsorted(starts, bounds)]

    def _ids_of(self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Words:
        """The words ``keys``, which stand in ``data`` from ``start`` to ``end``."""
        old, place = self.known.find(keys)
        late, late_place = self.recent.find(keys)
        new = np.flatnonzero(~old & ~late)
        text = data.tobytes()
        fresh = self._learn([text[a:b].decode() for a, b in zip(start[new].tolist(), end[new].tolist())], keys[new])
        count, parts = np.zeros(len(keys), np.int32), []
        sources = [(self.known, np.flatnonzero(old), place[old]), (self.recent, np.flatnonzero(late), late_place[late]), (fresh, new, np.arange(len(new)))]
        at, used = np.zeros(len(keys), np.int64), 0
        for words, own, where in sources:
            count[own] = words.count[where]
            parts.append(runs(words.ids, words.at[where], words.count[where]))
            at[own] = used + np.cumsum(words.count[where]) - words.count[where]
            used += len(parts[-1])
        if len(self.known.keys) + len(self.recent.keys) < KNOWN_WORDS:
            self.recent = self.recent.and_also(fresh)
            if len(self.recent.keys) > 50_000 + len(self.known.keys) // 8:
                self.known, self.recent = self.known.and_also(self.recent), NO_WORDS
        return Words(keys, at, count, np.concatenate(parts))

    def _learn(self, words: list[str], keys: np.ndarray) -> Words:
        """Encode new words, many at a time where every id that begins with a blank begins the next word."""
        plain = [i for i, word in enumerate(words) if word.rfind(" ") == 0]
        other = [i for i, word in enumerate(words) if word.rfind(" ") != 0]
        parts, count = self._whole([words[i] for i in other]), np.zeros(len(words), np.int32)
        count[other] = [len(ids) for ids in parts]
        for first in range(0, len(plain), JOINED_WORDS):
            some = plain[first : first + JOINED_WORDS]
            ids = self._whole(["".join([words[i] for i in some])])[0]
            count[some] = np.diff(np.append(np.flatnonzero(self.begins_word[ids]), len(ids)))
            parts.append(ids)
        order = np.array([*other, *plain], np.int64)
        at = np.zeros(len(words), np.int64)
        at[order] = np.cumsum(count[order]) - count[order]
        return Words(keys, at, count, np.concatenate([*parts, np.zeros(0, np.uint32)]))


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> TextEncoder:
    """The encoder of this Python worker, whose words all its tasks share."""
    return TextEncoder(vocabulary)
