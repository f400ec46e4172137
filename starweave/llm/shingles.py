"""Words of texts and sets of word shingles as 64-bit hashes, computed with numpy over whole batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20  # text handled at a time; a longer document is handled alone


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


LETTER = mix(np.arange(1, 257, dtype=np.uint64))
LETTER[65:91] = LETTER[97:123]  # A-Z count as a-z
STEP = np.uint64(0x9E3779B97F4A7C15)

BETWEEN_BLANKS = np.ones(256, bool)  # bytes of a word: all but blanks and the controls 9 to 13
BETWEEN_BLANKS[[9, 10, 11, 12, 13, 32]] = False
LETTERS_AND_DIGITS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])  # marks separate words too


def word_hashes(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = BETWEEN_BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of some texts, and where each text's words begin and end.

    ``data`` holds the UTF-8 bytes of all texts and ``bounds`` their borders.  A
    word is a run of bytes that ``in_word`` marks.
    """
    inside = in_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return run_hashes(np.where(inside, LETTER[data], np.uint64(0)), starts), np.searchsorted(starts, bounds)


def run_hashes(letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of every run of ``letters`` from one of ``starts`` to the next; zeros at its end do not count."""
    lengths = np.diff(np.append(starts, len(letters)))
    place = np.arange(starts[0], len(letters)) - np.repeat(starts, lengths)
    factors = mix(np.arange(1, lengths.max() + 1, dtype=np.uint64)) | np.uint64(1)  # unrelated, so that no pattern of letters cancels out
    return mix(np.add.reduceat(letters[starts[0] :] * factors[place], starts - starts[0]))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    count = len(words) - size + 1
    joined = np.full(count, size, np.uint64)
    for i in range(size):
        joined = mix(joined * STEP + words[i : i + count])
    return joined


def text_pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``PIECE_BYTES``: index of the first, their bytes and borders.  Null is empty."""
    texts = column.fill_null("").cast(pa.large_string())
    borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(borders, borders[first] + PIECE_BYTES)))
        last = min(last, len(texts))
        yield first, data[borders[first] : borders[last]], borders[first : last + 1] - borders[first]
        first = last


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in ascending order.

    A text with fewer than ``size`` words has its whole word sequence as its one
    shingle; a text without words, or null, has none.
    """
    for _, data, bounds in text_pieces(column):
        words, ends = word_hashes(data, bounds)
        runs = shingle_hashes(words, size) if len(words) >= size else np.zeros(0, np.uint64)
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
            if b - a < size:
                yield shingle_hashes(words[a:b], b - a) if b > a else runs[:0]
                continue
            own = np.sort(runs[a : b - size + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
