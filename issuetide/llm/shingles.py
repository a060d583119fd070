"""Hashes of words and of sets of word sequences, computed on whole Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but letters and digits, for words without punctuation.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    out, p = np.empty(count, np.uint64), 1
    for i in range(count):
        out[i], p = p, p * base % (1 << 64)
    return out


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, and where each begins (one entry more than rows)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a column, A-Z lower-cased, and each row's first word.

    The second array has one more entry than there are rows; a null text has no words.
    ``between`` tells for each byte value whether it separates words.
    """
    data, offsets = text_bytes(texts)
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    rows = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), rows
    used = np.flatnonzero(inside)
    first = np.flatnonzero(begins[used])
    place = np.arange(len(used)) - np.repeat(first, np.diff(np.append(first, len(used))))
    powers = _powers(0x2545F4914F6CDD1D, int(place.max()) + 1)
    values = mixed((_LOWER[data[used]] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) * powers[place]
    return mixed(np.add.reduceat(values, first)), rows


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word sequences of each text.

    A text of fewer words has its whole sequence as one; without words the set is empty.
    """
    words, rows = word_hashes(texts)
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) | np.uint64(1)
    long = max(0, len(words) - size + 1)
    joined = np.zeros(long, np.uint64)
    for i, f in enumerate(factors):
        joined += words[i : i + long] * f
    joined = mixed(joined)
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if b - a >= size:
            yield np.unique(joined[a : b - size + 1])
        elif b > a:
            yield mixed((words[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)
