"""Vectorised work on the bytes of many texts at once.

The operators read text as Arrow columns and compute on their UTF-8 bytes with
numpy: words, word fingerprints and fingerprints of runs of words. All
fingerprints are 64-bit and the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text worked on at once; numpy holds a few 8-byte values for each.
SLICE_BYTES = 1 << 20

# Space and the five ASCII controls from tab to carriage return part words.
SEPARATORS = b" \t\n\v\f\r"
_IS_SEPARATOR = np.zeros(256, dtype=bool)
_IS_SEPARATOR[list(SEPARATORS)] = True

# For matching passages whatever their punctuation: only letters and digits count.
_IS_PUNCTUATION = np.array([code < 128 and not chr(code).isalnum() for code in range(256)])

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 2**64)
    out = []
    for factor in (_BASE, inverse):
        steps = np.full(1 << bits, factor, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


class RunningPrint:
    """Fingerprints of any stretch of a byte array, in constant time each."""

    def __init__(self, data: np.ndarray):
        bits = max(10, int(len(data)).bit_length())
        up, self._down = _powers(bits)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))

    def of_every(self, length: int) -> np.ndarray:
        """Of every stretch of one length, by its first byte."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n])


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with the bytes of their texts and each text's bounds.

    A part holds up to ``limit`` bytes of text, or a single longer one. NULL
    counts as an empty text.
    """
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    rows = len(texts)
    if not rows:
        return
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[texts.offset : texts.offset + rows + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        last = min(last, rows)
        yield batch.slice(first, last - first), data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def words(data: np.ndarray, bounds: np.ndarray, plain: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's bounds among the words.

    With ``plain``, ASCII punctuation parts words too.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    solid = ~(_IS_PUNCTUATION if plain else _IS_SEPARATOR)[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    starts, ends = solid.copy(), solid.copy()
    starts[1:] &= ~solid[:-1] | edge[1:-1]
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds)


def word_prints(data: np.ndarray, bounds: np.ndarray, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint of every word, and each text's bounds among the words."""
    start, end, texts = words(data, bounds, plain)
    return RunningPrint(data).of(start, end), texts


def runs_of(prints: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint of every run of ``length`` words, by its first word.

    Runs that cross from one text into the next are among them.
    """
    n = max(0, len(prints) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        out *= _STEP
        out += prints[k : k + n]
    return mix(out)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each item between the bounds, the number of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def shingles(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each text: its number and the fingerprints.

    Both arrays are sorted by text, then fingerprint. A text with fewer words
    has one shingle of all its words; a text without words has none.
    """
    prints, texts = word_prints(data, bounds)
    counts = np.diff(texts)
    whole = runs_of(prints, length)
    text = owners(texts)[: len(whole)]
    inside = np.arange(len(whole)) + length <= texts[1:][text]
    text, whole = text[inside], whole[inside]
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        joined = [runs_of(prints[texts[i] : texts[i + 1]], int(counts[i]))[0] for i in short]
        text = np.concatenate([text, short])
        whole = np.concatenate([whole, np.array(joined, dtype=np.uint64)])
        order = np.argsort(text, kind="stable")
        text, whole = text[order], whole[order]
    return distinct_by_text(text, whole, len(counts))


def distinct_by_text(text: np.ndarray, prints: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints of each text, sorted. ``text`` must be sorted."""
    edges = np.searchsorted(text, np.arange(n_texts + 1))
    prints = prints.copy()
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        prints[a:b].sort()
    if len(prints):
        keep = np.ones(len(prints), dtype=bool)
        keep[1:] = (prints[1:] != prints[:-1]) | (text[1:] != text[:-1])
        text, prints = text[keep], prints[keep]
    return text, prints


def take_runs(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of many stretches one after the other, and the stretches' bounds in them."""
    bounds = np.r_[0, np.cumsum(end - start)]
    return values[np.repeat(start - bounds[:-1], end - start) + np.arange(bounds[-1])], bounds


def signed(values: np.ndarray) -> pa.Array:
    """64-bit fingerprints as Arrow integers."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
