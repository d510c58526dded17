"""Binary fuse filters: a static set in about nine bits a key, without false negatives."""

from __future__ import annotations

import struct

import numpy as np

from shelfwise.llm.text import mix

_HEADER = struct.Struct("<QII")


def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots in consecutive segments, and an 8-bit fingerprint, for each key."""
    hashes = mix(keys + np.uint64(seed))
    first = (hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
    slots = np.empty((3, len(keys)), dtype=np.int64)
    for k in range(3):
        inside = mix(hashes + np.uint64(k + 1)) & np.uint64(segment - 1)
        slots[k] = ((first + np.uint64(k)) * np.uint64(segment) + inside).astype(np.int64)
    return slots, (hashes & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """A filter of distinct 64-bit keys.

    Keys that are alone in a slot are taken off, layer by layer; then the
    layers are filled in from the last to the first, so that the three slots
    of every key combine to its fingerprint.
    """
    n = len(keys)
    segment = 1 << max(2, int(np.log(max(n, 2)) / np.log(3.33) + 2.25))
    share = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    segments = max(1, int(np.ceil(n * share / segment)))
    for seed in range(1, 1000):
        slots, prints = _places(keys, seed, segment, segments)
        size = (segments + 2) * segment
        count = np.bincount(slots.ravel(), minlength=size)
        total = np.bincount(slots.ravel(), np.tile(np.arange(n, dtype=np.float64), 3), size).astype(np.int64)
        layers, left = [], n
        alone = np.flatnonzero(count == 1)
        while len(alone):
            taken, at = np.unique(total[alone], return_index=True)
            layers.append((taken, alone[at]))
            left -= len(taken)
            touched = slots[:, taken]
            np.subtract.at(count, touched.ravel(), 1)
            np.subtract.at(total, touched.ravel(), np.tile(taken, 3))
            touched = np.unique(touched)
            alone = touched[count[touched] == 1]
        if left:
            continue
        table = np.zeros(size, dtype=np.uint8)
        for taken, slot in reversed(layers):
            others = table[slots[0, taken]] ^ table[slots[1, taken]] ^ table[slots[2, taken]]
            table[slot] ^= others ^ prints[taken]
        return _HEADER.pack(seed, segment, segments) + table.tobytes()
    raise ValueError("keys must be distinct")


def contains(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """True for every key of the filter, and for about one in 256 others."""
    seed, segment, segments = _HEADER.unpack_from(filter_bytes)
    table = np.frombuffer(filter_bytes, dtype=np.uint8, offset=_HEADER.size)
    slots, prints = _places(keys, seed, segment, segments)
    return (table[slots[0]] ^ table[slots[1]] ^ table[slots[2]]) == prints
