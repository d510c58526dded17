"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs. A run of three letters is bound into
one vector by multiplying the letters' vectors, permuted by their place. A text
is the bundle (sum) of its runs, a language the bundle of its texts, and a text
goes to the language whose profile has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import slices

DIMENSIONS = 1024
UNKNOWN = "und"
# Runs of letters whose vectors are held at once, and counts held at once.
RUN_BLOCK = 1 << 12
COUNT_BLOCK = 1 << 20


@lru_cache(maxsize=1)
def letter_numbers() -> np.ndarray:
    """A number from 1 to 255 for every letter, whatever its case; 0 for all else.

    Letters of the Latin alphabets up to U+017F have numbers of their own.
    """
    out = np.zeros(0x110000, dtype=np.uint8)
    own: dict[int, int] = {}
    for code in range(0x32400):
        if chr(code).isalpha():
            low = ord(chr(code).lower()[0])
            if low < 0x180:
                out[code] = own.setdefault(low, len(own) + 1)
            else:
                out[code] = 130 + low % 126
    return out


@lru_cache(maxsize=1)
def _letter_vectors() -> list[np.ndarray]:
    signs = np.random.default_rng(7).integers(0, 2, (256, DIMENSIONS)).astype(np.float32) * 2 - 1
    return [np.roll(signs, place, axis=1) for place in range(3)]


def bundles(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One vector per text: the sum of the vectors of its letter runs."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    starts = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][bounds]
    letters = letter_numbers()[points]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(starts))
    # Between words one gap is kept, and one stands at the start and the end of every text.
    gap = letters == 0
    keep = ~gap
    keep[1:] |= gap[1:] & ~gap[:-1]
    letters, text = letters[keep], text[keep]
    ends = np.repeat(np.searchsorted(text, np.arange(len(bounds))), 2)[1:-1]
    letters, text = np.insert(letters, ends, 0), np.insert(text, ends, np.repeat(np.arange(len(bounds) - 1), 2))
    used = np.flatnonzero(np.bincount(letters, minlength=256))
    small = np.zeros(256, dtype=np.int64)
    small[used] = np.arange(len(used))
    short, n = small[letters], len(used)
    runs = (short[:-2] * n + short[1:-1]) * n + short[2:]
    whole = (text[2:] == text[:-2]) & (letters[1:-1] > 0)
    runs, text = runs[whole], text[2:][whole]
    present = np.zeros(n**3, dtype=bool)
    present[runs] = True
    known = np.flatnonzero(present)
    number = np.zeros(n**3, dtype=np.int32)
    number[known] = np.arange(len(known))
    runs = number[runs]
    a, b, c = _letter_vectors()
    out = np.zeros((len(bounds) - 1, DIMENSIONS), dtype=np.float32)
    for low in range(0, len(known), RUN_BLOCK):
        block = known[low : low + RUN_BLOCK]
        vectors = a[used[block // (n * n)]] * b[used[block // n % n]] * c[used[block % n]]
        some = (runs >= low) & (runs < low + RUN_BLOCK) if len(known) > RUN_BLOCK else slice(None)
        column, row = runs[some] - low, text[some]
        step = max(1, COUNT_BLOCK // len(block))
        for top in range(0, len(out), step):
            i, j = np.searchsorted(row, [top, top + step])
            rows = min(step, len(out) - top)
            counts = np.bincount((row[i:j] - top) * len(block) + column[i:j], minlength=rows * len(block))
            out[top : top + rows] += counts.reshape(rows, -1).astype(np.float32) @ vectors
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Profiles:
    """A unit vector for each language, in the order of their names."""

    languages: list[str]
    vectors: np.ndarray


def learn_profiles(labelled: DataFrame, sample_texts: int = 20_000, id_column: str = "doc_id") -> Profiles:
    """Profiles from the texts and ``lang`` values of labelled documents.

    At most about ``sample_texts`` documents are read, chosen by their id's hash.
    Rows with a NULL text or language are left out.
    """
    labelled = labelled.where("text is not null and lang is not null")
    every = max(1, -(-labelled.count() // sample_texts))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for whole in batches:
            for batch, data, bounds in slices(whole, "text"):
                vectors = _unit(bundles(data, bounds))
                names = np.array(batch.column("lang").to_pylist(), dtype=object)
                for name in set(names.tolist()):
                    sums[name] = sums.get(name, 0) + vectors[names == name].sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.string()), pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float32()))],
            names=["lang", "vector"],
        )

    chosen = labelled.where(F.pmod(F.xxhash64(id_column), F.lit(every)) == 0).select("text", "lang")
    sums: dict[str, np.ndarray] = {}
    for row in chosen.coalesce(64).mapInArrow(add_up, "lang string, vector array<float>").toLocalIterator():
        sums[row.lang] = sums.get(row.lang, 0) + np.array(row.vector, dtype=np.float32)
    languages = sorted(sums)
    vectors = np.array([sums[x] for x in languages], dtype=np.float32).reshape(-1, DIMENSIONS)
    return Profiles(languages, _unit(vectors))


def identify_language(
    documents: DataFrame, profiles: Profiles, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id_column``, ``lang_pred`` and ``score``, the cosine with the profile (0 to 1).

    ``lang_pred`` is ``und``, with score 0, for a text that is NULL or has no
    letter. Without any profile it is NULL, with score 0, for all other texts.
    Only the text decides; every text is read whole.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*(profiles.languages or [None]), UNKNOWN], dtype=object)
        for whole in batches:
            for batch, data, bounds in slices(whole, "text"):
                vectors = bundles(data, bounds)
                cosines = np.zeros((len(vectors), 1), dtype=np.float32)
                if profiles.languages:
                    cosines = _unit(vectors) @ profiles.vectors.T
                best = cosines.argmax(axis=1)
                has_letters = np.array([vector.any() for vector in vectors])
                best = np.where(has_letters, best, len(names) - 1)
                score = np.where(has_letters, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(names[best], pa.string()), pa.array(score)],
                    names=["id", "lang_pred", "score"],
                )

    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(compare, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)
