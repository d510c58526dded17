"""Finding stretches of text that repeat themselves, such as a looping generator's.

A run is a stretch of words in which each word equals the one a fixed number of
words, its period, before. Every run starts with copies of its Lyndon root, the
least of the root's rotations in one of two opposite orders of words, and there
the root is the longest Lyndon word. So each place of a text gives at most two
candidates, which suffix trees of the text and its reversal extend to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import text as tx
from shelfwise.llm.suffixtree import SuffixTree

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _lyndon_words(places: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest Lyndon word at every place, in both orders.

    It ends where the next smaller suffix starts, or in the opposite order the next greater one.
    """
    size = len(places)
    smaller, greater = [size] * (size + 1), [size] * (size + 1)
    for i in range(size - 2, -1, -1):
        own, j = places[i], i + 1
        while j < size and places[j] > own:
            j = smaller[j]
        smaller[i] = j
        j = i + 1
        while j < size and places[j] < own:
            j = greater[j]
        greater[i] = j
    start = np.tile(np.arange(size), 2)
    end = np.array(smaller[:-1] + greater[:-1])
    return start[end < size], end[end < size]


def find_runs(values: np.ndarray, least: int) -> np.ndarray:
    """Start, length and smallest period of every run of ``least`` values or more.

    A run holds its period at least twice and is as long as it can be. Sorted by start, then
    length and period: of two runs with one start, the longer has the longer period.
    """
    size = len(values)
    if size < least:
        return np.zeros((0, 3), np.int64)
    numbers = np.unique(values, return_inverse=True)[1] + 1
    ahead, back = SuffixTree(numbers), SuffixTree(numbers[::-1])
    one, other = _lyndon_words(ahead.places)
    period = other - one
    start = one - back.common(size - one, size - other)
    length = other + ahead.common(one, other) - start
    runs = np.stack([start, length, period], axis=1)[length >= np.maximum(least, 2 * period)]
    return np.unique(runs, axis=0)


def repetitive_stretches(words: np.ndarray, texts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches that can hold a run; no run reaches beyond one.

    Any ``least // 2`` words in a run stand in it again, one period on or back. So only words
    in such repeats stay, and what is left is looked through again until nothing goes.
    """
    grain = max(1, least // 2)
    start, end = texts[:-1], texts[1:]
    while True:
        long = end - start >= least
        start, end = start[long], end[long]
        held, bounds = tx.take_runs(words, start, end)
        if not len(held):
            return start, end
        owner = tx.owners(bounds)
        prints = tx.runs_of(held, grain)
        inside = np.arange(len(prints)) + grain <= bounds[1:][owner[: len(prints)]]
        place = np.flatnonzero(inside)
        prints = tx.mix(prints[place] + owner[place].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(prints)
        same = prints[order[1:]] == prints[order[:-1]]
        again = np.zeros(len(place), dtype=bool)
        again[order[1:]] = same
        again[order[:-1]] |= same
        depth = np.zeros(len(held) + 1, dtype=np.int64)
        depth[place[again]] += 1
        depth[place[again] + grain] -= 1
        stays = np.cumsum(depth[:-1]) > 0
        if stays.all():
            return start, end
        edge = np.ones(len(held), dtype=bool)
        edge[1:] = (owner[1:] != owner[:-1]) | (stays[1:] != stays[:-1])
        first = np.flatnonzero(edge)
        last = np.r_[first[1:], len(held)]
        first, last = first[stays[first]], last[stays[first]]
        shift = (start - bounds[:-1])[owner[first]]
        start, end = first + shift, last + shift


def join_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, texts: np.ndarray) -> pa.Array:
    """The words of every text, joined by one space."""
    held, bounds = tx.take_runs(np.r_[data, np.uint8(32)], start, end + 1)
    held[bounds[1:] - 1] = 32
    solid = np.ones(len(held), dtype=bool)
    filled = texts[1:] > texts[:-1]
    solid[bounds[texts[1:][filled]] - 1] = False
    sizes = bounds[texts[1:]] - bounds[texts[:-1]] - filled
    offsets = np.r_[0, np.cumsum(sizes)]
    return pa.Array.from_buffers(
        pa.large_string(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(held[solid])]
    )


def collapse_runs(
    documents: DataFrame, least: int = 12, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document with its runs of ``least`` words or more, and without their repeats.

    A run repeats its first ``period`` words at least once in full; a word goes if any run
    holds it after these. Returns ``id_column``, ``n_words``, ``runs`` (start, length and
    smallest period in words, by start, then period) and ``text``, the kept words joined by
    spaces. Words are unchanged; white space parts them. NULL and empty texts have no words.
    Rows with the same id each get their own result; other columns are ignored.

    Nothing is shuffled. A task holds about 700 bytes for each word of the longest stretch
    in which words keep repeating, and little for any other text.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, data, bounds in tx.slices(whole, "text"):
                start, end, texts = tx.words(data, bounds)
                words = tx.RunningPrint(data).of(start, end) if len(start) else np.zeros(0, np.uint64)
                found = [np.zeros((0, 3), np.int64)]
                for first, last in zip(*repetitive_stretches(words, texts, least)):
                    found.append(find_runs(words[first:last], least) + [first, 0, 0])
                runs = np.concatenate(found)
                depth = np.zeros(len(start) + 1, dtype=np.int64)
                np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
                np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
                stays = np.cumsum(depth[:-1]) == 0
                kept = np.r_[0, np.cumsum(stays)][texts]
                limits = np.searchsorted(runs[:, 0], texts).astype(np.int32)
                runs[:, 0] -= np.repeat(texts[:-1], np.diff(limits))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        pa.array(np.diff(texts).astype(np.int64)),
                        pa.ListArray.from_arrays(
                            limits,
                            pa.StructArray.from_arrays(
                                [pa.array(np.ascontiguousarray(x)) for x in runs.T], names=["start", "length", "period"]
                            ),
                        ),
                        join_words(data, start[stays], end[stays], kept).cast(pa.string()),
                    ],
                    names=["id", "n_words", "runs", "text"],
                )

    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(work, f"id {kind}, n_words bigint, runs {RUNS}, text string").withColumnRenamed("id", id_column)
