"""Document fingerprints that stay alike while a text is edited (I-Match).

Only words in a band of document frequencies count: words that are nearly
everywhere tell nothing, and very rare ones are often typing errors. The words of
this lexicon are dealt at random to many subsets, and a fingerprint holds one hash
for each of some subsets: of the distinct words that the text has from it. An edit
changes only the hashes of the subsets whose words it adds or removes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from shelfwise.llm import text as tx

# Subsets that are hashed, and in how many dealings: longer texts use finer ones.
SUBSETS, DEALINGS = 128, 2
# Hexadecimal digits: the first dealing, then a byte for each subset (0: no word).
WIDTH = 2 + 2 * SUBSETS * DEALINGS
_DIGITS = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)
_VALUES = np.zeros(256, dtype=np.uint8)
_VALUES[_DIGITS] = np.arange(16)


def _distinct_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slice by slice: how many texts, and each distinct word with its text's number."""
    for batch, data, bounds in tx.slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
        if len(data):
            prints, limits = tx.word_prints(tx.ASCII_LOWER[data], bounds, plain=True)
            yield batch.num_rows, *tx.distinct_by_text(tx.owners(limits), prints, batch.num_rows)
        else:
            yield batch.num_rows, np.zeros(0, np.int64), np.zeros(0, np.uint64)


def learn_lexicon(
    documents: DataFrame, rarest: float = 0.001, commonest: float = 0.1, text_column: str = "text"
) -> np.ndarray:
    """Fingerprints of the words that stand in a share of all documents within the band, sorted.

    Case and punctuation do not count. At most (mean distinct words of a document) /
    ``rarest`` words can be in the band, whatever the number of documents: 2.5 MB at 300 words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, prints in _distinct_words(batch.column("text")):
                word, documents = np.unique(prints, return_counts=True)
                yield pa.RecordBatch.from_arrays([tx.signed(word), pa.array(documents)], names=["word", "documents"])

    total = documents.count()
    found = documents.select(F.col(text_column).alias("text")).mapInArrow(count, "word bigint, documents bigint")
    found = found.groupBy("word").agg(F.sum("documents").alias("documents"))
    band = found.where(F.col("documents").between(rarest * total, commonest * total)).select("word").toArrow()
    return np.sort(band.column("word").to_numpy().view(np.uint64))


def _hashes(texts: int, owner: np.ndarray, words: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """The fingerprints of some texts as rows of bytes, from their distinct words."""
    if len(lexicon):
        known = lexicon[np.minimum(np.searchsorted(lexicon, words), len(lexicon) - 1)] == words
    else:
        known = np.zeros(len(words), dtype=bool)
    # A text without a word of the lexicon is known by all its words.
    known |= (np.bincount(owner[known], minlength=texts) == 0)[owner]
    owner, words = owner[known], tx.mix(words[known])
    counts = np.bincount(owner, minlength=texts)
    # At least as many subsets as words, as a power of two; the next dealing has twice as many.
    first = np.maximum(np.frexp(np.maximum(counts - 1, 0))[1], SUBSETS.bit_length() - 1)
    out = np.zeros((texts, 1 + DEALINGS * SUBSETS), dtype=np.uint8)
    out[:, 0] = first
    for k in range(DEALINGS):
        dealing = (first + k).astype(np.uint64)[owner]
        subset = words & ((np.uint64(1) << dealing) - np.uint64(1))
        held = subset < SUBSETS
        place = owner[held] * SUBSETS + subset[held].astype(np.int64)
        sums = np.zeros(texts * SUBSETS, dtype=np.uint64)
        np.add.at(sums, place, tx.mix(words[held] + dealing[held]))
        filled = np.zeros(texts * SUBSETS, dtype=bool)
        filled[place] = True
        hashes = np.where(filled, 1 + tx.mix(sums) % np.uint64(255), 0).astype(np.uint8)
        out[:, 1 + k * SUBSETS : 1 + (k + 1) * SUBSETS] = hashes.reshape(texts, SUBSETS)
    return out


def fingerprint(lexicon: np.ndarray) -> Callable[[Column], Column]:
    """An expression that gives a text's fingerprint, ``WIDTH`` hexadecimal digits.

    Texts that differ in case, punctuation, order or repetition of words alone have equal
    ones. NULL counts as an empty text; texts without words share one fingerprint.
    """

    @F.arrow_udf(StringType())
    def of_text(texts: pa.Array) -> pa.Array:
        rows = [_hashes(*found, lexicon) for found in _distinct_words(texts)]
        held = np.concatenate(rows) if rows else np.zeros((0, WIDTH // 2), np.uint8)
        digits = np.stack([_DIGITS[held >> 4], _DIGITS[held & 15]], axis=2)
        offsets = np.arange(len(held) + 1, dtype=np.int32) * np.int32(WIDTH)
        return pa.Array.from_buffers(pa.string(), len(held), [None, pa.py_buffer(offsets), pa.py_buffer(digits.tobytes())])

    return of_text


def _read(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    digits = np.frombuffer(b"".join(x.as_py().encode() for x in fingerprints), dtype=np.uint8).reshape(-1, WIDTH)
    values = _VALUES[digits[:, ::2]] << 4 | _VALUES[digits[:, 1::2]]
    return values[:, 0].astype(np.int64), values[:, 1:].reshape(-1, DEALINGS, SUBSETS)


@F.arrow_udf(DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """The share of equal hashes among the subsets that either text has words of, from 0 to 1.

    It estimates how many of both texts' words they have in common. Equal fingerprints
    give 1. If one text has over twice the words of the other, it can be 0 at once.
    """
    (first, mine), (second, theirs) = _read(one), _read(other)
    step = second - first
    rows = np.arange(len(step))
    # Compare in the coarsest dealing that both have.
    mine = mine[rows, np.clip(step, 0, DEALINGS - 1)]
    theirs = theirs[rows, np.clip(-step, 0, DEALINGS - 1)]
    filled = ((mine > 0) | (theirs > 0)).sum(axis=1)
    same = ((mine == theirs) & (mine > 0)).sum(axis=1)
    share = np.where(np.abs(step) < DEALINGS, same / np.maximum(filled, 1), 0.0)
    return pa.array(np.where((step == 0) & (filled == 0), 1.0, share))


def fingerprint_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``fingerprint`` of every document, with a lexicon of these documents."""
    of_text = fingerprint(learn_lexicon(documents, text_column=text_column))
    return documents.select(id_column, of_text(F.col(text_column)).alias("fingerprint"))
