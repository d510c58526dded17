"""Removing passages that repeat an earlier one, word for word.

Every window of words is compared with all others. Windows in a row that share
their minimiser, the smallest fingerprint of a few words within them, travel
together to the minimiser's bucket. Equal windows have the same minimiser.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import repeats as rp
from shelfwise.llm import text as tx

SLICE = 8 << 20
# Words of a window that its minimisers leave free, as a power of two.
LOG_CHOICES = 4


def repeated_windows(documents: DataFrame, window: int, id_column: str, text_column: str) -> DataFrame:
    """Spans of window starts whose words also stand earlier.

    Within a slice of the documents only the first of equal windows travels;
    the others are repeats already. A window that is everywhere therefore costs
    its bucket one entry a slice.
    """
    buckets = rp.bucket_count(documents.sparkSession)
    grain = window - (1 << LOG_CHOICES) + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in rp.read_slices(batches, SLICE):
            words, texts = tx.word_prints(data, bounds)
            prints = tx.runs_of(words, window)
            text = tx.owners(texts)[: len(prints)]
            place = np.arange(len(prints))
            whole = place + window <= texts[1:][text]
            bucket = rp.bucket_of(tx.mix(rp.sliding_minimum(tx.runs_of(words, grain), LOG_CHOICES)), buckets)
            prints, text, place, bucket = prints[whole], text[whole], place[whole], bucket[whole]
            docs, starts = batch.column("id").to_numpy()[text], place - texts[text]
            again = rp.repeats_in(prints, first_stays=True)
            yield rp.pack(bucket, prints, docs, starts, again)

    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return rp.repeated_places(rows.mapInArrow(cut, rp.PACKED), first_stays=True)


def drop_repeated_passages(
    documents: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document without the words that repeat an earlier passage.

    A word goes when a window of ``window`` words covers it whose words also
    start earlier, in a document with a smaller id or before in the same one.
    Windows are judged on the texts as given. Returns ``id_column``,
    ``n_words``, ``n_removed`` and ``text``, the kept words joined by spaces.
    Words are unchanged; white space parts them. NULL and empty texts have none.
    Ids must be unique whole numbers. Other columns are ignored.
    """
    spans = repeated_windows(documents, window, id_column, text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for text, spans in zip(batch.column("text").cast(pa.large_binary()), batch.column("spans")):
                words = (text.as_py() or b"").split()
                sizes.append(len(words))
                if spans.is_valid:
                    gone = rp.covered(spans, len(words), window).tolist()
                    words = [word for word, out in zip(words, gone) if not out]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["id", "n_words", "n_removed", "text"],
            )

    kind = documents.schema[id_column].dataType.simpleString()
    rows = rp.with_spans(documents, spans, id_column, text_column)
    return rows.mapInArrow(keep, f"id {kind}, n_words bigint, n_removed bigint, text string").withColumnRenamed("id", id_column)
