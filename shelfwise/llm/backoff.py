"""Language-model scores by stupid backoff, from the corpus's own n-gram counts.

The counts are a table partitioned by the n-gram's hash. Every chunk of the
documents sends its different n-grams there, packed, with how often it has
them; the totals come back in the same order and are summed per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import text as tx
from shelfwise.llm.chunks import document_chunks, unpack
from shelfwise.llm.repeats import bucket_count, bucket_of, runs
from shelfwise.session import new_work_dir, store_table

BACKOFF = 0.4


def _ngrams(packed: bytes, order: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Ids, word bounds per text, and a fingerprint per order and last word (0: crosses texts)."""
    ids, bounds, prints, n = [], [np.zeros(1, np.int64)], [], 0
    for whole in unpack(packed).to_batches():
        for batch, data, limits in tx.slices(whole, "text"):
            words, texts = tx.word_prints(data, limits)
            ids.append(batch.column("id"))
            bounds.append(texts[1:] + n)
            prints.append(words)
            n += len(words)
    words, texts = np.concatenate(prints), np.concatenate(bounds)
    since = np.arange(n) - np.repeat(texts[:-1], np.diff(texts))
    out = np.zeros((order, n), dtype=np.uint64)
    for k in range(min(order, n)):
        out[k, k:] = np.where(since[k:] >= k, tx.runs_of(words, k + 1) | np.uint64(1), 0)
    return pa.concat_arrays(ids), texts, out


def _distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different fingerprints and their counts."""
    ordered = np.sort(grams[grams > 0])
    first, counts = runs(ordered)
    return ordered[first], counts


def backoff_scores(
    documents: DataFrame, order: int = 2, min_count: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id_column``, ``n_words``, ``log10_score`` and ``perplexity`` of every document.

    A word scores the share of its context's occurrences that it follows. If the
    n-gram occurs less than ``min_count`` times, a context one word shorter is
    taken at 0.4 times its score, down to the word's share of all words. Counts
    are over all documents. White space parts words. A text without words, or
    NULL, has no words, score 0 and a NULL perplexity. Ids must be unique, and the
    documents a stored table. Other columns are ignored.
    """
    spark = documents.sparkSession
    buckets = bucket_count(spark)
    kind = documents.schema[id_column].dataType.simpleString()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, packed in zip(batch.column("chunk"), batch.column("packed")):
                grams, counts = _distinct(_ngrams(packed.as_py(), order)[2])
                bucket = bucket_of(grams, buckets)
                first, sizes = runs(bucket)
                spans = list(zip(first.tolist(), (first + sizes).tolist()))
                counts = counts.astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(name, len(first)),
                        pa.array(bucket[first].astype(np.int32)),
                        pa.array([grams[a:b].tobytes() for a, b in spans], pa.binary()),
                        pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
                    ],
                    names=["chunk", "bucket", "grams", "counts"],
                )

    def count(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x, dtype=np.uint64) for x in table.column("grams").to_pylist()]
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), dtype=np.uint32)
        grams = np.concatenate(asked)
        sort = np.argsort(grams, kind="stable")
        first, sizes = runs(grams[sort])
        totals = np.empty(len(grams), dtype=np.int64)
        totals[sort] = np.repeat(np.add.reduceat(counts[sort].astype(np.int64), first), sizes)
        cuts = np.cumsum([len(x) for x in asked])[:-1]
        answers = [x.tobytes() for x in np.split(totals, cuts)]
        return table.select(["chunk", "bucket"]).append_column("totals", pa.array(answers, pa.binary()))

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        places = np.argsort(answers.column("bucket").to_numpy())
        held = answers.column("totals").to_pylist()
        totals = np.frombuffer(b"".join([held[i] for i in places]), dtype=np.int64)
        ids, texts, grams = _ngrams(chunk.column("packed")[0].as_py(), order)
        known = _distinct(grams)[0]
        n = grams.shape[1]
        counts = np.zeros((order, n), dtype=np.int64)
        for k in range(order):
            real = grams[k] > 0
            counts[k, real] = totals[np.searchsorted(known, grams[k, real])]
        logs, open_, alone = np.zeros(n), np.ones(n, dtype=bool), np.zeros(n, dtype=bool)
        for k in range(order - 1, 0, -1):
            found = np.flatnonzero(open_ & (counts[k] >= min_count))
            logs[found] += np.log10(counts[k, found] / counts[k - 1, found - 1])
            open_[found] = False
            logs[open_ & (grams[k] > 0)] += np.log10(BACKOFF)
        logs[open_] += np.log10(np.maximum(counts[0, open_], 1))
        alone = open_
        sums = np.r_[0.0, np.cumsum(logs)]
        shares = np.r_[0, np.cumsum(alone)]
        return pa.table(
            {
                "id": ids,
                "n_words": np.diff(texts),
                "log10_score": sums[texts[1:]] - sums[texts[:-1]],
                "n_alone": shares[texts[1:]] - shares[texts[:-1]],
            }
        )

    chunks = document_chunks(documents, id_column, text_column)
    asked = chunks.mapInArrow(ask, f"chunk {kind}, bucket int, grams binary, counts binary")
    answers = asked.groupBy("bucket").applyInArrow(count, f"chunk {kind}, bucket int, totals binary")
    scores = (
        chunks.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(score, f"id {kind}, n_words bigint, log10_score double, n_alone bigint")
    )
    scores = store_table(scores, f"{new_work_dir(spark, 'backoff')}/scores")
    words = scores.agg(F.sum("n_words")).first()[0] or 1
    total = F.col("log10_score") - F.col("n_alone") * F.log10(F.lit(float(max(words, 1))))
    return scores.select(
        F.col("id").alias(id_column),
        "n_words",
        total.alias("log10_score"),
        F.when(F.col("n_words") > 0, F.pow(F.lit(10.0), -total / F.col("n_words"))).alias("perplexity"),
    )
