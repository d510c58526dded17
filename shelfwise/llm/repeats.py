"""Finding fingerprints that occur more than once in a corpus.

Fingerprints travel packed: those that fall in one bucket and follow each other
in a text form a run with a single header. A bucket's rows are then sorted once.
Fingerprints are only compared within their bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKED = "bucket int, prints binary, docs binary, starts binary, counts binary, known binary"
SPANS = "doc_id bigint, start bigint, length bigint"
_TYPES = {"prints": np.uint64, "docs": np.int64, "starts": np.int32, "counts": np.int32}


def bucket_count(spark: SparkSession) -> int:
    """Several buckets for each shuffle partition, so that they even out."""
    return 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_of(prints: np.ndarray, buckets: int) -> np.ndarray:
    return ((prints >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.min_scalar_type(buckets))


def sliding_minimum(values: np.ndarray, log_width: int) -> np.ndarray:
    """The least of every ``2 ** log_width`` neighbours, by the first of them."""
    for k in range(log_width):
        step = 1 << k
        values = np.minimum(values[: max(0, len(values) - step)], values[step:])
    return values


def runs(*changing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs in which none of the arrays changes."""
    n = len(changing[0])
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.ones(n, dtype=bool)
    edge[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in changing])
    first = np.flatnonzero(edge)
    return first, np.diff(np.r_[first, n])


def pack(
    bucket: np.ndarray, prints: np.ndarray, docs: np.ndarray, starts: np.ndarray, known: np.ndarray
) -> pa.RecordBatch:
    """One row for each bucket; ``docs`` and ``starts`` say where a fingerprint stands.

    Places marked in ``known`` are repeats of others given here. They travel as
    spans, without their fingerprints, in the first row.
    """
    spans = spans_of(docs[known], starts[known])
    spans = np.stack([column.to_numpy() for column in spans.columns]).tobytes() if spans.num_rows else None
    bucket, prints, docs, starts = bucket[~known], prints[~known], docs[~known], starts[~known]
    order = np.argsort(bucket, kind="stable")
    bucket, prints, docs, starts = bucket[order], prints[order], docs[order], starts[order]
    first, counts = runs(bucket, docs, starts - np.arange(len(starts)))
    names, _ = runs(bucket)
    headers = np.searchsorted(first, names)
    columns = {"prints": (prints, names), "docs": (docs[first], headers), "starts": (starts[first], headers), "counts": (counts, headers)}
    out = [pa.array(bucket[names].astype(np.int32))]
    for name, (values, at) in columns.items():
        values = np.ascontiguousarray(values.astype(_TYPES[name]))
        cuts = [*(at * values.itemsize).tolist(), values.nbytes]
        raw = values.tobytes()
        out.append(pa.array([raw[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()))
    out.append(pa.array([spans, *[None] * (len(names) - 1)] if len(names) else [], pa.binary()))
    return pa.RecordBatch.from_arrays(out, names=["bucket", *columns, "known"])


def spans_of(docs: np.ndarray, starts: np.ndarray) -> pa.Table:
    """Consecutive places of one document as spans."""
    first, counts = runs(docs, starts - np.arange(len(starts)))
    return pa.table(
        {"doc_id": docs[first].astype(np.int64), "start": starts[first].astype(np.int64), "length": counts.astype(np.int64)}
    )


def repeated_places(packed: DataFrame, first_stays: bool) -> DataFrame:
    """Spans of the places whose fingerprint stands elsewhere too.

    With ``first_stays``, the place with the smallest document and start is not among them.
    """

    def compare(table: pa.Table) -> pa.Table:
        held = {
            name: np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind) for name, kind in _TYPES.items()
        }
        order = np.lexsort((held["starts"], held["docs"]))
        counts = held["counts"][order].astype(np.int64)
        offsets = (np.cumsum(held["counts"]) - held["counts"])[order]
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        prints = held["prints"][np.repeat(offsets, counts) + inside]
        again = repeats_in(prints, first_stays)
        known = [np.frombuffer(x, dtype=np.int64).reshape(3, -1) for x in table.column("known").to_pylist() if x]
        found = spans_of(
            np.repeat(held["docs"][order], counts)[again], (np.repeat(held["starts"][order], counts) + inside)[again]
        )
        return pa.concat_tables([found, *(pa.table(dict(zip(found.column_names, x))) for x in known)])

    return packed.groupBy("bucket").applyInArrow(compare, SPANS)


def repeats_in(prints: np.ndarray, first_stays: bool) -> np.ndarray:
    """Marks the fingerprints that occur more than once (after their first place)."""
    order = np.argsort(prints, kind="stable")
    same = prints[order[1:]] == prints[order[:-1]]
    out = np.zeros(len(prints), dtype=bool)
    out[order[1:]] = same
    if not first_stays:
        out[order[:-1]] |= same
    return out


def by_id(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The rows of a batch in the order of their ids."""
    return batch.take(pa.array(np.argsort(batch.column("id").to_numpy(), kind="stable")))


def with_spans(documents: DataFrame, spans: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``text`` and the ``spans`` of every document (NULL: none)."""
    listed = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.join(listed, rows.id == listed.doc_id, "left").select("id", "text", "spans")


def covered(spans: pa.Scalar, size: int, window: int) -> np.ndarray:
    """Marks the items that windows starting within the spans cover."""
    depth = np.zeros(size + 1, dtype=np.int64)
    if spans.is_valid:
        pairs = spans.values
        starts = pairs.field("start").to_numpy()
        np.add.at(depth, starts, 1)
        np.add.at(depth, starts + pairs.field("length").to_numpy() + window - 1, -1)
    return np.cumsum(depth[:-1]) > 0


def read_slices(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    from shelfwise.llm.text import slices

    for batch in batches:
        yield from slices(by_id(batch), "text", limit)
