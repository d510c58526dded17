"""Removing every stretch of bytes that stands more than once in a corpus.

Only text around repeated anchors is compared: an anchor is the smallest
fingerprint of a long string within a window, and equal windows have equal
anchors. The pieces around one anchor meet in a bucket, in shards of bounded
size. Each shard sorts its suffixes; the windows found in several shards are
then matched by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import repeats as rp
from shelfwise.llm import text as tx

SLICE = 4 << 20
# Strings in a window that may be its anchor, as a power of two.
LOG_CHOICES = 8
# Ranks and places of a shard's suffixes share one 64-bit sorting key.
SHARD_BITS = 21


def anchor_runs(data: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: its fingerprint, the text, the first window and their number.

    The second array says whether the anchor stands twice within the run.
    """
    prints = tx.RunningPrint(data).of_every(window - (1 << LOG_CHOICES) + 1)
    anchors = rp.sliding_minimum(prints, LOG_CHOICES)
    text = tx.owners(bounds)[: len(anchors)]
    whole = np.flatnonzero(np.arange(len(anchors)) + window <= bounds[1:][text])
    anchors, text = anchors[whole], text[whole]
    first, counts = rp.runs(anchors, text)
    # The anchor is a window's first string, and the next window has it still.
    left_behind = np.r_[0, np.cumsum(prints[whole] == anchors)]
    twice = left_behind[first + counts - 1] > left_behind[first]
    return anchors[first], twice, text[first], whole[first], counts


def equal_prefixes(data: np.ndarray, limits: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share their first ``depth`` bytes with another, and their groups.

    Ranks by the first four bytes are refined by doubling the length compared,
    each time only for suffixes that are not yet alone with their rank.
    ``limits`` is where the piece that holds each byte ends.
    """
    room = limits - np.arange(len(data))
    padded = np.r_[data, np.zeros(4, np.uint8)].astype(np.uint64)
    rank = np.zeros(len(data), dtype=np.uint64)
    active = np.flatnonzero(room >= 4)
    key = padded[active] << np.uint64(24) | padded[active + 1] << np.uint64(16) | padded[active + 2] << np.uint64(8) | padded[active + 3]
    length, place = 4, np.uint64(SHARD_BITS)
    while True:
        ordered = np.sort(key << place | active.astype(np.uint64))
        active = (ordered & np.uint64((1 << SHARD_BITS) - 1)).astype(np.int64)
        first, counts = rp.runs(ordered >> place)
        places = np.repeat(first, counts)
        if length > 4:
            # A group keeps its range of ranks, so that ranks of different rounds never meet.
            group, members = rp.runs(rank[active])
            places = places - np.repeat(group, members) + rank[active].astype(np.int64)
        rank[active] = places.astype(np.uint64)
        active = active[np.repeat(counts > 1, counts)]
        if length == depth:
            return active, rank[active]
        step = min(length, depth - length)
        active = active[room[active] >= length + step]
        key = rank[active] << place | rank[active + step]
        length += step


def repeated_windows(documents: DataFrame, window: int, id_column: str, text_column: str) -> DataFrame:
    """Spans of the places at which a string of ``window`` bytes starts that also starts elsewhere."""
    buckets = rp.bucket_count(documents.sparkSession)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in rp.read_slices(batches, SLICE):
            anchors, twice, text, first, _ = anchor_runs(data, bounds, window)
            anchors, text, first = (np.repeat(x, 1 + twice) for x in (anchors, text, first))
            docs = batch.column("id").to_numpy()[text]
            yield rp.pack(rp.bucket_of(tx.mix(anchors), buckets), anchors, docs, first - bounds[text], np.zeros(len(first), bool))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            whole = whole.filter(whole.column("spans").is_valid())
            for batch, data, bounds in tx.slices(whole, "text", SLICE):
                anchors, _, text, first, counts = anchor_runs(data, bounds, window)
                again = np.zeros(len(data) + 1, dtype=bool)
                for i, spans in enumerate(batch.column("spans")):
                    again[bounds[i] : bounds[i + 1]] = rp.covered(spans, int(bounds[i + 1] - bounds[i]), 1)
                kept = again[first]
                anchors, text, first, counts = anchors[kept], text[kept], first[kept], counts[kept]
                raw = data.tobytes()
                pieces = [raw[a:b] for a, b in zip(first.tolist(), (first + counts + window - 1).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(rp.bucket_of(tx.mix(anchors), buckets).astype(np.int32)),
                        batch.column("id").take(pa.array(text)),
                        pa.array(first - bounds[text]),
                        pa.array(pieces, pa.binary()),
                    ],
                    names=["bucket", "doc_id", "start", "piece"],
                )

    def compare(table: pa.Table) -> pa.Table:
        pieces = table.column("piece").to_pylist()
        docs, starts = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
        # A piece longer than a shard is cut into parts, so that each of its windows is in one of them.
        step = (1 << SHARD_BITS) - window + 1
        parts = -(-(np.array([len(x) for x in pieces]) - window + 1) // step)
        whole = np.repeat(np.arange(len(pieces)), parts)
        offsets = (np.arange(len(whole)) - np.repeat(np.cumsum(parts) - parts, parts)) * step
        pieces = [pieces[i][k : k + step + window - 1] for i, k in zip(whole.tolist(), offsets.tolist())]
        docs, starts = docs[whole], starts[whole] + offsets
        # All windows of equal pieces are repeats. One of the pieces is compared with the others.
        numbers: dict[bytes, int] = {}
        piece_of = np.array([numbers.setdefault(piece, len(numbers)) for piece in pieces])
        copies = np.flatnonzero(np.bincount(piece_of)[piece_of] > 1)
        equal = pa.table(
            {
                "doc_id": docs[copies],
                "start": starts[copies],
                "length": np.array([len(pieces[i]) - window + 1 for i in copies.tolist()], dtype=np.int64),
            }
        )
        chosen = np.unique(piece_of, return_index=True)[1]
        pieces, docs, starts = list(numbers), docs[chosen], starts[chosen]
        sizes = np.array([len(x) for x in pieces])
        ends = np.cumsum(sizes)
        shards, low = [], 0
        while low < len(pieces):
            high = max(low + 1, int(np.searchsorted(ends, ends[low] - sizes[low] + (1 << SHARD_BITS), side="right")))
            data = np.frombuffer(b"".join(pieces[low:high]), dtype=np.uint8)
            own = np.repeat(np.arange(low, high), sizes[low:high])
            limits = (ends[low:high] - ends[low] + sizes[low])[own - low]
            shared = np.zeros(len(data), dtype=bool)
            shared[equal_prefixes(data, limits, window)[0]] = True
            starting = np.flatnonzero(limits - np.arange(len(data)) >= window)
            prints = tx.RunningPrint(data).of_every(window)[starting] if high - low < len(pieces) else None
            begins = np.r_[0, np.cumsum(sizes[low:high])][own[starting] - low]
            shards.append((shared[starting], docs[own[starting]], starts[own[starting]] + starting - begins, prints))
            low = high
        if len(shards) > 1:
            held = [np.unique(prints) for *_, prints in shards]
            every = np.sort(np.concatenate(held))
            common = np.unique(every[1:][every[1:] == every[:-1]])
            for found, _, _, prints in shards:
                if len(common):
                    at = np.minimum(np.searchsorted(common, prints), len(common) - 1)
                    found |= common[at] == prints
        found = [(docs[again], places[again]) for again, docs, places, _ in shards]
        docs, places = (np.concatenate(x) for x in zip(*found))
        return pa.concat_tables([rp.spans_of(docs, places), equal])

    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    anchors = rp.repeated_places(rows.mapInArrow(mark, rp.PACKED), first_stays=False)
    around = rp.with_spans(rows, anchors, "id", "text")
    pieces = around.mapInArrow(cut, "bucket int, doc_id bigint, start bigint, piece binary")
    return pieces.groupBy("bucket").applyInArrow(compare, rp.SPANS)


def drop_repeated_bytes(
    documents: DataFrame, window: int = 400, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document without the bytes of strings that stand elsewhere too.

    A byte goes when a string of ``window`` bytes (at least 300) covers it that
    starts anywhere else, in the same document or another; all copies go. Texts
    are UTF-8 and judged as given; strings do not cross documents. Returns
    ``id_column``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the bytes left, which may begin or end within a character. NULL counts
    as empty. Ids must be unique whole numbers. Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    spans = repeated_windows(rows, window, "id", "text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, numbers = [], []
            for text, spans in zip(batch.column("text").cast(pa.large_binary()), batch.column("spans")):
                data = text.as_py() or b""
                gone = rp.covered(spans, len(data), window) if spans.is_valid else np.zeros(0, bool)
                edges = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                numbers.append((len(data), int(gone.sum()), edges))
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if edges else data)
            columns = np.array(numbers, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, columns), pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    result = rp.with_spans(rows, spans, "id", "text").mapInArrow(
        keep, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
    return result.withColumnRenamed("id", id_column)
