"""Documents in compressed chunks, for operators that read them twice.

Such an operator first asks for what a chunk needs from the whole corpus and
then works on the chunk with the answers. Asking once a chunk keeps frequent
words and word pairs from piling up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 16 << 20


def _pack(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes) -> pa.Table:
    """The ``id`` and ``text`` columns of a chunk."""
    return pa.ipc.open_stream(packed).read_all()


def document_chunks(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """``chunk``, the first id in it, and ``packed``, its documents.

    A chunk holds about ``chunk_bytes`` of text at most, or a single longer one.
    The result is partitioned by chunk, so plans that use it twice share one
    exchange.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def chunk() -> pa.RecordBatch:
            whole = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            return pa.RecordBatch.from_arrays(
                [whole.column("id")[:1], pa.array([_pack(whole)], pa.binary())], names=["chunk", "packed"]
            )

        for batch in batches:
            step = max(1, int(batch.num_rows * chunk_bytes / 2 / max(1, batch.nbytes)))
            for first in range(0, batch.num_rows, step):
                part = batch.slice(first, step)
                if held and sum(x.nbytes for x in held) + part.nbytes > chunk_bytes:
                    yield chunk()
                    held.clear()
                held.append(part)
        if held:
            yield chunk()

    kind = documents.schema[id_column].dataType.simpleString()
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(pack, f"chunk {kind}, packed binary").repartition(partitions, "chunk")
