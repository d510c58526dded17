"""Benchmark items that occur inside longer documents.

An item counts as contained when enough of its word shingles are in the
document. Items are partitioned by size: an item of n shingles, of which at
least m must be found, is looked up by its n - m + 1 smallest shingle hashes.
However long the document, one of these minima is in it if the item is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import text as tx
from shelfwise.session import new_work_dir, store_table

# Slots of the two maps that screen documents: a megabyte each at any data size.
MAP_BITS = 23


def _lower(batch: pa.RecordBatch) -> pa.RecordBatch:
    at = batch.schema.get_field_index("text")
    return batch.set_column(at, "text", pc.utf8_lower(batch.column("text")))


def item_shingles(items: DataFrame, words: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """Each item's distinct shingles: ``item_id``, ``length`` in words, ``shingle``, ``n`` and whether it is a minimum.

    An item with fewer than ``words`` words is one shingle.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, data, bounds in tx.slices(_lower(whole), "text"):
                prints, texts = tx.word_prints(data, bounds, plain=True)
                rows = []
                for i, item in enumerate(batch.column("id").to_pylist()):
                    own = prints[texts[i] : texts[i + 1]]
                    length = min(words, len(own))
                    if length:
                        found = np.unique(tx.runs_of(own, length)).view(np.int64)
                        minima = len(found) - -(-len(found) * percent // 100) + 1
                        rows += [(item, length, int(x), len(found), k < minima) for k, x in enumerate(found)]
                columns = list(zip(*rows)) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(columns[0], batch.column("id").type),
                        pa.array(columns[1], pa.int32()),
                        pa.array(columns[2], pa.int64()),
                        pa.array(columns[3], pa.int64()),
                        pa.array(columns[4], pa.bool_()),
                    ],
                    names=["item_id", "length", "shingle", "n", "minimum"],
                )

    kind = items.schema[id_column].dataType.simpleString()
    rows = items.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    return rows.mapInArrow(cut, f"item_id {kind}, length int, shingle bigint, n bigint, minimum boolean")


def slot_map(shingles: DataFrame) -> np.ndarray:
    """A bitmap of the slots that the shingles fall in, of fixed size."""
    slot = F.shiftrightunsigned("shingle", 64 - MAP_BITS)
    words = shingles.select(F.shiftright(slot, 6).alias("word"), F.expr("1L").alias("one"), slot.alias("slot"))
    words = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, cast(slot & 63 as int))")).alias("bits"))
    rows = words.toArrow()
    out = np.zeros(1 << (MAP_BITS - 6), dtype=np.uint64)
    out[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return np.unpackbits(out.view(np.uint8), bitorder="little").view(bool)


def contained_items(
    documents: DataFrame,
    items: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """Pairs of a document and an item of which at least ``percent`` per cent is in it.

    Shingles are runs of ``words`` words, without case and ASCII punctuation.
    Returns ``id_column``, ``item_id``, ``n_shared``, ``n_shingles`` (the item's)
    and ``containment``. Texts and items without words match nothing; repeated
    items count once, under each of their ids. Other columns are ignored.

    Documents are screened by two bitmaps of fixed size, so what is sent to
    every task does not grow; hits are then counted exactly by a join.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "contamination")
    wanted = store_table(
        item_shingles(items, words, percent, item_column, "text").dropDuplicates(["item_id", "shingle"]),
        f"{work}/items",
    )
    lengths = sorted(row.length for row in wanted.select("length").distinct().collect())
    maps = spark.sparkContext.broadcast((slot_map(wanted.where("minimum")), slot_map(wanted)))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minima, every = maps.value
        shift = np.uint64(64 - MAP_BITS)
        for whole in batches:
            for batch, data, bounds in tx.slices(_lower(whole), "text"):
                prints, texts = tx.word_prints(data, bounds, plain=True)
                text_of = tx.owners(texts)
                found = []
                for length in lengths:
                    runs = tx.runs_of(prints, length)
                    text = text_of[: len(runs)]
                    at = np.flatnonzero(every[runs >> shift])
                    at = at[at + length <= texts[1:][text[at]]]
                    found.append((text[at], runs[at]))
                text = np.concatenate([x for x, _ in found]) if found else np.zeros(0, np.int64)
                runs = np.concatenate([x for _, x in found]) if found else np.zeros(0, np.uint64)
                candidate = np.zeros(batch.num_rows, dtype=bool)
                candidate[text[minima[runs >> shift]]] = True
                text, runs = text[candidate[text]], runs[candidate[text]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(text)), tx.signed(runs)], names=["id", "shingle"]
                )

    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = rows.mapInArrow(hits, f"id {kind}, shingle bigint").distinct()
    pairs = (
        found.join(wanted, "shingle")
        .groupBy("id", "item_id", F.col("n").alias("n_shingles"))
        .agg(F.count(F.lit(1)).alias("n_shared"), F.max("minimum").alias("met"))
        .where(F.col("met") & (100 * F.col("n_shared") >= percent * F.col("n_shingles")))
    )
    return pairs.select(
        F.col("id").alias(id_column), "item_id", "n_shared", "n_shingles",
        (F.col("n_shared") / F.col("n_shingles")).alias("containment"),
    )
