"""Exact duplicates, found batch by batch against immutable snapshots.

A snapshot holds one row for every different text so far, in buckets, and a
static filter for each bucket. The digests of a new batch are grouped among
themselves, screened by the filters, and only those that pass are looked up in
the exact buckets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import fuse
from shelfwise.llm.text import SEPARATORS
from shelfwise.session import new_work_dir, store_table

# Different texts in a bucket, on average.
BUCKET_TEXTS = 50_000


def digests(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``digest`` (SHA-256 without white space), its ``n_bytes`` and ``n_points``.

    ``n_points`` are the code points of the original text. NULL counts as empty.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("")
            sums, sizes = [], []
            for text in texts.cast(pa.large_binary()):
                solid = text.as_py().translate(None, SEPARATORS)
                sums.append(hashlib.sha256(solid).digest())
                sizes.append(len(solid))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(sums, pa.binary()),
                    pa.array(sizes, pa.int64()),
                    pc.utf8_length(texts).cast(pa.int64()),
                ],
                names=["id", "digest", "n_bytes", "n_points"],
            )

    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(digest, f"id {kind}, digest binary, n_bytes bigint, n_points bigint")


def _key() -> Column:
    return F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("bigint")


def distinct_texts(rows: DataFrame) -> DataFrame:
    """One row per text: ``best`` (most code points, then smallest id) and ``copies``."""
    best = F.min(F.struct((-F.col("n_points")).alias("less"), "id")).alias("best")
    return rows.groupBy("digest", "n_bytes").agg(best, F.count(F.lit(1)).alias("copies"))


def bucket_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """A static filter of the keys in each bucket of a snapshot."""

    def build(table: pa.Table) -> pa.Table:
        keys = np.unique(table.column("key").to_numpy()).astype(np.uint64)
        return pa.table({"bucket": table.column("bucket")[:1], "filter": pa.array([fuse.build(keys)], pa.binary())})

    keyed = snapshot.select(_key().alias("key")).select(F.pmod("key", F.lit(buckets)).alias("bucket"), "key")
    return keyed.groupBy("bucket").applyInArrow(build, "bucket bigint, filter binary")


def screen(texts: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """``digest`` and ``n_bytes`` of the texts that a snapshot may hold."""

    def passing(table: pa.Table, held: pa.Table) -> pa.Table:
        if not held.num_rows or not table.num_rows:
            return table.slice(0, 0).select(["digest", "n_bytes"])
        keys = table.column("key").to_numpy().astype(np.uint64)
        return table.filter(pa.array(fuse.contains(held.column("filter")[0].as_py(), keys))).select(["digest", "n_bytes"])

    keyed = texts.select("digest", "n_bytes", _key().alias("key")).withColumn("bucket", F.pmod("key", F.lit(buckets)))
    return (
        keyed.groupBy("bucket")
        .cogroup(filters.groupBy("bucket"))
        .applyInArrow(passing, "digest binary, n_bytes bigint")
    )


def add_batch(snapshot: DataFrame, batch: DataFrame, work: str) -> DataFrame:
    """The next snapshot, from the last one and the different texts of a new batch."""
    buckets = snapshot.count() // BUCKET_TEXTS + 1
    filters = store_table(bucket_filters(snapshot, buckets), f"{work}/filters")
    same = ["digest", "n_bytes"]
    known = screen(batch, filters, buckets).join(snapshot.select(*same), same)
    known = store_table(known, f"{work}/known")
    again = batch.join(known, same).select(*same, F.col("best").alias("new_best"), F.col("copies").alias("new_copies"))
    merged = snapshot.join(again, same, "left").select(
        *same,
        F.least("best", "new_best").alias("best"),
        (F.col("copies") + F.coalesce("new_copies", F.lit(0))).alias("copies"),
    )
    return store_table(merged.unionByName(batch.join(known, same, "left_anti")), f"{work}/snapshot")


def exact_groups(documents: DataFrame, batches: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document with the copy of its text that stays.

    Texts are equal when their bytes are, white space aside; the comparison is
    by SHA-256 and length, which stand for the bytes. The copy with the most
    code points stays, then the one with the smallest id. The documents arrive in
    ``batches`` parts by their id's hash. Returns ``id_column``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``; other columns are ignored.
    NULL counts as an empty text. Ids must be unique and not NULL.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "exact")
    rows = store_table(digests(documents, id_column, text_column), f"{work}/digests")
    parts = [
        store_table(distinct_texts(rows.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == i)), f"{work}/{i}/batch")
        for i in range(batches)
    ]
    texts = reduce(lambda held, i: add_batch(held, parts[i], f"{work}/{i}"), range(1, batches), parts[0])
    return rows.join(texts, ["digest", "n_bytes"]).select(
        F.col("id").alias(id_column),
        F.col("best.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("id") == F.col("best.id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
