"""Dealing documents to shards along a Hilbert curve over their metadata.

Documents that are alike in several dimensions are near each other on the
curve. Each shard is a run of it, so its files cover a small part of every
dimension, and a filter on any of them can skip most files.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import new_work_dir, store_table


def hilbert_index(levels: tuple[int, ...], bits: int) -> int:
    """Place on the Hilbert curve of a cell, given its level in each dimension.

    From the highest bit down, the quadrant entered so far decides how the
    remaining bits are reflected or exchanged; a Gray code then orders them.
    """
    x, n = list(levels), len(levels)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(n):
            if x[i] >> bit & 1:
                x[0] ^= below
            else:
                swapped = (x[0] ^ x[i]) & below
                x[0] ^= swapped
                x[i] ^= swapped
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips = 0
    for bit in range(bits - 1, 0, -1):
        if x[-1] >> bit & 1:
            flips ^= (1 << bit) - 1
    place = 0
    for bit in range(bits - 1, -1, -1):
        for value in x:
            place = place << 1 | (value ^ flips) >> bit & 1
    return place


def ordered_number(column: Column) -> Column:
    """A whole number that keeps the order of texts, from their first seven bytes."""
    start = F.rpad(F.hex(F.substring(column.cast("binary"), 1, 7)), 14, "0")
    return F.conv(start, 16, 10).cast("bigint")


def place_documents(
    documents: DataFrame, dimensions: dict[str, Column], shards: int, bits: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id_column``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    ``dimensions`` are numeric columns. Each is cut at its quantiles into
    ``2 ** bits`` levels (NULL is in the lowest). Shards are runs of equal numbers
    of documents, at most one apart; ``slot`` counts from 0 within a shard. Equal
    texts with the same metadata are next to each other. ``size`` is the text's
    UTF-8 length plus 8 for the id; a NULL text counts as empty. Ids must be unique.

    Ranks come from a range-partitioned sort: one running sum over the sizes of
    its partitions, not over rows.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "shards")
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = documents.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        *[column.cast("double").alias(f"level_{i}") for i, column in enumerate(dimensions.values())],
    )
    rows = store_table(rows, f"{work}/metadata")
    names = [f"level_{i}" for i in range(len(dimensions))]
    parts = 1 << bits
    cuts = rows.agg(*[F.percentile_approx(x, [k / parts for k in range(1, parts)], 10_000).alias(x) for x in names]).first()
    cell = F.lit(0)
    for name in names:
        above = [F.when(F.col(name) > cut, 1).otherwise(0) for cut in cuts[name] or []]
        cell = cell * parts + sum(above, F.lit(0))
    curve = [(i, hilbert_index(x, bits)) for i, x in enumerate(itertools.product(range(parts), repeat=len(names)))]
    curve = F.broadcast(spark.createDataFrame(curve, "cell int, curve int"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        rows.withColumn("cell", cell)
        .join(curve, "cell")
        .select("id", "size", "text_crc32", "curve")
        .repartitionByRange(partitions, "curve", "text_crc32", "id")
        .sortWithinPartitions("curve", "text_crc32", "id")
        .withColumn("place", F.monotonically_increasing_id())
    )
    ordered = store_table(ordered, f"{work}/ordered").withColumn("part", F.shiftright("place", 33))
    sizes = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    offsets = sizes.select("part", before.alias("before"))
    total = max(1, ordered.count())
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    return (
        ordered.join(offsets, "part")
        .withColumn("rank", rank)
        .withColumn("shard", F.expr(f"cast(rank * {shards} div {total} as int)"))
        .withColumn("slot", F.expr(f"rank - (shard * {total}L + {shards - 1}) div {shards}"))
        .select(F.col("id").alias(id_column), "size", "text_crc32", "shard", "slot")
    )


def write_shards(documents: DataFrame, placed: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write the documents in their shards' folders, in slot order."""
    rows = documents.join(placed.select(id_column, "shard", "slot"), id_column)
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy("shard").parquet(path)
