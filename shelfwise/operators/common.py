"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.status import ratio
from shelfwise.functions.text import normalized_label

# Rows emitted per task when a counted row is expanded back into copies.
REPEAT_CHUNK = 100_000


def unique_orders(order_headers: DataFrame) -> DataFrame:
    """One row per order_id. Rows sharing an order_id are exact copies."""
    return order_headers.dropDuplicates(["order_id"])


def with_eval_label(orders: DataFrame) -> DataFrame:
    return orders.withColumn("eval_set", normalized_label(F.col("eval_set")))


def flag_totals(flag: str = "reordered") -> list[Column]:
    """Line count, flag sum and flag count: enough to combine rates later."""
    return [
        F.count(F.lit(1)).alias("lines"),
        F.sum(flag).alias("reorders"),
        F.count(flag).alias("flags"),
    ]


def combine_flag_totals() -> list[Column]:
    return [
        F.sum("lines").alias("lines"),
        F.sum("reorders").alias("reorders"),
        F.sum("flags").alias("flags"),
    ]


def reorder_rate() -> Column:
    """Sum of non-NULL flags over their number; NULL when there are none."""
    return ratio(F.col("reorders"), F.col("flags")).alias("reorder_rate")


def repeat_rows(df: DataFrame, count_col: str, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Expand each row into ``count_col`` copies, dropping the count column.

    Copies are produced in two steps: each row first becomes one row per
    chunk of at most ``chunk`` copies, the chunks are spread over tasks, and
    only then are the copies generated. A row with a huge multiplicity is
    therefore expanded by many tasks rather than one.
    """
    n = F.col(count_col)
    chunks = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("bigint")))
    )
    sized = chunks.withColumn(
        "_copies", F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * chunk)
    ).repartition(F.col("_chunk"), *[F.col(c) for c in df.columns if c != count_col])
    out = sized.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return out.drop("_chunk", "_copies", "_i", count_col)
