"""Structured Streaming jobs over arriving order lines.

Each job reads order lines as a stream (any streaming DataFrame with the
order-line columns, for example a Parquet file source), keeps its running
state in the checkpoint location, and publishes its current result after
every micro-batch. Progress and state live in the checkpoint, so a stopped
query restarted on the same checkpoint resumes without counting a line
twice or losing one.

Running totals are kept by Spark's streaming aggregation state store, in the
executors' memory. Deduplication holds every distinct line, so its state is
kept on disk by the RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.status import DEFAULT_CRITICAL, DEFAULT_NORMAL, inventory_status, zero_fill
from shelfwise.operators.common import unique_orders
from shelfwise.operators.gold import product_info
from shelfwise.session import checkpoint_dir
from shelfwise.sources.silver import write_silver

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _trigger(writer, available_now: bool, processing_time: str | None):
    """Run what is available and stop, or keep running on an interval."""
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=True) if available_now else writer


def _start(
    result: DataFrame, mode: str, checkpoint: str, publish, available_now: bool,
    processing_time: str | None = None,
) -> StreamingQuery:
    writer = (
        result.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _trigger(writer, available_now, processing_time).start()


def start_gold_refresh(
    lines: DataFrame,
    products: DataFrame,
    departments: DataFrame,
    gold_path: str,
    checkpoint: str,
    critical: int = DEFAULT_CRITICAL,
    normal: int = DEFAULT_NORMAL,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep Gold current as lines arrive.

    Per-product totals are a streaming aggregation (state bounded by the
    number of distinct product ids). After every batch the full totals are
    joined to the static product and department dimensions and Gold at
    ``gold_path`` is replaced, so it always equals Gold over the lines
    consumed so far.
    """
    totals = lines.groupBy("product_id").agg(
        F.count("order_id").alias("units"), F.sum("reordered").alias("reorders")
    )
    info = product_info(products, departments)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        gold = info.join(batch, "product_id", "left").select(
            "product_id",
            "product_name",
            "department",
            zero_fill(F.col("units")).alias("total_units_sold"),
            zero_fill(F.col("reorders")).alias("total_times_reordered"),
            inventory_status(F.col("reorders"), critical, normal).alias("inventory_status"),
        )
        write_silver(gold, gold_path)

    return _start(totals, "complete", checkpoint, publish, available_now, processing_time)


def start_line_dedup(
    lines: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Emit each distinct line once, appended to a Parquet sink.

    The state holds every distinct line seen (NULL equals NULL), on disk; the
    file sink's commit log makes the appends exactly-once across restarts. A
    checkpoint keeps the kind of state that it was begun with.
    """
    distinct = lines.dropDuplicates()
    writer = (
        distinct.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
    )
    conf = lines.sparkSession.conf
    before = conf.get(STATE_PROVIDER)
    conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        return _trigger(writer, available_now, processing_time).start()
    finally:
        conf.set(STATE_PROVIDER, before)


def quality_counters(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Cumulative data-quality counts over the lines (stream or batch)."""
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    flagged = lines.join(known, "product_id", "left")
    flag = F.col("reordered")
    return flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_id"),
        F.count_if(F.col("product_id").isNull()).alias("null_product_id"),
        F.count_if(flag.isNull()).alias("null_reordered"),
        F.count_if(F.col("product_id").isNotNull() & F.col("_known").isNull()).alias("unknown_product"),
        F.count_if(flag.isNotNull() & ~flag.isin(0, 1)).alias("bad_flag"),
    )


def start_quality_monitor(
    lines: DataFrame, products: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running counters, replaced at ``sink_path`` after every batch."""

    def publish(batch: DataFrame, epoch_id: int) -> None:
        write_silver(batch.coalesce(1), sink_path)

    return _start(
        quality_counters(lines, products), "complete", checkpoint, publish, available_now, processing_time
    )


def hourly_demand(lines: DataFrame, order_headers: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Lines and reorders per (day of week, hour) of their order; unmatched apart."""
    orders = order_headers if deduplicated else unique_orders(order_headers)
    orders = orders.select("order_id", "order_dow", "order_hour_of_day").withColumn("matched", F.lit(True))
    joined = lines.join(orders, "order_id", "left")
    matched = F.coalesce(F.col("matched"), F.lit(False))
    return joined.groupBy(
        F.when(matched, F.col("order_dow")).alias("order_dow"),
        F.when(matched, F.col("order_hour_of_day")).alias("order_hour_of_day"),
        matched.alias("matched"),
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum("reordered").alias("reorders"))


def start_hourly_demand(
    lines: DataFrame,
    order_headers: DataFrame,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Live demand by day and hour, replaced at ``sink_path`` after every batch.

    The static headers are reduced to one row per order once, and that copy
    is checkpointed to the shared folder, so micro-batches join against the
    stored copy instead of deduplicating every header again.
    """
    checkpoint_dir(lines.sparkSession)
    orders = unique_orders(order_headers).select("order_id", "order_dow", "order_hour_of_day").checkpoint()

    def publish(batch: DataFrame, epoch_id: int) -> None:
        write_silver(batch, sink_path)

    return _start(
        hourly_demand(lines, orders, deduplicated=True), "complete", checkpoint, publish,
        available_now, processing_time,
    )
