"""Restock alerts: tell once when incoming order lines have used up a warehouse's stock.

The stream keeps the units taken since the last count for every warehouse and
product. Its state lives in the checkpoint, the alerts in one folder a
micro-batch. A batch that runs again after a stop replaces its own folder, so an
alert is neither repeated nor lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.session import new_work_dir, store_table
from shelfwise.sources.silver import path_exists

COUNT = ["warehouse_id", "product_id", "counted_on"]
ALERT_SCHEMA = "warehouse_id bigint, product_id bigint, counted_on date, available bigint"


def counted_stock(stock_counts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each pair's latest count and the units available since: counted or delivered later.

    Of several counts on a day the smallest applies. Counts without a result are ignored,
    and repeated rows of a purchase count once.
    """
    latest = F.max(F.struct("counted_on", (-F.col("on_hand")).alias("less"))).alias("latest")
    counts = (
        stock_counts.where("on_hand is not null")
        .groupBy("warehouse_id", "product_id")
        .agg(latest)
        .select("warehouse_id", "product_id", "latest.counted_on", (-F.col("latest.less")).cast("bigint").alias("on_hand"))
    )
    delivered = (
        purchases.dropDuplicates(["purchase_id"])
        .join(counts, ["warehouse_id", "product_id"])
        .where("received_on > counted_on")
        .groupBy("warehouse_id", "product_id")
        .agg(F.sum("quantity").alias("delivered"))
    )
    available = F.col("on_hand") + F.coalesce("delivered", F.lit(0))
    return counts.join(delivered, ["warehouse_id", "product_id"], "left").select(*COUNT, available.alias("available"))


def start_restock_alerts(
    lines: DataFrame,
    shipments: DataFrame,
    stock_counts: DataFrame,
    purchases: DataFrame,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append an alert to ``sink_path`` as soon as a pair's stock is used up.

    Every arriving line takes one unit from the warehouse that shipped its order after the
    count. Only such shipments are stored for the stream to look up. A newer count, given at
    a restart, opens a new watch of its pair. ``sink_path`` belongs to ``checkpoint``: start
    both anew together. Read the alerts with ``read_alerts``.
    """
    spark = lines.sparkSession
    work = new_work_dir(spark, "alerts")
    stock = store_table(counted_stock(stock_counts, purchases), f"{work}/stock")
    since = stock.groupBy("warehouse_id").agg(F.min("counted_on").alias("since"))
    sent = shipments.dropDuplicates(["order_id"]).join(since, "warehouse_id").where("shipped_on > since").drop("since")
    sent = store_table(sent, f"{work}/sent")
    taken = (
        lines.select("order_id", "product_id")
        .join(sent, "order_id")
        .join(stock.select(*COUNT), ["warehouse_id", "product_id"])
        .where("shipped_on > counted_on")
        .groupBy(*COUNT)
        .agg(F.count(F.lit(1)).alias("units"))
    )

    def publish(changed: DataFrame, epoch: int) -> None:
        used_up = changed.join(stock, COUNT).where("units >= available").select(*COUNT, "available")
        if path_exists(spark, sink_path):
            earlier = spark.read.schema(f"{ALERT_SCHEMA}, epoch bigint").parquet(sink_path).where(F.col("epoch") < epoch)
            used_up = used_up.join(earlier, COUNT, "left_anti")
        used_up.write.mode("overwrite").parquet(f"{sink_path}/epoch={epoch}")

    writer = taken.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alerts(spark: SparkSession, sink_path: str) -> DataFrame:
    """All alerts so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(sink_path).select(*COUNT, "available")
