"""Restock alerts on small built rows: two orders of arrival, a stop, and a batch that runs twice."""

from __future__ import annotations

import os
from datetime import date

import pytest

from shelfwise.schemas import SILVER_SCHEMAS
from shelfwise.streaming.alerts import counted_stock, read_alerts, start_restock_alerts

COUNTED, LATER = date(2026, 3, 10), date(2026, 3, 20)
# Order 100 + n is sent by warehouse 7 after the count, 200 by warehouse 8, 300 before the count.
LINES = [(100 + n, 1, 1, 0) for n in range(4)] + [(100, 2, 1, 0), (200, 1, 1, 0), (300, 3, 1, 0), (101, 4, 1, 0), (None, 1, 1, 0), (999, 1, 1, 0)]
WANT = [(7, 1, COUNTED, 3), (7, 4, COUNTED, 0)]


@pytest.fixture()
def static(spark):
    sent = [(100 + n, 7, LATER) for n in range(4)] * 2 + [(200, 8, LATER), (300, 7, COUNTED), (400, 7, None)]
    counts = [(7, 1, date(2026, 2, 1), 0), (7, 1, COUNTED, 1), (7, 1, COUNTED, 9), (7, 1, LATER, None),
              (7, 2, COUNTED, 2), (7, 3, COUNTED, 1), (7, 4, COUNTED, 0), (8, 1, COUNTED, 2), (8, 2, COUNTED, 0)]
    bought = [(1, 7, 1, 2, COUNTED, LATER), (1, 7, 1, 2, COUNTED, LATER), (2, 7, 1, 50, COUNTED, COUNTED), (3, 7, 1, 50, COUNTED, None), (4, 7, 1, None, COUNTED, LATER)]
    return (
        spark.createDataFrame(sent, "order_id bigint, warehouse_id bigint, shipped_on date"),
        spark.createDataFrame(counts, "warehouse_id bigint, product_id bigint, counted_on date, on_hand int"),
        spark.createDataFrame(
            bought, "purchase_id bigint, warehouse_id bigint, product_id bigint, quantity int, ordered_on date, received_on date"
        ),
    )


def test_stock_since_the_latest_count(static):
    _, counts, purchases = static
    found = {(r.warehouse_id, r.product_id): r.available for r in counted_stock(counts, purchases).collect()}
    assert found == {(7, 1): 3, (7, 2): 2, (7, 3): 1, (7, 4): 0, (8, 1): 2, (8, 2): 0}


@pytest.mark.parametrize("backwards", [False, True])
def test_each_alert_comes_once(spark, scratch_dir, static, backwards):
    landing, sink, checkpoint = (f"{scratch_dir}/{x}" for x in ("landing", "alerts", "checkpoint"))
    schema = SILVER_SCHEMAS["order_products"]

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(landing)
        start_restock_alerts(stream, *static, sink, checkpoint).awaitTermination()
        return sorted(map(tuple, read_alerts(spark, sink).collect()))

    ordered = LINES[::-1] if backwards else LINES
    for k in range(0, len(ordered), 5):
        spark.createDataFrame(ordered[k : k + 5], schema).coalesce(1).write.parquet(f"{landing}/part={k}")
        found = run()
    assert found == WANT
    # The last batch's commit is lost, as after a stop: it runs again.
    commits = sorted((x for x in os.listdir(f"{checkpoint}/commits") if x.isdigit()), key=int)
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    os.remove(f"{checkpoint}/commits/.{commits[-1]}.crc")
    assert run() == WANT
    spark.createDataFrame(LINES[:4], schema).coalesce(1).write.parquet(f"{landing}/part=more")
    assert run() == WANT


def test_alerts_of_a_batch_are_found_in_several_tasks(spark, scratch_dir):
    """The stream's totals are not drawn together into one task for the sake of one file."""
    landing, sink = f"{scratch_dir}/landing", f"{scratch_dir}/alerts"
    lines = spark.range(200).selectExpr("id as order_id", "id as product_id", "1 as add_to_cart_order", "0 as reordered")
    lines.coalesce(1).write.parquet(landing)
    sent = spark.range(200).selectExpr("id as order_id", "7L as warehouse_id", "date'2026-03-20' as shipped_on")
    counts = spark.range(200).selectExpr("7L as warehouse_id", "id as product_id", "date'2026-03-10' as counted_on", "1 as on_hand")
    bought = "purchase_id bigint, warehouse_id bigint, product_id bigint, quantity int, ordered_on date, received_on date"
    stream = spark.readStream.schema(SILVER_SCHEMAS["order_products"]).parquet(landing)
    start_restock_alerts(stream, sent, counts, spark.createDataFrame([], bought), sink, f"{scratch_dir}/checkpoint").awaitTermination()
    assert read_alerts(spark, sink).count() == 200
    assert len([x for x in os.listdir(f"{sink}/epoch=0") if x.endswith(".parquet")]) > 1
