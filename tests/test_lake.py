"""Bronze runs, CSV fidelity, Silver typing, staging and stream restarts.

All inputs are small rows built here; the product names are made up for
the tests, including deliberately awkward ones (quotes, commas, newlines).
"""

from __future__ import annotations

import glob
import os
from shelfwise.schemas import SILVER_SCHEMAS
from shelfwise.sources.silver import read_silver, write_silver
from shelfwise.streaming import incremental

AWKWARD_NAMES = [
    (1, "Tea, green", 5, 1),
    (2, 'Pan 9" round', 5, 1),
    (3, 'Wrap 12", large', 5, 1),
    (4, "Two\nlines", 5, 1),
    (5, " pad ", 5, 1),
    (6, None, 5, 1),
    (7, "", 5, 1),
    (8, "Crème brûlée 中文 Ωμέγα", None, None),
]


def _products(spark):
    return spark.createDataFrame(AWKWARD_NAMES, SILVER_SCHEMAS["products"])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_partitioned_silver_keeps_null_partition(spark, scratch_dir):
    headers = spark.createDataFrame(
        [(1, 1, "prior", 1, 0, 8, None), (2, 1, "prior", 2, None, 9, "7.0"), (3, 2, "train", 1, 0, 10, None)],
        SILVER_SCHEMAS["order_headers"],
    )
    path = f"{scratch_dir}/by_dow"
    write_silver(headers, path, ("order_dow",))
    write_silver(headers.where("order_dow = 0"), path, ("order_dow",))
    assert sorted(n for n in os.listdir(path) if n.startswith("order_dow=")) == ["order_dow=0"]
    write_silver(headers, path, ("order_dow",))
    back = spark.read.schema(SILVER_SCHEMAS["order_headers"]).parquet(path)
    assert sorted(map(tuple, back.select(*headers.columns).collect()), key=repr) == sorted(
        map(tuple, headers.collect()), key=repr)


def test_streaming_gold_survives_restart(spark, scratch_dir):
    products = spark.createDataFrame([(1, "p1", 1, 1), (2, "p2", 1, 2)], SILVER_SCHEMAS["products"])
    departments = spark.createDataFrame([(1, "dairy")], SILVER_SCHEMAS["departments"])
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/gold", f"{scratch_dir}/ckpt"
    schema = SILVER_SCHEMAS["order_products"]

    def land(i, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/chunk={i}")

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(landing)
        incremental.start_gold_refresh(stream, products, departments, out, ckpt).awaitTermination()

    land(0, [(1, 1, 1, 1), (2, 1, 1, 0)])
    run()
    first = {r.product_id: r.total_units_sold for r in read_silver(spark, out).collect()}
    assert first == {1: 2, 2: 0}
    land(1, [(3, 1, 1, 1), (3, 2, 2, None)])
    run()
    final = {r.product_id: (r.total_units_sold, r.total_times_reordered, r.department)
             for r in read_silver(spark, out).collect()}
    assert final == {1: (3, 2, "dairy"), 2: (1, 0, None)}


def _landing_stream(spark, landing):
    return (
        spark.readStream.schema(SILVER_SCHEMAS["order_products"])
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def test_line_dedup_and_counters_survive_restart(spark, scratch_dir):
    schema = SILVER_SCHEMAS["order_products"]
    products = spark.createDataFrame([(1, "p1", 1, 1)], SILVER_SCHEMAS["products"])
    landing = f"{scratch_dir}/landing"
    batches = [
        [(1, 1, 1, 1), (1, 1, 1, 1), (None, 1, 2, None)],
        [(1, 1, 1, 1), (2, 7, 1, 3), (None, 1, 2, None)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/chunk={i}")
        incremental.start_line_dedup(
            _landing_stream(spark, landing), f"{scratch_dir}/dedup", f"{scratch_dir}/dedup_ckpt"
        ).awaitTermination()
        incremental.start_quality_monitor(
            _landing_stream(spark, landing), products, f"{scratch_dir}/monitor", f"{scratch_dir}/monitor_ckpt"
        ).awaitTermination()
    # Every distinct line is remembered: on disk, and for this query alone.
    with open(f"{scratch_dir}/dedup_ckpt/offsets/0") as log:
        assert incremental.ROCKSDB in log.read()
    assert spark.conf.get(incremental.STATE_PROVIDER) != incremental.ROCKSDB
    emitted = sorted(map(tuple, spark.read.schema(schema).parquet(f"{scratch_dir}/dedup").collect()), key=repr)
    assert emitted == sorted([(1, 1, 1, 1), (None, 1, 2, None), (2, 7, 1, 3)], key=repr)
    (counts,) = read_silver(spark, f"{scratch_dir}/monitor").collect()
    assert tuple(counts) == (6, 2, 0, 2, 1, 1)


def _lines(spark, order_id):
    return spark.createDataFrame([(order_id, 1, 1, 1)], SILVER_SCHEMAS["order_products"])
