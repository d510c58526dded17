"""Loading purchases batch by batch, on small built rows."""

from __future__ import annotations

import itertools
import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import purchases

SCHEMA = "batch string, purchase_id bigint, warehouse_id bigint, product_id bigint, quantity int, ordered_on date, received_on date"
JAN, FEB, MAR = date(2026, 1, 20), date(2026, 2, 3), date(2026, 3, 1)
CHANGES = [
    ("2026-01", 1, 7, 1, 5, JAN, None), ("2026-01", 2, 7, 1, 5, JAN, None), ("2026-01", 1, 7, 1, 5, JAN, None),
    ("2026-02", 1, 7, 1, 5, JAN, FEB), ("2026-02", 3, 8, None, None, FEB, None), ("2026-02", None, 8, 1, 1, FEB, None),
    # A late report of an order whose delivery is known already.
    ("2026-03", 1, 7, 1, 5, JAN, None), ("2026-03", 3, 8, None, None, FEB, MAR),
]
WANT = [(1, 7, 1, 5, JAN, FEB), (2, 7, 1, 5, JAN, None), (3, 8, None, None, FEB, MAR)]


@pytest.fixture()
def changes(spark):
    return spark.createDataFrame(CHANGES, SCHEMA)


def _held(spark, root):
    return sorted(map(tuple, purchases.read_purchases(spark, root).collect()))


def test_new_batches_are_loaded_once(spark, scratch_dir, changes):
    report = purchases.load_new_batches(spark, changes.where("batch < '2026-02'"), scratch_dir)
    assert [tuple(r) for r in report.collect()] == [("2026-01", 2, 0)]
    report = purchases.load_new_batches(spark, changes, scratch_dir)
    assert sorted(map(tuple, report.collect())) == [("2026-01", 2, 0), ("2026-02", 1, 1), ("2026-03", 0, 1)]
    assert _held(spark, scratch_dir) == WANT
    before = {x: os.stat(f"{scratch_dir}/purchase_orders/{x}").st_mtime_ns for x in os.listdir(f"{scratch_dir}/purchase_orders")}
    assert purchases.load_new_batches(spark, changes, scratch_dir).count() == 3
    assert before == {x: os.stat(f"{scratch_dir}/purchase_orders/{x}").st_mtime_ns for x in before}
    assert os.listdir(f"{scratch_dir}/loads") == []


def test_order_and_repeats_do_not_matter(spark, scratch_dir, changes):
    for n, order in enumerate(itertools.permutations(["2026-01", "2026-02", "2026-03"])):
        for batch in [*order, order[0]]:
            purchases.load_batch(spark, changes.where(F.col("batch") == batch), f"{scratch_dir}/{n}", batch)
        assert _held(spark, f"{scratch_dir}/{n}") == WANT


def test_only_touched_months_are_written(spark, scratch_dir, changes):
    purchases.load_new_batches(spark, changes, scratch_dir)
    table = f"{scratch_dir}/purchase_orders"
    files = {month: set(os.listdir(f"{table}/{month}")) for month in os.listdir(table) if month.startswith("ordered_month")}
    more = spark.createDataFrame([("2026-04", 3, 8, None, None, FEB, MAR), ("2026-04", 9, 8, 1, 1, FEB, None)], SCHEMA)
    purchases.load_new_batches(spark, more, scratch_dir)
    assert files["ordered_month=2026-01"] == set(os.listdir(f"{table}/ordered_month=2026-01"))
    assert files["ordered_month=2026-02"] != set(os.listdir(f"{table}/ordered_month=2026-02"))


@pytest.mark.parametrize("stop", ["before staging ends", "while months are replaced"])
@pytest.mark.parametrize("following", ["2026-02", "2026-03"])
def test_stopped_load_is_completed(spark, scratch_dir, changes, stop, following):
    purchases.load_new_batches(spark, changes.where("batch = '2026-01'"), scratch_dir)
    staging, table = f"{scratch_dir}/loads/1-2026-02", f"{scratch_dir}/purchase_orders"
    purchases.merge_changes(purchases._read(spark, scratch_dir), changes.where("batch = '2026-02'")).write.parquet(staging)
    if stop == "before staging ends":
        os.remove(f"{staging}/_SUCCESS")
    else:
        # The old month is gone and the new one has not come.
        os.rename(f"{table}/ordered_month=2026-01", f"{scratch_dir}/lost")
    for batch in (following, "2026-03", "2026-02"):
        purchases.load_batch(spark, changes.where(F.col("batch") == batch), scratch_dir, batch)
    assert _held(spark, scratch_dir) == WANT
    report = {r.batch: (r.rows_added, r.rows_replaced) for r in purchases.load_report(spark, scratch_dir).collect()}
    assert sum(added for added, _ in report.values()) == 3
