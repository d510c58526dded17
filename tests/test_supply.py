"""Restocking from shipments, purchases and counts, on small built rows."""

from __future__ import annotations

import math
from datetime import date, timedelta

from shelfwise.operators.supply import STOCK_SHRINKAGE_SQL, reorder_point_by_department_lead_times, replenishment_plan, stock_shrinkage
from shelfwise.schemas import SILVER_SCHEMAS
from shelfwise.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_views

AS_OF = date(2026, 3, 31)


def _day(back: int) -> date:
    return AS_OF - timedelta(days=back)


def _tables(spark):
    lines = spark.createDataFrame(
        [(1, 10, 1, 0), (1, 10, 1, 0), (2, 10, 1, 0), (3, 10, 1, 0), (4, 20, 1, 0), (5, 10, 1, 0), (None, 10, 1, 0)],
        SILVER_SCHEMAS["order_products"],
    )
    shipments = spark.createDataFrame(
        [(1, 7, _day(0)), (1, 7, _day(0)), (2, 7, _day(5)), (3, 7, _day(10)), (4, 7, None), (5, 7, _day(200))],
        "order_id bigint, warehouse_id bigint, shipped_on date",
    )
    purchases = spark.createDataFrame(
        [(1, 7, 10, 50, _day(9), _day(5)), (1, 7, 10, 50, _day(9), _day(5)), (2, 8, 10, 9, _day(30), _day(28)),
         (3, 7, 10, 6, _day(1), None), (4, 7, 10, None, _day(2), None), (5, 7, 10, 3, _day(1), _day(3))],
        "purchase_id bigint, warehouse_id bigint, product_id bigint, quantity int, ordered_on date, received_on date",
    )
    return lines, shipments, purchases


def test_plan_carries_the_latest_count_forward(spark):
    lines, shipments, purchases = _tables(spark)
    counts = spark.createDataFrame(
        [(7, 10, _day(20), 99), (7, 10, _day(6), 5), (7, 10, _day(6), 4), (7, 10, _day(1), None), (7, 20, _day(3), 2)],
        "warehouse_id bigint, product_id bigint, counted_on date, on_hand int",
    )
    got = {r.product_id: r for r in replenishment_plan(counts, purchases, shipments, lines).collect()}
    # 4 counted, 50 and 3 received after that day, 3 lines shipped after it
    assert (got[10].stock, got[10].on_order) == (54, 6)
    mean, spread = 4 / 90, math.sqrt((4 + 1 + 1) / 90 - (4 / 90) ** 2)
    point = mean * 3 + 1.645 * math.sqrt(3 * spread**2 + mean**2 * 1)  # lead times of 4 and 2 days
    assert math.isclose(got[10].reorder_point, point) and got[10].shortfall == 0
    assert tuple(got[20])[2:] == (2, 0, None, None)


def test_department_uses_its_own_lead_times(spark):
    lines, shipments, purchases = _tables(spark)
    products = spark.createDataFrame([(10, "b", 1, 1), (10, None, 1, 2), (20, "c", 1, None)], SILVER_SCHEMAS["products"])
    (row,) = reorder_point_by_department_lead_times(lines, shipments, products, purchases).collect()
    assert row.department_id == 1 and math.isclose(row.daily_demand, 4 / 90) and row.lead_time_days == 3
    (bare,) = reorder_point_by_department_lead_times(lines, shipments, products, purchases.limit(0)).collect()
    assert tuple(bare)[2:] == (None, None, None)


def test_shrinkage_is_what_nothing_explains(spark):
    lines, shipments, purchases = _tables(spark)
    # 60 units 10 days ago, 53 delivered and 3 lines shipped since.
    counts = [(7, 10, _day(10), 60), (7, 10, _day(10), 70), (7, 10, _day(7), None), (7, 10, _day(0), 103), (7, 20, _day(3), 2), (8, 10, _day(40), 1), (8, 10, _day(28), 12)]
    counts = spark.createDataFrame(counts, "warehouse_id bigint, product_id bigint, counted_on date, on_hand int")
    found = {r.warehouse_id: tuple(r)[2:] for r in stock_shrinkage(counts, purchases, shipments, lines).collect()}
    assert found == {7: (_day(10), _day(0), 53, 3, 7), 8: (_day(40), _day(28), 9, 0, -2)}


def test_shrinkage_matches_sql(spark, sf01):
    names = ("stock_counts", "purchase_orders", "order_shipments", "order_products")
    found = stock_shrinkage(*(read_table(spark, sf01, name) for name in names))
    assert_same_rows(found, duck_views(sf01, names), STOCK_SHRINKAGE_SQL)
