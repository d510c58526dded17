"""Gold, its checks and the dashboard reports against SQL definitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.operators import reports as report_ops
from shelfwise.schemas import SILVER_SCHEMAS
from tests.conftest import assert_same_rows

def test_gold_schema(spark, sf001):
    df = jobs.gold_reorder_status(spark, sf001)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types == {
        "product_id": "bigint",
        "product_name": "string",
        "department": "string",
        "total_units_sold": "bigint",
        "total_times_reordered": "bigint",
        "inventory_status": "string",
    }


def _boundary(spark):
    """Eight products around the default thresholds (small rows built here)."""
    departments = spark.createDataFrame([(1, "dairy")], SILVER_SCHEMAS["departments"])
    products = spark.createDataFrame(
        [
            (1, "p1", 1, 1),
            (2, "p2", 1, 1),
            (3, "p3", 1, 1),
            (4, "p4", 1, 1),
            (5, "p5", 1, 1),
            (6, "p6", 1, 1),
            (7, "p7", 1, 99),
            (8, "p8", 1, None),
        ],
        SILVER_SCHEMAS["products"],
    )
    spec = [(1, 1000, 1, 1), (2, 1001, 1, 1), (3, 5000, 1, 1), (4, 5001, 1, 1),
            (6, 2, 1, None), (7, 3, None, 1), (8, 4, 1, 0)]
    base = spark.createDataFrame(
        [(oid, pid, 1, flag, n) for pid, n, oid, flag in spec],
        "order_id bigint, product_id bigint, add_to_cart_order int, reordered int, n int",
    )
    lines = base.select(
        "order_id", "product_id", "add_to_cart_order", "reordered",
        F.explode(F.sequence(F.lit(1), F.col("n"))).alias("_i"),
    ).drop("_i")
    return lines, products, departments


@pytest.mark.parametrize(
    "name,sql",
    [
        ("gold_threshold_sweep", report_ops.GOLD_THRESHOLD_SWEEP_SQL),
        ("aisle_restock_pressure", report_ops.AISLE_RESTOCK_PRESSURE_SQL),
    ],
)
def test_reports_match_sql(spark, sf01, duck01, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf01), duck01, sql)
