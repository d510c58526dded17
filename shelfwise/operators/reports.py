"""Dashboard and what-if reports over Gold.

All of them aggregate Gold first; the only ordered steps run on results
bounded by the number of statuses or departments, or on a top-n taken with
a per-partition top-k (``orderBy().limit()`` plans as TakeOrderedAndProject).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.status import (
    CRITICAL,
    NORMAL,
    SUFFICIENT,
    inventory_status,
    ratio,
    zero_fill,
)
from shelfwise.operators.dimensions import product_rows
from shelfwise.operators.gold import product_sales

DEFAULT_SWEEP: tuple[tuple[int, int], ...] = ((5000, 1000), (1000, 200), (200, 50))


def reorder_pressure(gold: DataFrame) -> DataFrame:
    """Per status: Gold rows, summed units and reorders, and their ratio."""
    return (
        gold.groupBy("inventory_status")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.sum("total_units_sold").alias("units_sold"),
            F.sum("total_times_reordered").alias("times_reordered"),
        )
        .withColumn("reorder_rate", ratio(F.col("times_reordered"), F.col("units_sold")))
    )


def high_risk_products(gold: DataFrame, n: int = 10) -> DataFrame:
    """The n critical Gold rows with the most reorders; ties to the lower id."""
    order = [
        F.col("total_times_reordered").desc(),
        F.col("product_id").asc(),
        F.col("product_name").asc_nulls_last(),
        F.col("department").asc_nulls_last(),
    ]
    top = gold.where(F.col("inventory_status") == CRITICAL).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id",
        "product_name",
        "department",
        "total_times_reordered",
        "total_units_sold",
    )


def department_priority(gold: DataFrame) -> DataFrame:
    """Status counts and totals per department, ranked by restock pressure."""
    status = F.col("inventory_status")
    per_department = gold.groupBy("department").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(status == CRITICAL).alias("critical"),
        F.count_if(status == NORMAL).alias("normal"),
        F.count_if(status == SUFFICIENT).alias("sufficient"),
        F.sum("total_units_sold").alias("units_sold"),
        F.sum("total_times_reordered").alias("times_reordered"),
    )
    ranking = Window.orderBy(F.col("critical").desc(), F.col("times_reordered").desc())
    return per_department.withColumn("priority_rank", F.rank().over(ranking).cast("int"))


def gold_threshold_sweep(
    order_lines: DataFrame,
    products: DataFrame,
    thresholds: Sequence[tuple[int, int]] = DEFAULT_SWEEP,
) -> DataFrame:
    """Distinct products per status under each (critical, normal) pair.

    Reorders are computed once per product; each product row is then
    classified under every pair in one pass (the pair list is a parameter,
    so the fan-out is fixed) and counted.
    """
    reorders = product_sales(order_lines).select("product_id", "reorders")
    per_product = products.select("product_id").distinct().join(reorders, "product_id", "left")
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).cast("bigint").alias("critical_threshold"),
                F.lit(n).cast("bigint").alias("normal_threshold"),
            )
            for c, n in thresholds
        ]
    )
    classified = per_product.select("reorders", F.explode(pairs).alias("pair")).select(
        "pair.critical_threshold",
        "pair.normal_threshold",
        F.when(F.col("reorders") > F.col("pair.critical_threshold"), F.lit(CRITICAL))
        .when(F.col("reorders") > F.col("pair.normal_threshold"), F.lit(NORMAL))
        .otherwise(F.lit(SUFFICIENT))
        .alias("inventory_status"),
    )
    return classified.groupBy(
        "critical_threshold", "normal_threshold", "inventory_status"
    ).agg(F.count(F.lit(1)).alias("products"))


def gold_status_changes(
    previous_lines: DataFrame,
    current_lines: DataFrame,
    products: DataFrame,
    critical: int = 5000,
    normal: int = 1000,
) -> DataFrame:
    """Products whose restock status differs between two snapshots of the lines."""
    before = product_sales(previous_lines).select(
        "product_id", F.col("reorders").alias("r_before")
    )
    after = product_sales(current_lines).select("product_id", F.col("reorders").alias("r_after"))
    ids = products.select("product_id").distinct()
    both = ids.join(before, "product_id", "left").join(after, "product_id", "left")
    return (
        both.select(
            "product_id",
            inventory_status(F.col("r_before"), critical, normal).alias("status_before"),
            inventory_status(F.col("r_after"), critical, normal).alias("status_after"),
            zero_fill(F.col("r_before")).alias("reorders_before"),
            zero_fill(F.col("r_after")).alias("reorders_after"),
        )
        .where(F.col("status_before") != F.col("status_after"))
    )


GOLD_THRESHOLD_SWEEP_SQL = """
WITH sales AS (SELECT product_id, sum(reordered) AS reorders FROM order_products GROUP BY product_id),
per AS (SELECT p.product_id, s.reorders FROM (SELECT DISTINCT product_id FROM products) p
        LEFT JOIN sales s ON p.product_id = s.product_id),
pairs AS (SELECT * FROM (VALUES (5000, 1000), (1000, 200), (200, 50)) t(c, n))
SELECT CAST(c AS BIGINT) AS critical_threshold, CAST(n AS BIGINT) AS normal_threshold,
       CASE WHEN reorders > c THEN 'Critical Restock' WHEN reorders > n THEN 'Normal Restock'
            ELSE 'Stock Sufficient' END AS inventory_status,
       CAST(count(*) AS BIGINT) AS products
FROM per, pairs GROUP BY 1, 2, 3
"""


def aisle_restock_pressure(
    order_lines: DataFrame, products: DataFrame, critical: int = 5000, normal: int = 1000
) -> DataFrame:
    """Restock pressure per aisle: product counts by status, totals and a rank.

    Each distinct product id counts once, in the aisle of its representative
    row (NULL aisle is one group); its status follows Gold's rules on its
    reorder total. Aisles rank by critical products, then reorders, with
    ties sharing a rank.
    """
    sales = product_sales(order_lines)
    per_product = product_rows(products).select("product_id", "aisle_id").join(sales, "product_id", "left")
    status = inventory_status(F.col("reorders"), critical, normal)
    per_aisle = per_product.groupBy("aisle_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(status == CRITICAL).alias("critical"),
        F.count_if(status == NORMAL).alias("normal"),
        F.count_if(status == SUFFICIENT).alias("sufficient"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.sum("reorders"), F.lit(0)).cast("bigint").alias("times_reordered"),
    )
    ranking = Window.orderBy(F.col("critical").desc(), F.col("times_reordered").desc())
    return per_aisle.withColumn("priority_rank", F.rank().over(ranking).cast("int"))


def aisle_restock_pressure_sql(critical: int = 5000, normal: int = 1000) -> str:
    return f"""
WITH pr AS (SELECT product_id, aisle_id FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST,
             aisle_id NULLS LAST, department_id NULLS LAST) AS rn FROM products) WHERE rn = 1),
s AS (SELECT product_id, count(order_id) AS units, sum(reordered) AS reorders FROM order_products GROUP BY 1),
p AS (SELECT pr.aisle_id, s.units, s.reorders,
             CASE WHEN s.reorders > {critical} THEN 'Critical Restock'
                  WHEN s.reorders > {normal} THEN 'Normal Restock' ELSE 'Stock Sufficient' END AS st
      FROM pr LEFT JOIN s ON pr.product_id = s.product_id),
a AS (SELECT aisle_id, CAST(count(*) AS BIGINT) AS products,
             CAST(count(*) FILTER (WHERE st = 'Critical Restock') AS BIGINT) AS critical,
             CAST(count(*) FILTER (WHERE st = 'Normal Restock') AS BIGINT) AS normal,
             CAST(count(*) FILTER (WHERE st = 'Stock Sufficient') AS BIGINT) AS sufficient,
             CAST(coalesce(sum(units), 0) AS BIGINT) AS units_sold,
             CAST(coalesce(sum(reorders), 0) AS BIGINT) AS times_reordered
      FROM p GROUP BY aisle_id)
SELECT *, CAST(rank() OVER (ORDER BY critical DESC, times_reordered DESC) AS INTEGER) AS priority_rank FROM a
"""


AISLE_RESTOCK_PRESSURE_SQL = aisle_restock_pressure_sql()
