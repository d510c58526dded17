"""Reorder rates, cart positions and basket shapes.

The fact table is first reduced per product (or per order) with partial
aggregation, so hot products collapse inside each task before any shuffle;
only those small per-key totals are joined to the product dimension and
rolled up further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import day_gap
from shelfwise.operators.common import (
    combine_flag_totals,
    flag_totals,
    reorder_rate,
    unique_orders,
)
from shelfwise.operators.dimensions import department_names, product_rows


def per_product_totals(order_lines: DataFrame) -> DataFrame:
    """product_id (NULL a group), lines, reorders, flags."""
    return order_lines.groupBy("product_id").agg(*flag_totals())


def _with_product_attrs(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per-product totals with the product's row (NULL attributes if unknown)."""
    return per_product_totals(order_lines).join(product_rows(products), "product_id", "left")


def product_reorder_rate(order_lines: DataFrame) -> DataFrame:
    return (
        per_product_totals(order_lines)
        .where(F.col("product_id").isNotNull())
        .select("product_id", "lines", "reorders", reorder_rate())
    )


def department_reorder_rate(
    order_lines: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    per_department = (
        _with_product_attrs(order_lines, products)
        .groupBy("department_id")
        .agg(*combine_flag_totals())
    )
    return per_department.join(department_names(departments), "department_id", "left").select(
        "department_id", "department", "lines", "reorders", reorder_rate()
    )


def aisle_reorder_rate(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    return (
        _with_product_attrs(order_lines, products)
        .groupBy("aisle_id")
        .agg(*combine_flag_totals(), F.count("product_id").alias("products"))
        .select("aisle_id", "lines", "products", "reorders", reorder_rate())
    )


def units_rollup_department_aisle(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and reorders by (department, aisle), by department, and in total.

    ``rollup`` marks subtotal rows with grouping ids, so NULL data values
    stay distinct from the subtotal levels.
    """
    rolled = (
        _with_product_attrs(order_lines, products)
        .rollup("department_id", "aisle_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("reorders").alias("reorders"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("department_aisle"))
        .when(F.col("_gid") == 1, F.lit("department"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("level"), "department_id", "aisle_id", "lines", "reorders")


def cart_position_reorder_rate(order_lines: DataFrame) -> DataFrame:
    return (
        order_lines.where(F.col("add_to_cart_order").isNotNull())
        .groupBy("add_to_cart_order")
        .agg(*flag_totals())
        .select("add_to_cart_order", "lines", "reorders", reorder_rate())
    )


def product_mean_cart_position(order_lines: DataFrame) -> DataFrame:
    position = F.col("add_to_cart_order")
    return (
        order_lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg(position).alias("mean_position"),
            F.count_if(position == 1).alias("_first"),
            F.count(position).alias("_positions"),
        )
        .select(
            "product_id",
            "lines",
            "mean_position",
            F.try_divide(F.col("_first").cast("double"), F.col("_positions").cast("double")).alias(
                "first_share"
            ),
        )
    )


def top_products_per_department(
    order_lines: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """The k products with most lines in each department, ties to the lower id."""
    lines = (
        order_lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    candidates = product_rows(products).where(F.col("department_id").isNotNull()).join(
        lines, "product_id"
    )
    w = Window.partitionBy("department_id").orderBy(F.col("lines").desc(), F.col("product_id"))
    return (
        candidates.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("department_id", "rank", "product_id", "lines")
    )


def basket_sizes(order_lines: DataFrame) -> DataFrame:
    """order_id and basket_size (its rows, repeats counted) for non-NULL ids."""
    return (
        order_lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("basket_size"))
    )


def basket_size_distribution(order_lines: DataFrame) -> DataFrame:
    return basket_sizes(order_lines).groupBy("basket_size").agg(F.count(F.lit(1)).alias("orders"))


def basket_department_mix(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distribution of orders by the number of departments their lines span.

    Lines are first reduced to distinct (order, product) pairs; the product
    dimension is joined to those, then (order, department) pairs are made
    distinct and counted per order.
    """
    pairs = (
        order_lines.where(F.col("order_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )
    with_dept = pairs.join(
        product_rows(products).select("product_id", "department_id"), "product_id", "left"
    )
    per_order = with_dept.groupBy("order_id").agg(
        F.count_distinct("department_id").alias("departments")
    )
    return per_order.groupBy("departments").agg(F.count(F.lit(1)).alias("orders"))


def reorder_rate_by_gap(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Reorder rate of lines grouped by their order's day gap (NULL: no gap)."""
    per_order = (
        order_lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(*flag_totals())
    )
    gaps = unique_orders(order_headers).select(
        "order_id", day_gap(F.col("days_since_prior_order")).alias("days")
    )
    return (
        per_order.join(gaps, "order_id")
        .groupBy("days")
        .agg(F.count(F.lit(1)).alias("orders"), *combine_flag_totals())
        .select("days", "orders", "lines", "reorders", reorder_rate())
    )


_PRODUCT_ROWS_SQL = """product_rows AS (
  SELECT product_id, product_name, aisle_id, department_id FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST,
             aisle_id NULLS LAST, department_id NULLS LAST) AS rn FROM products) WHERE rn = 1)"""

_RATE = "CASE WHEN count(reordered) = 0 THEN NULL ELSE sum(reordered)::DOUBLE / count(reordered) END"

PRODUCT_REORDER_RATE_SQL = f"""
SELECT product_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(reordered) AS BIGINT) AS reorders,
       {_RATE} AS reorder_rate
FROM order_products WHERE product_id IS NOT NULL GROUP BY product_id
"""

DEPARTMENT_REORDER_RATE_SQL = f"""
WITH {_PRODUCT_ROWS_SQL},
names AS (SELECT department_id, min(department) AS department FROM departments GROUP BY 1)
SELECT p.department_id, n.department, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(reordered) AS BIGINT) AS reorders, {_RATE} AS reorder_rate
FROM order_products l LEFT JOIN product_rows p ON l.product_id = p.product_id
LEFT JOIN names n ON p.department_id = n.department_id
GROUP BY p.department_id, n.department
"""

AISLE_REORDER_RATE_SQL = f"""
WITH {_PRODUCT_ROWS_SQL}
SELECT p.aisle_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT l.product_id) AS BIGINT) AS products,
       CAST(sum(reordered) AS BIGINT) AS reorders, {_RATE} AS reorder_rate
FROM order_products l LEFT JOIN product_rows p ON l.product_id = p.product_id
GROUP BY p.aisle_id
"""

UNITS_ROLLUP_DEPARTMENT_AISLE_SQL = f"""
WITH {_PRODUCT_ROWS_SQL},
l AS (SELECT p.department_id, p.aisle_id, reordered
      FROM order_products o LEFT JOIN product_rows p ON o.product_id = p.product_id)
SELECT 'department_aisle' AS level, department_id, aisle_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(reordered) AS BIGINT) AS reorders FROM l GROUP BY department_id, aisle_id
UNION ALL
SELECT 'department', department_id, NULL, CAST(count(*) AS BIGINT), CAST(sum(reordered) AS BIGINT)
FROM l GROUP BY department_id
UNION ALL
SELECT 'all', NULL, NULL, CAST(count(*) AS BIGINT), CAST(sum(reordered) AS BIGINT) FROM l
"""

CART_POSITION_REORDER_RATE_SQL = f"""
SELECT add_to_cart_order, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(reordered) AS BIGINT) AS reorders, {_RATE} AS reorder_rate
FROM order_products WHERE add_to_cart_order IS NOT NULL GROUP BY add_to_cart_order
"""

PRODUCT_MEAN_CART_POSITION_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS lines, avg(add_to_cart_order) AS mean_position,
       CASE WHEN count(add_to_cart_order) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE add_to_cart_order = 1))::DOUBLE / count(add_to_cart_order)
       END AS first_share
FROM order_products WHERE product_id IS NOT NULL GROUP BY product_id
"""

TOP_PRODUCTS_PER_DEPARTMENT_SQL = f"""
WITH {_PRODUCT_ROWS_SQL},
lines AS (SELECT product_id, count(*) AS lines FROM order_products
          WHERE product_id IS NOT NULL GROUP BY product_id),
ranked AS (SELECT p.department_id, p.product_id, l.lines,
             row_number() OVER (PARTITION BY p.department_id ORDER BY l.lines DESC, p.product_id) AS rk
           FROM product_rows p JOIN lines l ON p.product_id = l.product_id
           WHERE p.department_id IS NOT NULL)
SELECT department_id, CAST(rk AS INTEGER) AS rank, product_id, CAST(lines AS BIGINT) AS lines
FROM ranked WHERE rk <= 5
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT basket_size, CAST(count(*) AS BIGINT) AS orders FROM (
  SELECT order_id, CAST(count(*) AS BIGINT) AS basket_size FROM order_products
  WHERE order_id IS NOT NULL GROUP BY order_id) GROUP BY basket_size
"""

BASKET_DEPARTMENT_MIX_SQL = f"""
WITH {_PRODUCT_ROWS_SQL},
per_order AS (
  SELECT l.order_id, count(DISTINCT p.department_id) AS departments
  FROM order_products l LEFT JOIN product_rows p ON l.product_id = p.product_id
  WHERE l.order_id IS NOT NULL GROUP BY l.order_id)
SELECT CAST(departments AS BIGINT) AS departments, CAST(count(*) AS BIGINT) AS orders
FROM per_order GROUP BY departments
"""

REORDER_RATE_BY_GAP_SQL = f"""
WITH o AS (SELECT order_id, any_value(days_since_prior_order) AS gap_text FROM order_headers GROUP BY order_id),
g AS (SELECT order_id, CASE WHEN regexp_full_match(gap_text, '[0-9]+(\\.[0-9]+)?')
                  THEN CAST(regexp_extract(gap_text, '^([0-9]+)', 1) AS INTEGER) END AS days FROM o)
SELECT g.days, CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(reordered) AS BIGINT) AS reorders, {_RATE} AS reorder_rate
FROM order_products l JOIN g ON l.order_id = g.order_id GROUP BY g.days
"""
