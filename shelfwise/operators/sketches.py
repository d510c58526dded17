"""Approximate and sampled analytics.

Distinct counts use HyperLogLog sketches, exact for small groups, whose
partial results merge map-side, so a department or product holding a
large share of all lines is never gathered into one task. Quantiles use
the Greenwald-Khanna based ``percentile_approx``. The sample keeps each line
by a seeded hash of its place in the stored table, so the same seed gives
the same sample however the scan is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.common import unique_orders
from shelfwise.operators.dimensions import product_rows
from shelfwise.operators.rates import basket_sizes

# Two to this power registers: a relative standard deviation below 1%.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000


def _distinct_users() -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS)).cast("double")


def _lines_with_users(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    orders = unique_orders(order_headers).select("order_id", "user_id")
    return order_lines.where(F.col("order_id").isNotNull()).join(orders, "order_id")


def approx_distinct_buyers_per_product(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    return (
        _lines_with_users(order_lines.where(F.col("product_id").isNotNull()), order_headers)
        .groupBy("product_id")
        .agg(_distinct_users().alias("buyers_estimate"))
    )


def approx_distinct_users_per_department(
    order_lines: DataFrame, order_headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Distinct buyers per department (NULL a group), estimated.

    Lines are reduced to distinct (product, user) pairs before the product
    dimension is attached, then each department's users are sketched.
    """
    pairs = _lines_with_users(order_lines, order_headers).select("product_id", "user_id").distinct()
    with_dept = pairs.join(product_rows(products).select("product_id", "department_id"), "product_id", "left")
    return with_dept.groupBy("department_id").agg(
        _distinct_users().alias("users_estimate")
    )


def approx_basket_size_quantiles(
    order_lines: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    qs = list(quantiles)
    estimate = basket_sizes(order_lines).agg(
        F.percentile_approx("basket_size", qs, QUANTILE_ACCURACY).alias("_values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("_values").alias("basket_size"))
    return estimate.select(F.explode(pairs).alias("_q")).select(
        F.col("_q.quantile").alias("quantile"), F.col("_q.basket_size").cast("bigint").alias("basket_size")
    )


def heavy_hitter_products(order_lines: DataFrame, phi: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """Products holding at least ``phi`` of all lines, with their line counts.

    The counts are exact: per-product counting combines map-side and its
    shuffle is bounded by the number of distinct products per task, so
    exact counts cost no more than a sketch here and meet every error bound
    (``epsilon`` is the allowance the answer stays within; here it is 0).
    """
    total = order_lines.agg(F.count(F.lit(1)).alias("m")).first()["m"]
    return (
        order_lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines_estimate"))
        .where(F.col("lines_estimate") >= F.lit(phi * total))
    )


def sampled_department_reorder_rate(
    order_lines: DataFrame,
    products: DataFrame,
    fraction: float = 0.01,
    seed: int = 7,
    keep_all_below: int = 1000,
    row_id: Sequence[str] = ("_metadata.file_name", "_metadata.row_index"),
) -> DataFrame:
    """Department reorder rates from a stratified sample of flagged lines.

    Departments with fewer than ``keep_all_below`` flagged lines keep every
    line (their estimate is exact); the others keep each line independently
    with probability ``fraction``. Department sizes come from per-product
    counts, so the full lines meet the dimension only once, to be sampled.
    ``row_id`` names what tells the lines apart, repeated ones too; by default
    a line's place in its Parquet file.
    """
    steps = 1 << 53
    draw = F.pmod(F.xxhash64(F.lit(seed), *row_id), F.lit(steps)) / F.lit(float(steps))
    flagged = order_lines.withColumn("_u", draw).where(F.col("reordered").isNotNull())
    dims = product_rows(products).select("product_id", "department_id")
    per_product = flagged.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    sizes = (
        per_product.join(dims, "product_id", "left")
        .groupBy("department_id")
        .agg(F.sum("_n").alias("_dept_lines"))
        .select(F.col("department_id").alias("_dept"), "_dept_lines")
    )
    lines = flagged.join(dims, "product_id", "left").join(
        sizes, F.col("department_id").eqNullSafe(F.col("_dept")), "inner"
    )
    kept = lines.where((F.col("_dept_lines") < keep_all_below) | (F.col("_u") < fraction))
    sampled = kept.groupBy(F.col("_dept").alias("_s_dept")).agg(
        F.count(F.lit(1)).alias("sampled_lines"), F.avg("reordered").alias("rate_estimate")
    )
    return sizes.join(sampled, F.col("_dept").eqNullSafe(F.col("_s_dept")), "left").select(
        F.col("_dept").alias("department_id"),
        F.coalesce(F.col("sampled_lines"), F.lit(0)).cast("bigint").alias("sampled_lines"),
        "rate_estimate",
    )
