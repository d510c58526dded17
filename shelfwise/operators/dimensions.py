"""Product and department dimensions built from the dirty staged tables.

The staged tables carry repeated and conflicting rows. Analyses that need
one row per key pick a deterministic representative: for a product, its row
with the smallest (product_name, aisle_id, department_id), NULL last; for a
department, its smallest non-NULL name. Both
combine map-side and shuffle one row per key per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _nulls_last(*names: str) -> Column:
    """A struct whose ordering is the columns' ordering with NULL last."""
    fields = []
    for i, name in enumerate(names):
        fields.append(F.col(name).isNull().alias(f"_null{i}"))
        fields.append(F.col(name).alias(name))
    return F.struct(*fields)


def product_rows(products: DataFrame) -> DataFrame:
    """One row per product_id: product_id, product_name, aisle_id, department_id."""
    pick = _nulls_last("product_name", "aisle_id", "department_id")
    return (
        products.groupBy("product_id")
        .agg(F.min(pick).alias("_row"))
        .select(
            "product_id",
            F.col("_row.product_name").alias("product_name"),
            F.col("_row.aisle_id").alias("aisle_id"),
            F.col("_row.department_id").alias("department_id"),
        )
    )


def department_names(departments: DataFrame) -> DataFrame:
    """One row per department_id with its smallest non-NULL name (or NULL)."""
    return departments.groupBy("department_id").agg(
        F.min("department").alias("department")
    )


def canonical_products(products: DataFrame, departments: DataFrame) -> DataFrame:
    """Clean product dimension: one row per product id, with its department name.

    ``versions`` counts the distinct rows a product has in the staged table
    (1 when clean). Both aggregations combine map-side before they shuffle,
    so a product id with very many copied rows collapses inside each task.
    """
    versions = (
        products.dropDuplicates()
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    rows = product_rows(products)
    names = department_names(departments)
    return (
        rows.join(versions, "product_id")
        .join(names, "department_id", "left")
        .select(
            "product_id",
            "product_name",
            "aisle_id",
            "department_id",
            "department",
            "versions",
        )
    )


def line_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Attach each line's product row; unknown products get NULL attributes."""
    return lines.join(product_rows(products), "product_id", "left")


CANONICAL_PRODUCTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id
           ORDER BY product_name NULLS LAST, aisle_id NULLS LAST,
                    department_id NULLS LAST) AS rn
  FROM products),
versions AS (
  SELECT product_id, count(*) AS versions
  FROM (SELECT DISTINCT * FROM products) GROUP BY product_id),
names AS (
  SELECT department_id, min(department) AS department
  FROM departments GROUP BY department_id)
SELECT r.product_id, r.product_name, r.aisle_id, r.department_id, n.department,
       CAST(v.versions AS BIGINT) AS versions
FROM ranked r JOIN versions v USING (product_id)
LEFT JOIN names n ON r.department_id = n.department_id
WHERE r.rn = 1
"""
