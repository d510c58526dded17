"""Declared schemas of the staged order-history tables.

Column order matters: Bronze CSV binds fields by position. Silver types are
BIGINT for ids, INT for small counters and positions, STRING for everything
else (the day gap stays text, as the source system delivers it).
"""

from __future__ import annotations

from pyspark.sql import types as T

_ID = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()

SILVER_SCHEMAS: dict[str, T.StructType] = {
    "departments": T.StructType(
        [T.StructField("department_id", _ID), T.StructField("department", _STR)]
    ),
    "products": T.StructType(
        [
            T.StructField("product_id", _ID),
            T.StructField("product_name", _STR),
            T.StructField("aisle_id", _INT),
            T.StructField("department_id", _ID),
        ]
    ),
    "order_headers": T.StructType(
        [
            T.StructField("order_id", _ID),
            T.StructField("user_id", _ID),
            T.StructField("eval_set", _STR),
            T.StructField("order_number", _INT),
            T.StructField("order_dow", _INT),
            T.StructField("order_hour_of_day", _INT),
            T.StructField("days_since_prior_order", _STR),
        ]
    ),
    "order_products": T.StructType(
        [
            T.StructField("order_id", _ID),
            T.StructField("product_id", _ID),
            T.StructField("add_to_cart_order", _INT),
            T.StructField("reordered", _INT),
        ]
    ),
}
SILVER_SCHEMAS["order_products_train"] = SILVER_SCHEMAS["order_products"]

# The tables of one source extract, in load order.
SOURCE_TABLES: tuple[str, ...] = (
    "departments",
    "products",
    "order_headers",
    "order_products",
    "order_products_train",
)


def text_schema(table: str) -> T.StructType:
    """The table's columns, all as STRING: how Bronze and the source hold them."""
    return T.StructType(
        [T.StructField(f.name, T.StringType()) for f in SILVER_SCHEMAS[table].fields]
    )
