"""Reorder points from demand on the customers' own day axes.

The order history has no calendar dates, only each customer's day gaps. Demand
is therefore measured customer by customer. A customer who ordered on n days, D
days from first to last, is observed over D * n / (n - 1) days: the last order
is taken to last as long as an average one. Over that span:

    daily rate            = the customer's units of the product / span
    variance              = mean squared units a day - rate^2

A product's average daily demand is the sum of its customers' rates, its
deviation the root of their summed variances (independent customers), and

    safety stock          = z * deviation * sqrt(lead time)
    reorder point         = average daily demand * lead time + safety stock

Lead time (in days) and the service factor z are parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.dimensions import product_rows
from shelfwise.operators.orders import user_timeline_days

DEFAULT_LEAD_TIME_DAYS = 2.0
DEFAULT_SERVICE_Z = 1.65
# Span of customers seen on one day only: the source records gaps of up to 30 days.
LONE_DAY_SPAN = 30.0


def reorder_point(
    order_lines: DataFrame,
    order_headers: DataFrame,
    products: DataFrame,
    lead_time_days: float = DEFAULT_LEAD_TIME_DAYS,
    service_z: float = DEFAULT_SERVICE_Z,
) -> DataFrame:
    """Reorder point of every product.

    Lines are dealt by customer once; all that is summed up per customer is found there.
    """
    days = user_timeline_days(order_headers).select("order_id", "user_id", "day")
    daily = (
        order_lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .join(days, "order_id")
        .select("user_id", "product_id", "day")
        .repartition("user_id")
        .groupBy("user_id", "product_id", "day")
        .agg(F.count(F.lit(1)).alias("_units"))
    )
    first_to_last = F.max("day") - F.min("day")
    n = F.count_distinct("day")
    spans = daily.groupBy("user_id").agg(
        F.when(n > 1, first_to_last * n / (n - 1)).otherwise(F.lit(LONE_DAY_SPAN)).alias("_span")
    )
    per_customer = daily.groupBy("user_id", "product_id").agg(
        F.sum("_units").alias("_units"),
        F.sum(F.col("_units") * F.col("_units")).alias("_sq"),
    )
    rate = F.col("_units") / F.col("_span")
    variance = F.greatest(F.col("_sq") / F.col("_span") - rate * rate, F.lit(0.0))
    stats = per_customer.join(spans, "user_id").groupBy("product_id").agg(
        F.sum("_units").alias("units"),
        F.sum(rate).alias("avg_daily_demand"),
        F.sqrt(F.sum(variance)).alias("demand_std"),
    )
    ids = products.select("product_id").distinct()
    safety = F.lit(service_z) * F.col("demand_std") * F.lit(lead_time_days**0.5)
    return (
        ids.join(stats, "product_id", "left")
        .fillna(0, ["units"])
        .fillna(0.0, ["avg_daily_demand", "demand_std"])
        .select(
            "product_id",
            F.col("units").cast("bigint").alias("units"),
            "avg_daily_demand",
            "demand_std",
            F.lit(lead_time_days).alias("lead_time_days"),
            safety.alias("safety_stock"),
            (F.col("avg_daily_demand") * F.lit(lead_time_days) + safety).alias("reorder_point"),
        )
    )


def reorder_point_by_department(
    order_lines: DataFrame,
    order_headers: DataFrame,
    products: DataFrame,
    lead_time_days: float = DEFAULT_LEAD_TIME_DAYS,
    service_z: float = DEFAULT_SERVICE_Z,
) -> DataFrame:
    """Reorder points rolled up to departments (NULL department one group).

    A department's daily demand is the sum of its products' demand; its
    deviation combines the products' deviations as independent series
    (square root of the summed variances). Products take the department of
    their representative row.
    """
    per_product = reorder_point(order_lines, order_headers, products, lead_time_days, service_z)
    dims = product_rows(products).select("product_id", "department_id")
    rolled = per_product.join(dims, "product_id", "left").groupBy("department_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("avg_daily_demand").alias("avg_daily_demand"),
        F.sqrt(F.sum(F.col("demand_std") * F.col("demand_std"))).alias("demand_std"),
    )
    safety = F.lit(service_z) * F.col("demand_std") * F.lit(lead_time_days**0.5)
    return rolled.select(
        "department_id",
        "products",
        "units",
        "avg_daily_demand",
        "demand_std",
        F.lit(lead_time_days).alias("lead_time_days"),
        safety.alias("safety_stock"),
        (F.col("avg_daily_demand") * F.lit(lead_time_days) + safety).alias("reorder_point"),
    )
