"""Restocking from calendar dates: shipments, purchases and stock counts.

Demand is what was shipped. A reorder point covers the demand of an average
lead time plus a safety stock for swings of both:

    reorder point = m * L + z * sqrt(L * s^2 + m^2 * t^2)

with m and s the mean and deviation of daily demand over a period (days without
demand count as 0), and L and t those of the lead times in days.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.dimensions import product_rows

DEFAULT_AS_OF = date(2026, 3, 31)
DEFAULT_PERIOD_DAYS = 90
DEFAULT_SERVICE_Z = 1.645


def shipped_lines(order_lines: DataFrame, shipments: DataFrame, last_day: date) -> DataFrame:
    """The order lines shipped up to ``last_day``, with ``warehouse_id`` and ``shipped_on``.

    An order's repeated shipment rows count once, its repeated lines each time.
    """
    sent = shipments.dropDuplicates(["order_id"]).where(F.col("shipped_on") <= F.lit(last_day))
    return (
        order_lines.where("order_id is not null and product_id is not null")
        .select("order_id", "product_id")
        .join(sent, "order_id")
    )


def shipped_units(order_lines: DataFrame, shipments: DataFrame, last_day: date) -> DataFrame:
    """Number of order lines shipped per warehouse, product and day, up to ``last_day``."""
    lines = shipped_lines(order_lines, shipments, last_day)
    return lines.groupBy("warehouse_id", "product_id", F.col("shipped_on").alias("day")).agg(F.count(F.lit(1)).alias("units"))


def lead_time_totals(purchases: DataFrame) -> DataFrame:
    """Per product: number, sum and sum of squares of its lead times in days.

    Purchases not delivered, or received before they were ordered, have none.
    """
    days = F.datediff("received_on", "ordered_on").cast("bigint")
    return (
        purchases.dropDuplicates(["purchase_id"])
        .where("product_id is not null and received_on >= ordered_on")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("leads"), F.sum(days).alias("lead_sum"), F.sum(days * days).alias("lead_squares"))
    )


def _deviation(n: Column, total: Column, squares: Column) -> Column:
    """Population standard deviation, from exact totals."""
    n, total, squares = (c.cast("decimal(19,0)") for c in (n, total, squares))
    return F.sqrt((n * squares - total * total).cast("double")) / n.cast("double")


def _reorder_columns(days: int, service_z: float) -> dict[str, Column]:
    """Reorder point and its parts from the totals of demand and lead times.

    All but the demand are NULL without lead times.
    """
    mean = F.col("demand") / F.lit(float(days))
    spread = _deviation(F.lit(days), F.col("demand"), F.col("demand_squares"))
    lead = F.col("lead_sum") / F.col("leads")
    lead_spread = _deviation(F.col("leads"), F.col("lead_sum"), F.col("lead_squares"))
    safety = F.lit(service_z) * F.sqrt(lead * spread * spread + mean * mean * lead_spread * lead_spread)
    return {
        "daily_demand": mean,
        "lead_time_days": lead,
        "safety_stock": safety,
        "reorder_point": mean * lead + safety,
    }


def reorder_point_by_department_lead_times(
    order_lines: DataFrame,
    shipments: DataFrame,
    products: DataFrame,
    purchases: DataFrame,
    as_of: date = DEFAULT_AS_OF,
    days: int = DEFAULT_PERIOD_DAYS,
    service_z: float = DEFAULT_SERVICE_Z,
) -> DataFrame:
    """Reorder point of each department with demand in the ``days`` up to ``as_of``.

    Lead times are the department's own, over all its purchases. Products take
    the department of their representative row; those without one are left out.
    Lines and purchases are totalled per product before they meet the products.
    """
    departments = product_rows(products).where("department_id is not null").select("product_id", "department_id")
    demand = (
        shipped_units(order_lines, shipments, as_of)
        .where(F.col("day") > F.lit(as_of - timedelta(days=days)))
        .groupBy("product_id", "day")
        .agg(F.sum("units").alias("units"))
        .join(departments, "product_id")
        .groupBy("department_id", "day")
        .agg(F.sum("units").alias("units"))
        .groupBy("department_id")
        .agg(F.sum("units").alias("demand"), F.sum(F.col("units") * F.col("units")).alias("demand_squares"))
    )
    leads = (
        lead_time_totals(purchases)
        .join(departments, "product_id")
        .groupBy("department_id")
        .agg(*[F.sum(c).alias(c) for c in ("leads", "lead_sum", "lead_squares")])
    )
    columns = _reorder_columns(days, service_z)
    return demand.join(leads, "department_id", "left").select(
        "department_id", *[column.alias(name) for name, column in columns.items()]
    )


def replenishment_plan(
    stock_counts: DataFrame,
    purchases: DataFrame,
    shipments: DataFrame,
    order_lines: DataFrame,
    as_of: date = DEFAULT_AS_OF,
    days: int = DEFAULT_PERIOD_DAYS,
    service_z: float = DEFAULT_SERVICE_Z,
) -> DataFrame:
    """What every warehouse should order of each product that it has counted.

    The latest count up to ``as_of`` (of several on a day the smallest) is
    carried forward by deliveries and shipments after its day. Demand is the
    warehouse's own, lead times are the product's in all warehouses; a product
    without lead times has no reorder point and no shortfall.
    """
    pair = ["warehouse_id", "product_id"]
    counts = (
        stock_counts.where(F.col("on_hand").isNotNull() & (F.col("counted_on") <= F.lit(as_of)))
        .groupBy(*pair)
        .agg(F.max(F.struct("counted_on", (-F.col("on_hand")).alias("minus"))).alias("latest"))
        .select(*pair, F.col("latest.counted_on").alias("counted_on"), (-F.col("latest.minus")).alias("on_hand"))
    )
    quantity = F.coalesce("quantity", F.lit(0))
    delivered = (F.col("received_on") > F.col("counted_on")) & (F.col("received_on") <= F.lit(as_of))
    open_still = (F.col("ordered_on") <= F.lit(as_of)) & (
        F.col("received_on").isNull() | (F.col("received_on") > F.lit(as_of))
    )
    bought = (
        purchases.dropDuplicates(["purchase_id"])
        .join(counts, pair)
        .groupBy(*pair)
        .agg(F.sum(F.when(delivered, quantity)).alias("received"), F.sum(F.when(open_still, quantity)).alias("on_order"))
    )
    recent = F.col("day") > F.lit(as_of - timedelta(days=days))
    sold = (
        shipped_units(order_lines, shipments, as_of)
        .join(counts, pair)
        .groupBy(*pair)
        .agg(
            F.sum(F.when(F.col("day") > F.col("counted_on"), F.col("units"))).alias("shipped"),
            F.sum(F.when(recent, F.col("units"))).alias("demand"),
            F.sum(F.when(recent, F.col("units") * F.col("units"))).alias("demand_squares"),
        )
    )
    totals = ["received", "on_order", "shipped", "demand", "demand_squares"]
    plan = (
        counts.join(bought, pair, "left")
        .join(sold, pair, "left")
        .fillna(0, totals)
        .join(lead_time_totals(purchases), "product_id", "left")
        .select(
            *pair,
            (F.col("on_hand") + F.col("received") - F.col("shipped")).cast("bigint").alias("stock"),
            F.col("on_order").cast("bigint").alias("on_order"),
            _reorder_columns(days, service_z)["reorder_point"].alias("reorder_point"),
        )
    )
    missing = F.col("reorder_point") - F.col("stock") - F.col("on_order")
    return plan.withColumn("shortfall", F.when(missing > 0, missing).when(missing.isNotNull(), F.lit(0.0)))


def stock_shrinkage(stock_counts: DataFrame, purchases: DataFrame, shipments: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Units that vanished between a stock count and the one before it.

    A count is made at the end of its day; of several results the smallest applies. Deliveries
    and shipments after the earlier count, up to and including the day of the later one,
    explain a part of the difference; ``missing`` is the rest, negative for a surplus.

    Counts and movements of a warehouse's product are put in the order of their days and
    summed up once, so that no count is joined to all movements before it.
    """
    pair = ["warehouse_id", "product_id"]
    none = F.lit(None).cast("bigint")
    counts = (
        stock_counts.where("on_hand is not null")
        .groupBy(*pair, F.col("counted_on").alias("day"))
        .agg(F.min("on_hand").cast("bigint").alias("on_hand"))
        .select(*pair, "day", none.alias("received"), none.alias("shipped"), "on_hand")
    )
    received = (
        purchases.dropDuplicates(["purchase_id"])
        .where("received_on is not null")
        .groupBy(*pair, F.col("received_on").alias("day"))
        .agg(F.sum("quantity").alias("received"))
        .select(*pair, "day", "received", none.alias("shipped"), none.alias("on_hand"))
    )
    shipped = shipped_units(order_lines, shipments, date.max)
    shipped = shipped.select(*pair, "day", none.alias("received"), F.col("units").alias("shipped"), none.alias("on_hand"))
    # On one day the count comes last.
    order = Window.partitionBy(*pair).orderBy("day", F.col("on_hand").isNotNull())
    sums = [F.coalesce(F.sum(name).over(order), F.lit(0)).alias(name) for name in ("received", "shipped")]
    totals = counts.unionByName(received).unionByName(shipped).select(*pair, "day", "on_hand", *sums).where("on_hand is not null")
    before = Window.partitionBy(*pair).orderBy("day")
    earlier = {f"{name}_before": F.lag(name).over(before) for name in ("day", "on_hand", "received", "shipped")}
    moved = {name: F.col(name) - F.col(f"{name}_before") for name in ("received", "shipped")}
    return (
        totals.withColumns(earlier)
        .where("day_before is not null")
        .select(
            *pair,
            F.col("day_before").alias("counted_from"),
            F.col("day").alias("counted_to"),
            *[column.alias(name) for name, column in moved.items()],
            (F.col("on_hand_before") + moved["received"] - moved["shipped"] - F.col("on_hand")).alias("missing"),
        )
    )


STOCK_SHRINKAGE_SQL = """
WITH counts AS (
    SELECT warehouse_id, product_id, counted_on, min(on_hand) AS on_hand FROM stock_counts
    WHERE on_hand IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, lag(counted_on) OVER w AS earlier, lag(on_hand) OVER w AS had FROM counts
    WINDOW w AS (PARTITION BY warehouse_id, product_id ORDER BY counted_on)
), received AS (
    SELECT s.warehouse_id, s.product_id, s.counted_on, sum(p.quantity) AS units FROM steps s
    JOIN (SELECT DISTINCT * FROM purchase_orders) p ON p.warehouse_id = s.warehouse_id AND p.product_id = s.product_id
    AND p.received_on > s.earlier AND p.received_on <= s.counted_on GROUP BY ALL
), shipped AS (
    SELECT s.warehouse_id, s.product_id, s.counted_on, count(*) AS units FROM steps s
    JOIN (SELECT DISTINCT * FROM order_shipments) o
    ON o.warehouse_id = s.warehouse_id AND o.shipped_on > s.earlier AND o.shipped_on <= s.counted_on
    JOIN order_products l ON l.order_id = o.order_id AND l.product_id = s.product_id GROUP BY ALL
)
SELECT warehouse_id, product_id, earlier AS counted_from, counted_on AS counted_to,
       CAST(coalesce(r.units, 0) AS BIGINT) AS received, CAST(coalesce(o.units, 0) AS BIGINT) AS shipped,
       CAST(had + coalesce(r.units, 0) - coalesce(o.units, 0) - on_hand AS BIGINT) AS missing
FROM steps LEFT JOIN received r USING (warehouse_id, product_id, counted_on)
LEFT JOIN shipped o USING (warehouse_id, product_id, counted_on) WHERE earlier IS NOT NULL
"""
