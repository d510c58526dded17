"""The demand forecast against a plain weekday average, on the given tables and on built rows."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import functions as F

from shelfwise.operators.forecast import company_curve, demand_forecast
from shelfwise.sources.tables import read_table
from tests.conftest import duck_views

CUT_OFF = date(2026, 3, 17)
# The mean of the same weekday in the last four weeks, and what really was shipped.
BASELINE_SQL = """
WITH units AS (
    SELECT product_id, shipped_on AS day, count(*) AS units FROM order_products
    JOIN (SELECT DISTINCT * FROM order_shipments) USING (order_id)
    WHERE product_id IS NOT NULL AND shipped_on IS NOT NULL GROUP BY ALL
), wanted AS (
    SELECT product_id, DATE '2026-03-17' + CAST(k AS INT) AS day
    FROM (SELECT DISTINCT product_id FROM units WHERE day <= DATE '2026-03-17'), range(1, 15) r(k)
)
SELECT w.product_id, w.day, coalesce(any_value(a.units), 0) AS actual, coalesce(sum(u.units), 0) / 4 AS baseline
FROM wanted w LEFT JOIN units a ON a.product_id = w.product_id AND a.day = w.day
LEFT JOIN units u ON u.product_id = w.product_id AND u.day > DATE '2026-02-17' AND u.day <= DATE '2026-03-17'
    AND dayofweek(u.day) = dayofweek(w.day)
GROUP BY ALL
"""


def test_error_is_below_the_weekday_average(spark, sf01):
    lines, shipments = (read_table(spark, sf01, name) for name in ("order_products", "order_shipments"))
    found = {(r.product_id, r.day): r.units_forecast for r in demand_forecast(lines, shipments).collect()}
    want = duck_views(sf01, ("order_products", "order_shipments")).execute(BASELINE_SQL).fetchall()
    assert set(found) == {(product, day) for product, day, *_ in want} and min(found.values()) >= 0
    ours = math.sqrt(sum((found[product, day] - actual) ** 2 for product, day, actual, _ in want) / len(want))
    theirs = math.sqrt(sum((baseline - actual) ** 2 for *_, actual, baseline in want) / len(want))
    assert ours < 0.7 * theirs


def test_later_shipments_are_not_used(spark, sf01):
    lines, shipments = (read_table(spark, sf01, name) for name in ("order_products", "order_shipments"))
    known = shipments.where(F.col("shipped_on") <= F.lit(CUT_OFF))
    both = [{(r[0], r[1]): round(r[2], 9) for r in demand_forecast(lines, x).collect()} for x in (shipments, known)]
    assert both[0] == both[1]


def test_curve_keeps_growth_and_weekdays():
    totals = {CUT_OFF - timedelta(days=k): 0 if k % 7 == 2 else 100 * 2 ** -(k // 7) for k in range(84)}
    curve = company_curve(totals, CUT_OFF, 14)
    ahead = [curve[CUT_OFF + timedelta(days=k)] for k in range(1, 15)]
    assert all(math.isclose(x, 0 if k % 7 == 4 else 200 * 2 ** (k // 7), abs_tol=1e-6) for k, x in enumerate(ahead))
    assert set(company_curve({}, CUT_OFF, 3).values()) == {0.0}
    assert math.isclose(company_curve({CUT_OFF: 7}, CUT_OFF, 7)[CUT_OFF + timedelta(days=7)], 7)


def test_no_shipments(spark, sf01):
    lines, shipments = (read_table(spark, sf01, name) for name in ("order_products", "order_shipments"))
    assert demand_forecast(lines, shipments.limit(0)).collect() == []
