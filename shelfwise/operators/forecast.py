"""Forecasting the units of every product for the coming days.

Most of what changes from week to week changes for all products alike: growth, and the
days on which nothing is sent. So the company's units are forecast as one curve, a
steady growth per week times the usual share of each day of the week. Each product gets
its share of that curve, as fitted to its own recent days.
"""

from __future__ import annotations

import math
import statistics
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.supply import shipped_lines

DEFAULT_CUT_OFF = date(2026, 3, 17)
WEEKS = 12
# Days after which a product's units weigh half in its share.
HALF_LIFE = 28


def company_curve(totals: dict[date, int], cut_off: date, days: int, weeks: int = WEEKS) -> dict[date, float]:
    """All products' units on the ``days`` after ``cut_off``, from their totals by day.

    Growth is a straight line through the logarithms of the last ``weeks`` weekly totals.
    Weeks without units are left out; with less than two others there is no growth.
    """
    held = {}
    for back in range(weeks):
        week = [totals.get(cut_off - timedelta(days=7 * back + 6 - k), 0) for k in range(7)]
        if sum(week):
            held[-back] = week
    if not held:
        return {cut_off + timedelta(days=k + 1): 0.0 for k in range(days)}
    levels = {back: math.log(sum(week)) for back, week in held.items()}
    if len(levels) > 1:
        growth, level = statistics.linear_regression(list(levels), list(levels.values()))
    else:
        growth, level = 0.0, next(iter(levels.values()))
    usual = [statistics.fmean(week[k] / sum(week) for week in held.values()) for k in range(7)]
    return {
        cut_off + timedelta(days=k + 1): math.exp(level + growth * (k // 7 + 1)) * usual[k % 7] for k in range(days)
    }


def demand_forecast(
    order_lines: DataFrame, shipments: DataFrame, cut_off: date = DEFAULT_CUT_OFF, days: int = 14
) -> DataFrame:
    """``product_id``, ``day`` and ``units_forecast`` of every product shipped up to ``cut_off``.

    Nothing shipped later is used. Every line adds its day's weight to its product's share, so
    no totals per product and day are needed; only the company's totals of the last weeks, one
    number a day, go to the driver. A product without units in these weeks is forecast to have none.
    """
    lines = shipped_lines(order_lines, shipments, cut_off).withColumnRenamed("shipped_on", "day")
    since = cut_off - timedelta(days=7 * WEEKS)
    recent = lines.where(F.col("day") > F.lit(since)).groupBy("day").agg(F.count(F.lit(1)).alias("units"))
    totals = {row.day: row.units for row in recent.collect()}
    curve = company_curve(totals, cut_off, days)

    def weight(day: date) -> float:
        return 0.5 ** ((cut_off - day).days / HALF_LIFE)

    every = sum(weight(day) * total for day, total in totals.items())
    age = F.datediff(F.lit(cut_off), "day")
    weighed = F.when(F.col("day") > F.lit(since), F.pow(F.lit(0.5), age / HALF_LIFE)).otherwise(0.0)
    share = (F.sum(weighed) / F.lit(every or 1.0)).alias("share")
    coming = F.array(*[F.struct(F.lit(day).alias("day"), F.lit(total).alias("total")) for day, total in curve.items()])
    return (
        lines.groupBy("product_id")
        .agg(share)
        .select("product_id", "share", F.inline(coming))
        .select("product_id", "day", (F.col("share") * F.col("total")).alias("units_forecast"))
    )
