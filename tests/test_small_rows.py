"""Queries without SQL definitions on small rows built here, odd rows included.

Every input below is made up for the tests: a handful of baskets with a
repeated line, a NULL order id and a NULL product id mixed in.
"""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np

from shelfwise.operators import baskets as basket_ops
from shelfwise.operators import graph as graph_ops
from shelfwise.operators.replenishment import reorder_point, reorder_point_by_department
from shelfwise.schemas import SILVER_SCHEMAS

BASKETS = {
    1: [10, 20, 30],
    2: [10, 20],
    3: [10, 30],
    4: [40, 50],
    5: [10],
}
ODD_LINES = [
    (1, 10, 1, 1),      # repeated line: adds nothing to a basket
    (None, 10, 1, 1),   # NULL order id: no basket
    (2, None, 3, 0),    # NULL product id: ignored
]


def _lines(spark):
    rows = [(o, p, i + 1, 0) for o, ps in BASKETS.items() for i, p in enumerate(ps)] + ODD_LINES
    return spark.createDataFrame(rows, SILVER_SCHEMAS["order_products"])


def test_itemsets_on_built_rows(spark):
    got = {tuple(r["items"]): r["orders"] for r in basket_ops.frequent_itemsets(_lines(spark), 0.4).collect()}
    # N = 5 baskets; at support 0.4 a set needs 2 baskets
    assert got == {(10,): 4, (20,): 2, (30,): 2, (10, 20): 2, (10, 30): 2}


def test_product_sets_are_counted_across_many_baskets(spark):
    rng = random.Random(3)
    baskets = [tuple(sorted(rng.sample(range(6), rng.randint(2, 5)))) for _ in range(150)]
    sets = [s for size in (2, 3) for s in combinations(range(5), size)]
    found = basket_ops._holding(spark.createDataFrame([(list(b),) for b in baskets], "items array<bigint>"), sets, 2)
    assert found == {s: sum(set(s) <= set(b) for b in baskets) for s in sets}


def test_pairs_and_rules_on_built_rows(spark):
    pairs = {(r.product_a, r.product_b): r.orders
             for r in basket_ops.product_pair_cooccurrence(_lines(spark), 0.2).collect()}
    assert pairs == {(10, 20): 2, (10, 30): 2, (20, 30): 1, (40, 50): 1}
    rules = {(r.antecedent, r.consequent): (r.confidence, r.lift)
             for r in basket_ops.association_rules(_lines(spark), 0.2, 0.6).collect()}
    assert set(rules) == {(20, 10), (30, 10), (40, 50), (50, 40)}
    assert math.isclose(rules[(20, 10)][1], 1.0 * 5 / 4)


def test_pagerank_on_built_rows(spark):
    got = {r.product_id: r.rank for r in graph_ops.copurchase_pagerank(_lines(spark)).collect()}
    nodes = [10, 20, 30, 40, 50]
    w = np.zeros((5, 5))
    for (a, b), c in {(10, 20): 2, (10, 30): 2, (20, 30): 1, (40, 50): 1}.items():
        i, j = nodes.index(a), nodes.index(b)
        w[i, j] = w[j, i] = c
    t = w / w.sum(axis=1, keepdims=True)
    r = np.full(5, 0.2)
    for _ in range(500):
        r = 0.03 + 0.85 * t.T @ r
    assert set(got) == set(nodes)
    for i, v in enumerate(nodes):
        assert math.isclose(got[v], r[i], rel_tol=1e-6)


def test_components_on_built_rows(spark):
    got = {r.product_id: (r.component_id, r.component_size)
           for r in graph_ops.product_communities(_lines(spark), min_orders=1).collect()}
    assert got == {10: (10, 3), 20: (10, 3), 30: (10, 3), 40: (40, 2), 50: (40, 2)}
    strong = {r.product_id for r in graph_ops.product_communities(_lines(spark), min_orders=2).collect()}
    assert strong == {10, 20, 30}


def test_reorder_point_on_built_rows(spark):
    headers = spark.createDataFrame(
        [(1, 7, "prior", 1, 0, 8, None), (2, 7, "prior", 2, 1, 8, "1.0"), (3, 7, "prior", 3, 2, 8, "nan"),
         (3, 7, "prior", 3, 2, 8, "nan")],
        SILVER_SCHEMAS["order_headers"],
    )
    lines = spark.createDataFrame(
        [(1, 10, 1, 0), (2, 10, 1, 1), (2, 10, 1, 1), (3, 20, 1, 0), (9, 10, 1, 0)],
        SILVER_SCHEMAS["order_products"],
    )
    products = spark.createDataFrame([(10, "a", 1, 1), (20, "b", 1, 1), (30, "c", 1, 1)], SILVER_SCHEMAS["products"])
    got = {r.product_id: r for r in reorder_point(lines, headers, products, lead_time_days=4.0, service_z=2.0).collect()}
    # days: order 1 -> 0, order 2 -> 1, order 3 -> 1 ('nan' adds 0); horizon 2 days
    assert got[10].units == 3 and math.isclose(got[10].avg_daily_demand, 1.5)
    assert math.isclose(got[10].demand_std, 0.5)
    assert math.isclose(got[10].reorder_point, 1.5 * 4 + 2.0 * 0.5 * 2)
    assert got[20].units == 1 and math.isclose(got[20].avg_daily_demand, 0.5)
    assert got[30].units == 0 and got[30].reorder_point == 0.0


def test_department_reorder_points_roll_up_products(spark, sf001):
    tables = {t: spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("order_products", "order_headers", "products")}
    per_product = reorder_point(tables["order_products"], tables["order_headers"], tables["products"]).collect()
    rolled = reorder_point_by_department(
        tables["order_products"], tables["order_headers"], tables["products"]).collect()
    assert sum(r.products for r in rolled) == len(per_product)
    assert sum(r.units for r in rolled) == sum(r.units for r in per_product)
    assert math.isclose(sum(r.avg_daily_demand for r in rolled), sum(r.avg_daily_demand for r in per_product))
    for r in rolled:
        assert math.isclose(r.reorder_point, r.avg_daily_demand * r.lead_time_days + r.safety_stock)


def test_reorder_point_is_each_customers_own_rate(spark):
    """One unit a week each: a customer with a long history does not dilute the others."""
    weeks = {1: 4, 2: 60}
    headers, lines = [], []
    for user, n in weeks.items():
        for i in range(n):
            headers.append((100 * user + i, user, "prior", i + 1, 0, 8, "7.0" if i else None))
            lines.append((100 * user + i, 10, 1, 0))
    products = spark.createDataFrame([(10, "a", 1, 1)], SILVER_SCHEMAS["products"])
    (row,) = reorder_point(
        spark.createDataFrame(lines, SILVER_SCHEMAS["order_products"]),
        spark.createDataFrame(headers, SILVER_SCHEMAS["order_headers"]),
        products,
    ).collect()
    assert math.isclose(row.avg_daily_demand, 2 / 7)
