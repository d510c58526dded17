"""Basket analytics against SQL, and graph results against brute-force versions."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from shelfwise import jobs
from shelfwise.operators import baskets as basket_ops
from shelfwise.operators import graph as graph_ops
from tests.conftest import assert_same_rows

SQL_CASES = [
    ("product_pair_cooccurrence", basket_ops.PRODUCT_PAIR_COOCCURRENCE_SQL),
    ("association_rules", basket_ops.ASSOCIATION_RULES_SQL),
    ("product_similarity_top_k", basket_ops.PRODUCT_SIMILARITY_TOP_K_SQL),
    ("department_pair_lift", basket_ops.DEPARTMENT_PAIR_LIFT_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_basket_queries_match_sql(spark, sf001, duck001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck001, sql)


def test_pairs_with_higher_support(spark, sf01, duck01):
    lines = spark.read.parquet(f"{sf01}/order_products.parquet")
    df = basket_ops.product_pair_cooccurrence(lines, min_support=0.02)
    assert_same_rows(df, duck01, basket_ops.product_pair_cooccurrence_sql(0.02))


def _baskets(con):
    rows = con.execute(
        "SELECT order_id, list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL) "
        "FROM order_products WHERE order_id IS NOT NULL GROUP BY order_id"
    ).fetchall()
    return [frozenset(items or []) for _, items in rows]


def _brute_itemsets(baskets, min_support):
    n = len(baskets)
    found = {}
    level = {frozenset([i]) for b in baskets for i in b}
    while level:
        counts = {s: sum(1 for b in baskets if s <= b) for s in level}
        kept = {s: c for s, c in counts.items() if c / n >= min_support}
        found.update(kept)
        keys = list(kept)
        level = {a | b for a, b in itertools.combinations(keys, 2) if len(a | b) == len(a) + 1}
    return {tuple(sorted(s)): c for s, c in found.items()}, n


def test_frequent_itemsets_brute_force(spark, sf001, duck001):
    want, n = _brute_itemsets(_baskets(duck001), 0.01)
    got = {tuple(r["items"]): (r["size"], r["orders"], r["support"])
           for r in jobs.frequent_itemsets(spark, sf001).collect()}
    assert set(got) == set(want)
    for items, (size, orders, support) in got.items():
        assert size == len(items) and orders == want[items]
        assert math.isclose(support, orders / n)
    for items in got:
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert sub in got


def _edges(con, min_orders):
    return con.execute(
        f"""WITH b AS (SELECT DISTINCT order_id, product_id FROM order_products
                       WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
            SELECT x.product_id, y.product_id, count(*) FROM b x JOIN b y
            ON x.order_id = y.order_id AND x.product_id < y.product_id
            GROUP BY 1, 2 HAVING count(*) >= {min_orders}"""
    ).fetchall()


def test_pagerank_matches_power_iteration(spark, sf001, duck001):
    edges = _edges(duck001, 1)
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {v: i for i, v in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, c in edges:
        w[index[a], index[b]] = w[index[b], index[a]] = c
    transition = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        r = 0.15 / len(nodes) + 0.85 * transition.T @ r
    got = {row.product_id: row.rank for row in jobs.copurchase_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for v in nodes:
        assert math.isclose(got[v], r[index[v]], rel_tol=1e-6)


def test_components_match_union_find(spark, sf001, duck001):
    for min_orders in (20, 60):
        edges = _edges(duck001, min_orders)
        parent = {}

        def find(x):
            parent.setdefault(x, x)
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for a, b, _ in edges:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        members = defaultdict(list)
        for v in list(parent):
            members[find(v)].append(v)
        want = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
        lines = spark.read.parquet(f"{sf001}/order_products.parquet")
        got = {
            r.product_id: (r.component_id, r.component_size)
            for r in graph_ops.product_communities(lines, min_orders=min_orders).collect()
        }
        assert got == want


def test_similarity_ties_use_exact_ratio(spark):
    """Two neighbours with equal exact similarity rank by the lower id (rows built here)."""
    # product 1 with 2 (co 2, n2 = 4) and with 3 (co 1, n3 = 1): 2/sqrt(n1*4) == 1/sqrt(n1*1)
    rows = [(o, 1) for o in range(1, 5)] + [(1, 2), (2, 2), (5, 2), (6, 2)] + [(3, 3)]
    lines = spark.createDataFrame(
        [(o, p, 1, 0) for o, p in rows],
        "order_id bigint, product_id bigint, add_to_cart_order int, reordered int",
    )
    top = basket_ops.product_similarity_top_k(lines, k=2).where("product_id = 1").orderBy("rank").collect()
    assert [r.neighbor_id for r in top] == [2, 3]
    assert math.isclose(top[0].similarity, top[1].similarity)


@pytest.mark.parametrize("at_once", [10, 1 << 22])
def test_pairs_of_huge_baskets_and_many_blocks(spark, monkeypatch, at_once):
    """Ids of any size, and baskets too large to be paired at once, in made-up orders."""
    monkeypatch.setattr(basket_ops, "PAIRS_AT_ONCE", at_once)
    baskets = [[1, 2, 3], list(range(-5, 20)), [2, 2**62, -(2**61)], [7], [2, 3, 2**62], [1, 2]]
    rows = [(o, p) for o, basket in enumerate(baskets) for p in basket]
    want = defaultdict(int)
    for basket in baskets:
        for pair in itertools.combinations(sorted(basket), 2):
            want[pair] += 1
    items = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    assert {(r.product_a, r.product_b): r.orders for r in basket_ops.pair_orders(items).collect()} == want
    often = {(r.product_a, r.product_b): r.orders for r in basket_ops.pair_orders(items, min_orders=2).collect()}
    assert often == {pair: orders for pair, orders in want.items() if orders > 1}


def test_products_are_compared_without_joining_lines(spark):
    """Pairs are counted within tasks: no join makes a row of every pair in every basket."""
    items = spark.createDataFrame([(1, 1), (1, 2)], "order_id bigint, product_id bigint")
    plan = basket_ops.pair_orders(items)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


@pytest.mark.parametrize("min_orders", [1, 20])
def test_the_graph_is_built_without_joins(spark, min_orders):
    lines = spark.createDataFrame([(1, 1), (1, 2)], "order_id bigint, product_id bigint")
    plan = graph_ops.copurchase_pairs(lines, min_orders)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
