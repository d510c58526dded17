"""Approximate answers within their error bounds; models beat simple baselines
on held-out customers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from shelfwise import jobs
from shelfwise.operators import sketches as sketch_ops

ORDERS = "o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS rn FROM order_headers) WHERE rn = 1)"
PRODUCT_ROWS = """pr AS (SELECT product_id, department_id FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST,
             aisle_id NULLS LAST, department_id NULLS LAST) AS rn FROM products) WHERE rn = 1)"""


def test_distinct_buyers_within_five_percent(spark, sf01, duck01):
    exact = dict(duck01.execute(
        f"WITH {ORDERS} SELECT l.product_id, count(DISTINCT o.user_id) FROM order_products l "
        "JOIN o ON l.order_id = o.order_id WHERE l.product_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.product_id: r.buyers_estimate for r in jobs.approx_distinct_buyers_per_product(spark, sf01).collect()}
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert abs(got[p] - n) <= 0.05 * n


def test_distinct_users_per_department_within_five_percent(spark, sf01, duck01):
    exact = dict(duck01.execute(
        f"WITH {ORDERS}, {PRODUCT_ROWS} SELECT pr.department_id, count(DISTINCT o.user_id) "
        "FROM order_products l JOIN o ON l.order_id = o.order_id "
        "LEFT JOIN pr ON l.product_id = pr.product_id GROUP BY 1").fetchall())
    got = {r.department_id: r.users_estimate
           for r in jobs.approx_distinct_users_per_department(spark, sf01).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_basket_size_quantiles_rank_error(spark, sf01, duck01):
    sizes = sorted(s for (s,) in duck01.execute(
        "SELECT count(*) FROM order_products WHERE order_id IS NOT NULL GROUP BY order_id").fetchall())
    n = len(sizes)
    got = {r.quantile: r.basket_size for r in jobs.approx_basket_size_quantiles(spark, sf01).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, value in got.items():
        positions = [i + 1 for i, s in enumerate(sizes) if s == value]
        assert positions, value
        target = math.ceil(q * n)
        assert min(abs(p - target) for p in positions) <= 0.01 * n


def test_heavy_hitters_bounds(spark, sf01, duck01):
    (m,) = duck01.execute("SELECT count(*) FROM order_products").fetchone()
    counts = dict(duck01.execute(
        "SELECT product_id, count(*) FROM order_products WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.product_id: r.lines_estimate for r in jobs.heavy_hitter_products(spark, sf01).collect()}
    for p, c in counts.items():
        if c >= 0.01 * m:
            assert p in got
        if c < 0.009 * m:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * m


def test_sampled_rates_within_bound_and_repeatable(spark, sf01, duck01):
    exact = {d: (n, rate) for d, n, rate in duck01.execute(
        f"WITH {PRODUCT_ROWS} SELECT pr.department_id, count(*), avg(reordered) FROM order_products l "
        "LEFT JOIN pr ON l.product_id = pr.product_id WHERE reordered IS NOT NULL GROUP BY 1").fetchall()}
    lines = spark.read.parquet(f"{sf01}/order_products.parquet")
    products = spark.read.parquet(f"{sf01}/products.parquet")
    first = sketch_ops.sampled_department_reorder_rate(lines, products, seed=3).collect()
    again = sketch_ops.sampled_department_reorder_rate(lines, products, seed=3).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)
    got = {r.department_id: (r.sampled_lines, r.rate_estimate) for r in first}
    assert set(got) == set(exact)
    for d, (n, rate) in exact.items():
        kept, estimate = got[d]
        if n < 1000:
            assert kept == n and math.isclose(estimate, rate)
        else:
            assert abs(estimate - rate) <= 4 * math.sqrt(0.25 / max(1, 0.01 * n))


def test_reorder_point_accounts_for_every_line(spark, sf01, duck01):
    (lines,) = duck01.execute(
        f"WITH {ORDERS} SELECT count(*) FROM order_products l JOIN o ON l.order_id = o.order_id "
        "WHERE l.product_id IS NOT NULL").fetchone()
    rows = jobs.reorder_point(spark, sf01).collect()
    (products,) = duck01.execute("SELECT count(DISTINCT product_id) FROM products").fetchone()
    assert len(rows) == products
    known = dict(duck01.execute("SELECT DISTINCT product_id, 1 FROM products").fetchall())
    assert sum(r.units for r in rows) <= lines
    for r in rows:
        assert r.product_id in known
        assert r.reorder_point >= r.avg_daily_demand * r.lead_time_days - 1e-12
        assert r.safety_stock >= 0


HELD_OUT = f"""
WITH {ORDERS},
last AS (SELECT user_id, arg_max(order_id, (order_number, order_id)) AS last_order_id,
                arg_max(lower(trim(eval_set)), (order_number, order_id)) AS last_eval
         FROM o GROUP BY user_id),
held AS (SELECT * FROM last WHERE last_eval = 'train' AND user_id % 5 = 0),
prior AS (SELECT o.user_id, l.order_id, l.product_id FROM order_products l JOIN o ON l.order_id = o.order_id
          WHERE l.product_id IS NOT NULL AND o.user_id IN (SELECT user_id FROM held)),
n_orders AS (SELECT user_id, count(DISTINCT order_id) AS n FROM prior GROUP BY user_id),
cand AS (SELECT user_id, product_id, count(DISTINCT order_id) AS k FROM prior GROUP BY 1, 2),
truth AS (SELECT DISTINCT h.user_id, t.product_id FROM order_products_train t
          JOIN held h ON t.order_id = h.last_order_id WHERE t.product_id IS NOT NULL)
"""


def _auc(scored):
    pos = [s for s, y in scored if y == 1]
    neg = [s for s, y in scored if y == 0]
    ranked = sorted(((s, y) for s, y in scored), key=lambda t: t[0])
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        mid = (i + j + 1) / 2
        rank_sum += mid * sum(1 for t in ranked[i:j] if t[1] == 1)
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def held_out(duck01):
    rows = duck01.execute(
        HELD_OUT + " SELECT c.user_id, c.product_id, c.k::DOUBLE / n.n, t.product_id IS NOT NULL "
        "FROM cand c JOIN n_orders n ON c.user_id = n.user_id "
        "LEFT JOIN truth t ON c.user_id = t.user_id AND c.product_id = t.product_id").fetchall()
    truth = defaultdict(set)
    for u, p in duck01.execute(HELD_OUT + " SELECT user_id, product_id FROM truth").fetchall():
        truth[u].add(p)
    users = [u for (u,) in duck01.execute(HELD_OUT + " SELECT user_id FROM held").fetchall()]
    return rows, truth, users


def test_reorder_model_beats_baseline_auc(spark, sf01, held_out):
    rows, _, _ = held_out
    labels = {(u, p): int(y) for u, p, _, y in rows}
    baseline = _auc([(share, int(y)) for _, _, share, y in rows])
    got = {(r.user_id, r.product_id): r.probability for r in jobs.reorder_probability_model(spark, sf01).collect()}
    assert set(labels) <= set(got)
    assert all(0.0 <= v <= 1.0 for v in got.values())
    model_auc = _auc([(got[k], y) for k, y in labels.items()])
    assert model_auc >= baseline, (model_auc, baseline)


def test_next_basket_beats_baseline_f1(spark, sf01, held_out):
    rows, truth, users = held_out

    def f1(pred, true):
        if not pred and not true:
            return 1.0
        return 2 * len(pred & true) / (len(pred) + len(true))

    baseline_sets = defaultdict(set)
    for u, p, share, _ in rows:
        if share >= 0.5:
            baseline_sets[u].add(p)
    baseline = sum(f1(baseline_sets[u], truth[u]) for u in users) / len(users)
    predicted = {r.user_id: set(r.products) for r in jobs.next_basket_prediction(spark, sf01).collect()}
    assert set(users) <= set(predicted)
    model = sum(f1(predicted[u], truth[u]) for u in users) / len(users)
    assert model >= baseline, (model, baseline)


def test_segments_and_embeddings_cover_their_inputs(spark, sf001, duck001):
    segments = jobs.user_segments(spark, sf001).collect()
    (users,) = duck001.execute(
        f"WITH {ORDERS} SELECT count(DISTINCT o.user_id) FROM order_products l JOIN o ON l.order_id = o.order_id"
    ).fetchone()
    assert len(segments) == users == len({r.user_id for r in segments})
    assert all(0 <= r.segment < 6 for r in segments)
    vectors = jobs.product_embedding(spark, sf001).collect()
    (products,) = duck001.execute(
        "SELECT count(DISTINCT product_id) FROM order_products WHERE order_id IS NOT NULL AND product_id IS NOT NULL"
    ).fetchone()
    assert len(vectors) == products
    assert all(len(r.vector) == 32 for r in vectors)
