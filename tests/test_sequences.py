"""Frequent purchase sequences against brute force, on orders made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from shelfwise.operators.sequences import _following, purchase_sequences
from shelfwise.schemas import SILVER_SCHEMAS


def _follows(baskets: list[set], steps: tuple) -> bool:
    rest = iter(baskets)
    return all(any(set(step) <= basket for basket in rest) for step in steps)


def _brute(customers: list[list[set]], least: float) -> dict[tuple, int]:
    """Grow every frequent sequence by a product in its last step or in a new one."""
    products = sorted({x for baskets in customers for basket in baskets for x in basket})
    found, growing = {}, [((x,),) for x in products]
    while growing:
        steps = growing.pop()
        users = sum(_follows(baskets, steps) for baskets in customers)
        if users / len(customers) >= least:
            found[steps] = users
            growing += [(*steps, (x,)) for x in products]
            growing += [(*steps[:-1], (*steps[-1], x)) for x in products if x > steps[-1][-1]]
    return found


@pytest.mark.parametrize("least", [0.3, 0.5, 1.0])
def test_sequences(spark, least):
    rng = random.Random(8)
    headers, lines, customers = [], [], []
    for user in range(20):
        baskets = []
        for number in range(1, rng.randint(2, 6)):
            order = user * 100 + 50 - number
            basket = {x for x in (1, 2, 3, 4) if rng.random() < 0.5 / x + 0.2} if user else {77 + number}
            headers += [(order, user, "prior", number, 0, 8, None)] * rng.randint(1, 2)
            lines += [(order, x, 1, 0) for x in basket] * rng.randint(1, 2) + [(order, None, 1, 0)]
            baskets.append(basket)
        if any(baskets):
            customers.append(baskets)
    lines += [(9999, 1, 1, 0), (None, 1, 1, 0)]
    headers = spark.createDataFrame(headers, SILVER_SCHEMAS["order_headers"])
    lines = spark.createDataFrame(lines, SILVER_SCHEMAS["order_products"])
    found = purchase_sequences(lines, headers, least).collect()
    assert {tuple(map(tuple, r.steps)): r.users for r in found} == _brute(customers, least)
    assert all(r.length == len(r.steps) and r.support == r.users / len(customers) for r in found)
    assert purchase_sequences(lines.limit(0), headers, least).collect() == []


def test_customers_are_counted_in_any_slice():
    """So the search can be dealt to any number of tasks, also from the middle of a batch."""
    rng = random.Random(3)
    customers = [[[x for x in (1, 2, 3) if rng.random() < 0.5] for _ in range(rng.randint(0, 5))] for _ in range(40)]
    sequences = [((1,),), ((1,), (1,)), ((1,), (1, 2), (3,)), ((1,), (2,)), ((2, 3),), ((9,),)]
    rows = pa.array(customers, pa.list_(pa.list_(pa.int64())))
    for start, size in [(0, 40), (0, 13), (13, 20), (33, 7)]:
        some = [[set(basket) for basket in baskets] for baskets in customers[start : start + size]]
        assert list(_following(sequences, rows.slice(start, size))) == [sum(_follows(x, s) for x in some) for s in sequences]
