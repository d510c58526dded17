"""Audits without SQL definitions: brute-force versions and exact round trips."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.operators import audit as audit_ops
from shelfwise.operators.common import repeat_rows
from shelfwise.schemas import SILVER_SCHEMAS


def _brute_name_groups(rows):
    ids = defaultdict(set)
    for pid, name in rows:
        if name is None:
            continue
        key = re.sub(r"\s+", " ", unicodedata.normalize("NFKC", name).casefold()).strip()
        if key:
            ids[key].add(pid)
    return {k: sorted(v) for k, v in ids.items() if len(v) >= 2}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_product_names_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip("folder absent")
    rows = [(r.product_id, r.product_name) for r in spark.read.parquet(f"{root}/products.parquet").collect()]
    want = _brute_name_groups(rows)
    got = {r.name_key: (list(r.product_ids), r.products) for r in jobs.duplicate_product_names(spark, root).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    assert all(n == len(ids) for ids, n in got.values())


def test_name_key_laws(spark):
    # made-up catalog names that differ only by case, white space or compatibility form
    rows = [
        (1, "Oat Milk 1 L"), (2, "  OAT\tmilk\n1 l "), (3, "Ｏａｔ Ｍｉｌｋ １ Ｌ"),
        (4, "Straße Brot"), (5, "STRASSE brot"), (6, "   "), (7, None), (7, "oat milk 1 l"),
        (8, "Unique"),
    ]
    products = spark.createDataFrame([(i, n, 1, 1) for i, n in rows], SILVER_SCHEMAS["products"])
    got = {r.name_key: list(r.product_ids) for r in audit_ops.duplicate_product_names(products).collect()}
    assert got == {"oat milk 1 l": [1, 2, 3, 7], "strasse brot": [4, 5]}


def test_snapshot_diff_round_trip(spark, sf001):
    headers = spark.read.parquet(f"{sf001}/order_headers.parquet")
    before = headers.where(F.lower(F.trim("eval_set")) == "prior")
    # add repeats and a NULL-bearing row so multiplicities and NULL equality matter
    after = headers.where("order_number > 1").unionByName(headers.limit(3)).unionByName(headers.limit(3))
    changes = audit_ops.snapshot_diff(before, after)
    cols = headers.columns

    def bag(df):
        return Counter(tuple(r) for r in df.select(*cols).collect())

    result = bag(before)
    for row in changes.collect():
        key = tuple(row[c] for c in cols)
        result[key] += 1 if row["change"] == "insert" else -1
    assert +result == bag(after)
    assert all(v >= 0 for v in result.values())


def test_repeat_rows_beyond_one_chunk(spark):
    counted = spark.createDataFrame([("a", 5), ("b", 0), ("c", 23), (None, 2)], "k string, n bigint")
    out = repeat_rows(counted, "n", chunk=4)
    assert Counter(r.k for r in out.collect()) == Counter({"a": 5, "c": 23, None: 2})
    assert out.columns == ["k"]


def test_dedup_is_idempotent(spark, sf001):
    once = jobs.dedup_order_lines(spark, sf001)
    twice = audit_ops.dedup_rows(once)
    assert once.count() == twice.count() == once.distinct().count()
