"""Suffix trees and runs against brute force, on numbers and texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from shelfwise.llm.periodic import collapse_runs, find_runs
from shelfwise.llm.suffixtree import SuffixTree


def _runs(items: list, least: int) -> list[tuple[int, int, int]]:
    """Compare all items one period apart, for every period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(items) // 2 + 1):
        start = 0
        for i in range(len(items) - period + 1):
            if i + period == len(items) or items[i] != items[i + period]:
                if i + period - start >= max(least, 2 * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _made_up_items(rng: random.Random) -> list[int]:
    items = [rng.randint(1, rng.randint(1, 4)) for _ in range(rng.randint(0, 60))]
    if items and rng.random() < 0.5:
        first = rng.randrange(len(items))
        period = rng.randint(1, max(1, (len(items) - first) // 2))
        items = [x if i < first else items[first + (i - first) % period] for i, x in enumerate(items)]
    return items


def test_common_prefixes_of_suffixes():
    rng = random.Random(3)
    for _ in range(200):
        items = _made_up_items(rng)
        tree = SuffixTree(np.array(items, dtype=np.int64))
        suffixes = [[*items[i:], 0] for i in range(len(items) + 1)]
        assert sorted(range(len(suffixes)), key=tree.places.__getitem__) == sorted(range(len(suffixes)), key=suffixes.__getitem__)
        pairs = [(a, b) for a in range(len(suffixes)) for b in range(len(suffixes)) if a != b]
        want = [next(k for k, (x, y) in enumerate(zip(suffixes[a], suffixes[b])) if x != y) for a, b in pairs]
        if pairs:
            assert tree.common(*np.array(pairs).T).tolist() == want


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_of_numbers(least):
    rng = random.Random(least)
    for _ in range(1500):
        items = _made_up_items(rng)
        assert [tuple(x) for x in find_runs(np.array(items, dtype=np.uint64), least).tolist()] == _runs(items, least)


def test_collapsed_documents(spark):
    rng = random.Random(7)
    texts = [" ".join(f"w{x}é" for x in _made_up_items(rng)) for _ in range(300)]
    texts += ["and so on " * 4000 + "end", "\n".join(["a line of words"] * 3), None, "", " \t\n", "one", "same " * 12, "same " * 11]
    texts += [" ".join(f"w{i}" for i in range(20)) + " gap " + " ".join(f"w{i}" for i in range(20))]
    # ``id``, ``runs`` and ``n_words`` clash with names that the operator uses.
    rows = [(i // 2 if i < 4 else i, text, "x", 1, None) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, id string, runs int, n_words string").repartition(3)
    want = []
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words, 12) if len(words) < 1000 else [(0, 12000, 3)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append((i, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in collapse_runs(table).collect()]
    assert sorted(found) == sorted(want)
    assert collapse_runs(table.where("doc_id < 0")).collect() == []
