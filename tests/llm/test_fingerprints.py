"""Fingerprints against the words that texts share, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.fingerprints import WIDTH, fingerprint, fingerprint_documents, learn_lexicon, likeness


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgéß", k=7)) for _ in range(3000)]
    common = ["the", "of", "and"]
    texts = []
    for i in range(300):
        own = rng.sample(words, rng.choice([20, 90, 400]))
        texts.append(" ".join(own + common * 3))
        if i % 3 == 0:
            texts.append(" ".join(own[: len(own) // 2] + rng.sample(words, len(own) // 2) + common))
    return texts + [None, "", " .,! ", "the of and"]


def test_lexicon_is_the_band(spark, texts):
    table = spark.createDataFrame([(x, 1) for x in texts], "text string, word int").repartition(3)
    counts = Counter(w for x in texts for w in set(re.findall(r"\w+", (x or "").lower())))
    for rarest, commonest in ((0.001, 0.1), (0.02, 1.0), (0.5, 0.6)):
        want = sum(rarest * len(texts) <= n <= commonest * len(texts) for n in counts.values())
        assert len(learn_lexicon(table, rarest, commonest)) == want
    assert len(learn_lexicon(table.where("word = 0"))) == 0


def test_likeness_follows_the_shared_words(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    of_text = fingerprint(learn_lexicon(table, 0.001, 0.5))
    pairs = [(i, i + 1, texts[i], texts[i + 1]) for i in range(len(texts) - 5)]
    rows = spark.createDataFrame(pairs, "a int, b int, one string, other string")
    near = likeness(of_text("one"), of_text("other"))
    errors = []
    for row in rows.withColumn("near", near).collect():
        one, other = (set(x.split()) - {"the", "of", "and"} for x in (row.one, row.other))
        share = len(one & other) / len(one | other)
        assert 0 <= row.near <= 1
        if share > 0.2:
            errors.append(row.near - share)
            assert row.near > 0.05
        elif share < 0.05:
            assert row.near < 0.2
    assert len(errors) > 90 and abs(sum(errors) / len(errors)) < 0.12


def test_texts_alike_have_equal_fingerprints(spark, texts):
    words = texts[0].split()
    same = [texts[0], " ".join(reversed(words)), texts[0].upper().replace("É", "é").replace("SS", "ß"), texts[0].replace(" ", ", ") + "!"]
    rows = [*texts, *same, texts[0] + " " + texts[0]]
    # ``fingerprint`` clashes with the column that is returned; repeated ids stay.
    table = spark.createDataFrame([(i // 2, x, "x") for i, x in enumerate(rows)], "doc_id int, text string, fingerprint string")
    found = fingerprint_documents(table.coalesce(1)).collect()
    assert sorted(r.doc_id for r in found) == [i // 2 for i in range(len(rows))]
    prints = [r.fingerprint for r in found]
    assert all(len(x) == WIDTH for x in prints)
    assert len({prints[0], *prints[len(texts) :]}) == 1
    assert len({*prints[len(texts) - 4 : len(texts) - 1]}) == 1 and prints[len(texts) - 1] != prints[len(texts) - 2]
    pair = spark.createDataFrame([(prints[0], prints[0]), (prints[-6], prints[0]), (prints[len(texts) - 2],) * 2], "a string, b string")
    assert [r.near for r in pair.select(likeness(F.col("a"), F.col("b")).alias("near")).collect()] == [1.0, 0.0, 1.0]
    assert fingerprint_documents(table.where("doc_id < 0")).collect() == []
