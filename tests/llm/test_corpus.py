"""The corpus operators against brute force, on small documents made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from shelfwise.llm import fuse
from shelfwise.llm.backoff import backoff_scores
from shelfwise.llm.contamination import contained_items
from shelfwise.llm.exact import exact_groups
from shelfwise.llm.jaccard import jaccard_groups
from shelfwise.llm.language import identify_language, learn_profiles
from shelfwise.llm.passages import drop_repeated_passages
from shelfwise.llm.pieces import decode_pieces, encode_pieces
from shelfwise.llm.quality import learn_quality, score_quality
from shelfwise.llm.sharding import hilbert_index, ordered_number, place_documents
from shelfwise.llm.suffixes import drop_repeated_bytes

# ``id``, ``chunk`` and ``set_id`` clash with names that the operators use within.
SCHEMA = "doc_id bigint, text string, lang string, id string, chunk string, set_id int"
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def _made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 220))) for _ in range(60)]
    for base in texts[:12]:
        words = base.split()
        words[rng.randrange(len(words))] = "changed"
        texts += [base, base.replace(" ", "\n", 3), " ".join(words), base + " " + texts[20]]
    odd = [None, "", "   ", "\x00 ▁ \U0001F600", "one", "One two", "!!!", "same " * 500, "x" * 3000]
    return texts + odd


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(_made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    rows = [(i, text, ["en", "de", None][i % 3], None, "x", i) for i, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _shingles(words: list[str], length: int) -> set[tuple[str, ...]]:
    if not words:
        return set()
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))}


def test_fuse_filter_has_no_false_negatives():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 50, 20_000):
        keys = np.unique(rng.integers(0, 2**62, n, dtype=np.uint64))
        held = fuse.build(keys)
        assert fuse.contains(held, keys).all()
        assert fuse.contains(held, rng.integers(0, 2**62, 20_000, dtype=np.uint64)).mean() < 0.01


def test_exact_groups(documents, texts):
    solid = {i: re.sub(r"[\x20\x09-\x0D]", "", text or "") for i, text in texts.items()}
    for row in exact_groups(documents, batches=3).collect():
        same = [i for i in texts if solid[i] == solid[row.doc_id]]
        stays = min(same, key=lambda i: (-len(texts[i] or ""), i))
        digest = hashlib.sha256(solid[row.doc_id].encode()).hexdigest()
        assert tuple(row)[1:] == (stays, len(same), row.doc_id == stays, digest)


@pytest.mark.parametrize("percent,length", [(90, 3), (80, 5), (60, 1)])
def test_jaccard_groups(documents, texts, percent, length):
    sets = {i: _shingles(_words((text or "").lower()), length) for i, text in texts.items()}
    label = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(documents, percent, length).collect()}
    assert found == {i: (len(sets[i]), label[i]) for i in texts}


def test_short_near_copies_are_all_found(spark):
    rows = []
    for i in range(0, 6000, 2):
        # 4 of 5, 12 of 15 and 28 of 35 shingles of five words are the same.
        common, more = [(8, 1), (16, 3), (32, 7)][i // 2 % 3]
        words = [f"w{i}x{k}" for k in range(common + more)]
        rows += [(i, " ".join(words[:common])), (i + 1, " ".join(words))]
    found = jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=80, words=5).collect()
    assert [r.doc_id for r in found if r.component_id != r.doc_id // 2 * 2] == []


def test_contained_items(spark, documents, texts):
    plain = {i: re.findall(r"[^\x00-/:-@\[-`{-\x7f]+", (text or "").lower()) for i, text in texts.items()}
    items = {k: " ".join(_words(texts[k])[5:25]).upper() for k in range(8)} | {90: None, 91: "", 92: "one two"}
    table = spark.createDataFrame([(k, x, 1) for k, x in items.items()], "item_id int, text string, n int")
    want = set()
    for k, item in items.items():
        own = _shingles(re.findall(r"\w+", (item or "").lower()), 5)
        length = len(next(iter(own), ()))
        for i, words in plain.items():
            shared = len(own & _shingles(words, length)) if own else 0
            if own and 100 * shared >= 80 * len(own):
                want.add((i, k, shared))
    found = {(r.doc_id, r.item_id, r.n_shared) for r in contained_items(documents, table).collect()}
    assert found == want and want


def test_repeated_passages(documents, texts):
    seen, want = set(), {}
    for i, text in texts.items():
        words = _words(text)
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(words), sum(gone), " ".join(w for w, out in zip(words, gone) if not out))
    assert {r.doc_id: tuple(r)[1:] for r in drop_repeated_passages(documents).collect()} == want


def test_repeated_bytes(documents, texts):
    data = {i: (text or "").encode() for i, text in texts.items()}
    counts = Counter(x[k : k + 400] for x in data.values() for k in range(len(x) - 399))
    for row in drop_repeated_bytes(documents).collect():
        own = data[row.doc_id]
        gone = np.zeros(len(own), dtype=bool)
        for k in range(len(own) - 399):
            if counts[own[k : k + 400]] > 1:
                gone[k : k + 400] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(own), gone.sum(), spans)
        assert bytes(row.kept) == np.frombuffer(own, np.uint8)[~gone].tobytes()


def test_repeats_in_batches_of_one_short_text(spark):
    texts = [" ".join(f"w{n}x{k}" for k in range(n)) for n in range(21)]
    texts += ["".join(random.Random(n).choices("abcdefgh", k=n)) for n in range(411)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        passages = {r.doc_id: r.text for r in drop_repeated_passages(table).collect()}
        kept = {r.doc_id: bytes(r.kept).decode() for r in drop_repeated_bytes(table).collect()}
    finally:
        spark.conf.set(setting, before)
    assert passages == kept == dict(enumerate(texts))


def test_repeated_line_of_more_than_a_shard(spark):
    line = "".join(random.Random(3).choices("abcdefgh ", k=100)) + "\n"
    head, tail = ("".join(random.Random(n).choices("ijklmnop", k=700)) for n in (1, 2))
    table = spark.createDataFrame([(1, head + line * 22_000 + tail)], "doc_id long, text string")
    row = drop_repeated_bytes(table).first()
    assert (row.n_removed, row.n_spans, bytes(row.kept).decode()) == (len(line) * 22_000, 1, head + tail)


def test_backoff_scores(documents, texts):
    words = {i: _words(text) for i, text in texts.items()}
    single = Counter(w for own in words.values() for w in own)
    double = Counter(pair for own in words.values() for pair in zip(own, own[1:]))
    for row in backoff_scores(documents).collect():
        own, score = words[row.doc_id], 0.0
        for before, word in zip([None, *own], own):
            if double[before, word] >= 2:
                score += math.log10(double[before, word] / single[before])
            else:
                score += math.log10(single[word] / single.total() * (0.4 if before is not None else 1))
        assert row.n_words == len(own) and math.isclose(row.log10_score, score, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no piece model in TOKENIZER_DIR")
def test_pieces_decode_to_the_same_text(documents, texts):
    decoded = decode_pieces(encode_pieces(documents, MODEL), MODEL).collect()
    assert {r.doc_id: r.text for r in decoded} == texts


def test_hilbert_neighbours_touch():
    for dimensions, bits in ((2, 3), (3, 2)):
        cells = {hilbert_index(x, bits): x for x in itertools.product(range(1 << bits), repeat=dimensions)}
        assert sorted(cells) == list(range(len(cells)))
        assert all(sum(map(abs, np.subtract(cells[k], cells[k + 1]))) == 1 for k in range(len(cells) - 1))


def test_shards_are_even(documents, texts):
    dimensions = {"size": F.length("text"), "lang": ordered_number(F.col("lang"))}
    rows = place_documents(documents, dimensions, shards=7).collect()
    assert sorted(r.doc_id for r in rows) == list(texts)
    shards = [sorted(r.slot for r in rows if r.shard == k) for k in range(7)]
    assert all(slots == list(range(len(slots))) for slots in shards)
    assert max(map(len, shards)) - min(map(len, shards)) <= 1


def test_language_and_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    letters = {"aa": "abcdefgh", "bb": "efghijklm"}
    rows = []
    for i in range(400):
        lang = ("aa", "bb")[i % 2]
        words = ["".join(rng.choices(letters[lang], k=5)) for _ in range(90)]
        good = rng.random() < 0.5
        if not good:
            words[40:60] = ["BUY!!"] * 20
        rows.append((i, " ".join(words), lang, int(good)))
    table = spark.createDataFrame([*rows, (400, None, None, None), (401, "12 !", "aa", None)], "doc_id long, text string, lang string, label int")
    found = {r.doc_id: r for r in identify_language(table, learn_profiles(table.where("doc_id < 200"))).collect()}
    assert found[400].lang_pred == found[401].lang_pred == "und"
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows[200:])
    scores = {r.doc_id: r.score for r in score_quality(table, learn_quality(table.where("doc_id < 200"))).collect()}
    assert len(scores) == 402
    assert sum((scores[i] >= 0.5) == bool(label) for i, _, _, label in rows[200:]) >= 190


def test_every_text_with_a_letter_has_a_language(spark):
    rows = [(0, "an apple a day", "en"), (1, "A", None), (2, "7 b", None), (3, "é", None), (4, "12 !", None), (5, "", None), (6, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_language(table, learn_profiles(table)).collect()}
    assert found == {0: "en", 1: "en", 2: "en", 3: "en", 4: "und", 5: "und", 6: "und"}


def test_corpus_without_labels_keeps_texts_with_letters(spark):
    rows = [(0, "an apple a day", None), (1, "A", None), (2, "12 !", None), (3, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_known_languages(spark, table, "").collect()) == [0, 1]


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "none"))
    none = spark.read.parquet(str(tmp_path / "none"))
    items = spark.createDataFrame([], "item_id int, text string")
    results = [
        exact_groups(none), jaccard_groups(none), contained_items(none, items), drop_repeated_passages(none),
        drop_repeated_bytes(none), backoff_scores(none), place_documents(none, {"size": F.length("text")}, 3),
        identify_language(none, learn_profiles(none)),
        score_quality(none, learn_quality(none.withColumn("label", F.lit(1)))),
    ]
    if os.path.exists(MODEL):
        results.append(decode_pieces(encode_pieces(none, MODEL), MODEL))
    assert [result.count() for result in results] == [0] * len(results)
