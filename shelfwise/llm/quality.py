"""A quality classifier that learns which passages of a document matter.

Multiple-instance learning: a document is a bag of passages, and only the bag
has a label. Every passage is encoded; gated attention gives it a weight within
its document; the weighted sum of the passages is what is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import text as tx

PASSAGE_WORDS = 48
HIDDEN, GATES = 32, 16
_KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!", "?", ".,;:", "|", "#$%&*@^~=+<>", "'\"()[]{}_-/\\", "\n")
_KIND = np.full(256, len(_KINDS), dtype=np.uint8)
for _i, _members in enumerate(_KINDS):
    _KIND[[ord(x) for x in _members]] = _i
_KIND[128:] = len(_KINDS) + 1


def passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and each text's bounds among the passages.

    A passage is a run of words of one text; a text without words has one empty passage.
    """
    start, end, texts = tx.words(data, bounds)
    prints = tx.RunningPrint(data).of(start, end) if len(data) else np.zeros(0, np.uint64)
    counts = np.maximum(1, -(-np.diff(texts) // PASSAGE_WORDS))
    limits = np.r_[0, np.cumsum(counts)]
    inside = np.arange(limits[-1]) - np.repeat(limits[:-1], counts)
    first = np.repeat(texts[:-1], counts) + inside * PASSAGE_WORDS
    last = np.minimum(first + PASSAGE_WORDS, np.repeat(texts[1:], counts))
    words = np.maximum(last - first, 0)
    low = np.r_[start, len(data)][np.minimum(first, len(start))]
    high = np.where(words > 0, np.r_[end, 0][last - 1], low)
    size = np.maximum(high - low, 1)
    kind = _KIND[data]
    columns = []
    for k in range(len(_KINDS) + 2):
        sums = np.r_[0, np.cumsum(kind == k, dtype=np.int64)]
        columns.append((sums[high] - sums[low]) / size)
    near = np.zeros(len(prints) + 1)
    for gap in (1, 2, 3):
        near[gap:-1] += prints[gap:] == prints[:-gap]
    length = np.r_[0, np.cumsum(end - start)]
    again = np.r_[0, np.cumsum(near[:-1] > 0)]
    columns.append((again[last] - again[first]) * (words > 0) / np.maximum(words, 1))
    columns.append((length[last] - length[first]) * (words > 0) / np.maximum(words, 1) / 10)
    columns += [words / PASSAGE_WORDS, np.log1p(np.repeat(np.diff(texts), counts)) / 10]
    return np.sqrt(np.stack(columns, axis=1)).astype(np.float32), limits


class AttentionModel:
    """A passage encoder, gated attention over each bag, and a logistic score."""

    def __init__(self, inputs: int, seed: int = 0):
        rng = np.random.default_rng(seed)

        def layer(a: int, b: int) -> np.ndarray:
            return (rng.standard_normal((a, b)) / np.sqrt(a)).astype(np.float32)

        self.centre, self.scale = np.zeros(inputs, np.float32), np.ones(inputs, np.float32)
        self.weights = {
            "encode": layer(inputs, HIDDEN), "shift": np.zeros(HIDDEN, np.float32),
            "value": layer(HIDDEN, GATES), "gate": layer(HIDDEN, GATES), "attend": layer(GATES, 1),
            "score": layer(HIDDEN, 1), "bias": np.zeros(1, np.float32),
        }

    def _forward(self, features: np.ndarray, limits: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = (features - self.centre) / self.scale
        hidden = np.tanh(x @ w["encode"] + w["shift"])
        value = np.tanh(hidden @ w["value"])
        gate = 1 / (1 + np.exp(-hidden @ w["gate"]))
        raw = ((value * gate) @ w["attend"])[:, 0]
        counts = np.diff(limits)
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, limits[:-1]), counts))
        share = raw / np.repeat(np.add.reduceat(raw, limits[:-1]), counts)
        pooled = np.add.reduceat(hidden * share[:, None], limits[:-1])
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["score"] + w["bias"], -30, 30)[:, 0]))
        return {"x": x, "hidden": hidden, "value": value, "gate": gate, "share": share, "pooled": pooled, "score": score}

    def scores(self, features: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return self._forward(features, limits)["score"] if len(limits) > 1 else np.zeros(0)

    def _gradients(self, features: np.ndarray, limits: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(features, limits)
        counts = np.diff(limits)
        error = ((f["score"] - labels) / len(labels)).astype(np.float32)[:, None]
        of_pool = np.repeat(error @ w["score"].T, counts, axis=0)
        of_share = (of_pool * f["hidden"]).sum(axis=1)
        mean = np.add.reduceat(f["share"] * of_share, limits[:-1])
        of_raw = (f["share"] * (of_share - np.repeat(mean, counts)))[:, None]
        of_both = of_raw @ w["attend"].T
        of_value = of_both * f["gate"] * (1 - f["value"] ** 2)
        of_gate = of_both * f["value"] * f["gate"] * (1 - f["gate"])
        of_hidden = of_pool * f["share"][:, None] + of_value @ w["value"].T + of_gate @ w["gate"].T
        of_hidden *= 1 - f["hidden"] ** 2
        return {
            "encode": f["x"].T @ of_hidden, "shift": of_hidden.sum(axis=0),
            "value": f["hidden"].T @ of_value, "gate": f["hidden"].T @ of_gate,
            "attend": (f["value"] * f["gate"]).T @ of_raw,
            "score": f["pooled"].T @ error, "bias": error.sum(axis=0),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, batch: int = 128, rate: float = 0.01) -> None:
        """Fit by Adam on batches of bags."""
        every = np.concatenate(bags)
        self.centre, self.scale = every.mean(axis=0), every.std(axis=0) + 1e-3
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        rng, step = np.random.default_rng(1), 0
        for epoch in range(epochs):
            order = rng.permutation(len(bags))
            for low in range(0, len(order), batch):
                chosen = order[low : low + batch]
                limits = np.r_[0, np.cumsum([len(bags[i]) for i in chosen])]
                step += 1
                pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                for k, g in self._gradients(np.concatenate([bags[i] for i in chosen]), limits, labels[chosen]).items():
                    first, second = moments[k]
                    first += 0.1 * (g - first)
                    second += 0.001 * (g * g - second)
                    self.weights[k] -= (pace * first / (np.sqrt(second) + 1e-8)).astype(np.float32)


def learn_quality(labelled: DataFrame, sample_texts: int = 6_000, id_column: str = "doc_id") -> AttentionModel:
    """A model from the ``text`` and 0/1 ``label`` of labelled documents.

    About ``sample_texts`` documents are read at most, chosen by their id's hash;
    their passages' features are gathered to fit the model. NULL labels are left out.
    """
    labelled = labelled.where("label is not null")
    every = max(1, -(-labelled.count() // sample_texts))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, data, bounds in tx.slices(whole, "text"):
                features, limits = passages(data, bounds)
                bags = [features[a:b].tobytes() for a, b in zip(limits[:-1], limits[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("label"), pa.array(bags, pa.binary())], names=["id", "label", "bag"]
                )

    kind = labelled.schema[id_column].dataType.simpleString()
    rows = labelled.where(F.pmod(F.xxhash64(id_column), F.lit(every)) == 0)
    rows = rows.select(F.col(id_column).alias("id"), F.col("label").cast("double"), "text")
    found = rows.mapInArrow(describe, f"id {kind}, label double, bag binary").toArrow().sort_by("id")
    width = passages(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0].shape[1]
    model = AttentionModel(width)
    if found.num_rows:
        bags = [np.frombuffer(x, dtype=np.float32).reshape(-1, width) for x in found.column("bag").to_pylist()]
        model.fit(bags, found.column("label").to_numpy())
    return model


def score_quality(documents: DataFrame, model: AttentionModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``score`` from 0 to 1; higher means label 1 is likelier.

    Only the text decides, and every text is read whole. NULL counts as empty.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, data, bounds in tx.slices(whole, "text"):
                scores = model.scores(*passages(data, bounds)).astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], names=["id", "score"])

    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(apply, f"id {kind}, score double").withColumnRenamed("id", id_column)
