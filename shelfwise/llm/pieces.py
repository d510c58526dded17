"""Encoding text into the pieces of a SentencePiece vocabulary, and back.

The segmentation is a join. All different words of the documents are cut into
substrings of bounded length, which meet the piece table; the pieces found are
the edges of each word's lattice. A fold over the places of many lattices at once
keeps the cheapest path to each. Documents then look up their words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.chunks import document_chunks, unpack
from shelfwise.llm.text import take_runs

MARK = "▁"  # stands for the space before a word
FALLBACK_COST = 20.0
# Text in a chunk; a task holds the ids of all its words.
CHUNK_BYTES = 2 << 20

# No piece mixes ASCII punctuation or controls with other characters, so a word
# can be cut between them. Longer stretches are cut too, to bound the lattice.
_SIGNS = r"\x00-\x1f!-/:-@\[-`{-~"
STRETCH = 64
_STRETCHES = re.compile(rf"{MARK}?[{_SIGNS}]{{1,{STRETCH}}}|{MARK}?[^{_SIGNS}]{{1,{STRETCH}}}")


def load_model(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def piece_costs(model: sentencepiece.SentencePieceProcessor) -> list[tuple[str, int, float]]:
    """Piece, id and cost of every piece that can stand within a word.

    The cost is the negative log-probability. A model of merges has ranks in
    its place; they are taken as ranks of a Zipf distribution.
    """
    rows = [
        (model.id_to_piece(i), i, model.get_score(i))
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    rows = [row for row in rows if _STRETCHES.fullmatch(row[0]) and MARK not in row[0][1:]]
    if all(score == int(score) for _, _, score in rows):
        total = math.log(sum(1 / (1 + k) for k in range(len(rows))))
        return [(piece, i, math.log(1 - score) + total) for piece, i, score in rows]
    return [(piece, i, -score) for piece, i, score in rows]


def word_pieces(words: DataFrame, costs: list[tuple[str, int, float]]) -> DataFrame:
    """``word`` and ``ids`` of its cheapest segmentation, for distinct words.

    A character that is no piece has -1 less its code point as its id. The
    piece table is broadcast; it is as large as the vocabulary, whatever the data.
    """
    longest = max((len(piece) for piece, _, _ in costs), default=1)
    table = F.broadcast(words.sparkSession.createDataFrame(costs, "piece string, id int, cost double"))
    starts = words.select("word", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("start"))
    ends = F.sequence(F.col("start") + 1, F.least(F.col("start") + longest, F.length("word")))
    parts = starts.select("word", "start", F.explode(ends).alias("end")).withColumn(
        "piece", F.expr("substring(word, start + 1, end - start)")
    )
    edge = F.struct(
        "start",
        "end",
        F.coalesce("id", -1 - F.ascii("piece")).alias("id"),
        F.coalesce("cost", F.lit(FALLBACK_COST)).alias("cost"),
    )
    edges = parts.join(table, "piece", "left").where("id is not null or end = start + 1")
    lattice = edges.groupBy("word").agg(F.collect_list(edge).alias("edges"))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("edges")
            fields = lists.flatten()
            counts = pc.list_value_length(lists).to_numpy()
            ids, sizes = cheapest_paths(counts, *(fields.field(i).to_numpy() for i in range(4)))
            bounds = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.ListArray.from_arrays(bounds, pa.array(ids, pa.int32()))], names=["word", "ids"]
            )

    return lattice.mapInArrow(fold, "word string, ids array<int>")


def cheapest_paths(
    counts: np.ndarray, start: np.ndarray, end: np.ndarray, ids: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi over the lattices of many words at once, place by place.

    ``counts`` are each word's edges. Returns the ids along all cheapest paths
    and their number for each word.
    """
    n = len(counts)
    if not n:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    word = np.repeat(np.arange(n), counts)
    lengths = np.maximum.reduceat(end, np.cumsum(counts) - counts)
    best = np.full((n, lengths.max() + 1), np.inf)
    best[:, 0] = 0
    edge_to = np.zeros(best.shape, dtype=np.int64)
    order = np.argsort(end, kind="stable")
    cuts = np.searchsorted(end[order], np.arange(1, best.shape[1] + 1))
    for place in range(1, best.shape[1]):
        edges = order[cuts[place - 1] : cuts[place]]
        total = best[word[edges], start[edges]] + costs[edges]
        ranked = np.lexsort((total, word[edges]))
        owner = word[edges[ranked]]
        chosen = ranked[np.r_[True, owner[1:] != owner[:-1]]]
        best[word[edges[chosen]], place] = total[chosen]
        edge_to[word[edges[chosen]], place] = edges[chosen]
    at, paths = lengths.astype(np.int64), []
    while at.any():
        edges = np.where(at > 0, edge_to[np.arange(n), at], -1)
        paths.append(edges)
        at = np.where(at > 0, start[edges], 0)
    paths = np.stack(paths[::-1], axis=1)
    return ids[paths[paths >= 0]], (paths >= 0).sum(axis=1)


def _stretches(word: str) -> list[str]:
    """The stretches of a word with its leading mark; a mark in the text itself stands alone."""
    first, *others = word.split(MARK)
    out = _STRETCHES.findall(MARK + first)
    for part in others:
        out.append("")
        out += _STRETCHES.findall(part)
    return out


def regroup(values: np.ndarray, bounds: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same values with the bounds of groups of stretches."""
    return values, bounds[groups]


def _spell_out(ids: np.ndarray, sizes: np.ndarray, byte_ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids with the characters outside the vocabulary as bytes, and the words' bounds."""
    strange = np.flatnonzero(ids < 0)
    spelled = [[byte_ids[byte] for byte in chr(-1 - code).encode()] for code in ids[strange].tolist()]
    counts = np.ones(len(ids), dtype=np.int64)
    counts[strange] = [len(x) for x in spelled]
    places = np.r_[0, np.cumsum(counts)]
    out = np.repeat(ids, counts)
    for place, own in zip(places[strange].tolist(), spelled):
        out[place : place + len(own)] = own
    return out, places[np.r_[0, np.cumsum(sizes)]]


def encode_pieces(documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``ids``, the piece ids of every text.

    Words are parted by single spaces and begin with the mark for a space.
    Characters outside the vocabulary become their UTF-8 bytes' pieces, so that
    decoding gives back every text exactly. NULL stays NULL; an empty text has
    no pieces. Other columns are ignored. Ids must be unique, and the documents
    a stored table: chunks of them, named by their first id, are read twice.

    Documents travel once, in compressed chunks. Each chunk asks for its
    different words, so a frequent word costs no more than one row a chunk.
    """
    spark: SparkSession = documents.sparkSession
    model = load_model(model_file)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    kind = documents.schema[id_column].dataType.simpleString()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, packed in zip(batch.column("chunk"), batch.column("packed")):
                words: set[str] = set()
                for text in unpack(packed.as_py()).column("text"):
                    words.update((text.as_py() or "").split(" "))
                wanted = sorted({part for word in words for part in _stretches(word)} - {""})
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(name, len(wanted)), pa.array(wanted, pa.string())], names=["chunk", "word"]
                )

    def assemble(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        known = {word: i for i, word in enumerate(answers.column("word").to_pylist(), start=1)}
        known[""] = 0
        ids = pa.concat_arrays([pa.array([[-1 - ord(MARK)]], pa.list_(pa.int32())), *answers.column("ids").chunks])
        pieces = _spell_out(ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy()), byte_ids)
        numbers: dict[str, int] = {}
        parts: list[int] = []
        ends = [0]
        out = []
        for batch in unpack(chunk.column("packed")[0].as_py()).to_batches(max_chunksize=512):
            words, sizes = [], []
            for text in batch.column("text").to_pylist():
                own = text.split(" ") if text else []
                for word in own:
                    if word not in numbers:
                        numbers[word] = len(numbers)
                        parts += [known[part] for part in _stretches(word)]
                        ends.append(len(parts))
                words += map(numbers.__getitem__, own)
                sizes.append(len(own))
            used, place = np.unique(np.array(words, dtype=np.int64), return_inverse=True)
            bounds = np.array(ends)
            spelled = take_runs(np.array(parts, dtype=np.int64), bounds[used], bounds[used + 1])
            spelled = regroup(*take_runs(pieces[0], pieces[1][spelled[0]], pieces[1][spelled[0] + 1]), spelled[1])
            flat, limits = take_runs(spelled[0], spelled[1][place], spelled[1][place + 1])
            flat, limits = regroup(flat, limits, np.r_[0, np.cumsum(sizes)])
            lists = pa.ListArray.from_arrays(
                pa.array(limits, pa.int32()), pa.array(flat, pa.int32()), mask=batch.column("text").is_null()
            )
            out.append(pa.RecordBatch.from_arrays([batch.column("id"), lists], names=["id", "ids"]))
        return pa.Table.from_batches(out)

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = document_chunks(documents, id_column, text_column, CHUNK_BYTES)
    asked = chunks.mapInArrow(ask, f"chunk {kind}, word string")
    # The filters that the join would add, and reading the chunk on both sides,
    # let both sides share one exchange.
    asked = asked.where("chunk is not null and word is not null").repartition(partitions, "word")
    words = asked.groupBy("word").agg(F.max("chunk").alias("chunk")).where("chunk is not null")
    answers = asked.join(word_pieces(words, piece_costs(model)), "word").select("chunk", "word", "ids")
    return (
        chunks.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(assemble, f"id {kind}, ids array<int>")
        .withColumnRenamed("id", id_column)
    )


def decode_pieces(encoded: DataFrame, model_file: str, ids_column: str = "ids") -> DataFrame:
    """The same rows with ``text``, decoded from the piece ids in ``ids_column``."""
    model = load_model(model_file)
    raw = [
        bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace(MARK, " ").encode()
        for i in range(model.get_piece_size())
    ]
    ends = np.r_[0, np.cumsum([len(x) for x in raw])]
    letters = np.frombuffer(b"".join(raw), dtype=np.uint8)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 512):
                batch = whole.slice(first, 512)
                lists = batch.column(ids_column)
                ids, sizes = lists.flatten().to_numpy(), pc.list_value_length(lists).fill_null(0).to_numpy()
                data, bounds = take_runs(letters, ends[ids], ends[ids + 1])
                bounds = bounds[np.r_[0, np.cumsum(sizes)]]
                # The mark before the first word stands for no space.
                data, bounds = take_runs(data, np.minimum(bounds[:-1] + 1, bounds[1:]), bounds[1:])
                texts = pa.Array.from_buffers(
                    pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
                )
                texts = pc.if_else(lists.is_valid(), texts.cast(pa.large_string()).cast(pa.string()), None)
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{schema}, text string")
