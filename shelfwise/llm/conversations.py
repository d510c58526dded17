"""The prefix trie of conversations: which openings they share, and how much text that saves.

A node stands for a sequence of first turns. Every node's totals go from the leaves
to the root by time-forward processing: nodes are sorted by depth, deepest first, and
each sends its totals to its parent through a priority queue, where they wait until
the parent's turn comes. Subtrees of few conversations are worked on in parallel; then
the nodes above them, whose number is bounded, follow in one task.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import new_work_dir, remove_own_dir, store_table

# A node is large if more conversations pass it than this and than all turns / LARGE_NODES.
# So there are LARGE_NODES of them at most.
SMALL_NODE, LARGE_NODES = 100, 65_536

_STEPS = "conv_id bigint, depth bigint, node binary, parent binary, subtree binary, n_chars bigint, ends boolean"
_TOTALS = "conv_id bigint, depth bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_chars bigint"
_NODES = f"node binary, {_TOTALS}, ends_sha256 string, parent binary, parent_conv_id bigint"


class SpillingQueue:
    """A priority queue of tuples that holds about ``limit`` of them in memory.

    Beyond that the later half moves to a sorted file. Files are private to the task that
    runs, like Spark's own spills, and vanish with it.
    """

    def __init__(self, limit: int = 500_000):
        self._limit = limit
        self._heap: list[tuple] = []
        self._files: list[Iterator[tuple]] = []

    def push(self, item: tuple) -> None:
        heapq.heappush(self._heap, (item, -1))
        if len(self._heap) > self._limit + len(self._files):
            self._spill()

    def _spill(self) -> None:
        self._heap.sort()
        half = self._limit // 2
        moved = [entry for entry in self._heap[half:] if entry[1] < 0]
        self._heap = self._heap[:half] + [entry for entry in self._heap[half:] if entry[1] >= 0]
        file = tempfile.TemporaryFile()
        for k in range(0, len(moved), 10_000):
            pickle.dump([item for item, _ in moved[k : k + 10_000]], file)
        file.seek(0)
        self._files.append(self._read(file, len(moved)))
        self._advance(len(self._files) - 1)

    @staticmethod
    def _read(file, left: int) -> Iterator[tuple]:
        with file:
            while left:
                items = pickle.load(file)
                left -= len(items)
                yield from items

    def _advance(self, number: int) -> None:
        """Put a file's next item where it can be found."""
        item = next(self._files[number], None)
        if item is not None:
            heapq.heappush(self._heap, (item, number))

    def pop_if(self, address: tuple) -> tuple | None:
        """The first item, if it starts with ``address``."""
        if not self._heap or self._heap[0][0][: len(address)] != address:
            return None
        item, number = heapq.heappop(self._heap)
        if number >= 0:
            self._advance(number)
        return item


def _steps(turns: DataFrame, large: frozenset[bytes]) -> DataFrame:
    """A row for every conversation and node on its way, the root included.

    ``subtree`` is the first node on the way that is not large; ``ends`` marks the last.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
         ("subtree", pa.binary()), ("n_chars", pa.int64()), ("ends", pa.bool_())]
    )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation = node = subtree = None
        depth, rows = 0, []
        for batch in batches:
            for conv_id, content, n_chars in zip(*(column.to_pylist() for column in batch.columns)):
                if conv_id != conversation:
                    if rows:
                        rows[-1][-1] = True
                    conversation, node, subtree, depth = conv_id, b"", None, 0
                    rows.append([conv_id, 0, node, None, None, 0, False])
                if content is not None:
                    parent, node, depth = node, hashlib.blake2b(node + content, digest_size=16).digest(), depth + 1
                    if subtree is None and node not in large:
                        subtree = node
                    rows.append([conv_id, depth, node, parent, subtree, n_chars, False])
            # The last row waits: only the next batch tells whether its conversation goes on.
            if len(rows) > 1:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows[:-1]), schema.types)], schema=schema)
                rows = rows[-1:]
        if rows:
            rows[-1][-1] = True
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "content")
    return ordered.select("conv_id", "content", "n_chars").mapInArrow(walk, _STEPS)


def _ended_conversations(steps: DataFrame) -> DataFrame:
    """For every node at which conversations end, a checksum of their ids in ascending order.

    Sorted ranges are written out side by side, so that the task that ends a checksum only
    reads their text.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
            cuts = [k for k in range(len(nodes)) if not k or nodes[k] != nodes[k - 1]]
            listed = [",".join(map(str, ids[a:b])) for a, b in zip(cuts, [*cuts[1:], len(ids)])]
            columns = [pa.array([nodes[k] for k in cuts], pa.binary()), pa.array([ids[k] for k in cuts], pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(listed, pa.string())], names=["node", "first", "ids"])

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, names = None, None, ["node", "ends_sha256"]
        for batch in batches:
            done = []
            for node, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if node == current:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((current, state.hexdigest()))
                current, state = node, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([state.hexdigest()])], names=names)

    ended = steps.where("ends").select("node", "conv_id").repartitionByRange("node", "conv_id")
    parts = ended.sortWithinPartitions("node", "conv_id").mapInArrow(write, "node binary, first bigint, ids string")
    parts = parts.repartition("node").sortWithinPartitions("node", "first")
    return parts.mapInArrow(close, "node binary, ends_sha256 string")


def _pass_up(nodes: DataFrame) -> DataFrame:
    """Totals of all nodes, in partitions that hold whole subtrees, sorted deepest first.

    A node is returned when its parent is reached, with the parent's ``conv_id``. The top
    nodes of the subtrees come without one, but with their ``parent``.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue, names = SpillingQueue(), ["node", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256", "parent", "parent_conv_id"]
        types = [pa.binary(), *[pa.int64()] * 6, pa.string(), pa.binary(), pa.int64()]
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                children, leaves, saved = row["n_children"], row["n_leaves"], row["saved_chars"]
                while item := queue.pop_if((-row["depth"], row["node"])):
                    child = item[2]
                    children, leaves, saved = children + 1, leaves + child[5], saved + child[6]
                    done.append((*child, None, row["conv_id"]))
                saved += (row["n_convs"] - 1) * row["n_chars"]
                totals = (row["node"], row["conv_id"], row["depth"], row["n_convs"], children, leaves or 1, saved, row["ends_sha256"])
                if row["top"]:
                    done.append((*totals, row["parent"], None))
                else:
                    queue.push((1 - row["depth"], row["parent"], totals))
                if len(done) >= 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), types)], names=names)
                    done = []
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), types)], names=names)

    return nodes.sortWithinPartitions(F.desc("depth"), "node").mapInArrow(send, _NODES)


def conversation_trie(turns: DataFrame, without_turns: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix trie of all conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns follow each other by
    ``turn``, NULL first, those with the same number in an arbitrary but fixed order. Turns are
    equal if role and text are; NULL counts as empty. Rows without ``conv_id`` are left out,
    other columns are ignored. ``without_turns`` names further conversations (``conv_id``).

    A node is known by its smallest conversation (``conv_id``) and its ``depth``; the root has
    depth 0. Returned are also ``parent_conv_id`` (NULL for the root), ``n_convs`` that start
    this way, ``n_children``, ``n_leaves`` in its subtree, ``saved_chars`` (what storing each
    node's last text once instead of for every conversation saves in the subtree) and
    ``ends_sha256``, a checksum of the ids of the conversations that end here, in ascending
    order and parted by commas. No conversation gives no node.
    """
    spark = turns.sparkSession
    work = new_work_dir(spark, "conversations")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.substring(F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)), 1, 16)
    contents = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), content.alias("content"), F.length(text).alias("n_chars"))
    if without_turns is not None:
        nothing = [F.lit(None).cast("bigint"), F.lit(None).cast("binary"), F.lit(0)]
        contents = contents.union(without_turns.select(F.col("conv_id").cast("bigint"), *nothing))
    contents = store_table(contents.where("conv_id is not null"), f"{work}/contents")
    limit = max(SMALL_NODE, contents.count() // LARGE_NODES)
    passed = _steps(contents, frozenset()).groupBy("node").count().where(F.col("count") > limit)
    large = frozenset(bytes(row.node) for row in passed.select("node").collect())

    steps = store_table(_steps(contents, large), f"{work}/steps")
    same = [F.any_value(name).alias(name) for name in ("depth", "parent", "subtree", "n_chars")]
    nodes = steps.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *same)
    nodes = nodes.join(_ended_conversations(steps), "node", "left")
    nodes = store_table(nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))), f"{work}/nodes")

    totals = ["n_children", "n_leaves", "saved_chars"]
    small = nodes.where("subtree is not null").select("*", *[F.lit(0).cast("bigint").alias(x) for x in totals])
    small = store_table(_pass_up(small.withColumn("top", F.expr("node = subtree")).repartition("subtree")), f"{work}/small")
    tops = small.where("parent is not null").groupBy("parent").agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_chars").alias("saved_chars")
    )
    above = nodes.where("subtree is null")
    sums = tops.withColumnRenamed("parent", "node")
    upper = above.join(sums, "node", "left").fillna(0, totals).withColumn("top", F.expr("depth = 0"))
    # At most LARGE_NODES and the root are here.
    upper = _pass_up(upper.repartition(1))
    named = F.broadcast(above.select(F.col("node").alias("parent"), F.col("conv_id").alias("above_conv_id")))
    small = small.join(named, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", *totals, "ends_sha256"]
    result = store_table(small.select(*columns).unionByName(upper.select(*columns)), f"{work}/trie")
    for part in ("contents", "steps", "nodes", "small"):
        remove_own_dir(spark, f"{work}/{part}")
    return result
