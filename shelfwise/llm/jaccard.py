"""Groups of documents whose sets of word shingles are nearly the same.

Candidates come from PartEnum signatures. Sets are banded by size. Two sets
of a band that are similar enough differ in at most k elements, so the domain
of shingle fingerprints is cut into parts, dealt to groups of three, with so
many groups that one of them holds at most one difference. Every pair of parts
within a group is a signature: similar sets share one at least, unless all that
they could share is nearly empty. Short sets that this may happen to also have
pairs of their smallest fingerprints as signatures, of which similar sets share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from shelfwise.llm import text as tx
from shelfwise.llm.contamination import MAP_BITS, slot_map
from shelfwise.operators.components import connected_components
from shelfwise.session import new_work_dir, store_table

# Shingles that one verifying task holds at a time, twice over.
BLOCK_SHINGLES = 400_000
# A set is short if similar ones lack so many of its elements at most: up to 94 at 80 per cent, 189 at 90.
SHORT_HEAD = 18
# Below 80 per cent, also sets of this size are; they give single elements instead of pairs.
SHORT_SET = 128


@lru_cache(maxsize=8)
def size_bands(percent: int) -> np.ndarray:
    """Largest set size of each band. A band spans three times the size ratio of similar sets."""
    tops = [0]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, (tops[-1] + 1) * 100**3 // percent**3))
    return np.array(tops[1:], dtype=np.int64)


def _head_pairs(prints: np.ndarray, starts: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint of every two of the first ``heads`` elements of each set, and the set's number."""
    found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for head in np.unique(heads[heads > 1]).tolist():
        own = np.flatnonzero(heads == head)
        first = prints[starts[own][:, None] + np.arange(head)]
        one, other = np.triu_indices(head, 1)
        found.append(tx.mix(first[:, one] + tx.mix(first[:, other])).ravel())
        owners.append(np.repeat(own, len(one)))
    return np.concatenate(found), np.concatenate(owners)


def _band_signatures(prints: np.ndarray, sizes: np.ndarray, band: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sorted sets within the given bands, and how many each set has.

    A pair of parts with fewer than ``least`` elements gives none: one frequent line would
    tie very many sets together. Where every group with at most one difference may have such a
    pair, a short set also gives the pairs of its first elements, of which similar sets
    share one. Larger sets share a dozen signatures on average, even if they are barely similar.
    """
    tops = size_bands(percent)[band]
    differences = tops * (100 - percent) // percent
    groups = np.where((differences > 0) & (sizes > 0), differences // 2 + 1, 0)
    parts = 3 * groups
    # About 5 elements are in two parts at 80 per cent, and 12 at 90.
    least = 3 if percent >= 80 else 1
    used = np.repeat(groups > 0, sizes)
    mine = prints[used]
    first = np.cumsum(parts) - parts
    slot = ((mine >> np.uint64(32)) * np.repeat(parts, sizes)[used].astype(np.uint64)) >> np.uint64(32)
    slot = slot.astype(np.int64) + np.repeat(first, sizes)[used]
    sums = np.zeros(int(parts.sum()), dtype=np.uint64)
    if len(slot):
        edge = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]])
        sums[slot[edge]] = np.add.reduceat(tx.mix(mine), edge)
    sums = sums.reshape(-1, 3)
    held = np.bincount(slot, minlength=len(sums) * 3).reshape(-1, 3)
    owner = np.repeat(np.arange(len(sizes)), groups)
    place = (np.arange(len(owner)) - np.repeat(np.cumsum(groups) - groups, groups)) * 64 + band[owner]
    out, filled = np.empty_like(sums), np.empty(sums.shape, dtype=bool)
    for left_out in range(3):
        one, other = (left_out + 1) % 3, (left_out + 2) % 3
        out[:, left_out] = tx.mix(sums[:, one] + sums[:, other] + tx.mix((place * 4 + left_out + 1).astype(np.uint64)))
        filled[:, left_out] = held[:, one] + held[:, other] >= least
    lacking = np.bincount(owner, ~filled.all(axis=1), len(sizes))
    spoilt = np.minimum(sizes, tops) * (100 - percent) // percent // 2
    unsure = (groups > 0) & (lacking >= groups - spoilt)
    differ = sizes - -(-sizes * percent // 100)
    starts = np.cumsum(sizes) - sizes
    few = unsure & (differ <= SHORT_HEAD)
    pairs, pair_owners = _head_pairs(prints, starts, np.where(few, np.minimum(differ + 2, sizes), 0))
    heads = np.where(unsure & ~few & (least == 1) & (tops <= SHORT_SET), differ + 1, 0)
    single = tx.take_runs(prints, starts, starts + heads)[0]
    more_owners = np.r_[pair_owners, np.repeat(np.arange(len(sizes)), heads)]
    more = tx.mix(np.r_[pairs, single] + tx.mix((band[more_owners] * 4).astype(np.uint64)))
    holders = np.r_[np.repeat(owner, filled.sum(axis=1)), more_owners]
    order = np.argsort(holders, kind="stable")
    return np.r_[out[filled], more][order], np.bincount(holders, minlength=len(sizes)).astype(np.int64)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), tx.signed(values))


def shingle_sets(documents: DataFrame, words: int, percent: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: a fingerprint of its set, the set's size and its signatures.

    Letters A to Z are lower-cased first. ``set_id`` is NULL for a text without
    words. Within a task only the first document of equal sets has signatures.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for whole in batches:
            for batch, data, bounds in tx.slices(whole, "text"):
                n = batch.num_rows
                text, prints = tx.shingles(tx.ASCII_LOWER[data], bounds, words)
                sizes = np.bincount(text, minlength=n).astype(np.int64)
                sums = np.zeros(n, dtype=np.uint64)
                filled = sizes > 0
                if len(prints):
                    sums[filled] = tx.mix(np.add.reduceat(tx.mix(prints + np.uint64(7)), (np.cumsum(sizes) - sizes)[filled]))
                fresh = np.zeros(n, dtype=bool)
                for i, key in enumerate(sums.tolist()):
                    if filled[i] and key not in seen:
                        seen.add(key)
                        fresh[i] = True
                mine = np.repeat(fresh, sizes)
                prints, held = prints[mine], np.where(fresh, sizes, 0)
                tops = size_bands(percent)
                band = np.searchsorted(tops, held)
                lower = np.searchsorted(tops, -(-held * percent // 100))
                own = _band_signatures(prints, held, band, percent)
                below = lower < band
                other = _band_signatures(prints[np.repeat(below, held)], np.where(below, held, 0), lower, percent)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        pa.array(sums.view(np.int64), mask=~filled),
                        pa.array(sizes),
                        _lists(*own),
                        _lists(*other),
                    ],
                    names=["id", "set_id", "n_shingles", "signatures", "lower_signatures"],
                )

    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(
        describe,
        f"id {kind}, set_id bigint, n_shingles bigint, signatures array<bigint>, lower_signatures array<bigint>",
    )


def link_sets(set_ids: np.ndarray, prints: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join exactly the sets that similar pairs connect.

    With the rarest shingles first, similar sets have one in common among the
    first ones of each: as many as may differ, and one more. Every set reached
    is compared with all sets not reached yet that meet it there, so that no
    similar pair is left out and no pair is listed without need.
    """
    vocabulary, codes, counts = np.unique(prints, return_inverse=True, return_counts=True)
    rank = np.empty(len(vocabulary), dtype=np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(vocabulary))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    codes = np.sort(owner * len(vocabulary) + rank[codes]) - owner * len(vocabulary)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    heads = sizes - -(-sizes * percent // 100) + 1
    in_head = np.arange(len(codes)) - starts[owner] < heads[owner]
    holders = owner[in_head][np.argsort(codes[in_head], kind="stable")]
    bounds = np.r_[0, np.cumsum(np.bincount(codes[in_head], minlength=len(vocabulary)))]
    marked = np.zeros(len(vocabulary), dtype=bool)
    free = np.ones(len(sizes), dtype=bool)
    links = []
    for seed in range(len(sizes)):
        reached = [seed] if free[seed] else []
        free[seed] = False
        while reached:
            a = reached.pop()
            own = codes[starts[a] : ends[a]]
            head = own[: heads[a]]
            met = np.zeros(len(sizes), dtype=bool)
            met[tx.take_runs(holders, bounds[head], bounds[head + 1])[0]] = True
            near = np.flatnonzero(met & free)
            if not len(near):
                continue
            marked[own] = True
            theirs, edges = tx.take_runs(codes, starts[near], ends[near])
            common = np.add.reduceat(marked[theirs], edges[:-1], dtype=np.int64)
            marked[own] = False
            alike = near[100 * common >= percent * (sizes[near] + sizes[a] - common)]
            links += [(int(set_ids[a]), int(set_ids[b])) for b in alike.tolist()]
            reached += alike.tolist()
            free[alike] = False
    return links


def jaccard_groups(
    documents: DataFrame, percent: int = 90, words: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document with the group of near-equal documents that it belongs to.

    Two documents are linked when the shingles in both are at least
    ``percent`` per cent of those in either. Returns ``id_column``,
    ``n_shingles`` and ``component_id``, the smallest id that links reach.
    Documents without words (NULL and empty texts) are linked with nothing.
    Other columns are ignored; ids must be unique and not NULL.

    Equal sets are one node from the start. Signatures only choose which sets
    meet: clusters of candidates are compared exactly, in blocks of bounded
    size, each pair of blocks in a group of its own.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "jaccard")
    described = shingle_sets(documents, words, percent, id_column, text_column)
    # Signatures take more room than the texts: they are computed again, not stored.
    sets = store_table(described.select("id", "set_id", "n_shingles"), f"{work}/sets")
    classes = store_table(
        sets.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("id").alias("first_id"), F.min("n_shingles").alias("n_shingles")),
        f"{work}/classes",
    )
    signatures = described.select(
        "set_id", F.explode(F.concat("signatures", "lower_signatures")).alias("signature")
    )
    same = Window.partitionBy("signature").orderBy("set_id")
    candidates = (
        signatures.select("set_id", F.first("set_id").over(same).alias("other")).where("set_id <> other").distinct()
    )
    clusters = connected_components(candidates).withColumnsRenamed({"node": "set_id", "component": "cluster"})
    members = store_table(clusters.join(classes, "set_id"), f"{work}/members")
    blocks = members.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    blocks = store_table(blocks, f"{work}/blocks")
    places = (
        members.join(blocks, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "set_id", "first_id"
        )
    )
    places = store_table(places, f"{work}/places")
    # A bitmap of fixed size lets through few texts but those of candidates.
    wanted = spark.sparkContext.broadcast(slot_map(places.select(F.xxhash64("first_id").alias("shingle"))))

    @F.arrow_udf(BooleanType())
    def candidate(hashes: pa.Array) -> pa.Array:
        return pa.array(wanted.value[hashes.to_numpy().view(np.uint64) >> np.uint64(64 - MAP_BITS)])

    texts = documents.select(F.col(id_column).alias("first_id"), F.col(text_column).alias("text"))
    placed = texts.where(candidate(F.xxhash64("first_id"))).join(places, "first_id").drop("first_id")

    def compare(table: pa.Table) -> pa.Table:
        ids, prints, sizes = [], [], []
        for whole in table.combine_chunks().to_batches():
            for batch, data, bounds in tx.slices(whole, "text"):
                text, found = tx.shingles(tx.ASCII_LOWER[data], bounds, words)
                ids.append(batch.column("set_id").to_numpy())
                prints.append(found)
                sizes.append(np.bincount(text, minlength=batch.num_rows))
        links = link_sets(np.concatenate(ids), np.concatenate(prints), np.concatenate(sizes), percent)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    links = placed.groupBy("cluster", "low", "high").applyInArrow(compare, "a bigint, b bigint")
    linked = connected_components(links).withColumnsRenamed({"node": "set_id"})
    linked = store_table(linked.join(classes, "set_id"), f"{work}/linked")
    groups = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(groups, "component").select("set_id", "component_id")
    classes = store_table(
        classes.join(named, "set_id", "left").select("set_id", F.coalesce("component_id", "first_id").alias("component_id")),
        f"{work}/groups",
    )
    return sets.join(classes, "set_id", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
