"""Market-basket analytics: co-occurring pairs, rules, itemsets, similarity.

A basket is the set of distinct non-NULL products of one non-NULL order id;
N is the number of such order ids. Tasks list and count the pairs of many
baskets at once, so a hot product's pairs collapse before the shuffle. Products
are dealt into blocks, and the counts of two blocks' products meet in one task;
a hot product's pairs are thereby spread over as many tasks as there are blocks.
Where a support threshold exists, products below it are dropped first (a pair is
never more frequent than either of its products). A huge basket is cut into
ranges of products that are paired with the rest of it in different tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.dimensions import product_rows
from shelfwise.session import new_work_dir, store_table

ITEMSETS = "items array<bigint>, size int, orders bigint, support double"


def basket_items(order_lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) with both non-NULL, whole baskets together."""
    return (
        order_lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .repartition("order_id")
        .distinct()
    )


def basket_count(order_lines: DataFrame) -> int:
    """N: the number of distinct non-NULL order ids (a scalar action)."""
    row = order_lines.where(F.col("order_id").isNotNull()).agg(
        F.count_distinct("order_id").alias("n")
    ).first()
    return int(row["n"])


def item_orders(items: DataFrame) -> DataFrame:
    """product_id and orders: baskets holding the product."""
    return items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))


# Pairs that a task lists before it counts them, and about the pairs of two blocks of products.
PAIRS_AT_ONCE = 1 << 22


def _numbered(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids in order, and the place of each id among them."""
    low, span = int(ids.min()), int(ids.max()) - int(ids.min()) + 1
    if span > 4 * len(ids) + 1_000_000:
        return np.unique(ids, return_inverse=True)
    seen = np.zeros(span, dtype=bool)
    seen[ids - low] = True
    return np.flatnonzero(seen) + low, (np.cumsum(seen) - 1)[ids - low]


def _pack(numbers: np.ndarray) -> bytes:
    """Rows of numbers as compressed differences, equal bytes of all numbers together."""
    steps = np.diff(numbers, axis=1, prepend=0)
    return pa.compress(np.ascontiguousarray(steps.reshape(-1, 1).view("uint8").T).tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    """Three rows of ``size`` numbers from their packed form."""
    steps = np.frombuffer(pa.decompress(packed, 24 * size, codec="zstd", asbytes=True), dtype="uint8")
    return np.cumsum(np.ascontiguousarray(steps.reshape(8, -1).T).view("int64").reshape(3, size), axis=1)


def _count_pairs(items: np.ndarray, block: np.ndarray, partners: np.ndarray, blocks: int) -> Iterator[tuple[int, int, bytes]]:
    """Two blocks, the number of different pairs between them, and these with their counts, packed.

    Each item is paired with as many items after it as ``partners`` says.
    """
    left = np.repeat(np.arange(len(partners)), partners)
    right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners)
    products, number = _numbered(items)
    own = np.zeros(len(products), dtype="int64")
    own[number] = block
    left, right = number[left], number[right]
    keys = np.sort(np.minimum(left, right) * len(products) + np.maximum(left, right))
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    a, b = np.divmod(keys[starts], len(products))
    both = np.minimum(own[a], own[b]) * blocks + np.maximum(own[a], own[b])
    order = np.argsort(both.astype("uint16" if blocks < 256 else "int64"), kind="stable")
    counted = np.stack([products[a], products[b], np.diff(starts, append=len(keys))])[:, order]
    met, firsts = np.unique(both[order], return_index=True)
    for blocks_met, first, end in zip(met.tolist(), firsts, np.r_[firsts[1:], len(order)]):
        yield blocks_met, int(end - first), _pack(counted[:, first:end])


def _stored_baskets(items: DataFrame) -> DataFrame:
    """``items``, the products of every basket, as a stored table."""
    baskets = items.groupBy("order_id").agg(F.collect_list(F.col("product_id").cast("bigint")).alias("items"))
    return store_table(baskets.select("items"), f"{new_work_dir(items.sparkSession, 'baskets')}/baskets")


def _packed_pairs(baskets: DataFrame) -> tuple[DataFrame, int]:
    """Partial pair counts by the two ``blocks`` of their products, and the number of blocks.

    The baskets must be stored: they are read before, as the number of pairs decides on that of the blocks.
    """
    at_once = PAIRS_AT_ONCE
    baskets = baskets.where(F.size("items") > 1)
    size = F.size("items").cast("double")
    pairs = baskets.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    blocks = max(4, math.ceil(math.sqrt(2 * pairs / at_once)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def counted() -> pa.RecordBatch:
            rows = list(_count_pairs(*map(np.concatenate, zip(*held)), blocks))
            held.clear()
            kinds = (pa.int32(), pa.int32(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=["blocks", "size", "packed"])

        waiting = 0
        for batch in batches:
            lists, first = batch.column("items"), batch.column("first").to_numpy()
            offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            sizes = np.diff(offsets)
            place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
            begin, end = np.repeat(first, sizes), np.repeat(first + np.maximum(1, at_once // sizes), sizes)
            partners = np.where((place >= begin) & (place < end), np.repeat(sizes, sizes) - 1 - place, 0)
            values, block = lists.flatten().to_numpy(), batch.column("block").flatten().to_numpy()
            # Whole baskets are held until they give enough pairs.
            listed = np.r_[0, np.cumsum(partners)][offsets]
            done = 0
            while done < len(sizes):
                end = max(done + 1, int(np.searchsorted(listed, listed[done] + at_once - waiting, side="right")) - 1)
                part = slice(offsets[done], offsets[end])
                held.append((values[part], block[part], partners[part]))
                waiting += int(listed[end] - listed[done])
                done = end
                if done < len(sizes) or waiting >= at_once:
                    yield counted()
                    waiting = 0
        if held:
            yield counted()

    # A huge basket comes once for every range of its products that are paired with those after them.
    whole = size * size <= at_once
    ranges = F.explode(F.expr(f"sequence(0, size(items) - 2, greatest(1, int({at_once} div size(items))))")).alias("first")
    ordinary = baskets.where(whole).select("items", F.lit(0).alias("first"))
    huge = baskets.where(~whole).select("items", ranges).repartition("items", "first")
    block = F.transform("items", lambda x: F.pmod(F.xxhash64(x), F.lit(blocks)).cast("int")).alias("block")
    listed = ordinary.unionByName(huge).select("items", block, "first")
    return listed.mapInArrow(count, "blocks int, size int, packed binary"), blocks


def _add_up(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both products and the number of baskets of every pair in packed partial counts."""
    parts = [_unpack(x.as_py(), n.as_py()) for x, n in zip(packed.column("packed"), packed.column("size"))]
    a, b, orders = np.concatenate(parts, axis=1)
    (first, a), (second, b) = _numbered(a), _numbered(b)
    keys = a * len(second) + b
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    a, b = np.divmod(keys[starts], len(second))
    return first[a], second[b], np.add.reduceat(orders[order], starts)


def pair_orders(items: DataFrame, keep_products: DataFrame | None = None, min_orders: int = 1) -> DataFrame:
    """product_a < product_b and orders: baskets holding both, ``min_orders`` at least.

    ``keep_products`` (a product_id column) restricts both sides to those
    products before pairs are listed.
    """
    if keep_products is not None:
        items = items.join(keep_products.select("product_id"), "product_id", "left_semi")

    def merge(packed: pa.Table) -> pa.Table:
        a, b, orders = _add_up(packed)
        kept = orders >= min_orders
        return pa.table({"product_a": a[kept], "product_b": b[kept], "orders": orders[kept]})

    packed, _ = _packed_pairs(_stored_baskets(items))
    return packed.groupBy("blocks").applyInArrow(merge, "product_a bigint, product_b bigint, orders bigint")


def _closest(baskets: DataFrame, k: int) -> DataFrame:
    """Each product's neighbours that can be among its ``k`` most similar ones, with all three counts.

    The best of every block of neighbours are kept, and all that rounding might put in their place.
    """
    packed, blocks = _packed_pairs(baskets)
    counts = item_orders(baskets.select(F.explode("items").alias("product_id")))
    own = F.pmod(F.xxhash64("product_id"), F.lit(blocks)).cast("int").alias("own")
    spread = counts.select("product_id", "orders", own, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    spread = spread.select((F.least("own", "other") * blocks + F.greatest("own", "other")).alias("blocks"), "product_id", "orders")

    def best(packed: pa.Table, known: pa.Table) -> pa.Table:
        names = ["product_id", "neighbor_id", "orders", "_na", "_nb"]
        if not packed.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        a, b, orders = _add_up(packed)
        known = known.sort_by("product_id")
        ids, totals = known.column("product_id").to_numpy(), known.column("orders").to_numpy()
        a, b = np.searchsorted(ids, a), np.searchsorted(ids, b)
        product, neighbor, orders = np.r_[a, b], np.r_[b, a], np.r_[orders, orders]
        score = orders.astype("float64") ** 2 / totals[neighbor]
        order = np.lexsort((-score, product))
        product, score = product[order], score[order]
        starts = np.flatnonzero(np.r_[True, product[1:] != product[:-1]])
        sizes = np.diff(starts, append=len(product))
        last = score[starts + np.minimum(sizes, k) - 1]
        kept = score >= np.repeat(last, sizes) * (1 - 1e-9)
        product, neighbor, orders = product[kept], neighbor[order][kept], orders[order][kept]
        return pa.table([ids[product], ids[neighbor], orders, totals[product], totals[neighbor]], names=names)

    return packed.groupBy("blocks").cogroup(spread.groupBy("blocks")).applyInArrow(
        best, "product_id bigint, neighbor_id bigint, orders bigint, _na bigint, _nb bigint"
    )


def _support(orders_col: str, n: int):
    return (F.col(orders_col).cast("double") / F.lit(float(n))) if n else F.lit(None).cast("double")


def product_pair_cooccurrence(order_lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    n = basket_count(order_lines)
    items = basket_items(order_lines)
    frequent = item_orders(items).where(_support("orders", n) >= min_support)
    pairs = pair_orders(items, frequent)
    return pairs.withColumn("support", _support("orders", n)).where(F.col("support") >= min_support)


def association_rules(
    order_lines: DataFrame, min_support: float = 0.001, min_confidence: float = 0.05
) -> DataFrame:
    """One-to-one rules a -> b from frequent pairs, in both directions."""
    n = basket_count(order_lines)
    items = basket_items(order_lines)
    counts = item_orders(items)
    frequent = counts.where(_support("orders", n) >= min_support)
    pairs = pair_orders(items, frequent).where(_support("orders", n) >= min_support)
    both = pairs.select(
        F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), "orders"
    ).unionByName(
        pairs.select(
            F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), "orders"
        )
    )
    ante = counts.select(F.col("product_id").alias("antecedent"), F.col("orders").alias("_na"))
    cons = counts.select(F.col("product_id").alias("consequent"), F.col("orders").alias("_nb"))
    rules = both.join(ante, "antecedent").join(cons, "consequent")
    confidence = F.col("orders") / F.col("_na")
    return (
        rules.select(
            "antecedent",
            "consequent",
            "orders",
            _support("orders", n).alias("support"),
            confidence.alias("confidence"),
            (confidence * F.lit(float(n)) / F.col("_nb")).alias("lift"),
        )
        .where(F.col("confidence") >= min_confidence)
    )


def _holding(baskets: DataFrame, itemsets: list[tuple], tasks: int) -> dict[tuple, int]:
    """The number of baskets that hold each product set; sets sharing all but their last product share work."""
    itemsets = sorted(itemsets)
    products = sorted({product for itemset in itemsets for product in itemset})
    row = {product: k for k, product in enumerate(products)}
    groups = [(list(first), [row[x[-1]] for x in same]) for first, same in groupby(itemsets, key=lambda x: tuple(row[p] for p in x[:-1]))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(itemsets), dtype="int64")
        for batch in batches:
            lists = batch.column(0)
            items = lists.flatten().to_numpy()
            basket = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            place = np.minimum(np.searchsorted(products, items), len(products) - 1)
            known = np.asarray(products)[place] == items
            # One bit for each product and basket, in words of 64 bits.
            held = np.zeros((len(products), -(-len(lists) // 64) * 64), dtype=bool)
            held[place[known], basket[known]] = True
            bits = np.packbits(held, axis=1).view("uint64")
            done = 0
            for first, last in groups:
                both = bits[last] & np.bitwise_and.reduce(bits[first], axis=0)
                found[done:done + len(last)] += np.bitwise_count(both).sum(axis=1, dtype="int64")
                done += len(last)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(itemsets)), pa.int64()), pa.array(found)], ["k", "orders"])

    if not itemsets:
        return {}
    counted = baskets.repartition(tasks).mapInArrow(count, "k bigint, orders bigint").groupBy("k").agg(F.sum("orders").alias("orders"))
    return {itemsets[row.k]: row.orders for row in counted.collect()}


def frequent_itemsets(
    order_lines: DataFrame, min_support: float = 0.01, partitions: int | None = None
) -> DataFrame:
    """Every product set in at least ``min_support`` of the baskets, any size.

    A set is never more frequent than its parts. So each basket first keeps only its
    frequent single products, at most the mean basket size divided by ``min_support``, and
    frequent sets grow by one product a round. Each round counts the next sets over all
    baskets, in ``partitions`` tasks; only the sets and their counts come to the driver.
    """
    spark = order_lines.sparkSession
    work = new_work_dir(spark, "itemsets")
    n = basket_count(order_lines)
    items = basket_items(order_lines)
    frequent = store_table(item_orders(items).where(_support("orders", n) >= min_support), f"{work}/frequent")
    baskets = (
        items.join(frequent.select("product_id"), "product_id", "left_semi")
        .groupBy("order_id")
        .agg(F.collect_list(F.col("product_id").cast("bigint")).alias("items"))
        .where(F.size("items") > 1)
        .select("items")
    )
    baskets = store_table(baskets, f"{work}/baskets")
    tasks = partitions or 4 * spark.sparkContext.defaultParallelism
    grown = {(row.product_id,): row.orders for row in frequent.collect()}
    found = dict(grown)
    while grown:
        last = sorted(grown)
        wider = [
            (*a, b[-1]) for _, same in groupby(last, key=lambda x: x[:-1]) for a, b in combinations(same, 2)
            if all((*a[:i], *a[i + 1:], b[-1]) in grown for i in range(len(a) - 1))
        ]
        grown = {k: orders for k, orders in _holding(baskets, wider, tasks).items() if orders / n >= min_support}
        found |= grown
    return spark.createDataFrame([(list(k), len(k), orders, orders / n) for k, orders in found.items()], ITEMSETS)


def product_similarity_top_k(order_lines: DataFrame, k: int = 10) -> DataFrame:
    """For each product, its k most similar co-purchased products (cosine).

    Ties are decided on the exact ratio: for a fixed product, similarity
    orders as co_orders^2 / orders(neighbor), which is compared as an exact
    scaled decimal, then by the lower neighbor id. Only neighbours that are
    among the closest of their block get that far.
    """
    scored = _closest(_stored_baskets(basket_items(order_lines)), k)
    co = F.col("orders").cast("decimal(38,0)")
    exact = F.floor(co * co * F.lit(10**18).cast("decimal(38,0)") / F.col("_nb").cast("decimal(38,0)"))
    w = Window.partitionBy("product_id").orderBy(exact.desc(), F.col("neighbor_id"))
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(
            "product_id",
            "rank",
            "neighbor_id",
            F.col("orders").alias("co_orders"),
            (F.col("orders") / F.sqrt(F.col("_na").cast("double") * F.col("_nb"))).alias("similarity"),
        )
    )


def department_pair_lift(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lift of each department pair bought together, over all baskets.

    Departments per basket are few (bounded by the department table), so
    the per-basket pairs stay small however large the baskets are.
    """
    orders = order_lines.where(F.col("order_id").isNotNull())
    n = basket_count(order_lines)
    lines = orders.select("order_id", "product_id").distinct()
    depts = (
        lines.join(product_rows(products).select("product_id", "department_id"), "product_id")
        .where(F.col("department_id").isNotNull())
        .select("order_id", "department_id")
        .distinct()
    )
    per_dept = depts.groupBy("department_id").agg(F.count(F.lit(1)).alias("_n"))
    left = depts.select("order_id", F.col("department_id").alias("department_a"))
    right = depts.select("order_id", F.col("department_id").alias("department_b"))
    pairs = (
        left.join(right, "order_id")
        .where(F.col("department_a") < F.col("department_b"))
        .groupBy("department_a", "department_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    na = per_dept.select(F.col("department_id").alias("department_a"), F.col("_n").alias("_na"))
    nb = per_dept.select(F.col("department_id").alias("department_b"), F.col("_n").alias("_nb"))
    return (
        pairs.join(na, "department_a")
        .join(nb, "department_b")
        .select(
            "department_a",
            "department_b",
            "orders",
            (F.lit(float(n)) * F.col("orders") / (F.col("_na") * F.col("_nb"))).alias("lift"),
        )
    )


_BASKETS = ("b AS (SELECT DISTINCT order_id, product_id FROM order_products "
            "WHERE order_id IS NOT NULL AND product_id IS NOT NULL), "
            "nb AS (SELECT count(DISTINCT order_id) AS n FROM order_products WHERE order_id IS NOT NULL), "
            "i AS (SELECT product_id, count(*) AS c FROM b GROUP BY product_id)")


def product_pair_cooccurrence_sql(min_support: float = 0.001) -> str:
    return f"""
WITH {_BASKETS},
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, CAST(orders AS BIGINT) AS orders, orders::DOUBLE / n AS support
FROM p, nb WHERE orders::DOUBLE / n >= {min_support}
"""


def association_rules_sql(min_support: float = 0.001, min_confidence: float = 0.05) -> str:
    return f"""
WITH {_BASKETS},
p AS (SELECT x.product_id AS a, y.product_id AS q, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2)
SELECT p.a AS antecedent, p.q AS consequent, CAST(orders AS BIGINT) AS orders,
       orders::DOUBLE / n AS support, orders::DOUBLE / ia.c AS confidence,
       (orders::DOUBLE / ia.c) * n / ic.c AS lift
FROM p JOIN i ia ON p.a = ia.product_id JOIN i ic ON p.q = ic.product_id, nb
WHERE orders::DOUBLE / n >= {min_support} AND orders::DOUBLE / ia.c >= {min_confidence}
"""


def product_similarity_top_k_sql(k: int = 10) -> str:
    return f"""
WITH {_BASKETS},
p AS (SELECT x.product_id AS a, y.product_id AS q, count(*) AS co
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2),
s AS (SELECT p.a, p.q, p.co, ia.c AS na, ic.c AS nc,
             row_number() OVER (PARTITION BY p.a ORDER BY (p.co::HUGEINT * p.co * 1000000000000000000) // ic.c DESC, p.q) AS rk
      FROM p JOIN i ia ON p.a = ia.product_id JOIN i ic ON p.q = ic.product_id)
SELECT a AS product_id, CAST(rk AS INTEGER) AS rank, q AS neighbor_id, CAST(co AS BIGINT) AS co_orders,
       co / sqrt(na::DOUBLE * nc) AS similarity
FROM s WHERE rk <= {k}
"""


DEPARTMENT_PAIR_LIFT_SQL = """
WITH pr AS (SELECT product_id, department_id FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST,
             aisle_id NULLS LAST, department_id NULLS LAST) AS rn FROM products) WHERE rn = 1),
nb AS (SELECT count(DISTINCT order_id) AS n FROM order_products WHERE order_id IS NOT NULL),
d AS (SELECT DISTINCT l.order_id, pr.department_id FROM order_products l JOIN pr ON l.product_id = pr.product_id
      WHERE l.order_id IS NOT NULL AND pr.department_id IS NOT NULL),
nd AS (SELECT department_id, count(*) AS c FROM d GROUP BY 1),
p AS (SELECT x.department_id AS a, y.department_id AS e, count(*) AS orders
      FROM d x JOIN d y ON x.order_id = y.order_id AND x.department_id < y.department_id GROUP BY 1, 2)
SELECT a AS department_a, e AS department_b, CAST(orders AS BIGINT) AS orders,
       n::DOUBLE * orders / (na.c * ne.c) AS lift
FROM p JOIN nd na ON p.a = na.department_id JOIN nd ne ON p.e = ne.department_id, nb
"""

PRODUCT_PAIR_COOCCURRENCE_SQL = product_pair_cooccurrence_sql()
ASSOCIATION_RULES_SQL = association_rules_sql()
PRODUCT_SIMILARITY_TOP_K_SQL = product_similarity_top_k_sql()
