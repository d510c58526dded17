"""What many customers buy in one order after another."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.common import unique_orders
from shelfwise.session import new_work_dir, store_table

RESULT = "steps array<array<bigint>>, length int, users bigint, support double"
# Customers whose baskets are searched at once.
CUSTOMERS_AT_ONCE = 4096


def _following(sequences: list[tuple], customers: pa.ListArray) -> np.ndarray:
    """How many of the customers, each a list of baskets in order, follow each sequence.

    A customer follows a sequence if each step is found in the first basket that holds it
    after the basket of the step before. Neighbours in ``sequences`` share their first steps' work.
    """
    baskets = customers.flatten()
    bounds = customers.offsets.to_numpy() - customers.offsets[0].as_py()
    first, end, n = bounds[:-1], bounds[1:], len(baskets)
    products = baskets.flatten().to_numpy()
    basket_of = np.repeat(np.arange(n), np.diff(baskets.offsets.to_numpy()))
    holding = {}

    def next_holding(step: tuple) -> np.ndarray:
        """For every basket, the first one from there on that holds the step, or n."""
        if step not in holding:
            held = np.ones(n, dtype=bool)
            for product in step:
                has = np.zeros(n, dtype=bool)
                has[basket_of[products == product]] = True
                held &= has
            places = np.append(np.where(held, np.arange(n), n), [n, n])
            holding[step] = np.minimum.accumulate(places[::-1])[::-1]
        return holding[step]

    found = np.zeros(len(sequences), dtype="int64")
    # The basket to go on from after each step of the last sequence; n + 1 if the step is missing.
    done, after = (), [first]
    for k, steps in enumerate(sequences):
        same = next((i for i, (a, b) in enumerate(zip(done, steps)) if a != b), min(len(done), len(steps)))
        del after[same + 1:]
        for step in steps[same:]:
            place = next_holding(step)[after[-1]]
            after.append(np.where(place < end, place + 1, n + 1))
        done = steps
        found[k] = np.count_nonzero(after[-1] <= n)
    return found


def _followers(baskets: DataFrame, sequences: list[tuple]) -> dict[tuple, int]:
    """The number of customers who follow each sequence."""
    sequences = sorted(sequences)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(sequences), dtype="int64")
        for batch in batches:
            for start in range(0, batch.num_rows, CUSTOMERS_AT_ONCE):
                found += _following(sequences, batch.column(0).slice(start, CUSTOMERS_AT_ONCE))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sequences)), pa.int64()), pa.array(found)], ["k", "users"])

    if not sequences:
        return {}
    counted = baskets.mapInArrow(count, "k bigint, users bigint").groupBy("k").agg(F.sum("users").alias("users"))
    return {sequences[row.k]: row.users for row in counted.collect()}


def purchase_sequences(order_lines: DataFrame, order_headers: DataFrame, min_support: float = 0.6) -> DataFrame:
    """Sequences of purchases that at least ``min_support`` of all customers follow.

    ``steps`` are sets of products. A customer follows them if each step is part of one of
    their baskets, in this order; other orders may lie in between. Returned are also
    ``length`` (steps), ``users`` and ``support``, their share of the customers with a line.

    A sequence is never more frequent than its products. So only products that enough
    customers buy are kept, before the baskets of a customer come together in one row.
    Nor is it more frequent than its parts: frequent sets of products grow by a product, then
    frequent sequences by such a set. Each round counts the next ones over all customers, in
    many tasks; only the sequences and their counts come to the driver.
    """
    spark = order_lines.sparkSession
    work = new_work_dir(spark, "sequences")
    purchases = (
        order_lines.where("order_id is not null and product_id is not null")
        .select("order_id", "product_id")
        .distinct()
        .join(unique_orders(order_headers).select("order_id", "user_id", "order_number"), "order_id")
    )
    purchases = store_table(purchases, f"{work}/purchases")
    customers = purchases.select("user_id").distinct().count()
    if not customers:
        return spark.createDataFrame([], RESULT)
    buyers = purchases.select("user_id", "product_id").distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("users"))
    frequent = store_table(buyers.where(F.col("users") / F.lit(customers) >= min_support), f"{work}/frequent")
    baskets = (
        purchases.join(frequent.select("product_id"), "product_id")
        .groupBy("user_id", "order_number", "order_id")
        .agg(F.collect_list("product_id").alias("basket"))
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("order_number", "order_id", "basket"))).alias("orders"))
        .select(F.col("orders.basket").alias("sequence"))
    )
    # Counting costs far more than the size of the baskets tells, so every core gets its part.
    baskets = store_table(baskets, f"{work}/baskets").repartition(4 * spark.sparkContext.defaultParallelism)

    def enough(found: dict[tuple, int]) -> dict[tuple, int]:
        return {steps: users for steps, users in found.items() if users / customers >= min_support}

    grown = {((row.product_id,),): row.users for row in frequent.collect()}
    found = dict(grown)
    while grown:
        last = sorted(step for (step,) in grown)
        wider = [((*a, b[-1]),) for i, a in enumerate(last) for b in last[i + 1:] if a[:-1] == b[:-1]]
        grown = enough(_followers(baskets, wider))
        found |= grown
    sets = [step for (step,) in found]
    grown = dict(found)
    while grown:
        longer = [(*steps, step) for steps in grown for step in sets if (*steps[1:], step) in grown]
        grown = enough(_followers(baskets, longer))
        found |= grown
    rows = [([list(step) for step in steps], len(steps), users, users / customers) for steps, users in found.items()]
    return spark.createDataFrame(rows, RESULT)
