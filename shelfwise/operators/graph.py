"""The co-purchase graph: PageRank centrality and connected components.

Both are iterative DataFrame plans. The edge table is written once as a
table in the shared checkpoint folder; the per-node state (ranks or
labels, one row per product) is written there every round, which cuts the
lineage and lets a lost executor be recovered from storage instead of
replaying every earlier round. Node state joins the edge table by its source node; when the
state is small, adaptive execution broadcasts it from runtime statistics.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.baskets import basket_items, pair_orders
from shelfwise.operators.components import connected_components
from shelfwise.session import new_work_dir, remove_own_dir, store_table


def copurchase_pairs(order_lines: DataFrame, min_orders: int = 1) -> DataFrame:
    """Undirected weighted edges, each once: product_a < product_b, orders."""
    return pair_orders(basket_items(order_lines), min_orders=min_orders)


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Every edge in both directions: src, dst, weight."""
    return pairs.toDF("src", "dst", "weight").unionByName(pairs.toDF("dst", "src", "weight"))


def copurchase_pagerank(
    order_lines: DataFrame,
    min_orders: int = 1,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Weighted PageRank of the co-purchase graph by power iteration.

    Stops when no rank moves by more than ``tolerance`` relative to its
    value between two rounds. Every node has an edge, so there are no
    dangling nodes and the ranks keep summing to one. Each round's ranks
    are written, with their change, as a table in the shared checkpoint
    folder (one job per round); the previous round's table is removed.
    """
    spark = order_lines.sparkSession
    work = new_work_dir(spark, "pagerank")
    edges = _both_ways(store_table(copurchase_pairs(order_lines, min_orders), f"{work}/pairs"))
    nodes = store_table(edges.groupBy(F.col("src").alias("product_id")).agg(F.sum("weight").alias("_w")), f"{work}/nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select("product_id", F.lit(None).cast("double").alias("rank"))
    ranks = store_table(nodes.withColumn("rank", F.lit(1.0 / n)), f"{work}/round_0")
    teleport = (1.0 - damping) / n
    for i in count(1):
        contrib = (
            edges.join(ranks.select(F.col("product_id").alias("src"), (F.col("rank") / F.col("_w")).alias("_share")), "src")
            .groupBy(F.col("dst").alias("product_id"))
            .agg(F.sum(F.col("_share") * F.col("weight")).alias("_in"))
        )
        new_rank = F.lit(teleport) + F.lit(damping) * F.col("_in")
        updated = store_table(
            contrib.join(ranks.select("product_id", "_w", F.col("rank").alias("_old")), "product_id").select(
                "product_id",
                "_w",
                new_rank.alias("rank"),
                (F.abs(new_rank - F.col("_old")) / new_rank).alias("_change"),
            ),
            f"{work}/round_{i}",
        )
        remove_own_dir(spark, f"{work}/round_{i - 1}")
        ranks = updated
        change = ranks.agg(F.max("_change").alias("d")).first()["d"]
        if change is not None and change <= tolerance:
            break
    return ranks.select("product_id", "rank")


def product_communities(order_lines: DataFrame, min_orders: int = 20) -> DataFrame:
    """Connected components of the strong co-purchase graph.

    Each component is labelled with its smallest product id.
    """
    pairs = copurchase_pairs(order_lines, min_orders).select("product_a", "product_b")
    labels = connected_components(pairs).select(F.col("node").alias("product_id"), F.col("component").alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("product_id", "component_id", "component_size")
