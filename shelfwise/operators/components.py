"""Connected components of any graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import new_work_dir, remove_own_dir, store_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for linked nodes.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links do not matter. Every round first ties each node's larger
    neighbours, then its smaller ones, to the smallest node around it. The
    links turn into one star per component within a number of rounds that
    grows with the logarithm of the component's size, and the work ends when
    a round changes no link. Each step is stored, so that a lost executor
    costs one step and joins on a hub node can be split over tasks.
    """
    spark = links.sparkSession
    work = new_work_dir(spark, "components")
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    links = store_table(links, f"{work}/links_0")
    before, step = None, 0
    while True:
        state = links.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1000003)).first()
        if state == before:
            break
        before = state
        for direction in ("larger", "smaller"):
            step += 1
            around = links
            if direction == "larger":
                around = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
            least = store_table(
                around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")),
                f"{work}/least_{step}",
            )
            tied = around.join(least, "u")
            if direction == "larger":
                moved = tied.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            else:
                moved = tied.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
                    least.select("u", F.col("m").alias("v"))
                )
            links = store_table(moved.where("u <> v").distinct(), f"{work}/links_{step}")
            remove_own_dir(spark, f"{work}/links_{step - 1}")
            remove_own_dir(spark, f"{work}/least_{step}")
    members = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
