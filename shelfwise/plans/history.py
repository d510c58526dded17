"""The history of the product catalogue over all Bronze runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.typing import type_table
from shelfwise.plans.medallion import LakePaths
from shelfwise.schemas import SILVER_SCHEMAS
from shelfwise.sources import bronze
from shelfwise.sources.silver import write_and_read


def versions(rows: DataFrame, runs: Sequence[str], key: str) -> DataFrame:
    """The versions that each ``key`` had in successive snapshots.

    ``rows`` has ``run_id``; ``runs`` names all snapshots in their order, with or without rows.
    A version is an unbroken series of runs in which all other columns stay the same, NULL
    equal to NULL. ``valid_from`` is its first run, ``valid_to`` the first run after it (NULL:
    it still holds). Repeated rows count once. If a run has different rows of one key, each
    has its own version.
    """
    numbered = [(run, k, runs[k + 1] if k + 1 < len(runs) else None) for k, run in enumerate(runs)]
    numbers = rows.sparkSession.createDataFrame(numbered, "run_id string, number int, next_run string")
    columns = [name for name in rows.columns if name != "run_id"]
    # Within a series, the run's number and the row's number grow alike.
    row = F.row_number().over(Window.partitionBy(*columns).orderBy("number"))
    series = rows.distinct().join(numbers, "run_id").withColumn("series", F.col("number") - row).groupBy(*columns, "series")
    return series.agg(F.min("run_id").alias("valid_from"), F.max_by("next_run", "number").alias("valid_to")).select(
        key, *[name for name in columns if name != key], "valid_from", "valid_to"
    )


def refresh_product_history(spark: SparkSession, lake_root: str) -> DataFrame:
    """Store the versions of every product over all complete runs as ``silver/product_history``."""
    lake = LakePaths(lake_root)
    runs = [run for run in bronze.list_runs(spark, lake.bronze, "products") if run.complete]
    raw = bronze.read_runs(spark, runs, SILVER_SCHEMAS["products"].fieldNames())
    products = type_table(raw, "products", keep=("run_id",)).where("product_id is not null")
    found = versions(products, [run.run_id for run in runs], "product_id")
    return write_and_read(found, f"{lake.silver}/product_history")
