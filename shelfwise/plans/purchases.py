"""The lake's purchase table, kept up to date by batches of changes.

A source reports every purchase when it is ordered and again when it is received.
Such change records lie in a folder by batch. Each batch is read once and merged into the
table, which is partitioned by the month of ordering: only the months that a batch
touches are written again.

Layout under one root::

    <root>/purchase_orders/ordered_month=<yyyy-MM>/   the table
    <root>/loads/<number>-<batch>/                    merged months of a batch, until they are in the table
    <root>/ledger/                                    one record for each load
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import remove_own_dir
from shelfwise.sources.silver import list_folder, path_exists

PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("warehouse_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("ordered_on", T.DateType()),
        T.StructField("received_on", T.DateType()),
    ]
)
MONTH = "ordered_month"
LEDGER_SCHEMA = "batch string, rows_added bigint, rows_replaced bigint"
_TABLE_SCHEMA = T.StructType([*PURCHASE_SCHEMA.fields, T.StructField(MONTH, T.StringType())])


def _table(root: str) -> str:
    return f"{root.rstrip('/')}/purchase_orders"


def _read(spark: SparkSession, root: str) -> DataFrame:
    if not path_exists(spark, _table(root)):
        return spark.createDataFrame([], _TABLE_SCHEMA)
    return spark.read.schema(_TABLE_SCHEMA).parquet(_table(root))


def read_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The purchase table: one row for each purchase id."""
    return _read(spark, root).select(*PURCHASE_SCHEMA.names)


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    ledger = f"{root.rstrip('/')}/ledger"
    if not path_exists(spark, ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).json(ledger)


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Purchases added and replaced by each batch, over all its loads."""
    totals = [F.sum(name).alias(name) for name in ("rows_added", "rows_replaced")]
    return _ledger(spark, root).groupBy("batch").agg(*totals)


def _standing() -> Column:
    """Orders the records of one purchase: the received ones are last, then the latest."""
    return F.struct(F.col("received_on").isNotNull(), *[F.col(x) for x in ("received_on", "quantity", "product_id", "warehouse_id")])


def merge_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The touched months of ``table`` with ``changes``, and what happened to each purchase.

    ``change`` is 'added', 'replaced' or NULL. Of several records of a purchase the received
    one stays, then the one received last, so neither the order of the batches nor loading one
    again matters. ``ordered_on`` must stay the same for a purchase. Records without a
    ``purchase_id`` are left out.
    """
    changes = changes.where("purchase_id is not null").select(*PURCHASE_SCHEMA.names)
    changes = changes.withColumn(MONTH, F.coalesce(F.date_format("ordered_on", "yyyy-MM"), F.lit("none")))
    months = [row[MONTH] for row in changes.select(MONTH).distinct().collect()]
    both = table.where(F.col(MONTH).isin(months)).withColumn("held", F.lit(True)).unionByName(changes.withColumn("held", F.lit(False)))
    record = F.struct(*_TABLE_SCHEMA.names)
    best = F.max_by(record, F.struct(_standing(), "held"))
    merged = both.groupBy("purchase_id").agg(
        best.alias("best"), F.max_by("held", F.struct(_standing(), "held")).alias("stays"), F.max("held").alias("known")
    )
    change = F.when(~F.col("known"), "added").when(~F.col("stays"), "replaced")
    return merged.select("best.*", change.alias("change"))


def _finish(spark: SparkSession, root: str, staging: str, batch: str) -> None:
    """Put merged months into the table and enter their batch in the ledger."""
    merged = spark.read.parquet(staging)
    writer = merged.drop("change").repartition(MONTH).write.mode("overwrite").partitionBy(MONTH)
    writer.option("partitionOverwriteMode", "dynamic").parquet(_table(root))
    done = merged.agg(F.count_if(F.col("change") == "added"), F.count_if(F.col("change") == "replaced")).first()
    spark.createDataFrame([(batch, *done)], LEDGER_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/ledger")


def load_batch(spark: SparkSession, changes: DataFrame, root: str, batch: str) -> None:
    """Merge one batch of changes into the table and enter it in the ledger.

    The merged months are first stored in full, under the number of loads done so far. After a
    stop, the next load (of any batch) finds and finishes them before it reads the table;
    incomplete ones are made anew. One load may run at a time.
    """
    root = root.rstrip("/")
    done = _ledger(spark, root).count()
    for name in list_folder(spark, f"{root}/loads"):
        number, _, stopped = name.partition("-")
        if int(number) == done and path_exists(spark, f"{root}/loads/{name}/_SUCCESS"):
            _finish(spark, root, f"{root}/loads/{name}", stopped)
            done += 1
            break
    staging = f"{root}/loads/{done}-{batch}"
    merge_changes(_read(spark, root), changes).write.mode("overwrite").parquet(staging)
    _finish(spark, root, staging, batch)
    remove_own_dir(spark, staging)


def load_new_batches(spark: SparkSession, changes: DataFrame, root: str, batch_column: str = "batch") -> DataFrame:
    """Load the batches that the ledger lacks, the smallest name first; return the report.

    ``changes`` should be partitioned by ``batch_column`` in its storage: then only the new
    batches are read.
    """
    known = {row.batch for row in load_report(spark, root).select("batch").collect()}
    batches = {row[0] for row in changes.select(F.col(batch_column).cast("string")).distinct().collect()}
    for batch in sorted(batches - known - {None}):
        load_batch(spark, changes.where(F.col(batch_column) == batch), root, batch)
    return load_report(spark, root)
