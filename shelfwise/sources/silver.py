"""Silver: typed Parquet tables, replaced whole on every write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_silver(
    df: DataFrame, path: str, partition_by: Sequence[str] | None = None
) -> None:
    """Replace the table at ``path`` with ``df`` as Parquet.

    With ``partition_by`` the table gets one folder per value (NULL gets
    Spark's default partition folder). The overwrite is static, so every
    earlier partition is replaced, not only those present in ``df``.

    Folder names cannot tell an empty text from NULL. A text column therefore
    stays in the files, and its folders are named by a copy, ``<column>_folder``.
    """
    texts = [c for c in partition_by or () if isinstance(df.schema[c].dataType, T.StringType)]
    df = df.withColumns({f"{c}_folder": F.when(F.col(c) == "", "(empty)").otherwise(F.col(c)) for c in texts})
    partition_by = [f"{c}_folder" if c in texts else c for c in partition_by or ()]
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table with the columns and types of ``schema``, however it is partitioned."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Materialise ``df`` at ``path`` and return the stored table.

    Reading the written table back also cuts the lineage, so later actions
    start from storage instead of recomputing the plan.
    """
    write_silver(df, path, partition_by)
    return read_silver(df.sparkSession, path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, sorted; none if it does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)) if fs.exists(hpath) else []
