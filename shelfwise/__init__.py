"""shelfwise: a Spark-native replenishment analytics library.

It moves a grocery order history through Bronze (run-stamped CSV), Silver
(typed Parquet) and Gold (per-product reorder status), runs data-quality
checks, and answers basket, customer and product questions on top, all as
DataFrame and Spark SQL plans.

Layout:

- ``sources``: readers and writers (source tables, CSV, JDBC, Bronze runs,
  Silver Parquet, staging views).
- ``functions``: column expressions (restock status, text parsing).
- ``operators``: ``DataFrame -> DataFrame`` transformations.
- ``plans``: composite jobs (extraction, Bronze to Silver, the refresh).
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``jobs``: one function per named query, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
