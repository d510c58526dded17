"""Audits of the staged tables: repeats, orphans, typing rejects, sequences.

Every audit is an aggregation over the table itself; references are
checked by reducing the referencing column to (value, rows) first and
anti-joining those against the distinct target keys, so the large table
never meets the target row by row.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.text import DAY_GAP_PATTERN, gap_is_readable
from shelfwise.operators.common import repeat_rows, unique_orders


def duplicate_rows_summary(table: DataFrame, table_name: str) -> DataFrame:
    """rows, distinct rows and repeated/conflicting values of the first column."""
    key = table.columns[0]
    per_row = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    not_null = F.col(key).isNotNull()
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if(not_null & (F.col("_rows") >= 2)).alias("repeated_keys"),
        F.count_if(not_null & (F.col("_versions") >= 2)).alias("conflicting_keys"),
    ).select(
        "table_name",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "repeated_keys",
        "conflicting_keys",
    )


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [duplicate_rows_summary(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reference_orphans(
    source: DataFrame, column: str, target: DataFrame, target_column: str, name: str
) -> DataFrame:
    """NULL rows, orphan rows and orphan values of one reference."""
    values = source.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = target.select(F.col(target_column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    orphans = values.where(F.col("_v").isNotNull()).join(keys, "_v", "left_anti")
    nulls = values.where(F.col("_v").isNull()).agg(F.sum("_n").alias("null_rows"))
    lost = orphans.agg(F.sum("_n").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values"))
    return nulls.join(lost, how="full").select(
        F.lit(name).alias("reference"),
        F.coalesce(F.col("null_rows"), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce(F.col("orphan_values"), F.lit(0)).cast("bigint").alias("orphan_values"),
    )


def orphan_references_report(
    departments: DataFrame,
    products: DataFrame,
    order_headers: DataFrame,
    order_lines: DataFrame,
    train_lines: DataFrame,
) -> DataFrame:
    refs = [
        reference_orphans(order_lines, "order_id", order_headers, "order_id", "order_products.order_id"),
        reference_orphans(order_lines, "product_id", products, "product_id", "order_products.product_id"),
        reference_orphans(
            train_lines, "order_id", order_headers, "order_id", "order_products_train.order_id"
        ),
        reference_orphans(
            train_lines, "product_id", products, "product_id", "order_products_train.product_id"
        ),
        reference_orphans(
            products, "department_id", departments, "department_id", "products.department_id"
        ),
    ]
    out = refs[0]
    for r in refs[1:]:
        out = out.unionByName(r)
    return out


def dedup_rows(table: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL, as in grouping."""
    return table.dropDuplicates()


def day_gap_rejects(order_headers: DataFrame) -> DataFrame:
    """Rows whose non-NULL day-gap text is not a number, with the reason."""
    text = F.col("days_since_prior_order")
    reason = (
        F.when(text == "", F.lit("empty"))
        .when(text.rlike(r"^(?U)\s+\z"), F.lit("blank"))
        .otherwise(F.lit("not_a_number"))
    )
    return order_headers.where(text.isNotNull() & ~text.rlike(DAY_GAP_PATTERN)).withColumn(
        "reason", reason
    )


def day_gap_valid(order_headers: DataFrame) -> DataFrame:
    """Rows with a readable (or NULL) day gap, with the gap as a number."""
    text = F.col("days_since_prior_order")
    return order_headers.where(text.isNull() | text.rlike(DAY_GAP_PATTERN)).withColumn(
        "days_since_prior", text.try_cast("double")
    )


def reorder_flag_audit(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Lines whose stored flag disagrees with the user's own purchase history.

    expected is 1 when the user bought the product in an earlier order; the
    earliest order number per (user, product) decides it. Lines are dealt by
    user and product once and get that minimum there. A pair has no more lines
    than the user's orders and their repeats, and its rows can spill to disk.
    """
    orders = unique_orders(order_headers).where("user_id is not null").select("order_id", "user_id", "order_number")
    lines = order_lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).join(
        orders, "order_id"
    )
    first = F.min("order_number").over(Window.partitionBy("user_id", "product_id"))
    checked = lines.withColumn("_first", first).withColumn(
        "expected", (F.col("order_number") > F.col("_first")).cast("int")
    )
    return checked.where(
        F.col("reordered").isNull() | (F.col("reordered") != F.col("expected"))
    ).select("order_id", "product_id", "user_id", "order_number", "reordered", "expected")


def order_sequence_check(order_headers: DataFrame) -> DataFrame:
    per_number = (
        unique_orders(order_headers)
        .groupBy("user_id", "order_number")
        .agg(F.count(F.lit(1)).alias("_ids"))
    )
    per_user = per_number.groupBy("user_id").agg(
        F.sum("_ids").cast("bigint").alias("orders"),
        F.max("order_number").alias("max_number"),
        F.count_if(F.col("order_number") >= 1).alias("_present"),
        F.count_if(F.col("_ids") >= 2).alias("repeated_numbers"),
    )
    return (
        per_user.withColumn(
            "missing_numbers",
            F.greatest(F.col("max_number").cast("bigint"), F.lit(0)) - F.col("_present"),
        )
        .where((F.col("missing_numbers") > 0) | (F.col("repeated_numbers") > 0))
        .select("user_id", "orders", "max_number", "missing_numbers", "repeated_numbers")
    )


def first_order_gap_check(order_headers: DataFrame) -> DataFrame:
    text = F.col("days_since_prior_order")
    number = F.col("order_number")
    problem = (
        F.when((number == 1) & text.isNotNull(), F.lit("gap_on_first"))
        .when((number > 1) & ~gap_is_readable(text), F.lit("no_gap"))
    )
    return (
        unique_orders(order_headers)
        .select("order_id", "user_id", "order_number", "days_since_prior_order", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


_WHITESPACE = re.compile(r"\s+")


def name_key_text(name: str | None) -> str | None:
    """NFKC form, case-folded, white-space runs collapsed, edges trimmed."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).casefold()
    return _WHITESPACE.sub(" ", folded).strip()


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    return names.map(name_key_text, na_action="ignore")


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Name keys shared by two or more distinct product ids.

    The key needs Unicode NFKC normalisation, which has no built-in Spark
    expression; a vectorised pandas UDF computes it per distinct
    (id, name) pair, and everything else stays in Spark.
    """
    keyed = (
        products.where(F.col("product_name").isNotNull())
        .select("product_id", "product_name")
        .distinct()
        .select("product_id", name_key(F.col("product_name")).alias("name_key"))
        .where(F.col("name_key") != "")
        .distinct()
    )
    return (
        keyed.groupBy("name_key")
        .agg(
            F.array_sort(F.collect_set("product_id")).alias("product_ids"),
            F.count(F.lit(1)).alias("products"),
        )
        .where(F.col("products") >= 2)
    )


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows to insert into and delete from ``before`` to obtain ``after``.

    Both snapshots are counted per distinct row in a single aggregation of
    their signed union (NULL equal to NULL), so no join on nullable columns
    is needed; each difference is then expanded back into copies.
    """
    cols = before.columns
    signed = before.select(*cols, F.lit(-1).alias("_s")).unionByName(
        after.select(*cols, F.lit(1).alias("_s"))
    )
    delta = signed.groupBy(*cols).agg(F.sum("_s").alias("_d")).where(F.col("_d") != 0)
    changes = delta.select(
        *cols,
        F.abs(F.col("_d")).cast("bigint").alias("_n"),
        F.when(F.col("_d") > 0, F.lit("insert")).otherwise(F.lit("delete")).alias("change"),
    )
    return repeat_rows(changes, "_n").select(*cols, "change")


DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST((SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) >= 2)) AS BIGINT) AS repeated_keys,
       CAST((SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) WHERE {k} IS NOT NULL
             GROUP BY {k} HAVING count(*) >= 2)) AS BIGINT) AS conflicting_keys
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL)"""
    for t, k in [
        ("departments", "department_id"),
        ("products", "product_id"),
        ("order_headers", "order_id"),
        ("order_products", "order_id"),
        ("order_products_train", "order_id"),
    ]
)

ORPHAN_REFERENCES_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS reference,
       CAST(count(*) FILTER (WHERE s.{c} IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE s.{c} IS NOT NULL AND s.{c} NOT IN (SELECT {tc} FROM {tt} WHERE {tc} IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT s.{c}) FILTER (WHERE s.{c} IS NOT NULL AND s.{c} NOT IN (SELECT {tc} FROM {tt} WHERE {tc} IS NOT NULL)) AS BIGINT) AS orphan_values
FROM {st} s"""
    for name, st, c, tt, tc in [
        ("order_products.order_id", "order_products", "order_id", "order_headers", "order_id"),
        ("order_products.product_id", "order_products", "product_id", "products", "product_id"),
        ("order_products_train.order_id", "order_products_train", "order_id", "order_headers", "order_id"),
        ("order_products_train.product_id", "order_products_train", "product_id", "products", "product_id"),
        ("products.department_id", "products", "department_id", "departments", "department_id"),
    ]
)

DEDUP_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_products"

TYPING_REJECTS_REPORT_SQL = """
SELECT *, CASE WHEN days_since_prior_order = '' THEN 'empty'
               WHEN regexp_full_match(days_since_prior_order, '\\s+') THEN 'blank'
               ELSE 'not_a_number' END AS reason
FROM order_headers
WHERE days_since_prior_order IS NOT NULL
  AND NOT regexp_full_match(days_since_prior_order, '[0-9]+(\\.[0-9]+)?')
"""

REORDER_FLAG_AUDIT_SQL = """
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS _rn FROM order_headers) WHERE _rn = 1),
l AS (SELECT l.order_id, l.product_id, o.user_id, o.order_number, l.reordered,
             min(o.order_number) OVER (PARTITION BY o.user_id, l.product_id) AS first_number
      FROM order_products l JOIN o ON l.order_id = o.order_id
      WHERE l.product_id IS NOT NULL)
SELECT order_id, product_id, user_id, order_number, reordered,
       CAST(CASE WHEN order_number > first_number THEN 1 ELSE 0 END AS INTEGER) AS expected
FROM l WHERE reordered IS NULL OR reordered <> CASE WHEN order_number > first_number THEN 1 ELSE 0 END
"""

ORDER_SEQUENCE_CHECK_SQL = """
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS _rn FROM order_headers) WHERE _rn = 1),
n AS (SELECT user_id, order_number, count(*) AS ids FROM o GROUP BY 1, 2),
u AS (SELECT user_id, CAST(sum(ids) AS BIGINT) AS orders, max(order_number) AS max_number,
             CAST(greatest(max(order_number), 0) - count(*) FILTER (WHERE order_number >= 1) AS BIGINT) AS missing_numbers,
             CAST(count(*) FILTER (WHERE ids >= 2) AS BIGINT) AS repeated_numbers
      FROM n GROUP BY user_id)
SELECT * FROM u WHERE missing_numbers > 0 OR repeated_numbers > 0
"""

FIRST_ORDER_GAP_CHECK_SQL = """
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS _rn FROM order_headers) WHERE _rn = 1)
SELECT order_id, user_id, order_number, days_since_prior_order,
       CASE WHEN order_number = 1 AND days_since_prior_order IS NOT NULL THEN 'gap_on_first'
            ELSE 'no_gap' END AS problem
FROM o
WHERE (order_number = 1 AND days_since_prior_order IS NOT NULL)
   OR (order_number > 1 AND (days_since_prior_order IS NULL
       OR NOT regexp_full_match(days_since_prior_order, '[0-9]+(\\.[0-9]+)?')))
"""
