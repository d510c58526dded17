"""Named queries over a folder of staged source tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns the query's DataFrame. Jobs
whose purpose includes storing a table write it under a fresh folder in the
session's shared checkpoint folder and return the stored table. Parameters
keep their documented defaults here; call the operators directly to change
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import audit as audit_ops
from shelfwise.operators import baskets as basket_ops
from shelfwise.operators import graph as graph_ops
from shelfwise.operators import models as model_ops
from shelfwise.operators import forecast as forecast_ops
from shelfwise.operators import gold as gold_ops
from shelfwise.operators import orders as order_ops
from shelfwise.operators import quality as quality_ops
from shelfwise.operators import rates as rate_ops
from shelfwise.operators import recommend as recommend_ops
from shelfwise.operators import replenishment as replenishment_ops
from shelfwise.operators import reports as report_ops
from shelfwise.operators import sequences as sequence_ops
from shelfwise.operators import sketches as sketch_ops
from shelfwise.operators import supply as supply_ops
from shelfwise.operators.dimensions import canonical_products as _canonical_products
from shelfwise.schemas import SILVER_SCHEMAS, SOURCE_TABLES
from shelfwise.session import new_work_dir
from shelfwise.sources.silver import write_and_read, write_silver
from shelfwise.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _gold(spark: SparkSession, root: str) -> DataFrame:
    return gold_ops.gold_reorder_status(
        _t(spark, root, "order_products"),
        _t(spark, root, "products"),
        _t(spark, root, "departments"),
    )


# -- Gold, checks and dashboard ------------------------------------------------


def gold_reorder_status(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: per-product totals and restock status, published as a view."""
    return gold_ops.publish_gold(_gold(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The declared checks; failing rows are stored next to the report."""
    result = quality_ops.declared_checks(_t(spark, root, "order_products"), _gold(spark, root))
    folder = new_work_dir(spark, "quality")
    quality_ops.write_failing_rows(result, f"{folder}/failing_rows")
    return write_and_read(result.report, f"{folder}/report")


def reorder_pressure(spark: SparkSession, root: str) -> DataFrame:
    return report_ops.reorder_pressure(_gold(spark, root))


def high_risk_products(spark: SparkSession, root: str) -> DataFrame:
    return report_ops.high_risk_products(_gold(spark, root))


def department_priority(spark: SparkSession, root: str) -> DataFrame:
    return report_ops.department_priority(_gold(spark, root))


def gold_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return report_ops.gold_threshold_sweep(
        _t(spark, root, "order_products"), _t(spark, root, "products")
    )


def aisle_restock_pressure(spark: SparkSession, root: str) -> DataFrame:
    return report_ops.aisle_restock_pressure(_t(spark, root, "order_products"), _t(spark, root, "products"))


def canonical_products(spark: SparkSession, root: str) -> DataFrame:
    """Clean product dimension, stored as a Silver table."""
    dim = _canonical_products(_t(spark, root, "products"), _t(spark, root, "departments"))
    return write_and_read(dim, f"{new_work_dir(spark, 'silver')}/canonical_products")


# -- Rates and basket shapes ---------------------------------------------------


def product_reorder_rate(spark: SparkSession, root: str) -> DataFrame:
    return rate_ops.product_reorder_rate(_t(spark, root, "order_products"))


def department_reorder_rate(spark: SparkSession, root: str) -> DataFrame:
    return rate_ops.department_reorder_rate(
        _t(spark, root, "order_products"), _t(spark, root, "products"), _t(spark, root, "departments")
    )


def aisle_reorder_rate(spark: SparkSession, root: str) -> DataFrame:
    return rate_ops.aisle_reorder_rate(_t(spark, root, "order_products"), _t(spark, root, "products"))


def units_rollup_department_aisle(spark: SparkSession, root: str) -> DataFrame:
    return rate_ops.units_rollup_department_aisle(
        _t(spark, root, "order_products"), _t(spark, root, "products")
    )


def cart_position_reorder_rate(spark: SparkSession, root: str) -> DataFrame:
    return rate_ops.cart_position_reorder_rate(_t(spark, root, "order_products"))


def product_mean_cart_position(spark: SparkSession, root: str) -> DataFrame:
    return rate_ops.product_mean_cart_position(_t(spark, root, "order_products"))


def top_products_per_department(spark: SparkSession, root: str) -> DataFrame:
    return rate_ops.top_products_per_department(
        _t(spark, root, "order_products"), _t(spark, root, "products")
    )


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return rate_ops.basket_size_distribution(_t(spark, root, "order_products"))


def basket_department_mix(spark: SparkSession, root: str) -> DataFrame:
    return rate_ops.basket_department_mix(_t(spark, root, "order_products"), _t(spark, root, "products"))


def reorder_rate_by_gap(spark: SparkSession, root: str) -> DataFrame:
    return rate_ops.reorder_rate_by_gap(_t(spark, root, "order_products"), _t(spark, root, "order_headers"))


# -- Orders and customers ------------------------------------------------------


def order_time_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return order_ops.order_time_heatmap(_t(spark, root, "order_headers"))


def days_since_prior_histogram(spark: SparkSession, root: str) -> DataFrame:
    return order_ops.days_since_prior_histogram(_t(spark, root, "order_headers"))


def order_number_retention(spark: SparkSession, root: str) -> DataFrame:
    return order_ops.order_number_retention(_t(spark, root, "order_headers"))


def user_order_summary(spark: SparkSession, root: str) -> DataFrame:
    return order_ops.user_order_summary(_t(spark, root, "order_products"), _t(spark, root, "order_headers"))


def user_timeline_days(spark: SparkSession, root: str) -> DataFrame:
    return order_ops.user_timeline_days(_t(spark, root, "order_headers"))


def product_repurchase_interval(spark: SparkSession, root: str) -> DataFrame:
    return order_ops.product_repurchase_interval(
        _t(spark, root, "order_products"), _t(spark, root, "order_headers")
    )


def time_to_repurchase(spark: SparkSession, root: str) -> DataFrame:
    return order_ops.time_to_repurchase(_t(spark, root, "order_products"), _t(spark, root, "order_headers"))


def buy_again_list(spark: SparkSession, root: str) -> DataFrame:
    return order_ops.buy_again_list(_t(spark, root, "order_products"), _t(spark, root, "order_headers"))


def product_stickiness(spark: SparkSession, root: str) -> DataFrame:
    return order_ops.product_stickiness(_t(spark, root, "order_products"), _t(spark, root, "order_headers"))


def top_products_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return order_ops.top_products_per_hour(
        _t(spark, root, "order_products"), _t(spark, root, "order_headers")
    )


def eval_set_split_summary(spark: SparkSession, root: str) -> DataFrame:
    return order_ops.eval_set_split_summary(
        _t(spark, root, "order_products"),
        _t(spark, root, "order_headers"),
        _t(spark, root, "order_products_train"),
    )


def order_lines_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Denormalised order lines, stored as Parquet."""
    enriched = order_ops.order_lines_enriched(
        _t(spark, root, "order_products"),
        _t(spark, root, "order_headers"),
        _t(spark, root, "products"),
        _t(spark, root, "departments"),
    )
    return write_and_read(enriched, f"{new_work_dir(spark, 'silver')}/order_lines_enriched")


# -- Audits --------------------------------------------------------------------


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return audit_ops.duplicate_rows_report({name: _t(spark, root, name) for name in SOURCE_TABLES})


def orphan_references_report(spark: SparkSession, root: str) -> DataFrame:
    return audit_ops.orphan_references_report(*(_t(spark, root, name) for name in SOURCE_TABLES))


def dedup_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats removed; the result is stored as a table."""
    unique = audit_ops.dedup_rows(_t(spark, root, "order_products"))
    return write_and_read(unique, f"{new_work_dir(spark, 'silver')}/order_products_dedup")


def typing_rejects_report(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine unreadable day gaps; valid rows continue with a numeric gap."""
    headers = _t(spark, root, "order_headers")
    folder = new_work_dir(spark, "typing")
    write_silver(audit_ops.day_gap_valid(headers), f"{folder}/order_headers_valid")
    return write_and_read(audit_ops.day_gap_rejects(headers), f"{folder}/order_headers_rejects")


def reorder_flag_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit_ops.reorder_flag_audit(_t(spark, root, "order_products"), _t(spark, root, "order_headers"))


def order_sequence_check(spark: SparkSession, root: str) -> DataFrame:
    return audit_ops.order_sequence_check(_t(spark, root, "order_headers"))


def first_order_gap_check(spark: SparkSession, root: str) -> DataFrame:
    return audit_ops.first_order_gap_check(_t(spark, root, "order_headers"))


def duplicate_product_names(spark: SparkSession, root: str) -> DataFrame:
    return audit_ops.duplicate_product_names(_t(spark, root, "products"))


# -- Silver layout -------------------------------------------------------------


SILVER_PARTITIONED_WRITE_SQL = (
    "SELECT order_dow, CAST(count(*) AS BIGINT) AS rows FROM order_headers GROUP BY order_dow"
)


def silver_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """order_headers stored partitioned by day of week, read back per partition."""
    path = f"{new_work_dir(spark, 'silver')}/order_headers_by_dow"
    write_silver(_t(spark, root, "order_headers"), path, partition_by=("order_dow",))
    stored = spark.read.schema(SILVER_SCHEMAS["order_headers"]).parquet(path)
    return stored.groupBy("order_dow").agg(F.count(F.lit(1)).alias("rows"))


# -- Baskets and the co-purchase graph -----------------------------------------


def product_pair_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return basket_ops.product_pair_cooccurrence(_t(spark, root, "order_products"))


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    return basket_ops.association_rules(_t(spark, root, "order_products"))


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return basket_ops.frequent_itemsets(_t(spark, root, "order_products"))


def purchase_sequences(spark: SparkSession, root: str) -> DataFrame:
    return sequence_ops.purchase_sequences(_t(spark, root, "order_products"), _t(spark, root, "order_headers"))


def product_similarity_top_k(spark: SparkSession, root: str) -> DataFrame:
    return basket_ops.product_similarity_top_k(_t(spark, root, "order_products"))


def department_pair_lift(spark: SparkSession, root: str) -> DataFrame:
    return basket_ops.department_pair_lift(_t(spark, root, "order_products"), _t(spark, root, "products"))


def copurchase_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return graph_ops.copurchase_pagerank(_t(spark, root, "order_products"))


def product_communities(spark: SparkSession, root: str) -> DataFrame:
    return graph_ops.product_communities(_t(spark, root, "order_products"))


# -- Sketches, samples and models ------------------------------------------------


def approx_distinct_buyers_per_product(spark: SparkSession, root: str) -> DataFrame:
    return sketch_ops.approx_distinct_buyers_per_product(
        _t(spark, root, "order_products"), _t(spark, root, "order_headers")
    )


def approx_distinct_users_per_department(spark: SparkSession, root: str) -> DataFrame:
    return sketch_ops.approx_distinct_users_per_department(
        _t(spark, root, "order_products"), _t(spark, root, "order_headers"), _t(spark, root, "products")
    )


def approx_basket_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketch_ops.approx_basket_size_quantiles(_t(spark, root, "order_products"))


def heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    return sketch_ops.heavy_hitter_products(_t(spark, root, "order_products"))


def sampled_department_reorder_rate(spark: SparkSession, root: str) -> DataFrame:
    return sketch_ops.sampled_department_reorder_rate(
        _t(spark, root, "order_products"), _t(spark, root, "products")
    )


def reorder_point(spark: SparkSession, root: str) -> DataFrame:
    return replenishment_ops.reorder_point(
        _t(spark, root, "order_products"), _t(spark, root, "order_headers"), _t(spark, root, "products")
    )


def reorder_point_by_department(spark: SparkSession, root: str) -> DataFrame:
    return replenishment_ops.reorder_point_by_department(
        _t(spark, root, "order_products"), _t(spark, root, "order_headers"), _t(spark, root, "products")
    )


def reorder_point_by_department_lead_times(spark: SparkSession, root: str) -> DataFrame:
    return supply_ops.reorder_point_by_department_lead_times(
        *(_t(spark, root, name) for name in ("order_products", "order_shipments", "products", "purchase_orders"))
    )


def replenishment_plan(spark: SparkSession, root: str) -> DataFrame:
    return supply_ops.replenishment_plan(
        *(_t(spark, root, name) for name in ("stock_counts", "purchase_orders", "order_shipments", "order_products"))
    )


def stock_shrinkage(spark: SparkSession, root: str) -> DataFrame:
    return supply_ops.stock_shrinkage(
        *(_t(spark, root, name) for name in ("stock_counts", "purchase_orders", "order_shipments", "order_products"))
    )


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast_ops.demand_forecast(_t(spark, root, "order_products"), _t(spark, root, "order_shipments"))


def new_product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    found = recommend_ops.new_product_recommendations(
        *(_t(spark, root, name) for name in ("order_headers", "order_products", "products"))
    )
    return write_and_read(found, f"{new_work_dir(spark, 'recommendations')}/result")


def reorder_probability_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit, store and apply the reorder model; the scores are stored too."""
    folder = new_work_dir(spark, "models")
    scores = model_ops.reorder_probability_model(
        _t(spark, root, "order_headers"),
        _t(spark, root, "order_products"),
        _t(spark, root, "order_products_train"),
        f"{folder}/reorder_model",
    )
    return write_and_read(scores, f"{folder}/reorder_probabilities")


def next_basket_prediction(spark: SparkSession, root: str) -> DataFrame:
    folder = new_work_dir(spark, "models")
    predicted = model_ops.next_basket_prediction(
        _t(spark, root, "order_headers"),
        _t(spark, root, "order_products"),
        _t(spark, root, "order_products_train"),
        f"{folder}/next_basket_model",
    )
    return write_and_read(predicted, f"{folder}/next_basket")


def user_segments(spark: SparkSession, root: str) -> DataFrame:
    return model_ops.user_segments(
        _t(spark, root, "order_headers"), _t(spark, root, "order_products"), _t(spark, root, "products")
    )


def product_embedding(spark: SparkSession, root: str) -> DataFrame:
    return model_ops.product_embedding(_t(spark, root, "order_products"))
