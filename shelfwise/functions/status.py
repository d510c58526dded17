"""Restock classification and total handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The status labels, from most to least urgent.
CRITICAL = "Critical Restock"
NORMAL = "Normal Restock"
SUFFICIENT = "Stock Sufficient"

DEFAULT_CRITICAL = 5000
DEFAULT_NORMAL = 1000


def inventory_status(
    reorders: Column, critical: int = DEFAULT_CRITICAL, normal: int = DEFAULT_NORMAL
) -> Column:
    """Strict thresholds on the raw reorder total; NULL falls to sufficient."""
    return (
        F.when(reorders > F.lit(critical), F.lit(CRITICAL))
        .when(reorders > F.lit(normal), F.lit(NORMAL))
        .otherwise(F.lit(SUFFICIENT))
    )


def zero_fill(total: Column) -> Column:
    return F.coalesce(total, F.lit(0).cast("bigint"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
