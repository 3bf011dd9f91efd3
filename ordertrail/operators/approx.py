"""Bounded-memory estimates for dashboards over very large line tables.

Both use Spark's mergeable sketches: partial sketches are built in every task
and merged, so memory per task does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.functions.columns import month_start


def approx_monthly_unique_customers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per month (HyperLogLog++, relative error about ``rsd``).

    Repeated rows do not change the estimate.
    """
    return (
        lines.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
        .orderBy("month")
    )


def approx_price_quartiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Price quartiles and median as values from the data, with rank error at most n / ``accuracy``."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return lines.where(F.col("price").isNotNull()).agg(q.alias("q")).select(
        *[F.col("q")[i].cast("decimal(12,2)").alias(name) for i, name in enumerate(("q25", "q50", "q75"))]
    )
